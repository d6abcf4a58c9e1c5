"""Crawl jobs: reachability, level sizes, failures, and storing the articles of a crawl, from a snapshot or live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest.operators import crawl as C
from webdigest.operators.fetch import UrllibFetcher
from webdigest.operators.links import crawl_link_graph
from webdigest.operators.objects import materialize, require_done, write_objects
from webdigest.operators.pages import article_bodies, current_fetches, distinct_bodies
from webdigest.session import scratch_dir
from webdigest.sources.fs import exists
from webdigest.sources.tables import read_table


def _crawl(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    requests = read_table(spark, tables_dir, "crawl_requests")
    pages = read_table(spark, tables_dir, "web_pages")
    return C.crawl(requests, pages, state_dir)


def crawl(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Depth-limited breadth-first reachability of every crawl request."""
    return _crawl(spark, tables_dir, state_dir)


def crawl_from_edges(spark: SparkSession, tables_dir: str, edges_dir: str | None = None) -> DataFrame:
    """The crawl over a saved link graph, for many crawls of one snapshot.

    The graph is made from all pages and saved in ``edges_dir`` (a new folder
    under the checkpoint root when not given), unless a finished one is there.
    No page is parsed for the requests themselves.
    """
    pages = read_table(spark, tables_dir, "web_pages")
    edges_dir = edges_dir or scratch_dir(spark, "link-graph")
    if not exists(f"{edges_dir}/_SUCCESS"):
        crawl_link_graph(pages).write.mode("overwrite").parquet(edges_dir)
    return C.crawl(read_table(spark, tables_dir, "crawl_requests"), pages, links=spark.read.parquet(edges_dir))


def crawl_level_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs reached and fetched per request and hop."""
    return C.crawl_level_sizes(_crawl(spark, tables_dir))


def crawl_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs a crawl reached but could not fetch, with the reason."""
    pages = read_table(spark, tables_dir, "web_pages")
    return C.crawl_fetch_failures(_crawl(spark, tables_dir), pages)


def crawl_and_land(
    spark: SparkSession, tables_dir: str, inbox_root: str | None = None, state_dir: str | None = None
) -> DataFrame:
    """Crawl every request, keep fetched article URLs, land each distinct body once.

    Bodies are written below ``inbox_root`` (a new folder under the checkpoint
    root when not given); returns ``path, size_bytes, n_urls, first_url``.
    Every run crawls anew.  To resume a crawl that broke off, name its
    ``state_dir``; its requests and pages must be the same.  Raises if a write
    failed.
    """
    pages = read_table(spark, tables_dir, "web_pages")
    crawled = _crawl(spark, tables_dir, state_dir)
    return _land(C.crawled_articles(crawled, pages), inbox_root or scratch_dir(spark, "inbox"))


def _land(articles: DataFrame, inbox_root: str) -> DataFrame:
    objects = materialize(articles, f"{inbox_root}/_objects")
    require_done(materialize(write_objects(objects, inbox_root), f"{inbox_root}/_write_status"))
    return objects.select("path", "size_bytes", "n_urls", "first_url")


def live_fetch(
    spark: SparkSession, tables_dir: str, fetcher_factory=UrllibFetcher, pause_seconds: float = 1.0, state_dir: str | None = None
) -> DataFrame:
    """Crawl every request on the live web and return the log of its fetches, in the layout of ``web_pages``.

    Fetches from one host are ``pause_seconds`` apart.  A URL has one row: its
    answer, or its last failed attempt.  To resume a crawl that broke off, name
    its ``state_dir``.
    """
    state_dir = state_dir or scratch_dir(spark, "crawl-live")
    C.crawl_live(read_table(spark, tables_dir, "crawl_requests"), fetcher_factory, state_dir, pause_seconds)
    log = spark.read.parquet(f"{state_dir}/fetch_log")
    return log.join(current_fetches(log).select("page_id"), "page_id", "left_semi")


def finish_crawls(
    spark: SparkSession, tables_dir: str, fetcher_factory=UrllibFetcher, pause_seconds: float = 1.0, state_dir: str | None = None
) -> DataFrame:
    """Crawl every request over the saved pages, and fetch live what is missing there or failed.

    To resume a run that broke off, name its ``state_dir``.
    """
    requests, pages = read_table(spark, tables_dir, "crawl_requests"), read_table(spark, tables_dir, "web_pages")
    return C.finish_crawls(requests, pages, fetcher_factory, state_dir, pause_seconds)


def crawl_live_and_land(
    spark: SparkSession,
    tables_dir: str,
    inbox_root: str | None = None,
    fetcher_factory=UrllibFetcher,
    pause_seconds: float = 1.0,
    state_dir: str | None = None,
) -> DataFrame:
    """Crawl every request on the live web and land each distinct article body once, like ``crawl_and_land``."""
    log = live_fetch(spark, tables_dir, fetcher_factory, pause_seconds, state_dir)
    rows = article_bodies(log.where(F.col("http_status").isNotNull())).select("url", "body")
    return _land(distinct_bodies(rows, "n_urls", F.count_distinct("url")), inbox_root or scratch_dir(spark, "inbox"))
