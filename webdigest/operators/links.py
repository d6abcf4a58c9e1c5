"""Links of fetched pages: extraction, resolution, filtering and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.functions.html import page_hrefs
from webdigest.functions.urls import page_links, page_targets
from webdigest.operators.pages import current_fetches, parse_input

NOT_FETCHED = "not fetched"


def extract_links(pages: DataFrame) -> DataFrame:
    """``page_id, pos, href``: one row per ``<a href>`` of each body, in document order."""
    hrefs = parse_input(pages, "page_id", "body").select("page_id", page_hrefs(F.col("body")).alias("hrefs"))
    return hrefs.select("page_id", F.posexplode("hrefs").alias("pos", "href"))


def resolve_links(pages: DataFrame, spread_out: bool = True) -> DataFrame:
    """``page_id, pos, href, url``: each link resolved against its page URL.

    Parsing and resolution run in one Python pass per page; the pairs are
    exploded on the JVM.
    """
    bodies = parse_input(pages, "page_id", "url", "body", spread_out=spread_out)
    linked = bodies.select("page_id", page_links(F.col("url"), F.col("body")).alias("links"))
    return linked.select("page_id", F.posexplode("links").alias("pos", "link")).select(
        "page_id", "pos", F.col("link.href").alias("href"), F.col("link.url").alias("url")
    )


def is_http(url) -> F.Column:
    """Case-sensitive: ``https:`` and ``httpx:`` pass, ``HTTP:`` and ``ftp:`` do not."""
    return url.isNotNull() & url.startswith("http")


def filter_http_links(resolved: DataFrame) -> DataFrame:
    """Resolved links whose URL starts with ``http``; no dedup, no same-site limit."""
    return resolved.where(is_http(F.col("url"))).select("page_id", "pos", "url")


def http_links(pages: DataFrame, spread_out: bool = True) -> DataFrame:
    """``page_id, pos, url`` of every followable link of every body."""
    bodies = parse_input(pages, "page_id", "url", "body", spread_out=spread_out)
    linked = bodies.select("page_id", page_targets(F.col("url"), F.col("body")).alias("urls"))
    return linked.select("page_id", F.posexplode("urls").alias("pos", "url")).where(is_http(F.col("url")))


def fetch_pages(pages: DataFrame) -> DataFrame:
    """Each distinct link target with its current fetch, or ``not fetched``.

    Targets are deduplicated before the lookup, so a heavily linked URL is one
    join row; the lookup side is one row per URL.
    """
    targets = http_links(pages).select("url").distinct()
    fetches = current_fetches(pages, body_length=F.char_length("body").cast("int"))
    return targets.join(fetches, "url", "left").select(
        "url",
        "page_id",
        "http_status",
        "body_length",
        F.when(F.col("page_id").isNull(), F.lit(NOT_FETCHED)).otherwise(F.col("fetch_error")).alias("fetch_error"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
    )


def unvisited_urls(pages: DataFrame) -> DataFrame:
    """Link targets that no successful fetch covers, with their number of link occurrences.

    Occurrences are counted per target first (partial aggregation), then the
    much smaller per-URL table is anti-joined with the visited URLs.
    """
    counts = http_links(pages).groupBy("url").agg(F.count(F.lit(1)).alias("n_links"))
    visited = pages.where(F.col("http_status").isNotNull()).select("url").distinct()
    return counts.join(visited, "url", "left_anti")


def current_links(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """``src_page_id, src_url, pos, url``: the followable links of each successful fetch in ``fetches``.

    ``fetches`` holds each URL's current fetch.  Bodies are parsed where they
    are scanned, so only links are shuffled.
    """
    bodies = parse_input(pages.where(F.col("http_status").isNotNull()), "page_id", "url", "body")
    linked = bodies.select(
        F.col("page_id").alias("src_page_id"), F.col("url").alias("src_url"), page_targets(F.col("url"), F.col("body")).alias("urls")
    )
    current = fetches.where("fetched").select(F.col("page_id").alias("src_page_id"))
    edges = linked.join(current, "src_page_id", "left_semi").select(
        "src_page_id", "src_url", F.posexplode("urls").alias("pos", "url")
    )
    return edges.where(is_http(F.col("url")))


def crawl_link_graph(pages: DataFrame) -> DataFrame:
    """Edges of the current web: links of each successful current fetch, with the target's fetch."""
    fetches = current_fetches(pages)
    dst = fetches.where("fetched").select("url", F.col("page_id").alias("dst_page_id"))
    return current_links(pages, fetches).join(dst, "url", "left").select("src_page_id", "pos", "src_url", "url", "dst_page_id")
