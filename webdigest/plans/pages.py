"""Jobs over the fetch log: content keys, dedup, text extraction, landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest.operators import pages as P
from webdigest.operators.importance import page_importance as importance
from webdigest.operators.objects import materialize, require_done, write_objects
from webdigest.operators.revisions import article_revisions as revisions
from webdigest.session import scratch_dir
from webdigest.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_pages")


def content_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name every fetched body by the SHA-256 of its UTF-8 bytes plus ``.html``."""
    return P.content_keys(_pages(spark, tables_dir))


def dedup_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse byte-identical bodies: one row per content hash with its least URL."""
    return P.dedup_pages(_pages(spark, tables_dir))


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bodies per host and overall."""
    return P.approx_distinct_pages(_pages(spark, tables_dir))


def filter_article_urls(spark: SparkSession, tables_dir: str, pattern: str = P.ARTICLE_PATTERN) -> DataFrame:
    """Fetch rows whose URL matches the article pattern."""
    return P.filter_article_urls(_pages(spark, tables_dir), pattern)


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the paragraphs and headings of every body, nested blocks repeated."""
    return P.html_to_text(_pages(spark, tables_dir), nested=True)


def html_to_text_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like ``html_to_text``, each piece of text only in its innermost block."""
    return P.html_to_text(_pages(spark, tables_dir), nested=False)


def join_text_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: blocks, empty blocks and the length of the joined text."""
    return P.block_stats(_pages(spark, tables_dir))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL of the link graph with the weight of the pages that link to it, to decide what to fetch first."""
    return importance(_pages(spark, tables_dir))


def article_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text that articles gained and lost from one fetch to the next."""
    return revisions(_pages(spark, tables_dir))


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: fetch outcomes, distinct URLs and the latest fetch."""
    return P.fetch_health(_pages(spark, tables_dir))


def land_pages(spark: SparkSession, tables_dir: str, inbox_root: str | None = None) -> DataFrame:
    """Store each distinct article body once in the inbox under its content key.

    Writes below ``inbox_root`` (a new folder under the checkpoint root when
    not given) and returns ``path, size_bytes, n_pages``.  Raises if a write failed.
    """
    inbox_root = inbox_root or scratch_dir(spark, "inbox")
    rows = P.article_bodies(_pages(spark, tables_dir)).select("url", "body")
    objects = materialize(P.distinct_bodies(rows, "n_pages", F.count(F.lit(1))), f"{inbox_root}/_objects")
    require_done(materialize(write_objects(objects, inbox_root), f"{inbox_root}/_write_status"))
    return objects.select("path", "size_bytes", "n_pages")


# SQL stating the expected result (DuckDB, tables as views) for the jobs above.
CONTENT_KEYS_SQL = "SELECT page_id, sha256(body) || '.html' AS content_key FROM web_pages WHERE body IS NOT NULL"

DISTINCT_BODIES_SQL = """
SELECT sha256(body) AS content_hash, min(url) AS url, count(*) AS n_rows, count(DISTINCT url) AS n_urls
FROM web_pages WHERE body IS NOT NULL GROUP BY 1
"""

ARTICLE_URLS_SQL = "SELECT page_id, url FROM web_pages WHERE regexp_matches(url, 'noticia')"

FETCH_HEALTH_EXACT_SQL = """
SELECT host, count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS n_ok,
       count(*) FILTER (WHERE http_status BETWEEN 300 AND 399) AS n_redirect,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS n_client_error,
       count(*) FILTER (WHERE http_status >= 500) AS n_server_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_failed,
       max(fetched_at) AS last_fetched_at
FROM web_pages GROUP BY host
"""

LANDED_ARTICLES_SQL = """
SELECT 'unprocessed/' || sha256(body) || '.html' AS path, any_value(strlen(body))::BIGINT AS size_bytes,
       count(*) AS n_pages
FROM web_pages WHERE body IS NOT NULL AND regexp_matches(url, 'noticia') GROUP BY 1
"""
