"""Operators over the fetch log: current fetches, content keys, text, dedup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdigest.functions.hashing import content_hash, content_key
from webdigest.functions.html import DEFAULT_BLOCK_TAGS, block_measures, text_blocks
from webdigest.functions.text import strip_ws
from webdigest.session import spread

# Article URLs contain this pattern; it decides what is stored, not what is crawled.
ARTICLE_PATTERN = "noticia"


def with_body(pages: DataFrame) -> DataFrame:
    """Fetch rows that carry a body (transport failures have none)."""
    return pages.where(F.col("body").isNotNull())


def current_fetches(pages: DataFrame, **details: Column) -> DataFrame:
    """One row per URL: its latest fetch (latest ``fetched_at``, then larger ``page_id``).

    URLs are compared exactly.  The fetch succeeded when ``http_status`` is not
    null, whatever the status.  ``max_by`` aggregates partially before the
    shuffle, so a URL fetched many times costs one row per task, not one per
    fetch.  Returns ``url, page_id, http_status, fetch_error, fetched`` and the
    named ``details`` of that fetch; join on ``page_id`` for the body.
    """
    latest = pages.groupBy("url").agg(
        F.max_by(
            F.struct("page_id", "http_status", "fetch_error", *[column.alias(name) for name, column in details.items()]),
            F.struct("fetched_at", "page_id"),
        ).alias("f")
    )
    return latest.select(
        "url",
        F.col("f.page_id").alias("page_id"),
        F.col("f.http_status").alias("http_status"),
        F.col("f.fetch_error").alias("fetch_error"),
        F.col("f.http_status").isNotNull().alias("fetched"),
        *[F.col(f"f.{name}").alias(name) for name in details],
    )


def content_keys(pages: DataFrame) -> DataFrame:
    """``page_id, content_key`` for every fetch with a body."""
    return with_body(pages).select("page_id", content_key(F.col("body")).alias("content_key"))


def filter_article_urls(pages: DataFrame, pattern: str = ARTICLE_PATTERN) -> DataFrame:
    """Fetch rows whose URL matches ``pattern`` (a case-sensitive regex) anywhere."""
    return pages.where(F.col("url").rlike(pattern)).select("page_id", "url")


def dedup_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct body hash: least URL, row count and distinct URL count.

    Bodies are hashed before the shuffle, so only 64-character keys and URLs
    move; byte-identical bodies collapse, near copies stay apart.
    """
    hashed = with_body(pages).select(content_hash(F.col("body")).alias("content_hash"), "url")
    return hashed.groupBy("content_hash").agg(
        F.min("url").alias("url"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("url").alias("n_urls"),
    )


def approx_distinct_pages(pages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per host and overall (host null): rows with a body and an estimate of distinct bodies.

    HyperLogLog++ sketches merge map-side, so a host holding a large share of
    the rows costs a sketch per task, not a shuffle of its bodies.  A 2%
    relative standard deviation keeps every estimate well inside 10%.
    """
    hashed = with_body(pages).select("host", content_hash(F.col("body")).alias("h"))
    agg = hashed.rollup("host").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.approx_count_distinct("h", rsd).alias("approx"),
        F.grouping("host").alias("g"),
    )
    return agg.select(
        F.when(F.col("g") == 1, F.lit(None)).otherwise(F.col("host")).alias("host"),
        "n_pages",
        F.least("approx", "n_pages").alias("approx_distinct"),
    )


def parse_input(pages: DataFrame, *columns: str, spread_out: bool = True) -> DataFrame:
    """Bodies to parse, pruned to the needed columns and spread over the cluster.

    ``spread_out=False`` is for inputs that come out of a join or aggregate:
    they already have the shuffle's width, and counting their partitions would
    run the shuffle early.
    """
    rows = with_body(pages).select(*columns)
    return spread(rows) if spread_out else rows


def page_blocks(pages: DataFrame, nested: bool = True, block_tags=DEFAULT_BLOCK_TAGS) -> DataFrame:
    """``page_id, blocks``: raw text of each block of each body, in start-tag order."""
    bodies = parse_input(pages, "page_id", "body")
    return bodies.select("page_id", text_blocks(F.col("body"), nested, block_tags).alias("blocks"))


def join_blocks(blocks) -> F.Column:
    """Each block stripped and followed by a newline, concatenated; no blocks give ''."""
    return F.array_join(F.transform(blocks, lambda b: F.concat(strip_ws(b), F.lit("\n"))), "")


def html_to_text(pages: DataFrame, nested: bool = True, block_tags=DEFAULT_BLOCK_TAGS) -> DataFrame:
    """``page_id, text``: the text of every paragraph and heading, one line per block."""
    return page_blocks(pages, nested, block_tags).select("page_id", join_blocks(F.col("blocks")).alias("text"))


def block_stats(pages: DataFrame) -> DataFrame:
    """``page_id, n_blocks, n_empty, text_chars`` of the nested block list of each page.

    The blocks' text, which nesting repeats, is measured but never built.
    """
    measured = parse_input(pages, "page_id", "body").select("page_id", block_measures(F.col("body")).alias("m"))
    return measured.select("page_id", "m.n_blocks", "m.n_empty", "m.text_chars")


def article_bodies(pages: DataFrame, pattern: str = ARTICLE_PATTERN) -> DataFrame:
    """Fetch rows with a body whose URL matches the article pattern."""
    return with_body(pages).where(F.col("url").rlike(pattern))


def distinct_bodies(rows: DataFrame, count_col: str, count_expr) -> DataFrame:
    """One row per content key of ``rows(url, body)``: path, size, a count and the least URL.

    The shuffle carries the key, URL and body; equal keys mean equal bodies,
    so any body of the group is the group's body.
    """
    keyed = rows.select("url", "body", content_key(F.col("body")).alias("key"))
    grouped = keyed.groupBy("key").agg(
        F.any_value("body").alias("body"),
        count_expr.alias(count_col),
        F.min("url").alias("first_url"),
    )
    return grouped.select(
        F.concat(F.lit("unprocessed/"), "key").alias("path"),
        F.octet_length("body").cast("long").alias("size_bytes"),
        count_col,
        "first_url",
        "body",
    )


def fetch_health(pages: DataFrame) -> DataFrame:
    """Per host: fetches by outcome, distinct URLs and the latest fetch time.

    Outcomes are 2xx, 3xx, 4xx, 5xx and transport failures (no status).
    One aggregate with map-side combine, so a host with a large share of the
    log costs one partial row per task.
    """
    status = F.col("http_status")

    def n(cond):
        return F.count(F.when(cond, 1))

    return pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        n((status >= 200) & (status < 300)).alias("n_ok"),
        n((status >= 300) & (status < 400)).alias("n_redirect"),
        n((status >= 400) & (status < 500)).alias("n_client_error"),
        n(status >= 500).alias("n_server_error"),
        n(status.isNull()).alias("n_failed"),
        F.approx_count_distinct("url", 0.02).alias("n_urls_approx"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
