"""From fetched pages to news and back: where records came from, and which articles were lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.functions.hashing import content_hash
from webdigest.operators.inbox import ARCHIVE, is_inbox_file, loaded_hashes
from webdigest.operators.pages import ARTICLE_PATTERN, article_bodies, current_fetches
from webdigest.operators.responses import apply_recorded_responses


def news_sources(news: DataFrame, pages: DataFrame) -> DataFrame:
    """``id, url, first_fetched_at, latest_status, unchanged``: the URLs that served each news record's page.

    ``unchanged`` tells whether the URL's latest fetch still has the same body.
    Records without a content hash, or whose page was never fetched, have no
    row.  Bodies are hashed at the scan and never shuffled.
    """
    hashed = pages.select("page_id", "url", "fetched_at", "http_status", "fetch_error", content_hash(F.col("body")).alias("content_hash"))
    served = hashed.where(F.col("content_hash").isNotNull()).groupBy("content_hash", "url").agg(
        F.min("fetched_at").alias("first_fetched_at")
    )
    latest = current_fetches(hashed, latest_hash=F.col("content_hash")).select("url", "http_status", "latest_hash")
    records = news.where(F.col("content_hash").isNotNull()).select("id", "content_hash")
    # URLs without news drop out before the lookup of their latest fetch.
    wanted = served.join(loaded_hashes(news), "content_hash", "left_semi").join(latest, "url")
    return records.join(wanted, "content_hash").select(
        "id",
        "url",
        "first_fetched_at",
        F.col("http_status").alias("latest_status"),
        F.coalesce(F.col("latest_hash") == F.col("content_hash"), F.lit(False)).alias("unchanged"),
    )


def lost_articles(
    pages: DataFrame, store: DataFrame, responses: DataFrame, news: DataFrame, root: str, pattern: str = ARTICLE_PATTERN
) -> DataFrame:
    """``content_hash, url, stopped_at``: fetched articles that never became news, and where they stopped.

    ``not_landed``: neither in the inbox nor archived; ``no_answer``: no model
    was asked; ``rejected``: the latest answer is unusable; ``not_loaded``: the
    next load will take it.
    """
    fetched = article_bodies(pages, pattern).where(F.col("http_status").between(200, 299))
    articles = fetched.select(content_hash(F.col("body")).alias("content_hash"), "url").groupBy("content_hash").agg(
        F.min("url").alias("url")
    )
    lost = articles.join(loaded_hashes(news), "content_hash", "left_anti")
    archived = F.col("path").startswith(f"{root.rstrip('/')}/{ARCHIVE}")
    landed = store.where(is_inbox_file(F.col("path"), F.col("size_bytes"), root) | archived)
    landed = landed.select(content_hash(F.col("content")).alias("content_hash")).distinct().withColumn("landed", F.lit(True))
    answers = apply_recorded_responses(responses).select("content_hash", "valid")
    stopped = (
        F.when(F.col("landed").isNull(), F.lit("not_landed"))
        .when(F.col("valid").isNull(), F.lit("no_answer"))
        .when(~F.col("valid"), F.lit("rejected"))
        .otherwise(F.lit("not_loaded"))
    )
    return lost.join(landed, "content_hash", "left").join(answers, "content_hash", "left").select(
        "content_hash", "url", stopped.alias("stopped_at")
    )
