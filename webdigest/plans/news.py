"""Jobs over the news table: reads, ranges, ordering, preview, stamping, images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest import config
from webdigest.operators import news as N
from webdigest.operators.ingest import plan_ingest
from webdigest.operators.objects import materialize
from webdigest.session import scratch_dir
from webdigest.sources.tables import read_table

DEFAULT_END = config.TODAY


def _default_start(end):
    import datetime as dt

    from webdigest.functions.dates import as_date

    return as_date(end) - dt.timedelta(days=7)


def _news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news")


def read_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole news table with its declared types; a read failure raises."""
    return N.news_schema_columns(_news(spark, tables_dir))


def filter_news_by_date(spark: SparkSession, tables_dir: str, start_date=None, end_date=DEFAULT_END) -> DataFrame:
    """``id, collected_at`` of news collected from the start day through the end day."""
    start_date = start_date or _default_start(end_date)
    return N.filter_news_by_date(_news(spark, tables_dir), start_date, end_date).select("id", "collected_at")


def news_in_range(spark: SparkSession, tables_dir: str, start_date=None, end_date=DEFAULT_END) -> DataFrame:
    """News items collected in a date range, newest first (default: the 8 days up to today)."""
    start_date = start_date or _default_start(end_date)
    return N.news_in_range(_news(spark, tables_dir), start_date, end_date)


def project_news_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every news row as a newsletter item."""
    return N.project_news_items(_news(spark, tables_dir))


def news_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table ranked newest first."""
    return N.news_newest_first(_news(spark, tables_dir))


def preview_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty records as a console preview shows them."""
    return N.preview_news(_news(spark, tables_dir))


def stamp_news(
    spark: SparkSession, tables_dir: str, run_time=config.RUN_TIME, root: str = config.STORE_ROOT
) -> DataFrame:
    """Fresh ids and the load time for the records the next load would append."""
    news = _news(spark, tables_dir)
    planned = plan_ingest(
        read_table(spark, tables_dir, "landed_files"), news, read_table(spark, tables_dir, "model_responses"), root
    )
    return N.stamp_news(planned.where("outcome = 'loaded'"), news, run_time)


def news_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News per outlet (case and padding folded) and collection day."""
    return N.news_by_origin(_news(spark, tables_dir))


def validate_images(spark: SparkSession, tables_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Staged image rows checked against the image table's rules.

    Invalid rows, with their reasons, are written to ``reject_dir`` (a new
    folder under the checkpoint root when not given).
    """
    images = read_table(spark, tables_dir, "news_images")
    checked = materialize(N.validate_images(images, _news(spark, tables_dir)), scratch_dir(spark, "validate-images"))
    rejected = images.join(checked.where(~F.col("valid")), "image_id")
    rejected.write.mode("append").parquet(reject_dir or scratch_dir(spark, "image-rejects"))
    return checked


# SQL stating the expected result (DuckDB, tables as views) for the jobs above, with the
# default range 2024-03-24 .. 2024-03-31.
NEWS_TABLE_SQL = "SELECT id, title, origin, resume, transcription, collected_at, content_hash FROM news"

NEWS_IN_DEFAULT_RANGE_SQL = """
SELECT id, collected_at FROM news
WHERE collected_at BETWEEN TIMESTAMP '2024-03-24 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
"""

NEWS_ITEMS_IN_DEFAULT_RANGE_SQL = """
SELECT id, title, origin, resume AS description, transcription, collected_at AS date,
       CAST(row_number() OVER (ORDER BY collected_at DESC, id DESC) AS INTEGER) AS rank
FROM news
WHERE collected_at BETWEEN TIMESTAMP '2024-03-24 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
"""

NEWS_ITEMS_SQL = """
SELECT id, title, origin, resume AS description, transcription, collected_at AS date FROM news
"""

NEWS_BY_TIME_SQL = """
SELECT id, collected_at, row_number() OVER (ORDER BY collected_at DESC NULLS LAST, id DESC) AS rank FROM news
"""

NEWS_PREVIEW_SQL = """
SELECT id,
       CASE WHEN length(title) > 20 THEN substr(title, 1, 17) || '...' ELSE title END AS title,
       CASE WHEN length(origin) > 20 THEN substr(origin, 1, 17) || '...' ELSE origin END AS origin,
       CASE WHEN length(resume) > 20 THEN substr(resume, 1, 17) || '...' ELSE resume END AS resume,
       CASE WHEN length(transcription) > 20 THEN substr(transcription, 1, 17) || '...' ELSE transcription END
           AS transcription
FROM news ORDER BY id LIMIT 20
"""

IMAGE_CHECKS_SQL = """
WITH checked AS (
    SELECT image_id,
           concat_ws(',',
               CASE WHEN url IS NULL THEN 'url_missing' END,
               CASE WHEN length(url) > 258 THEN 'url_too_long' END,
               CASE WHEN news_id IS NOT NULL AND news_id NOT IN (SELECT id FROM news) THEN 'unknown_news' END
           ) AS reasons
    FROM news_images
)
SELECT image_id, reasons = '' AS valid, nullif(reasons, '') AS reason FROM checked
"""

NEWS_PER_OUTLET_DAY_SQL = """
SELECT lower(trim(origin, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
                      || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
                      || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200)
                      || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
           AS origin_key,
       CAST(collected_at AS DATE) AS day, count(*) AS n_news, count(DISTINCT content_hash) AS n_pages
FROM news GROUP BY 1, 2
"""

KEPT_NEWS_SQL = """
SELECT min(id) AS id, content_hash, count(*) AS n_copies FROM news WHERE content_hash IS NOT NULL GROUP BY content_hash
UNION ALL
SELECT id, content_hash, 1 AS n_copies FROM news WHERE content_hash IS NULL
"""
