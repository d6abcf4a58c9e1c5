"""Named Parquet tables below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdigest.session import ship_package

TABLES = (
    "web_pages",
    "crawl_requests",
    "landed_files",
    "model_responses",
    "news",
    "news_images",
    "counter_messages",
    "editions",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame; a missing table raises."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
