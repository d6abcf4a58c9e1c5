"""The news table in a relational database, through Spark's JDBC source and sink.

The database assigns ``id`` and ``collected_at`` on insert (a serial key and a
default of the insert time), so appends send only the text columns and, when
the table has it, ``content_hash``.  Reads split the scan on ``id`` ranges and
keep ``collected_at`` zone-less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdigest.operators.news import TEXT_COLUMNS


def read_news_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "news",
    properties: dict | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan the news table; with ``num_partitions`` the scan is split on ``id`` ranges."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .options(**(properties or {}))
    )
    if num_partitions:
        bounds = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("query", f"SELECT min(id) AS lo, max(id) AS hi FROM {table}")
            .options(**(properties or {}))
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            reader = (
                reader.option("partitionColumn", "id")
                .option("lowerBound", str(bounds[0]))
                .option("upperBound", str(bounds[1]))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()


def append_news_jdbc(
    records: DataFrame,
    url: str,
    table: str = "news",
    properties: dict | None = None,
    with_content_hash: bool = True,
) -> None:
    """Append records; the database fills ``id`` and ``collected_at``."""
    columns = list(TEXT_COLUMNS) + (["content_hash"] if with_content_hash else [])
    (
        records.select(*columns)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
