"""Jobs over the links of fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdigest.operators import links as L
from webdigest.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_pages")


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``<a href>`` of each body, in document order."""
    return L.extract_links(_pages(spark, tables_dir))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted href resolved against its page URL."""
    return L.resolve_links(_pages(spark, tables_dir))


def filter_http_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved links whose URL starts with ``http``."""
    return L.http_links(_pages(spark, tables_dir))


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct link target with whether and how it was fetched."""
    return L.fetch_pages(_pages(spark, tables_dir))


def unvisited_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets no successful fetch covers, with their link counts."""
    return L.unvisited_urls(_pages(spark, tables_dir))


def crawl_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge list of the current web."""
    return L.crawl_link_graph(_pages(spark, tables_dir))
