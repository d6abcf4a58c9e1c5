"""The news table's versions: a write that breaks off changes nothing."""

import datetime as dt
import os

import pytest

from testkit import data_dir
from webdigest.plans import crawl


def _news(spark, ids):
    rows = [(i, "t", "o", "r", "x", dt.datetime(2024, 1, i), f"h{i}") for i in ids]
    return spark.createDataFrame(
        rows, "id long, title string, origin string, resume string, transcription string, collected_at timestamp_ntz, content_hash string"
    )


def test_crawls_share_saved_edges(spark, tmp_path):
    tables, edges = data_dir("sf0.001"), str(tmp_path / "edges")
    expected = {tuple(r) for r in crawl.crawl(spark, tables).collect()}
    for _ in range(2):
        assert {tuple(r) for r in crawl.crawl_from_edges(spark, tables, edges).collect()} == expected
