"""Inputs that are odd or broken, and runs that are repeated."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from webdigest.functions.dates import iso_timestamp
from webdigest.functions.html import text_blocks
from webdigest.functions.jsonvalues import decode_counters, parse_response
from webdigest.operators.fetch import decoded
from webdigest.operators.models import record_answers
from webdigest.plans import crawl

from testkit import data_dir


def test_unknown_sections_are_skipped(spark):
    pages = spark.createDataFrame([("<p>a<![foo[x]]>b</p>",), ("<p>c</p><![odd",), ("<p>d</p>",)], "body string")
    rows = pages.select(text_blocks(F.col("body")).alias("b")).collect()
    assert len(rows) == 3 and "d" in str(rows[2].b) and str(rows[0].b).count("a") >= 1


def test_deep_and_long_json(spark):
    deep = "[" * 50_000 + "]" * 50_000
    answer = {"title": "t", "news_origin": "o", "resume": "[", "transcription": "x"}
    texts = ["[" * 200_000, deep, json.dumps(answer)[:-1] + f', "more": {deep}}}', '{"files_read": ' + "9" * 5000 + ', "lines_read": 2}']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    assert [r.p.reason for r in df.select(parse_response(F.col("t")).alias("p")).collect()] == ["bad_json", "not_object", None, "missing_field"]
    counters = [tuple(r.c) for r in df.select(decode_counters(F.col("t")).alias("c")).collect()]
    assert counters == [(False, None, None), (True, None, None), (True, None, None), (True, None, 2)]


def test_times_do_not_depend_on_the_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2024-03-10 02:30:00", "2024-03-10 02:30:00.12", None]
        df = spark.createDataFrame(list(enumerate(times)), "i int, t string").orderBy("i").select(iso_timestamp(F.col("t").cast("timestamp_ntz")).alias("t"))
        assert [r.t for r in df.collect()] == ["2024-03-10T02:30:00", "2024-03-10T02:30:00.120000", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("kind, text", [("text/html; charset=ISO-8859-1", "é"), ("text/html; charset=none-such", "\ufffd"), ("text/html", "é"),
    ("Text/HTML; Charset='Windows-1252'", "é"), ('text/html; charset="utf-8"', "\ufffd"), ("application/xhtml+xml", "\ufffd"), (None, "\ufffd")])
def test_fetched_bytes_follow_the_header(kind, text):
    assert decoded(b"\xe9", kind) == text and decoded(None, kind) == ""


def test_a_second_crawl_starts_anew(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    small = tmp_path / "small"
    for name in ("crawl_requests", "web_pages"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(str(small / f"{name}.parquet"))
    requests = spark.read.parquet(str(small / "crawl_requests.parquet"))
    first = tmp_path / "first"
    os.makedirs(first)
    requests.limit(1).write.parquet(str(first / "crawl_requests.parquet"))
    os.symlink(small / "web_pages.parquet", first / "web_pages.parquet")
    crawl.crawl_and_land(spark, str(first), inbox).count()
    again = {tuple(r) for r in crawl.crawl_and_land(spark, str(small), inbox).collect()}
    assert again == {tuple(r) for r in crawl.crawl_and_land(spark, str(small)).collect()}


def counted_calls(folder):
    """Makes a made-up model that leaves a file for each call; a local class, so that tasks need not import this file."""

    class CountedCalls:
        def extract(self, instruction, text, fields):
            import json
            import tempfile

            tempfile.mkstemp(dir=folder)
            return json.dumps(dict.fromkeys(fields, text))

    return CountedCalls


def test_each_page_is_asked_about_once(spark, tmp_path):
    folder = str(tmp_path / "calls")
    os.makedirs(folder)
    pages = spark.range(60).select(F.col("id").cast("string").alias("content_hash"), F.lit("x").alias("text"))
    rows = record_answers(pages, None, str(tmp_path / "answers"), counted_calls(folder), "m", dt.datetime(2024, 1, 1))
    assert sorted(r.response_id for r in rows.collect()) == list(range(1, 61))
    assert len(os.listdir(folder)) == 60
