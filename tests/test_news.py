"""News read side and table maintenance on made-up rows."""

import datetime as dt

from webdigest.operators import news as N

SCHEMA = "id long, title string, origin string, resume string, transcription string, collected_at timestamp_ntz, content_hash string"


def _news(spark):
    t = dt.datetime
    return spark.createDataFrame(
        [
            (1, "a" * 25, " Outlet ", "", "x", t(2024, 1, 4, 23, 59, 59, 407119), "h1"),
            (2, "b", "o", "r", "x", t(2024, 1, 4, 23, 59, 59), "h1"),
            (3, "c", "o", "r", "x", t(2024, 1, 1, 0, 0, 0), None),
            (4, "d", "o", "r", "x", None, "h2"),
            (5, "e", "o", "r", "x", t(2024, 1, 1, 0, 0, 0), "h3"),
        ],
        SCHEMA,
    )


def test_range_bounds(spark):
    news = _news(spark)
    legacy = {r.id for r in N.filter_news_by_date(news, "2024-01-01", "2024-01-04").collect()}
    whole = {r.id for r in N.filter_news_by_date(news, "2024-01-01", "2024-01-04", whole_end_day=True).collect()}
    assert legacy == {2, 3, 5} and whole == {1, 2, 3, 5}
    assert N.filter_news_by_date(news, "2024-01-04", "2024-01-01").count() == 0
    ranked = [(r.id, r.rank) for r in N.news_in_range(news, "2024-01-01", "2024-01-04").orderBy("rank").collect()]
    assert ranked == [(2, 1), (5, 2), (3, 3)]
    order = [r.id for r in N.news_newest_first(news).orderBy("rank").collect()]
    assert order == [1, 2, 5, 3, 4]


def test_preview_cuts_long_values(spark):
    rows = {r.id: r for r in N.preview_news(_news(spark)).collect()}
    assert rows[1].title == "a" * 17 + "..." and rows[1].origin == " Outlet " and rows[1].resume == ""


def test_merge_updates_and_inserts(spark):
    news = _news(spark)
    source = spark.createDataFrame(
        [("h1", "T", "O", "R", "X"), ("h9", "N", "O", "R", "X")],
        "content_hash string, title string, origin string, resume string, transcription string",
    )
    table, report = N.merge_news(news, source, dt.datetime(2024, 4, 1))
    got = {r.content_hash: (r.action, r.n_rows) for r in report.collect()}
    assert got == {"h1": ("updated", 2), "h9": ("inserted", 1)}
    rows = {r.id: r for r in table.collect()}
    assert rows[1].title == "T" and rows[2].title == "T" and rows[3].title == "c"
    assert rows[6].content_hash == "h9" and rows[6].collected_at == dt.datetime(2024, 4, 1)
    again, _ = N.merge_news(table, source, dt.datetime(2024, 4, 2))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_image_rules(spark):
    images = spark.createDataFrame(
        [(1, "u", 1), (2, None, None), (3, "x" * 259, 99), (4, "x" * 258, None), (5, "", 3)],
        "image_id long, url string, news_id long",
    )
    got = {r.image_id: r.reason for r in N.validate_images(images, _news(spark)).collect()}
    assert got == {1: None, 2: "url_missing", 3: "url_too_long,unknown_news", 4: None, 5: None}
