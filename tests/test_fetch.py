"""Live fetches with a made-up fetcher: one row per URL, errors recorded, hosts paced."""

from pyspark.sql import functions as F

from webdigest.operators.fetch import fetch_urls


def test_fetch_rows(spark):
    # Made-up site for the test; no network is used.  The class is local so
    # that it is shipped to the workers by value.
    class FakeFetcher:
        pages = {
            "https://a.test/1": (200, "text/html", "<p>one</p>"),
            "https://a.test/2": (404, "text/html", "gone"),
            "https://b.test/x": (301, "text/html", ""),
        }

        def get(self, url, timeout):
            if url not in self.pages:
                raise ConnectionError("connection reset")
            return self.pages[url]

    urls = spark.createDataFrame(
        [("https://a.test/1",), ("https://a.test/2",), ("https://a.test/1",), ("https://b.test/x",), ("https://c.test/",)],
        "url string",
    )
    got = {r.url: r for r in fetch_urls(urls, FakeFetcher, pause_seconds=0.0).collect()}
    assert set(got) == {"https://a.test/1", "https://a.test/2", "https://b.test/x", "https://c.test/"}
    assert (got["https://a.test/1"].http_status, got["https://a.test/1"].body) == (200, "<p>one</p>")
    assert got["https://a.test/2"].http_status == 404 and got["https://b.test/x"].body == ""
    failed = got["https://c.test/"]
    assert failed.http_status is None and failed.body is None and "connection reset" in failed.fetch_error
    assert got["https://a.test/1"].host == "a.test" and got["https://a.test/1"].fetched_at is not None


def test_live_articles_land_once(spark, tmp_path):
    from webdigest.plans.crawl import crawl_live_and_land, live_fetch

    # Made-up site for the test: one article in two charsets, an error page, and a link that gets no answer.
    class Site:
        pages = {
            "https://a.test/": (200, "text/html", b'<a href="/noticia/1">x</a><a href="/noticia/1#top">x</a><a href="/noticia/2">x</a><a href="/noticia/3">x</a>'),
            "https://a.test/noticia/1": (200, "text/html; charset=UTF-8", "<p>caf\u00e9</p>".encode()),
            "https://a.test/noticia/2": (404, "text/html", "<p>caf\u00e9</p>".encode("latin-1")),
        }

        def get(self, url, timeout):
            return self.pages[url.split("#")[0]]

    requests = [(1, "https://a.test/", 2), (2, "https://a.test/noticia/1", 1), (3, "https://a.test/none", -1)]
    spark.createDataFrame(requests, "request_id long, url string, max_depth int").write.parquet(str(tmp_path / "crawl_requests.parquet"))
    log = live_fetch(spark, str(tmp_path), Site, 0.0).collect()
    assert sorted((r.url[14:], r.http_status, r.fetch_error is None) for r in log) == [
        ("/", 200, True), ("/noticia/1", 200, True), ("/noticia/1#top", 200, True), ("/noticia/2", 404, True), ("/noticia/3", None, False)]
    assert len({r.page_id for r in log}) == 5
    for _ in range(2):  # a rerun leaves the same object
        landed = crawl_live_and_land(spark, str(tmp_path), str(tmp_path / "inbox"), Site, 0.0).collect()
        assert [(r.size_bytes, r.n_urls, r.first_url) for r in landed] == [(12, 3, "https://a.test/noticia/1")]
        assert [p.read_text("utf-8") for p in (tmp_path / "inbox" / "unprocessed").glob("*.html")] == ["<p>caf\u00e9</p>"]


def test_each_host_keeps_to_one_task(spark):
    # Made-up hosts and log for the test; no network is used.
    class Site:
        def get(self, url, timeout):
            return 200, "text/html", "x"

    urls = spark.range(400).select(F.format_string("https://h%d.test/%d", F.col("id") % 40, "id").alias("url"))
    log = spark.range(2000).selectExpr("concat('h', id % 3, '.test') AS host", "current_timestamp() AS fetched_at", "IF(id % 3 = 0, 200, NULL) AS http_status")
    for width in (None, 8):
        fetched = fetch_urls(urls, Site, width, pause_seconds=0.0, log=log).select("host", F.spark_partition_id().alias("task"))
        dealt = {tuple(r) for r in fetched.distinct().collect()}
        assert len(dealt) == 40 and len({task for _, task in dealt}) > 4


def test_answers_are_handed_on_in_parts(spark):
    # Made-up pages for the test; each answer tells how many bodies the task still holds.
    class Site:
        def __init__(self):
            self.held = []

        def get(self, url, timeout):
            import weakref

            class Body(str):
                pass

            body = Body("x" * 1_000_000)
            self.held = [b for b in self.held if b() is not None] + [weakref.ref(body)]
            return len(self.held), "text/html", body

    urls = spark.range(30).select(F.concat(F.lit("https://a.test/"), "id").alias("url"))
    assert fetch_urls(urls, Site, pause_seconds=0.0).agg(F.max("http_status")).first()[0] < 12
