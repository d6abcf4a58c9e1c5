"""The crawl against a plain breadth-first search, and its derived reports."""

import datetime as dt
from collections import deque

import pytest
from pyspark.sql import functions as F

from testkit import data_dir
from webdigest.functions.html import parse_links
from webdigest.functions.urls import resolve_url
from webdigest.operators.crawl import crawl, crawl_fetch_failures, crawl_level_sizes, crawled_articles
from webdigest.operators.links import fetch_pages, unvisited_urls


def brute_force(requests, pages):
    latest = {}
    for p in pages:
        key = (p["fetched_at"], p["page_id"])
        if p["url"] not in latest or key > latest[p["url"]][0]:
            latest[p["url"]] = (key, p)
    out = {}
    for r in requests:
        depth = r["max_depth"]
        if depth is None or depth <= 0:
            continue
        hops = {r["url"]: 1}
        queue = deque([r["url"]])
        while queue:
            url = queue.popleft()
            fetch = latest.get(url, (None, None))[1]
            if fetch is None or fetch["http_status"] is None or hops[url] >= depth:
                continue
            for href in parse_links(fetch["body"]) or []:
                target = resolve_url(url, href)
                if target is not None and target.startswith("http") and target not in hops:
                    hops[target] = hops[url] + 1
                    queue.append(target)
        for url, hop in hops.items():
            fetch = latest.get(url, (None, None))[1]
            fetched = fetch is not None and fetch["http_status"] is not None
            out[(r["request_id"], url)] = (hop, fetched, fetch["page_id"] if fetch else None)
    return out


def _run(spark, requests, pages, tmp_path):
    got = crawl(requests, pages, str(tmp_path / "state"))
    return {(r.request_id, r.url): (r.hop, r.fetched, r.page_id) for r in got.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_matches_bfs_on_snapshot(spark, tmp_path, scale):
    tables = data_dir(scale)
    requests = spark.read.parquet(f"{tables}/crawl_requests.parquet")
    pages = spark.read.parquet(f"{tables}/web_pages.parquet")
    expected = brute_force([r.asDict() for r in requests.collect()], [r.asDict() for r in pages.collect()])
    assert _run(spark, requests, pages, tmp_path) == expected
    assert len(expected) > 2


def _graph(spark):
    # Made-up pages for the test: A->B, A->C, B->C, C->D; D failed; E refetched, latest failed.
    t = dt.datetime(2024, 1, 1)

    def link(*urls):
        return "".join(f'<a href="{u}">x</a>' for u in urls)

    rows = [
        (1, "https://h.test/A", t, 200, link("/B", "https://h.test/C", "mailto:m@h.test", "/E")),
        (2, "https://h.test/B", t, 200, link("C")),
        (3, "https://h.test/C", t, 404, link("D")),
        (4, "https://h.test/D", t, None, None),
        (5, "https://h.test/E", t, 200, link("/F")),
        (6, "https://h.test/E", t + dt.timedelta(days=1), None, None),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, fetched_at timestamp, http_status int, body string"
    ).withColumn("fetch_error", F.expr("CASE WHEN http_status IS NULL THEN 'timeout' END"))
    requests = spark.createDataFrame(
        [(1, "https://h.test/A", 3), (2, "https://h.test/A", 1), (3, "https://h.test/A ", 2),
         (4, "https://h.test/A", 0), (5, "https://h.test/A", None), (6, "https://h.test/A", -1),
         (7, "https://h.test/A", 9)],
        "request_id long, url string, max_depth int",
    )
    return requests, pages


def test_crawl_depths_failures_and_rejects(spark, tmp_path):
    requests, pages = _graph(spark)
    got = _run(spark, requests, pages, tmp_path)
    expected = brute_force([r.asDict() for r in requests.collect()], [r.asDict() for r in pages.collect()])
    assert got == expected
    assert {u for (rid, u) in got if rid == 1} == {f"https://h.test/{c}" for c in "ABCED"}
    assert {u for (rid, u) in got if rid == 2} == {"https://h.test/A"}
    assert got[(3, "https://h.test/A ")] == (1, False, None)
    assert not any(rid in (4, 5, 6) for rid, _ in got)
    # D is reached at hop 3 under depth 3 but its fetch failed; E's latest fetch failed, so F is never reached.
    assert got[(1, "https://h.test/D")] == (3, False, 4)
    assert (7, "https://h.test/F") not in got
    failures = {(r.request_id, r.url): r.reason for r in crawl_fetch_failures(crawl(requests, pages, str(tmp_path / "s2")), pages).collect()}
    assert failures[(1, "https://h.test/E")] == "timeout" and failures[(3, "https://h.test/A ")] == "not fetched"
    sizes = {(r.request_id, r.hop): (r.n_urls, r.n_fetched) for r in crawl_level_sizes(crawl(requests, pages, str(tmp_path / "s3"))).collect()}
    assert sizes[(1, 1)] == (1, 1) and sizes[(1, 2)] == (3, 2)


def test_crawl_resumes_from_saved_hops(spark, tmp_path):
    requests, pages = _graph(spark)
    state = str(tmp_path / "state")
    first = crawl(requests, pages, state).collect()
    # A second run on the same state reads the saved hops instead of parsing pages again.
    empty_pages = pages.limit(0)
    again = crawl(requests, empty_pages.unionByName(pages.where("page_id < 0")), state).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_articles_are_landed_once_per_body(spark, tmp_path):
    requests, pages = _graph(spark)
    crawled = crawl(requests, pages, str(tmp_path / "state"))
    rows = crawled_articles(crawled, pages, pattern="h.test/[AB]").collect()
    assert len(rows) == 2 and all(r.n_urls == 1 for r in rows)


def test_fetch_lookup_and_unvisited(spark):
    _, pages = _graph(spark)
    looked = {r.url: r for r in fetch_pages(pages).collect()}
    assert looked["https://h.test/F"].fetch_error == "not fetched" and not looked["https://h.test/F"].fetched
    assert looked["https://h.test/E"].page_id == 6 and not looked["https://h.test/E"].fetched
    unvisited = {r.url: r.n_links for r in unvisited_urls(pages).collect()}
    # E has one successful fetch, so it counts as visited; D and F were never fetched successfully.
    assert unvisited == {"https://h.test/D": 1, "https://h.test/F": 1}


def test_crawl_over_saved_edges_matches(spark, tmp_path):
    from webdigest.operators.links import crawl_link_graph

    tables = data_dir("sf0.01")
    requests = spark.read.parquet(f"{tables}/crawl_requests.parquet")
    pages = spark.read.parquet(f"{tables}/web_pages.parquet")
    edges = crawl_link_graph(pages)
    edges.write.parquet(str(tmp_path / "edges"))
    saved = spark.read.parquet(str(tmp_path / "edges"))
    by_parsing = _run(spark, requests, pages, tmp_path / "a")
    by_edges = {(r.request_id, r.url): (r.hop, r.fetched, r.page_id)
                for r in crawl(requests, pages, str(tmp_path / "b"), links=saved).collect()}
    assert by_edges == by_parsing


def test_crawl_equals_bfs_on_random_graphs(spark, tmp_path_factory):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    t = dt.datetime(2024, 1, 1)
    graphs = st.lists(st.lists(st.integers(0, 7), max_size=4), min_size=1, max_size=8)

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(graphs, st.lists(st.integers(-1, 4), min_size=1, max_size=3), st.sets(st.integers(0, 7), max_size=3))
    def check(edges, depths, failed):
        # Made-up pages: page i links to the listed page numbers; some fetches failed.
        rows = []
        for i, targets in enumerate(edges):
            body = "".join(f'<a href="/p{j}">x</a>' for j in targets)
            ok = i not in failed
            rows.append((i, f"https://g.test/p{i}", t, 200 if ok else None, body if ok else None))
        pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, http_status int, body string")
        pages = pages.withColumn("fetch_error", F.expr("CASE WHEN http_status IS NULL THEN 'reset' END"))
        requests = spark.createDataFrame(
            [(k, "https://g.test/p0", d) for k, d in enumerate(depths)], "request_id long, url string, max_depth int"
        )
        got = _run(spark, requests, pages, tmp_path_factory.mktemp("g"))
        want = brute_force([r.asDict() for r in requests.collect()], [r.asDict() for r in pages.collect()])
        assert got == want

    check()


def test_live_crawl_matches_snapshot_crawl(spark, tmp_path):
    from webdigest.operators.crawl import crawl_live

    requests, pages = _graph(spark)
    site = {r.url: (r.http_status, r.body) for r in pages.orderBy("fetched_at").collect()}

    # Made-up site served from the test graph; the latest fetch of each URL wins.
    class GraphFetcher:
        def get(self, url, timeout):
            if url not in site or site[url][0] is None:
                raise ConnectionError("timeout")
            return site[url][0], "text/html", site[url][1]

    live = crawl_live(requests, GraphFetcher, str(tmp_path / "live"), pause_seconds=0.0)
    got = {(r.request_id, r.url): (r.hop, r.fetched) for r in live.collect()}
    snapshot = {k: v[:2] for k, v in _run(spark, requests, pages, tmp_path / "snap").items()}
    assert got == snapshot


def test_many_requests_from_one_url_are_crawled_once(spark, tmp_path):
    _, pages = _graph(spark)
    requests = spark.range(10_000).selectExpr("id AS request_id", "'https://h.test/A' AS url", "cast(id % 4 as int) AS max_depth")
    got = crawl(requests, pages, str(tmp_path / "state"))
    sizes = {r.max_depth: r.n for r in got.join(requests.drop("url"), "request_id").groupBy("max_depth").agg((F.count("*") / 2500).alias("n")).collect()}
    assert sizes == {1: 1, 2: 4, 3: 5}
    # One row for each URL, not one for each URL and request.
    assert spark.read.parquet(str(tmp_path / "state" / "hop=2")).count() == 3


def test_starts_beyond_one_word_of_bits(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    # Made-up ring of 150 pages, each linking to the next two.
    body = lambda i: "".join(f'<a href="/p{(i + k) % 150}">x</a>' for k in (1, 2))
    pages = spark.createDataFrame(
        [(i, f"https://g.test/p{i}", t, 200, body(i), None) for i in range(150)],
        "page_id long, url string, fetched_at timestamp, http_status int, body string, fetch_error string",
    )
    requests = spark.createDataFrame([(i, f"https://g.test/p{i}", i % 5) for i in range(150)], "request_id long, url string, max_depth int")
    assert _run(spark, requests, pages, tmp_path) == brute_force([r.asDict() for r in requests.collect()], [r.asDict() for r in pages.collect()])


def flaky(folder, site, failures):
    """A made-up site in which some pages fail the first times they are asked for; it counts calls in a folder."""

    class Site:
        def get(self, url, timeout):
            import os
            import uuid

            name = url.rsplit("/", 1)[1]
            calls = os.path.join(folder, name)
            os.makedirs(calls, exist_ok=True)
            open(os.path.join(calls, uuid.uuid4().hex), "w").close()
            if name not in site or len(os.listdir(calls)) <= failures.get(name, 0):
                raise ConnectionError("no answer")
            return 200, "text/html", "".join(f'<a href="{u}">x</a>' for u in site[name])

    return Site


def _calls(folder):
    return {p.name: len(list(p.iterdir())) for p in folder.iterdir()}


def test_failed_fetches_are_tried_again(spark, tmp_path):
    from webdigest.operators.crawl import crawl_live

    # B answers at the second call. C fails at hop 2, and answers when D links to it at hop 4.
    site = {"A": ["B", "C"], "B": ["D"], "C": ["E"], "D": ["C"], "E": []}
    requests = spark.createDataFrame([(1, "https://h.test/A", 3), (2, "https://h.test/D", 5), (3, "https://h.test/B", 4)], "request_id long, url string, max_depth int")
    fetcher = flaky(str(tmp_path / "calls"), site, {"B": 1, "C": 2})
    got = {(r.request_id, r.url[-1]): (r.hop, r.fetched) for r in crawl_live(requests, fetcher, str(tmp_path / "state"), 0.001).collect()}
    assert got == {
        (1, "A"): (1, True), (1, "B"): (2, True), (1, "C"): (2, True), (1, "D"): (3, True), (1, "E"): (3, True),
        (2, "D"): (1, True), (2, "C"): (2, True), (2, "E"): (3, True),
        (3, "B"): (1, True), (3, "D"): (2, True), (3, "C"): (3, True), (3, "E"): (4, True),
    }
    assert _calls(tmp_path / "calls") == {"A": 1, "B": 2, "C": 3, "D": 1, "E": 1}


def test_restart_tries_failures_again(spark, tmp_path):
    from webdigest.operators.crawl import crawl_live

    requests = spark.createDataFrame([(1, "https://h.test/A", 3)], "request_id long, url string, max_depth int")
    fetcher = flaky(str(tmp_path / "calls"), {"A": ["B"], "B": ["C"], "C": []}, {"B": 2})

    def run():
        return {(r.url[-1], r.fetched) for r in crawl_live(requests, fetcher, str(tmp_path / "state"), 0.001).collect()}

    assert run() == {("A", True), ("B", False)}
    assert run() == {("A", True), ("B", True), ("C", True)}
    assert _calls(tmp_path / "calls") == {"A": 1, "B": 3, "C": 1}


def test_finished_crawl_fetches_only_what_is_missing(spark, tmp_path):
    from webdigest.operators.crawl import finish_crawls

    requests, pages = _graph(spark)
    fetcher = flaky(str(tmp_path / "calls"), {"E": ["F", "A"], "F": ["G"]}, {})
    got = {(r.url[-1], r.hop, r.source) for r in finish_crawls(requests.where("request_id = 7"), pages, fetcher, str(tmp_path / "state"), 0.001).collect()}
    assert got == {
        ("A", 1, "saved"), ("B", 2, "saved"), ("C", 2, "saved"), ("E", 2, "live"), ("D", 3, "failed"), ("F", 3, "live"), ("G", 4, "failed"),
    }
    assert set(_calls(tmp_path / "calls")) == {"D", "E", "F", "G"}
