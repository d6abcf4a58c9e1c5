"""Link resolution against the page URL."""

import pytest

from webdigest.functions.urls import resolve_url
from webdigest.operators.links import crawl_link_graph, filter_http_links, http_links, resolve_links

BASE = "https://a.test/x/y?q=1#f"
GOLDEN = [
    ("", "https://a.test/x/y?q=1#f"),
    ("#t", "https://a.test/x/y?q=1#t"),
    ("../z", "https://a.test/z"),
    ("//b.test/k", "https://b.test/k"),
    ("?p=2", "https://a.test/x/y?p=2"),
    ("mailto:a@b", "mailto:a@b"),
    ("httpx:foo", "httpx:foo"),
    ("http://[bad", None),
    ("/root", "https://a.test/root"),
]


@pytest.mark.parametrize("href,expected", GOLDEN)
def test_golden_resolution(href, expected):
    assert resolve_url(BASE, href) == expected


def test_resolve_and_filter_in_spark(spark):
    body = "".join(f'<a href="{h}">x</a>' for h, _ in GOLDEN) + '<a href="HTTP://UP.test/">u</a>'
    pages = spark.createDataFrame([(1, BASE, body)], "page_id long, url string, body string")
    resolved = sorted((r.pos, r.href, r.url) for r in resolve_links(pages).collect())
    assert [r[2] for r in resolved[: len(GOLDEN)]] == [e for _, e in GOLDEN]
    kept = {r.pos for r in filter_http_links(resolve_links(pages)).collect()}
    # http(s) and httpx pass; mailto, the unparsable one and upper-case HTTP do not.
    assert kept == {0, 1, 2, 3, 4, 6, 8}


def test_graph_takes_only_targets_from_python(spark):
    import datetime as dt

    # Made-up fetches; one has no body.
    body = "".join(f'<a href="{h}">x</a>' for h, _ in GOLDEN)
    schema = "page_id long, url string, fetched_at timestamp, http_status int, fetch_error string, body string"
    pages = spark.createDataFrame([(1, BASE, dt.datetime(2024, 1, 1), 200, None, body), (2, "u", dt.datetime(2024, 1, 1), None, "x", None)], schema)
    links, graph = http_links(pages), crawl_link_graph(pages)
    expected = sorted((r.pos, r.url) for r in filter_http_links(resolve_links(pages)).collect())
    assert len(expected) == 7
    for found in (links, graph):
        assert sorted((r.pos, r.url) for r in found.collect()) == expected
        assert "href" not in found._jdf.queryExecution().analyzed().toString()
