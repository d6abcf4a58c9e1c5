"""Link weights, stories by links and article revisions against plain versions over whole tables."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from testkit import data_dir
from webdigest.functions.html import parse_blocks, parse_links
from webdigest.functions.urls import resolve_url
from webdigest.operators.editions import edition_news
from webdigest.plans import digest, pages

TODAY = dt.date(2024, 3, 31)


def _table(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")


def _graph(rows):
    """Latest successful fetch of each URL, and the distinct links of these."""
    latest = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.page_id)):
        latest[r.url] = r
    fetched = {u for u, r in latest.items() if r.http_status is not None}
    links = {(u, t) for u in fetched for h in parse_links(latest[u].body) or [] if (t := resolve_url(u, h)) and t.startswith("http")}
    return fetched, links


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_importance_is_the_share_of_visits(spark, scale):
    fetched, links = _graph(_table(spark, scale, "web_pages").collect())
    links = {(a, b) for a, b in links if a != b}
    urls = sorted(fetched | {b for _, b in links})
    at, n = {u: i for i, u in enumerate(urls)}, len(urls)
    out = Counter(a for a, _ in links)
    step = np.zeros((n, n))
    for a, b in links:
        step[at[b], at[a]] = 1 / out[a]
    step[:, [i for i, u in enumerate(urls) if not out[u]]] = 1 / n
    share = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = {r.url: r for r in pages.page_importance(spark, data_dir(scale)).collect()}
    assert set(found) == set(urls)
    assert abs(sum(r.importance for r in found.values()) - 1) < 1e-9
    into = Counter(b for _, b in links)
    for u in urls:
        assert abs(found[u].importance / share[at[u]] - 1) < 1e-3
        assert (found[u].n_linking, found[u].fetched) == (into[u], u in fetched)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stories_by_links(spark, scale):
    editions, news, fetches = (_table(spark, scale, t) for t in ("editions", "news", "web_pages"))
    rows = fetches.collect()
    bare = lambda url: url.split("#")[0]
    served, linking = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.body is not None:
            served[hashlib.sha256(r.body.encode()).hexdigest()].add(bare(r.url))
    for a, b in _graph(rows)[1]:
        linking[bare(b)].add(bare(a))
    asked = {r.edition_id: 7 if r.n_stories is None else r.n_stories for r in editions.collect()}
    stories = defaultdict(dict)
    for r in edition_news(editions, news.select("id", "collected_at", "content_hash"), TODAY).collect():
        key = r.content_hash or r.id
        stories[r.edition_id][key] = max(stories[r.edition_id].get(key, (dt.datetime.min, 0)), (r.collected_at, r.id))
    want = set()
    for edition, found in stories.items():
        scored = [(len(set().union(*[linking[u] for u in served.get(k, ())]) - served.get(k, set())), *shown) for k, shown in found.items()]
        want |= {(edition, i, id_, n) for i, (n, _, id_) in enumerate(sorted(scored, reverse=True)[: max(0, asked[edition])], 1)}
    got = digest.top_stories(spark, data_dir(scale)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert scale == "odd" or any(n for *_, n in want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revisions(spark, scale):
    by_url, want = defaultdict(list), set()
    for r in _table(spark, scale, "web_pages").collect():
        if r.body is not None and r.http_status is not None and 200 <= r.http_status < 300 and "noticia" in r.url:
            by_url[r.url].append((r.fetched_at, r.page_id, Counter(b.strip() for b in parse_blocks(r.body, nested=False) if b.strip())))
    for url, fetches in by_url.items():
        fetches.sort(key=lambda f: f[:2])
        for (_, before, old), (_, page, new) in zip(fetches, fetches[1:]):
            want |= {(page, b, before, url, new[b] - old[b]) for b in old | new if new[b] != old[b]}
    got = pages.article_revisions(spark, data_dir(scale)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert scale == "odd" or want
