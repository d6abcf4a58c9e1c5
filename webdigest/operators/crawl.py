"""Depth-limited breadth-first crawl over a fetch snapshot.

Each crawl request starts at its URL (hop 1).  A successfully fetched URL at
hop ``h < max_depth`` contributes its ``http`` links at hop ``h + 1``; a URL's
hop is the least hop at which it is reached, and failed fetches are not
expanded.  Each request gets its own result, whatever others reach.

What a request reaches depends only on its start URL, and its depth only says
where to stop.  So each distinct start is crawled once, and 64 starts share a
number in which each has a bit: a link is followed once per hop for all of
them.  The requests come back in at the end.

The crawl runs one Spark round per hop over the saved links of all pages, so
each body is read and parsed once however many requests and hops reach it.
Each round writes its hop to ``state_dir``: the lineage stays one hop deep, and
a restarted crawl resumes from the last finished hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest.operators.fetch import fetch_urls
from webdigest.operators.links import NOT_FETCHED, current_links, http_links
from webdigest.operators.pages import ARTICLE_PATTERN, current_fetches, distinct_bodies
from webdigest.operators.ranking import global_rank
from webdigest.session import scratch_dir
from webdigest.sources.fs import exists, read_text, write_text


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: positive depths are crawled, negative ones rejected.

    Null and zero depths reach nothing and are in neither output.
    """
    valid = requests.where(F.col("max_depth") > 0).select("request_id", "url", "max_depth")
    rejected = requests.where(F.col("max_depth") < 0).select(
        "request_id", "url", "max_depth", F.lit("negative max_depth").alias("reason")
    )
    return valid, rejected


def _done(path: str) -> bool:
    return exists(f"{path}/_SUCCESS")


def _save(df: DataFrame, path: str) -> DataFrame:
    """Write a hop (unless a previous run finished it) and read it back."""
    spark = df.sparkSession
    if not _done(path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _number_starts(valid: DataFrame) -> DataFrame:
    """``url, depth, word, bit``: each distinct start URL with its deepest request and its bit among 64."""
    starts = valid.groupBy("url").agg(F.max("max_depth").alias("depth"))
    place = F.col("start") - 1
    return global_rank(starts, [F.col("url")], "start").select(
        "url", "depth", F.floor(place / 64).alias("word"), F.expr("shiftleft(1L, cast((start - 1) % 64 as int))").alias("bit")
    )


def _breadth_first(
    requests: DataFrame,
    state_dir: str,
    fetches_for,
    edges_for,
) -> DataFrame:
    """The hop loop shared by the snapshot and the live crawl.

    ``fetches_for(frontier)`` returns the current fetch of every URL known so
    far (``url, page_id, fetched``), after fetching the frontier if needed;
    ``edges_for(page_ids)`` returns ``page_id, dst`` for the given expanded
    pages.  Each hop is saved under ``state_dir`` and reused on a restart.  A
    hop's rows are ``url, word, bits``: which starts of a word first reach the URL.
    """
    valid, rejected = split_requests(requests)
    _save(rejected, f"{state_dir}/rejected")
    starts = _save(_number_starts(valid), f"{state_dir}/starts")
    max_hop = starts.agg(F.max("depth")).first()[0] or 0
    hop, frontier = 1, starts.select("url", "word", F.col("bit").alias("bits"), F.lit(1).alias("hop"))
    reached = frontier
    fetches = fetches_for(frontier)
    while hop < max_hop:
        # Starts that go on beyond this hop.
        deeper = starts.where(F.col("depth") > hop).groupBy("word").agg(F.bit_or("bit").alias("deeper"))
        expand = frontier.join(deeper, "word").withColumn("bits", F.col("bits").bitwiseAND(F.col("deeper"))).where("bits <> 0")
        expand = expand.join(fetches.where("fetched").select("url", "page_id"), "url").select("page_id", "word", "bits")
        links = expand.join(edges_for(expand.select("page_id").distinct()), "page_id")
        # Merged before they are compared, within each task first.
        candidates = links.groupBy(F.col("dst").alias("url"), "word").agg(F.bit_or("bits").alias("found"))
        known = reached.groupBy("url", "word").agg(F.bit_or("bits").alias("known"))
        new = candidates.join(known, ["url", "word"], "left").select(
            "url", "word", F.expr("found & ~coalesce(known, 0L)").alias("bits"), F.lit(hop + 1).alias("hop")
        )
        frontier = _save(new.where("bits <> 0"), f"{state_dir}/hop={hop + 1}")
        reached = reached.unionByName(frontier)
        hop += 1
        if frontier.isEmpty():
            break
        fetches = fetches_for(frontier)

    # From bits back to starts, and from starts to the requests that go as deep.
    each = reached.join(fetches.select("url", "page_id", "fetched"), "url", "left").withColumn(
        "bit", F.explode(F.expr("filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), b -> bits & b <> 0)"))
    )
    asked = valid.join(starts, "url").select("request_id", "max_depth", "word", "bit")
    return each.join(asked, ["word", "bit"]).where("hop <= max_depth").select(
        "request_id",
        "url",
        F.col("hop").cast("int").alias("hop"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
        "page_id",
    )


def crawl(
    requests: DataFrame,
    pages: DataFrame,
    state_dir: str | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """``request_id, url, hop, fetched, page_id`` for every URL each request reaches.

    Requests with a negative depth are written to ``<state_dir>/rejected``
    with their reason.  The links of all pages are parsed once and saved.  When
    many crawls run over one snapshot, pass ``links`` (the saved
    ``crawl_link_graph`` edges, ``src_page_id, url``), and none reads a body.
    """
    spark: SparkSession = requests.sparkSession
    state_dir = state_dir or scratch_dir(spark, "crawl")
    fetches = _save(current_fetches(pages), f"{state_dir}/fetches")
    if links is None:
        links = _save(current_links(pages, fetches).select("src_page_id", "url").distinct(), f"{state_dir}/links")
    edges = links.select(F.col("src_page_id").alias("page_id"), F.col("url").alias("dst"))
    return _breadth_first(requests, state_dir, lambda frontier: fetches, lambda page_ids: edges)


def crawl_with_reasons(crawled: DataFrame, pages: DataFrame) -> DataFrame:
    """Crawl rows with ``reason``: the fetch error of unfetched URLs, or ``not fetched``."""
    # The URL in the key spreads the many rows without a page_id.
    errors = pages.select("url", "page_id", "fetch_error")
    return crawled.join(errors, ["url", "page_id"], "left").withColumn(
        "reason",
        F.when(F.col("fetched"), F.lit(None))
        .when(F.col("page_id").isNull(), F.lit(NOT_FETCHED))
        .otherwise(F.col("fetch_error")),
    )


def crawl_fetch_failures(crawled: DataFrame, pages: DataFrame) -> DataFrame:
    """``request_id, url, hop, reason`` of the URLs a crawl could not fetch."""
    return crawl_with_reasons(crawled.where(~F.col("fetched")), pages).select("request_id", "url", "hop", "reason")


def crawl_level_sizes(crawled: DataFrame) -> DataFrame:
    """Per request and hop: URLs reached and how many of them were fetched."""
    return crawled.groupBy("request_id", "hop").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.count(F.when(F.col("fetched"), 1)).alias("n_fetched"),
    )


def crawled_articles(crawled: DataFrame, pages: DataFrame, pattern: str = ARTICLE_PATTERN) -> DataFrame:
    """Distinct bodies of the fetched article URLs of a crawl: ``path, size_bytes, n_urls, first_url, body``.

    URLs are deduplicated across requests before bodies are joined in, so a
    page reached by many requests is read once.
    """
    urls = (
        crawled.where(F.col("fetched") & F.col("url").rlike(pattern))
        .select("url", "page_id")
        .distinct()
    )
    bodies = pages.select("page_id", "body").where(F.col("body").isNotNull())
    rows = urls.join(bodies, "page_id").select("url", "body")
    return distinct_bodies(rows, "n_urls", F.count_distinct("url"))


def crawl_live(
    requests: DataFrame,
    fetcher_factory,
    state_dir: str | None = None,
    pause_seconds: float = 1.0,
    saved_pages: DataFrame | None = None,
    tries: int = 2,
) -> DataFrame:
    """The crawl with live fetches: each hop fetches its new URLs, then expands them.

    URLs are fetched with :func:`webdigest.operators.fetch.fetch_urls` (paced
    per host) and appended to ``<state_dir>/fetch_log`` in the fetch-log shape,
    with a ``page_id`` derived from URL and fetch time.  Expansion then follows
    the same rules as :func:`crawl` over that log.  URLs whose fetch in
    ``saved_pages`` succeeded are not fetched: their saved links count.

    A failed URL has up to ``tries`` attempts, and as many again whenever a
    later hop or a restart comes to it; the pause of a host doubles with each
    failure in a row, which the log tells.  If an attempt after a failure
    succeeds, the hops are followed once more over the log, so that the URL's
    links count for all who reached it.  No successful fetch is ever repeated.
    Returns the same columns as :func:`crawl`.
    """
    spark: SparkSession = requests.sparkSession
    state_dir = state_dir or scratch_dir(spark, "crawl-live")
    log_path = f"{state_dir}/fetch_log"
    saved = saved_links = None
    if saved_pages is not None:
        fetches = _save(current_fetches(saved_pages), f"{state_dir}/saved_fetches")
        saved = fetches.where("fetched").select("url", "page_id", "fetched")
        links = _save(current_links(saved_pages, fetches).select("src_page_id", "url").distinct(), f"{state_dir}/saved_links")
        saved_links = links.select(F.col("src_page_id").alias("page_id"), F.col("url").alias("dst"))

    def read_log() -> DataFrame | None:
        return spark.read.parquet(log_path) if exists(f"{log_path}/_SUCCESS") else None

    def fetches_for(frontier: DataFrame) -> DataFrame:
        wanted = frontier.select("url").distinct()
        if saved is not None:
            wanted = wanted.join(saved.select("url"), "url", "left_anti")
        for _ in range(tries):
            log = read_log()
            todo = wanted if log is None else wanted.join(log.where("http_status IS NOT NULL").select("url"), "url", "left_anti")
            if log is not None and todo.isEmpty():
                break
            fetched = fetch_urls(todo, fetcher_factory, pause_seconds=pause_seconds, log=log)
            fetched.select(F.xxhash64("url", "fetched_at").alias("page_id"), "*").write.mode("append").parquet(log_path)
        live = current_fetches(read_log()).select("url", "page_id", "fetched")
        return live if saved is None else saved.unionByName(live.join(saved.select("url"), "url", "left_anti"))

    def edges_for(page_ids: DataFrame) -> DataFrame:
        log = read_log().select("page_id", "url", "body")
        sources = log.join(page_ids, "page_id", "left_semi")
        edges = http_links(sources, spread_out=False).select("page_id", F.col("url").alias("dst"))
        return edges if saved_links is None else edges.unionByName(saved_links)

    def mended() -> int:
        """URLs that answered after a failure."""
        tried = F.count_if(F.col("http_status").isNull()), F.count("http_status")
        return 0 if (log := read_log()) is None else log.groupBy("url").agg(*[t.alias(n) for t, n in zip(tried, "fs")]).where("f > 0 AND s > 0").count()

    turn = 0
    while True:
        folder = f"{state_dir}/turn={turn}"
        if read_text(f"{folder}/mended_before") is None:
            write_text(f"{folder}/mended_before", str(mended()))
        crawled = _save(_breadth_first(requests, folder, fetches_for, edges_for), f"{folder}/reached")
        if mended() == int(read_text(f"{folder}/mended_before")):
            return crawled
        turn += 1


def finish_crawls(requests: DataFrame, pages: DataFrame, fetcher_factory, state_dir: str | None = None, pause_seconds: float = 1.0) -> DataFrame:
    """``request_id, url, hop, source``: the crawl over saved pages, with failed and missing ones fetched live.

    ``source`` is ``saved``, ``live``, or ``failed`` if the live fetch failed too.
    """
    state_dir = state_dir or scratch_dir(requests.sparkSession, "crawl-finish")
    crawled = crawl_live(requests, fetcher_factory, state_dir, pause_seconds, saved_pages=pages)
    saved = current_fetches(pages).where("fetched").select("url", F.lit("saved").alias("source"))
    live = F.when(F.col("fetched"), F.lit("live")).otherwise(F.lit("failed"))
    return crawled.join(saved, "url", "left").select("request_id", "url", "hop", F.coalesce("source", live).alias("source"))
