"""How much the web points at a page: link weights over the graph, and newsletter stories ranked by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.functions.hashing import content_hash
from webdigest.operators.editions import DEFAULT_STORIES, edition_news
from webdigest.operators.links import current_links
from webdigest.operators.pages import current_fetches, with_body
from webdigest.operators.ranking import rank_within
from webdigest.session import checkpoint_root

# The chance that a reader follows a link, rather than going to any page.
FOLLOW = 0.85
# Steps between two saved states, and the relative change of a step at which the weights are near enough.
STEPS, ENOUGH = 4, 5e-5


def page_importance(pages: DataFrame) -> DataFrame:
    """``url, importance, n_linking, fetched`` for every fetched or linked URL; ``importance`` adds up to 1.

    It is the share of visits by a reader who follows a link of the page with a
    chance of 85%, else (or without links) goes to any page.  A page's weight is
    1 plus what the pages that link to it pass on; starting from 1, weights
    only grow, towards values in proportion to the shares.  Pages without links
    pass nothing on, so they are left out until the last step.  Values are
    within 0.1% of the exact ones.
    """
    checkpoint_root(pages.sparkSession)
    fetches = current_fetches(pages).where("fetched")
    edges = current_links(pages, fetches).where("src_url <> url").select("src_url", "url").distinct()
    degrees = edges.groupBy("src_url").agg(F.count("*").alias("degree"))
    edges = edges.join(degrees, "src_url").select("src_url", "url", (F.lit(FOLLOW) / F.col("degree")).alias("share")).checkpoint()
    # Only links between pages that have links themselves feed back into the weights.
    sources = edges.select(F.col("src_url").alias("url")).distinct()
    inner = edges.join(sources, "url", "left_semi").checkpoint()

    def passed_on(links: DataFrame, weights: DataFrame) -> DataFrame:
        given = links.join(weights.select(F.col("url").alias("src_url"), "weight"), "src_url")
        return given.groupBy("url").agg(F.sum(F.col("share") * F.col("weight")).alias("gained"))

    weights = sources.withColumn("weight", F.lit(1.0))
    while True:
        for _ in range(STEPS):
            before = weights
            weights = before.select("url", F.col("weight").alias("old")).join(passed_on(inner, before), "url", "left").select(
                "url", (1 + F.coalesce("gained", F.lit(0.0))).alias("weight"), "old"
            )
        weights = weights.checkpoint()
        grown = weights.agg(F.max(F.col("weight") / F.col("old") - 1)).first()[0]
        if grown is None or grown <= ENOUGH:
            break

    linked = edges.groupBy("url").agg(F.count("*").alias("n_linking")).join(passed_on(edges, weights), "url", "left")
    found = fetches.select("url", F.lit(True).alias("fetched")).join(linked, "url", "full").select(
        "url",
        (1 + F.coalesce("gained", F.lit(0.0))).alias("weight"),
        F.coalesce("n_linking", F.lit(0)).cast("long").alias("n_linking"),
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
    ).checkpoint()
    total = found.agg(F.sum("weight")).first()[0]
    return found.select("url", (F.col("weight") / F.lit(total)).alias("importance"), "n_linking", "fetched")


def _without_fragment(url) -> F.Column:
    return F.substring_index(url, "#", 1)


def story_links(pages: DataFrame, stories: DataFrame) -> DataFrame:
    """``content_hash, n_links``: how many pages link to a page that has the content of one of ``stories``.

    Pages that have that content themselves don't count.
    """
    hashed = with_body(pages).select(content_hash(F.col("body")).alias("content_hash"), _without_fragment(F.col("url")).alias("url"))
    served = hashed.join(stories.select("content_hash").distinct(), "content_hash", "left_semi").distinct()
    links = current_links(pages, current_fetches(pages)).select(
        _without_fragment(F.col("src_url")).alias("src_url"), _without_fragment(F.col("url")).alias("url")
    )
    linking = served.join(links.distinct(), "url").select("content_hash", F.col("src_url").alias("url")).distinct()
    return linking.join(served, ["content_hash", "url"], "left_anti").groupBy("content_hash").agg(F.count("*").alias("n_links"))


def top_stories(editions: DataFrame, news: DataFrame, pages: DataFrame, today) -> DataFrame:
    """``edition_id, rank, id, n_links``: each edition's stories, those that most pages link to first.

    News of one content are one story, shown by its latest record.  Ties go to
    the later record.  An edition has as many stories as it asks for, or all.
    """
    items = edition_news(editions, news.select("id", "collected_at", "content_hash"), today)
    latest = F.max_by(F.struct("id", "collected_at"), F.struct("collected_at", "id"))
    # News without a content hash are stories of their own.
    alone = F.when(F.col("content_hash").isNull(), F.col("id"))
    stories = items.groupBy("edition_id", "content_hash", alone.alias("alone")).agg(latest.alias("shown"))
    stories = stories.select("edition_id", "content_hash", "shown.id", "shown.collected_at")
    counted = stories.join(story_links(pages, stories.where("content_hash IS NOT NULL")), "content_hash", "left")
    counted = counted.select("edition_id", "id", "collected_at", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    order = [F.col("n_links").desc(), F.col("collected_at").desc(), F.col("id").desc()]
    ranked = rank_within(counted, ["edition_id"], order).join(editions.select("edition_id", "n_stories"), "edition_id")
    return ranked.where(F.col("rank") <= F.coalesce("n_stories", F.lit(DEFAULT_STORIES))).select(
        "edition_id", F.col("rank").cast("int").alias("rank"), "id", "n_links"
    )
