"""Newsletters: one prompt per edition, or shortlists per chunk for editions too large for one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.operators.editions import (
    build_digest_prompt,
    chunk_by_budget,
    chunked_items,
    edition_item_counts,
    edition_settings,
    instruction,
)
from webdigest.operators.models import llm_generate
from webdigest.session import checkpoint_root

# Asks for ids only; the model answers with a JSON array of item ids.
SHORTLIST_INSTRUCTION = (
    "From the news below, pick the {n} most relevant stories for a newsletter. "
    "Return only a JSON array of ids of the stories you pick, most relevant first."
)


def _shortlist_instruction(n_stories) -> F.Column:
    return F.replace(F.lit(SHORTLIST_INSTRUCTION), F.lit("{n}"), n_stories.cast("string"))


def _items_array(col_rank: str, col_item: str) -> F.Column:
    ordered = F.array_sort(F.collect_list(F.struct(col_rank, col_item)))
    return F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda s: s[col_item]), ","), F.lit("]"))


def _shortlist_round(chunked: DataFrame, settings: DataFrame, client_factory) -> DataFrame:
    """Ask the model for each chunk's best stories: ``edition_id, error, ids``, one row per chunk."""
    chunks = chunked.groupBy("edition_id", "chunk").agg(_items_array("rank", "item").alias("items_json"))
    prompts = chunks.join(settings, "edition_id").select(
        F.concat_ws(":", "edition_id", "chunk").alias("key"),
        F.concat(
            _shortlist_instruction(F.col("n_stories")), F.lit("\n\n<News>\n"), F.col("items_json"), F.lit("\n</News>")
        ).alias("prompt"),
    )
    answers = llm_generate(prompts, client_factory).withColumn("ids", F.from_json("text", "array<bigint>"))
    unread = F.when(F.col("ids").isNull(), F.lit("the model's shortlist is not an array of ids"))
    return answers.select(
        F.substring_index("key", ":", 1).cast("long").alias("edition_id"), F.coalesce("error", unread).alias("error"), "ids"
    )


def shortlist_then_write(
    editions: DataFrame,
    news: DataFrame,
    today,
    budget_chars: int,
    client_factory: Callable[[], object],
) -> DataFrame:
    """``edition_id, n_items, n_chunks, shortlist, markdown, error`` for over-budget editions.

    Shortlisting runs in rounds, like a tournament: each round cuts every
    still-too-large edition into chunks of about ``budget_chars``, each chunk
    is its own prompt and task, and only the picked stories go on.  Rounds
    repeat until every edition fits the budget, then one final prompt per
    edition writes the newsletter.  Where the budget can't hold the stories
    asked for, a round leaves an edition as it was, and its newsletter is
    written from all that is left.  An edition drops out with an ``error`` if a
    shortlist call fails or can't be read, or if no shortlist names any of its
    stories; no newsletter is written from a part of its shortlists.  Each round's answers are saved, so model calls are not
    repeated.
    """
    checkpoint_root(editions.sparkSession)
    settings = edition_settings(editions)
    items = chunked_items(editions, news, today, budget_chars)
    totals = items.groupBy("edition_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.max("cum").alias("chars"), F.max("chunk").alias("last_chunk")
    )
    big = totals.where(F.col("chars") > budget_chars).select(
        "edition_id", "n_items", (F.col("last_chunk") + 1).alias("n_chunks")
    ).checkpoint()
    current = items.join(big.select("edition_id"), "edition_id", "left_semi").select("edition_id", "id", "rank", "item", "chars").checkpoint()
    failed = big.select("edition_id", F.lit("").alias("error")).limit(0)
    full = big.select("edition_id").limit(0)
    while True:
        over = current.groupBy("edition_id").agg(F.sum("chars").alias("size")).where(F.col("size") > budget_chars)
        over = over.join(full, "edition_id", "left_anti")
        if over.isEmpty():
            break
        to_cut = current.join(over, "edition_id")
        answers = _shortlist_round(chunk_by_budget(to_cut, budget_chars), settings, client_factory).checkpoint()
        errors = answers.where("error IS NOT NULL").groupBy("edition_id").agg(F.min("error").alias("error"))
        picks = answers.select("edition_id", F.explode("ids").alias("id")).distinct()
        survivors = to_cut.join(picks, ["edition_id", "id"], "left_semi").join(errors, "edition_id", "left_anti").checkpoint()
        stuck = survivors.groupBy("edition_id", "size").agg(F.sum("chars").alias("left")).where("left >= size")
        full = full.union(stuck.select("edition_id")).checkpoint()
        lost = over.join(survivors, "edition_id", "left_anti").join(errors, "edition_id", "left_anti")
        lost = lost.select("edition_id", F.lit("the model's shortlists name none of the edition's stories").alias("error"))
        failed = failed.union(errors).union(lost).checkpoint()
        settled = current.join(over, "edition_id", "left_anti")
        current = settled.unionByName(survivors.drop("size")).join(failed, "edition_id", "left_anti").checkpoint()

    final = current.groupBy("edition_id").agg(
        _items_array("rank", "item").alias("items_json"),
        F.array_sort(F.collect_list("id")).alias("shortlist"),
    )
    final_prompts = final.join(settings, "edition_id").select(
        F.col("edition_id").alias("key"),
        F.concat(
            instruction(F.col("language"), F.col("n_stories")), F.lit("\n\n<News>\n"), F.col("items_json"), F.lit("\n</News>")
        ).alias("prompt"),
        "shortlist",
    )
    written = llm_generate(final_prompts.select("key", "prompt"), client_factory).checkpoint()
    return (
        big.join(final_prompts.select(F.col("key").alias("edition_id"), "shortlist"), "edition_id", "left")
        .join(written.select(F.col("key").alias("edition_id"), "text", F.col("error").alias("call_error")), "edition_id", "left")
        .join(failed, "edition_id", "left")
        .select(
            "edition_id", "n_items", "n_chunks", "shortlist", F.col("text").alias("markdown"),
            F.coalesce("call_error", "error").alias("error"),
        )
    )


def write_newsletters(editions: DataFrame, news: DataFrame, today, client_factory: Callable[[], object]) -> DataFrame:
    """One newsletter per edition: ``edition_id, language, n_stories, n_items, markdown, error``.

    Each edition has one prompt with all its items, whatever their number.  A
    failed call leaves ``markdown`` null and its reason in ``error``.  Empty
    editions make no model call.
    """
    checkpoint_root(editions.sparkSession)
    prompts = build_digest_prompt(editions, news, today).select(F.col("edition_id").alias("key"), "n_items", "prompt")
    # Model calls are side effects: run them once and keep the answers.
    written = llm_generate(prompts, client_factory).checkpoint()
    counts = edition_item_counts(editions, news, today).select("edition_id", F.col("n_items").cast("long").alias("n_items"))
    return (
        edition_settings(editions)
        .join(counts, "edition_id")
        .join(written.withColumnRenamed("key", "edition_id"), "edition_id", "left")
        .select("edition_id", "language", "n_stories", "n_items", F.col("text").alias("markdown"), "error")
    )
