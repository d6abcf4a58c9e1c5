"""Newsletter jobs: edition bounds, items, prompts and the written digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest import config
from webdigest.operators import editions as E
from webdigest.operators.importance import top_stories as stories_by_links
from webdigest.operators.models import MarkdownDigestWriter, llm_generate as call_generate
from webdigest.session import checkpoint_root
from webdigest.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "editions"), read_table(spark, tables_dir, "news")


def day_bounds(spark: SparkSession, tables_dir: str, today=config.TODAY) -> DataFrame:
    """The timestamp bounds of every newsletter request."""
    return E.day_bounds(read_table(spark, tables_dir, "editions"), today)


def edition_items(spark: SparkSession, tables_dir: str, today=config.TODAY) -> DataFrame:
    """Every edition matched to the news in its range, ranked newest first."""
    return E.edition_items(*_inputs(spark, tables_dir), today)


def edition_item_counts(spark: SparkSession, tables_dir: str, today=config.TODAY) -> DataFrame:
    """Items and time span per edition, empty editions included."""
    return E.edition_item_counts(*_inputs(spark, tables_dir), today)


def top_stories(spark: SparkSession, tables_dir: str, today=config.TODAY) -> DataFrame:
    """Every edition's stories, those that most pages link to first."""
    return stories_by_links(*_inputs(spark, tables_dir), read_table(spark, tables_dir, "web_pages"), today)


def build_digest_prompt(spark: SparkSession, tables_dir: str, today=config.TODAY) -> DataFrame:
    """One prompt per non-empty edition, holding all its items as JSON."""
    return E.build_digest_prompt(*_inputs(spark, tables_dir), today)


def llm_generate(spark: SparkSession, tables_dir: str, client_factory=MarkdownDigestWriter, today=config.TODAY) -> DataFrame:
    """Complete each edition's digest prompt with a model: ``edition_id, text, error``."""
    prompts = E.build_digest_prompt(*_inputs(spark, tables_dir), today)
    checkpoint_root(spark)
    out = call_generate(prompts.select(F.col("edition_id").alias("key"), "prompt"), client_factory)
    # Calls are side effects: make them once and keep the answers.
    return out.checkpoint(eager=True).select(F.col("key").alias("edition_id"), "text", "error")


def newsletter(
    spark: SparkSession,
    tables_dir: str,
    client_factory=MarkdownDigestWriter,
    today=config.TODAY,
) -> DataFrame:
    """The digest job: per edition, its news, one prompt and a Markdown newsletter.

    The prompt holds all items of the edition; empty editions make no model
    call and get a null newsletter.
    """
    from webdigest.operators.digest import write_newsletters

    editions, news = _inputs(spark, tables_dir)
    return write_newsletters(editions, news, today, client_factory)


def shortlist_digest_chunks(
    spark: SparkSession,
    tables_dir: str,
    client_factory=MarkdownDigestWriter,
    today=config.TODAY,
    budget_chars: int = config.PROMPT_BUDGET_CHARS,
) -> DataFrame:
    """Digest editions whose items exceed the prompt budget in two model rounds.

    Round one: each chunk of about ``budget_chars`` of items gets its own
    prompt and the model shortlists up to ``n_stories`` stories; chunks of one
    edition run in parallel tasks.  Round two: one prompt per edition with
    only the shortlisted items, from which the model writes the newsletter.
    """
    from webdigest.operators.digest import shortlist_then_write

    editions, news = _inputs(spark, tables_dir)
    return shortlist_then_write(editions, news, today, budget_chars, client_factory)


# SQL stating the expected result (DuckDB, tables as views) for the jobs above, today = 2024-03-31.
_BOUNDS = """
    SELECT edition_id,
           CAST(coalesce(start_date, coalesce(end_date, DATE '2024-03-31') - 7) AS TIMESTAMP) AS start_ts,
           CAST(coalesce(end_date, DATE '2024-03-31') AS TIMESTAMP) + INTERVAL 86399 SECOND AS end_ts
    FROM editions
"""

EDITION_BOUNDS_SQL = _BOUNDS

EDITION_ITEMS_SQL = f"""
WITH b AS ({_BOUNDS})
SELECT b.edition_id, n.id,
       CAST(row_number() OVER (PARTITION BY b.edition_id ORDER BY n.collected_at DESC, n.id DESC) AS INTEGER) AS rank
FROM b JOIN news n ON n.collected_at BETWEEN b.start_ts AND b.end_ts
"""

EDITION_COUNTS_SQL = f"""
WITH b AS ({_BOUNDS})
SELECT b.edition_id, count(n.id) AS n_items, min(n.collected_at) AS first_at, max(n.collected_at) AS last_at
FROM b LEFT JOIN news n ON n.collected_at BETWEEN b.start_ts AND b.end_ts
GROUP BY b.edition_id
"""
