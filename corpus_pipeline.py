"""From raw documents to token ids of a training mix, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next one's ``docs``.  All
but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest.llm import encoding, language, mixing, near, surrogates
from webdigest.llm.queries import SURROGATE_KEY, language_models, rank_file
from webdigest.llm.texts import quoted
from webdigest.session import scratch_dir
from webdigest.sources.tables import read_table


def _whole(docs: DataFrame) -> Column:
    """All columns as one, out of the way of an operator's own columns."""
    return F.struct(*[quoted(c) for c in docs.columns]).alias("row")


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those that are strange to every language that the labels name."""
    found = language.identify(docs.select(_whole(docs), "text"), language_models(docs))
    return found.where("accepted").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-duplicates.

    Different texts count each, also if they have no id or share one; a document
    without an id is kept where no other of its class has one.
    """
    keyed = docs.select(_whole(docs), "doc_id", "text", F.xxhash64("doc_id", "text").alias("_key"))
    classes = near.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "class_id")
    ranked = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key")
    kept = classes.join(keyed.select("_key", "doc_id").distinct(), "_key").groupBy("class_id").agg(F.min(ranked).alias("first"))
    return keyed.select("row", "_key").join(kept.select("first._key"), "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data."""
    changed = surrogates.replace_personal_data(docs.select(_whole(docs), "text"), SURROGATE_KEY)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source has its part of the mix."""
    return mixing.repeat_documents(mixing.mix_sources(docs.select(_whole(docs), "doc_id", "source", "text"))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, source, ids, n_tokens``: the token ids of each text."""
    ids = encoding.encode_documents(docs.select("doc_id", "source", "text"), rank_file())
    return ids.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        saved = scratch_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(saved)
        docs = spark.read.parquet(saved)
    return STAGES[-1][1](spark, docs, tables_dir)
