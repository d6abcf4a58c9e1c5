"""The operators with their production settings over whole tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest.llm import (
    encoding,
    interactions,
    language,
    licenses,
    mixing,
    near,
    nearest,
    negatives,
    quality,
    scoring,
    substrings,
    surrogates,
    wordbpe,
)
from webdigest.sources.tables import read_table

# Under a key of your own, surrogates stay the same from run to run. Without one, each run has another that nobody knows.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and wording in each document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's byte-level BPE encoding."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoding.encoding_digests(docs, rank_file()).drop("text")


def rank_file() -> str:
    """The 50k byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))


def language_models(docs: DataFrame) -> language.LanguageModels:
    """Models of the languages that the documents are labelled with, learned outside the held-out quarter."""
    return language.train(docs.where(~language.held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, predicted from its text."""
    docs = read_table(spark, tables_dir, "documents")
    texts = docs.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "text")
    return language.identify(texts, language_models(docs)).drop("text")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with surrogates for personal data."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links to other texts."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.best_matches(vectors, F.col("vec_id") % 50 == 0)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-probability; a tenth, by the CRC-32 of the id as text, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scoring.score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 50-byte passages of earlier ones, as counts and a digest of what is kept."""
    kept = substrings.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, for each source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return interactions.audit_filters(docs, read_table(spark, tables_dir, "labels"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector's label is moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def word_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's BPE encoding with word ends."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return wordbpe.word_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")
