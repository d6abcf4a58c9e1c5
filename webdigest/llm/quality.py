"""Quality rules, with DataFrame functions only: repetition inside a text, and lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdigest.llm.texts import WORD, quoted
from webdigest.session import checkpoint_root

WINDOW = 8


def _covered(starts: Column, length: int) -> Column:
    """Number of places in windows of ``length`` places from the ascending ``starts``."""
    step = lambda acc, at: F.struct(
        (acc["n"] + at + length - F.greatest(acc["end"], at)).alias("n"), (at + length).alias("end")
    )
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])


def text_measures(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each row; null counts as empty.

    ``n_repeat_words`` counts the words in windows of ``window`` words that the
    text holds twice or more, the first place included.
    """
    text = F.coalesce(quoted("text"), F.lit(""))
    # Each step stands in a select of its own and is used more than once by the next, so it is worked out once.
    split = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    places = F.sequence(F.lit(1), F.size("words") - (window - 1))
    windows = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= window, F.transform(places, lambda i: F.xxhash64(F.slice("words", i, window))))
        .otherwise(F.array().cast("array<bigint>"))
        .alias("hashes"),
    )
    # Only texts that repeat a window sort them: equal hashes then stand side by side.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ordered = windows.withColumn(
        "ordered", F.when(repeats, F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    ).drop("hashes")
    same = lambda x, i, by: F.coalesce(F.get("ordered", i + by)["h"] == x["h"], F.lit(False))
    repeated = F.filter("ordered", lambda x, i: same(x, i, -1) | same(x, i, 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return ordered.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(_covered(starts, window), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def document_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id, host, content, line, n_words``: one row per line with a word.

    ``content`` is a hash of the text and ``line`` one of the normalised line:
    lower case, digits as 0, white space as single blanks.
    """
    text = quoted("text")
    normal = F.trim(F.regexp_replace(F.regexp_replace(F.lower("raw"), r"[\x20\x09-\x0D]+", " "), "[0-9]", "0"))
    lines = docs.where(text.isNotNull()).select(
        "doc_id", quoted(host).alias("host"), F.xxhash64(text).alias("content"), F.explode(F.split(text, "\n", -1)).alias("raw")
    )
    return lines.where(F.col("raw").rlike(WORD)).select(
        "doc_id", "host", "content", F.xxhash64(normal).alias("line"), F.regexp_count("raw", F.lit(WORD)).alias("n_words")
    )


def shared_line_words(docs: DataFrame, most_documents: int, most_share: float, host: str = "source") -> DataFrame:
    """``doc_id, n_shared_words``: the words in lines that too many documents of the host hold.

    These are over ``most_documents`` documents that are also over
    ``most_share`` of all that the host has.  Exact copies of a text count as
    one document, so copying alone makes no line a shared one.
    """
    checkpoint_root(docs.sparkSession)
    lines = document_lines(docs, host).groupBy("doc_id", "host", "content", "line").agg(F.sum("n_words").alias("n_words")).checkpoint()
    shared = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("documents")).where(F.col("documents") > most_documents)
    text = quoted("text")
    hosts = docs.where(text.isNotNull()).groupBy(quoted(host).alias("_host")).agg(F.count_distinct(F.xxhash64(text)).alias("all"))
    shared = shared.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).where(F.col("documents") > most_share * F.col("all"))
    shared = shared.select("_host", F.col("line").alias("_line"))
    met = lines.join(shared, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")), "left_semi")
    return met.groupBy("doc_id").agg(F.sum("n_words").alias("n_shared_words"))


def quality_verdicts(
    docs: DataFrame, fewest_words: int = 20, most_repeated: int = 30, most_documents: int = 10, most_share: float = 0.05, host: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed``, ``n_shared_words`` and ``kept``.

    A text fails with under ``fewest_words`` words, or with over
    ``most_repeated`` percent of them in repeated windows.  Lines that over
    ``most_documents`` documents and over ``most_share`` of all documents of a
    host share are taken away, and a document with under ``fewest_words`` words
    left is rejected too.  Null and empty
    texts fail; rows without a host form one of their own; rows that share a
    ``doc_id`` are judged each by its text and together by their shared lines.
    """
    measured = text_measures(docs).withColumn(
        "base_failed", (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    )
    shared = shared_line_words(docs, most_documents, most_share, host).withColumnRenamed("doc_id", "_doc_id")
    judged = measured.join(shared, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
    left = F.col("n_words") - F.coalesce("n_shared_words", F.lit(0))
    return judged.withColumn("n_shared_words", F.coalesce("n_shared_words", F.lit(0)).cast("long")).withColumn(
        "kept", ~F.col("base_failed") & (left >= fewest_words)
    )
