"""Mixing sources to target weights, with DataFrame functions only.

The words of each source are summed, a target for each source gives the rate
at which its documents repeat, and each document is taken floor(rate) times
plus once more with a chance equal to the fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.llm.texts import WORD, quoted, without
from webdigest.operators.ranking import global_rank

WEIGHTS = (5.0, 2.0, 1.0)
# Up to so many sources, their targets are sent to every executor; beyond, documents meet them in a shuffled join.
BROADCAST_SOURCES = 10_000


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source, source_size``).

    Sources by code point, null last, have the ``weights`` in turn.  They share
    ``share`` times all words; a target stops at ``most`` times its source's
    words, and the excess goes to the others by weight until none is above.
    """
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", turn.alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("cap")).checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    # A source is full when its weight's part of the rest reaches its cap. Each round can only fill
    # more sources; the driver sees two sums a round.
    level, full = 0.0, -1
    while True:
        row = ranked.agg(
            F.coalesce(F.sum(F.when(F.col("cap") <= F.col("weight") * level, F.col("cap"))), F.lit(0.0)).alias("capped"),
            F.coalesce(F.sum(F.when(F.col("cap") > F.col("weight") * level, F.col("weight"))), F.lit(0.0)).alias("weight"),
            F.count(F.when(F.col("cap") <= F.col("weight") * level, 1)).alias("full"),
        ).first()
        if row.full == full or not row.weight:
            break
        full, level = row.full, max(level, (share * total - row.capped) / row.weight)
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies, taken``: how often the mix takes each document.

    ``size`` is the number of words.  A null text has none and, like an empty
    one, adds nothing.  Null is a source of its own.  Equal ``doc_id`` share
    their draw, so repeated rows are taken equally often.  An empty table gives
    an empty result.  Columns of ``docs`` that have the name of a result give way.
    """
    sized = docs.select(
        *without(docs, ["size", "source_size", "target", "copies", "taken"]),
        F.coalesce(F.regexp_count(quoted("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = targets.withColumnRenamed("source", "_source")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # 53 bits of the hash make a number from 0 up to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy")
