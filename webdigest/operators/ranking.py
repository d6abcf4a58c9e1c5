"""Skew-safe ranks and running sums.

A plain ``row_number()`` over an unpartitioned window, or over a window whose
key holds a large share of the rows, sorts everything in one task.  These
helpers range-partition on the full sort key instead, so every task sorts a
similar slice, then number rows locally and add the count of rows in earlier
slices.  Each slice's local position comes from
``monotonically_increasing_id()``, whose low 33 bits are the row's position in
its partition after ``sortWithinPartitions``; the per-slice counts table has
one row per (slice, group) pair and is joined back.  The sliced rows are saved
with ``checkpoint()`` so that both sides agree on the slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webdigest.session import checkpoint_root, default_parallelism

_LOW_BITS = (1 << 33) - 1


def _sliced(df: DataFrame, keys: Sequence[Column], num_slices: int | None) -> DataFrame:
    """Range slices with ``_slice`` and ``_mid``, saved once.

    The counts and the rows must see the same slices.  Range bounds come from
    sampling the input, and two evaluations of an input that went through a
    shuffle may sample rows in a different order, so the sliced rows are
    written to the checkpoint folder once and both sides read them back.  This
    also keeps the numbering stable when an executor is lost.
    """
    n = num_slices or default_parallelism(df.sparkSession)
    checkpoint_root(df.sparkSession)
    mid = F.monotonically_increasing_id()
    sliced = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", mid)
        .withColumn("_slice", F.shiftright(F.col("_mid"), 33))
    )
    return sliced.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", num_slices: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column numbering all rows in ``order``.

    ``order`` should end in a unique column so ranks are reproducible.
    """
    sliced = _sliced(df, order, num_slices)
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: a size bound fixed by the slice count.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        sliced.join(F.broadcast(offsets), "_slice")
        .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_mid", "_slice", "_offset")
    )


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    num_slices: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` within each group.

    A group larger than one slice spans several slices and tasks, so one hot
    group does not land in a single task.
    """
    keys = [F.col(g) for g in group] + list(order)
    sliced = _sliced(df, keys, num_slices)
    stats = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = sliced.join(stats, ["_slice", *group])
    return joined.withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).drop(
        "_mid", "_slice", "_offset", "_first"
    )


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    num_slices: int | None = None,
) -> DataFrame:
    """Add, for each ``name -> expr``, the running sum of ``expr`` in ``order``.

    The sum includes the current row.  Slices are summed locally with a window
    that is partitioned by slice, then shifted by the totals of earlier slices.
    """
    sliced = _sliced(df, order, num_slices)
    for name, expr in sums.items():
        sliced = sliced.withColumn(f"_v_{name}", expr.cast("long"))
    totals = sliced.groupBy("_slice").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums]
    )
    local = Window.partitionBy("_slice").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = sliced.join(F.broadcast(offsets), "_slice")
    for n in sums:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(local))
    return out.drop("_mid", "_slice", *[f"_v_{n}" for n in sums], *[f"_o_{n}" for n in sums])
