"""Groups of rows in Arrow batches, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.session import checkpoint_root

# Rows that are handed on together, if no single key has more.
_STRETCH = 10_000


def map_groups(
    df: DataFrame, keys: Sequence[str], per_group: Callable[[pa.Table], pa.Table | None], schema: str, order: Sequence[str] = ()
) -> DataFrame:
    """``per_group`` of the rows of each key, for great numbers of mostly small groups.

    One Python call handles all groups of a partition one after another, which
    spares the cost that a call for each group has.  A group must fit in
    memory.  ``order`` sorts the rows of a group.
    """

    def per_run(table: pa.Table) -> pa.Table | None:
        out = [x for a, b in _runs(table, keys) if (x := per_group(table.slice(a, b - a))) is not None and len(x)]
        return pa.concat_tables(out) if out else None

    return map_sorted(df, keys, per_run, schema, order)


def map_sorted(
    df: DataFrame,
    keys: Sequence[str],
    per_run: Callable[[pa.Table], pa.Table | None],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """``per_run`` of stretches of rows sorted by ``keys`` and ``order``; all rows of a key are in one stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ready(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            out = per_run(pa.concat_tables(tables).combine_chunks())
            if out is not None and len(out):
                yield from out.combine_chunks().to_batches(max_chunksize=10_000)

        held: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            last = _runs(new, keys)[-1][0]
            # The last key may go on in the next batch. Small batches are put together.
            if held and not last and all(held[-1].column(k)[-1].as_py() == new.column(k)[0].as_py() for k in keys):
                held.append(new)
            elif sum(map(len, held)) + last >= _STRETCH:
                yield from ready([*held, new.slice(0, last)])
                held = [new.slice(last)]
            else:
                held.append(new)
        if held:
            yield from ready(held)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _runs(table: pa.Table, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Where each run of equal keys starts and ends."""
    new = np.zeros(len(table), bool)
    new[0] = True
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new).tolist()
    return list(zip(starts, [*starts[1:], len(table)]))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, within: Sequence[str], tasks: int = 64) -> DataFrame:
    """``rows`` that have a group, with its columns; ``groups`` has one row a ``key``, and the group's size as ``n``.

    A group with over a thousandth of all rows, of which there are less than a
    thousand, is dealt to many tasks by the columns ``within``.  ``rows`` should
    be a saved table, since they are counted first.
    """
    large = F.col("n") > rows.count() / 1000
    spread = rows.join(F.broadcast(groups.where(large).select(key, F.lit(True).alias("_large"))), key, "left").withColumn(
        "_part", F.when(F.col("_large"), F.pmod(F.xxhash64(*within), F.lit(tasks))).otherwise(0).cast("int")
    )
    parts = F.when(large, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0)))
    return spread.join(groups.withColumn("_part", F.explode(parts)).drop("n"), [key, "_part"]).drop("_part", "_large")


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` from ``a, b``: for each node that has a link, the smallest node that it is connected with.

    Each round hangs all neighbours of a node under the smallest of them, first
    the larger ones and then the smaller, until nothing moves.  Rounds grow
    with the logarithm of the longest chain.  Only sums reach the driver.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.least("m", F.col("a")).alias("b"))
        larger = larger.distinct()
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("node")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(least.select(F.col("node").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct().checkpoint()
        row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("h")).first()
        if (row.n, row.h) == state:
            break
        state = row.n, row.h
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels.union(labels.select(F.col("label").alias("node"), "label").distinct())
