"""Removes passages that an earlier document holds, found by ranking strings of growing length.

Ranks start at anchors: of all short strings in a stretch as long as a repeat,
the one with the smallest hash.  Equal stretches have the same anchor, so no
repeat is missed.  Strings that one document alone has are dropped.  In each
round the others grow by half of what they lack to both sides and are ranked
again, until they are unique or as long as a repeat.  Strings with the same
anchor grow in one task if they are few, else in rounds of Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.llm.grouping import join_groups
from webdigest.llm.hashing import U, Spans, mix
from webdigest.llm.texts import portions, quoted, raw_texts
from webdigest.session import scratch_dir


def stretches(length: int) -> int:
    """How many stretches of ``length`` bytes share an anchor at most: a power of two, so that rounds can halve them."""
    return 1 << max(2 * length // 3, 1).bit_length() - 1


def _sliding(extreme: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The extreme of each ``width`` neighbours, from spans of doubling width."""
    span = 1
    while span * 2 <= width:
        x = extreme(x[:-span], x[span:])
        span *= 2
    return extreme(x[: len(x) - (width - span)], x[width - span :]) if span < width else x


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``text, at, names, around`` of the anchors of texts that lie end to end.

    ``at`` counts from the text's start.  A name is a hash of the anchor, and
    ``around`` one of all bytes that a stretch with this anchor can hold.
    """
    width = stretches(length)
    short = length - width + 1
    spans = Spans(data)
    grams = spans.grams(short)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, U),) * 2
    smallest = np.zeros(len(grams) + width - 1, U)
    smallest[width - 1 : len(grams)] = _sliding(np.minimum, grams, width)
    at = np.flatnonzero(grams == _sliding(np.maximum, smallest, width))
    text = np.searchsorted(offsets, at, "right") - 1
    inside = (at + short <= offsets[text + 1]) & (offsets[text + 1] - offsets[text] >= length)
    at, text = at[inside], text[inside]
    start, end = np.maximum(at - width + 1, offsets[text]), np.minimum(at + length, offsets[text + 1])
    around = mix(spans.of(start, end) + (at - start).astype(U))
    return text, at - offsets[text], mix(grams[at]), around


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, offsets = raw_texts(batch.column("text"))
            for a, b in portions(offsets):
                text, at, names, around = anchors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                columns = [pa.array(names.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[a + text]), pa.array(at)]
                yield from pa.table(columns, ["name", "around", "doc_id", "at"]).to_batches(max_chunksize=100_000)

    return docs.mapInArrow(run, "name bigint, around bigint, doc_id bigint, at bigint")


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of anchors sorted by name, surroundings and document: those whose surroundings an earlier document holds, and those to look at closer.

    An anchor needs no closer look if all that have its name have its surroundings too.  Of the last name, only the rows
    that may still need one are held.
    """
    held, done = None, 0
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        name, around, doc = (rows.column(c).to_numpy() for c in ("name", "around", "doc_id"))
        if not len(name):
            continue
        new_name = np.concatenate([[True], name[1:] != name[:-1]])
        new_around = new_name | np.concatenate([[True], around[1:] != around[:-1]])
        starts = np.flatnonzero(new_name)
        whole = doc > doc[np.flatnonzero(new_around)][np.cumsum(new_around) - 1]
        several = np.add.reduceat(new_around.astype(int), starts) > 1
        keep = whole | several[np.cumsum(new_name) - 1]
        keep[:done] = False
        yield from rows.select(["doc_id", "at"]).append_column("whole", pa.array(whole)).filter(pa.array(keep)).combine_chunks().to_batches()
        # Two rows are enough to tell that a name has several surroundings, and what the last ones are.
        done = 2 if several[-1] else 0
        last = [starts[-1], np.flatnonzero(new_around)[-1]] if done else starts[-1] + np.flatnonzero(~whole[starts[-1] :])
        held = rows.take(pa.array(last)).combine_chunks()


def _around(length: int):
    """``doc_id, start, low, high, around``: the bytes of all stretches around each of a text's ``places``.

    The first stretch starts at ``start``; those from ``low`` to ``high`` lie in the text.
    """
    width = stretches(length)
    size = width - 1 + length

    def run(batches):
        for batch in batches:
            for doc, text, places in zip(*(batch.column(c) for c in ("doc_id", "text", "places"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                padded = np.concatenate([np.zeros(width - 1, np.uint8), data, np.zeros(length, np.uint8)])
                views = np.lib.stride_tricks.sliding_window_view(padded, size)
                starts = places.values.to_numpy() - (width - 1)
                for i in range(0, len(starts), 10_000):
                    part = starts[i : i + 10_000]
                    cut = pa.py_buffer(np.ascontiguousarray(views[part + width - 1]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(part), doc.as_py())), pa.array(part), pa.array(np.maximum(-part, 0)),
                        pa.array(np.minimum(len(data) - length - part, width - 1)),
                        pa.Array.from_buffers(pa.binary(size), len(part), [None, cut]).cast(pa.binary()),
                    ], ["doc_id", "start", "low", "high", "around"])

    return run


def _grown(rows: pa.Table, length: int) -> pa.RecordBatch:
    """What ``_held_before`` finds, for rows that one task holds; one run a row."""
    doc, start, low, high = (rows.column(c).to_numpy() for c in ("doc_id", "start", "low", "high"))
    spans = Spans(np.frombuffer(b"".join(rows.column("around").to_pylist()), np.uint8))
    size = stretches(length)
    text = np.arange(len(rows)) * (size - 1 + length)
    row, by, holder = np.arange(len(rows)), np.zeros(len(rows), np.int64), doc
    while size > 1:
        size //= 2
        row, by = np.concatenate([row, row]), np.concatenate([by, by + size])
        inside = (by <= high[row]) & (by + size > low[row])
        row, by = row[inside], by[inside]
        ranks = spans.of(text[row] + by + size - 1, text[row] + by + length)
        order = np.argsort(ranks)
        row, by, ranks = row[order], by[order], ranks[order]
        new = np.ones(len(row), bool)
        new[1:] = ranks[1:] != ranks[:-1]
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        if not len(row):
            break
        least, most = np.minimum.reduceat(doc[row], starts), np.maximum.reduceat(doc[row], starts)
        shared = (least < most)[group]
        row, by, holder = row[shared], by[shared], least[group][shared]
    repeated = doc[row] > holder
    row, by = row[repeated], by[repeated]
    first, last = np.full(len(rows), length), np.full(len(rows), -1)
    np.minimum.at(first, row, by)
    np.maximum.at(last, row, by)
    hit = last >= 0
    return pa.record_batch({"doc_id": doc[hit], "first": (start + first)[hit], "last": (start + last)[hit] + length})


def _grow_here(length: int, most: int):
    """Finishes ranks that up to ``most`` rows have, and hands the rows of others on; rows are sorted by rank."""

    def handed_on(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        empty = pa.nulls(len(rows), pa.int64())
        columns = [rows.column("doc_id"), rows.column("start"), empty, *(rows.column(c) for c in ("low", "high", "around"))]
        yield from pa.table(columns, ["doc_id", "first", "last", "low", "high", "around"]).to_batches(max_chunksize=10_000)

    def finished(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows):
            found = _grown(rows, length)
            empty = [pa.nulls(len(found), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*found.columns, *empty], ["doc_id", "first", "last", "low", "high", "around"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, frequent = None, None
        for batch in chain(batches, [None]):
            if batch is None:
                if held is not None:
                    yield from finished(held)
                break
            rows = pa.Table.from_batches([batch])
            if frequent is not None:
                more = int(np.searchsorted(rows.column("rank").to_numpy(), frequent, "right"))
                yield from handed_on(rows.slice(0, more))
                rows = rows.slice(more)
            if not len(rows):
                continue
            frequent = None
            rows = rows if held is None else pa.concat_tables([held, rows])
            ranks = rows.column("rank").to_numpy()
            last = int(np.searchsorted(ranks, ranks[-1]))
            if len(rows) - last > most:
                frequent, held = ranks[-1], None
                yield from handed_on(rows.slice(last))
                yield from finished(rows.slice(0, last))
            elif last >= 10_000:
                held = rows.slice(last)
                yield from finished(rows.slice(0, last))
            else:
                held = rows

    return run


def _held_before(rows: DataFrame, length: int) -> DataFrame:
    """``doc_id, first, last``: the stretches in ``rows`` that a document with a smaller id holds too.

    Each round halves the stretches of a row and ranks the string that all of a half have in common, which is longer
    than the one before.  Halves whose string no other document has are dropped.
    """
    size = stretches(length)
    while True:
        if size > 1:
            size //= 2
            rows = rows.withColumn("by", F.explode(F.array(F.lit(0), F.lit(size)))).select(
                "doc_id", (F.col("start") + F.col("by")).alias("start"), F.greatest(F.col("low") - F.col("by"), F.lit(0)).alias("low"),
                F.least(F.col("high") - F.col("by"), F.lit(size - 1)).alias("high"),
                F.substring("around", F.col("by") + 1, F.lit(size - 1 + length)).alias("around"),
            ).where("low <= high")
        saved = scratch_dir(rows.sparkSession, "strings")
        rows.withColumn("rank", F.xxhash64(F.substring("around", size, length - size + 1))).write.parquet(saved)
        rows = rows.sparkSession.read.parquet(saved)
        holders = rows.groupBy("rank").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("other"), F.count("*").alias("n"))
        rows = join_groups(rows, holders.where("holder < other").drop("other"), "rank", ["doc_id", "start"])
        if size == 1:
            break
        rows = rows.drop("rank", "holder")
    # Stretches that start within one length of each other make one run.
    near = F.floor(F.col("start") / length)
    found = rows.where("doc_id > holder").groupBy("doc_id", near.alias("near")).agg(F.min("start").alias("first"), (F.max("start") + length).alias("last"))
    return found.drop("near")


def remove_repeats(docs: DataFrame, length: int = 50, most: int = 50_000) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: each text's bytes without those that an earlier document holds.

    A byte goes if it lies in ``length`` bytes that also start in a document
    with a smaller ``doc_id``.  Repeats are judged on the texts as given, never
    across documents.  ``n_spans`` counts the runs removed.  Null counts as
    empty; rows that share a ``doc_id`` don't count as earlier than each other.
    Bytes are compared by 64-bit hashes.  A task ranks up to ``most`` strings
    with the same anchor by itself.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(quoted("text"), F.lit("")).alias("text"))
    # Saved once, since both the clear cases and the others are read from it.
    found = scratch_dir(spark, "anchors")
    known = texts.where("doc_id is not null")
    by_name = _anchor_rows(known, length).repartition("name").sortWithinPartitions("name", "around", "doc_id")
    by_name.mapInArrow(_sort_out, "doc_id bigint, at bigint, whole boolean").write.parquet(found)
    sorted_out = spark.read.parquet(found)
    unclear = sorted_out.where(~F.col("whole")).groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    rows = known.join(unclear, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _around(length), "doc_id bigint, start bigint, low bigint, high bigint, around binary"
    )
    width = stretches(length)
    by_rank = rows.withColumn("rank", F.xxhash64(F.substring("around", width, length - width + 1))).repartition("rank").sortWithinPartitions("rank")
    ranked = scratch_dir(spark, "ranked")
    by_rank.mapInArrow(
        _grow_here(length, most), "doc_id bigint, first bigint, last bigint, low bigint, high bigint, around binary"
    ).write.parquet(ranked)
    grown = spark.read.parquet(ranked)
    partly = grown.where("around is null").select("doc_id", "first", "last")
    frequent = grown.where("around is not null").select("doc_id", F.col("first").alias("start"), "low", "high", "around")
    if not frequent.isEmpty():
        partly = partly.union(_held_before(frequent, length))
    # The text's end cuts the last stretch off.
    clear = sorted_out.where("whole").select(
        "doc_id", F.greatest(F.col("at") - (width - 1), F.lit(0)).alias("first"), (F.col("at") + length).alias("last")
    )
    repeats = clear.union(partly).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    # Both joins take the same texts, so Spark shuffles them once. Rows without an id repeat nothing.
    joined = known.join(repeats, "doc_id", "left").unionByName(texts.where("doc_id is null"), allowMissingColumns=True).select(
        "doc_id", "text", F.coalesce("repeats.first", F.array().cast("array<bigint>")).alias("first"), F.coalesce("repeats.last", F.array().cast("array<bigint>")).alias("last")
    )

    def keep(batches):
        for batch in batches:
            out = []
            for text, first, last in zip(batch.column("text"), batch.column("first"), batch.column("last")):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, first.values.to_numpy(), 1)
                np.add.at(edges, np.minimum(last.values.to_numpy(), len(data)), -1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]).sum())))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(keep, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
