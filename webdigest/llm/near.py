"""Near-duplicate documents: MinHash banding finds candidates, whose word shingles are then compared.

Each document has several signatures, and documents meet where one of these is
the same.  Signatures are as long as they can be for pairs at the threshold to
meet somewhere with the target recall.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.llm.grouping import connected, map_groups
from webdigest.llm.hashing import U, Spans, mix, powers, words
from webdigest.llm.texts import portions, quoted, raw_texts, text_udf, with_text_results
from webdigest.session import checkpoint_root

TREES, DEPTH = 20, 8
# Documents that meet are compared in blocks of so many, so that no task holds a large group.
BLOCK = 256
_STEP = 0xD6E8FEB86659FD93


def matched_prefix(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """How many values of the signatures must agree: the longest prefix with the target recall at the threshold."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, each text's offsets in them, and a hash of each text's words.

    A text with fewer words has one shingle of them all, one without words none.
    """
    starts, ends, first = words(data, offsets)
    hashes = Spans(data).of(starts, ends)
    n, texts = len(hashes), len(offsets) - 1
    sums = np.concatenate([[U(0)], np.cumsum(hashes * powers(_STEP, n), dtype=U)])
    back = powers(pow(_STEP, -1, 1 << 64), n + 1)
    whole = mix((sums[first[1:]] - sums[first[:-1]]) * back[first[:-1]] + np.diff(first).astype(U))
    counts = np.diff(first)
    taken = np.where(counts >= length, counts - length + 1, (counts > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(taken)])
    begin = np.repeat(first[:-1] - at[:-1], taken) + np.arange(at[-1])
    stop = np.minimum(begin + length, np.repeat(first[1:], taken))
    return mix((sums[stop] - sums[begin]) * back[begin]), at, whole if texts else np.zeros(0, U)


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def signatures(docs: DataFrame, length: int, prefix: int, trees: int) -> DataFrame:
    """``doc_id, content, prefixes``: a hash of the words, and one of each signature (none without words)."""
    factors = mix(np.arange(1, trees * prefix + 1, dtype=U) * U(_STEP)) | U(1)

    def run(texts: pa.Array):
        data, offsets = raw_texts(texts)
        content, found = np.zeros(len(texts), U), np.zeros((len(texts), trees), U)
        sizes = np.zeros(len(texts), np.int64)
        for a, b in portions(offsets):
            hashes, at, whole = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
            content[a:b], sizes[a:b] = whole, np.diff(at)
            full = np.flatnonzero(np.diff(at))
            if not len(full):
                continue
            spread = np.empty_like(hashes)
            for i, factor in enumerate(factors):
                np.multiply(hashes, factor, out=spread)
                least = np.minimum.reduceat(spread, at[full])
                found[a + full, i // prefix] = mix(found[a + full, i // prefix] + least + U(i))
        ends = np.concatenate([[0], np.cumsum((sizes > 0) * trees)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(found[sizes > 0].ravel())))
        return [pa.array(_signed(content)), lists]

    fields = "content bigint, prefixes array<bigint>"
    signed = with_text_results(docs.select("doc_id", "text"), text_udf(run, fields), fields).drop("text")
    # A document without words is like no other.
    own = F.xxhash64(F.lit("no words"), "doc_id")
    return signed.withColumn("content", F.when(F.size("prefixes") > 0, F.col("content")).otherwise(own))


def _new_here(labels: np.ndarray, tree: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which rows meet which in ``tree`` and in no tree before it."""
    met = np.zeros((len(first), len(second)), bool)
    for t in range(tree):
        met |= labels[first, t][:, None] == labels[second, t]
    return ~met & (first[:, None] != second)


def _members(group: pa.Table) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Prefixes, tree, and the rows of the two blocks that are compared."""
    labels = np.frombuffer(b"".join(group.column("labels").to_pylist()), np.int64).reshape(len(group), -1)
    block, one, two = (group.column(c).to_numpy() for c in ("block", "one", "two"))
    return labels, group.column("tree")[0].as_py(), np.flatnonzero(block == one), np.flatnonzero(block == two)


def _needed(group: pa.Table) -> pa.Table | None:
    """The rows that meet another one for the first time."""
    labels, tree, first, second = _members(group)
    new = _new_here(labels, tree, first, second)
    keep = np.zeros(len(group), bool)
    keep[first[new.any(1)]] = True
    keep[second[new.any(0)]] = True
    return group.filter(pa.array(keep)) if keep.any() else None


def _shared(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """For each pair of rows, how many shingles both have."""
    if len(pairs) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs], np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096  # columns of the row-by-shingle matrix at a time
    for low in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        both += held @ held.T
    return both[pairs[:, 0], pairs[:, 1]].astype(np.int64)


def _compare(threshold: float):
    def run(group: pa.Table) -> pa.Table | None:
        labels, tree, first, second = _members(group)
        docs = group.column("rep").to_numpy()
        sets = [np.frombuffer(s, np.uint32) for s in group.column("shingles").to_pylist()]
        new = _new_here(labels, tree, first, second)
        if first[0] == second[0]:
            new = np.triu(new)
        a, b = np.nonzero(new)
        pairs = np.stack([first[a], second[b]], 1)
        if not len(pairs):
            return None
        sizes, both = np.array([len(s) for s in sets]), _shared(sets, pairs)
        linked = pairs[both >= threshold * (sizes[pairs[:, 0]] + sizes[pairs[:, 1]] - both) - 1e-9]
        if not len(linked):
            return None
        links = np.bincount(linked.ravel(), minlength=len(docs))
        label = docs.copy()
        while True:  # the smallest document that each is linked with in this group
            old = label.copy()
            np.minimum.at(label, linked[:, 0], old[linked[:, 1]])
            np.minimum.at(label, linked[:, 1], label[linked[:, 0]])
            if (label == old).all():
                break
        has = links > 0
        return pa.table({"a": docs[has], "b": label[has], "links": links[has]})

    return run


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, length: int = 5, recall: float = 0.999, trees: int = TREES
) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies``: one row per row of ``docs``.

    Two texts are linked if their sets of ``length``-word shingles have a
    Jaccard similarity of ``threshold`` or more.  ``class_id`` is the smallest
    ``doc_id`` that a document is linked with, also over others.  ``n_links``
    counts the other texts it is linked with, and ``n_copies`` the documents
    with the same words, itself included.  A text with fewer words than
    ``length`` is one shingle.  Null texts and texts without words are in a
    class of their own.  Words are parted by ASCII white space.  Shingles are
    compared by 32-bit hashes.  Rows that share a ``doc_id`` count as one
    document, also if their texts differ.
    """
    checkpoint_root(docs.sparkSession)
    prefix = matched_prefix(threshold, recall, trees)
    signed = signatures(docs, length, prefix, trees).checkpoint()
    texts = signed.groupBy("content").agg(F.min("doc_id").alias("rep"), F.count("*").alias("n_copies"), F.any_value("prefixes").alias("prefixes"))
    texts = texts.checkpoint()
    places = texts.select("rep", "prefixes", F.posexplode("prefixes").alias("tree", "label"))
    meeting = places.groupBy("tree", "label").agg(F.count("*").alias("n")).where("n > 1")
    # Blocks are dealt by hash, and each block of a group meets each other block once.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    joined = places.join(meeting, ["tree", "label"]).select(
        "rep", "tree", "label", F.array_join(F.transform("prefixes", lambda p: F.lpad(F.hex(p), 16, "0")), "").alias("labels"),
        F.pmod(F.xxhash64("rep"), blocks).cast("int").alias("block"), blocks.alias("blocks"),
    )
    dealt = joined.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "rep", "tree", "label", F.unhex("labels").alias("labels"), "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )
    keys = ["tree", "label", "one", "two"]
    needed = map_groups(
        dealt, keys, _needed, "rep bigint, tree int, label bigint, labels binary, block int, one int, two int"
    ).checkpoint()

    def sets(texts: pa.Array):
        data, offsets = raw_texts(texts)
        out = []
        for a, b in portions(offsets):
            hashes, at, _ = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
            out += [np.unique((hashes[i:j] >> U(32)).astype(np.uint32)).tobytes() for i, j in zip(at, at[1:])]
        return [pa.array(out, pa.binary())]

    wanted = needed.select(F.col("rep").alias("doc_id")).distinct()
    bodies = docs.select("doc_id", quoted("text").alias("text")).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    bodies = with_text_results(bodies, text_udf(sets, "shingles binary"), "shingles binary").drop("text")
    compared = needed.join(bodies, needed.rep == bodies.doc_id).drop("doc_id")
    links = map_groups(compared, keys, _compare(threshold), "a bigint, b bigint, links bigint").checkpoint()
    classes = connected(links)
    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("n_links"))
    labelled = texts.drop("prefixes").join(counts, "rep", "left").join(classes, F.col("rep") == F.col("node"), "left").select(
        "content", F.coalesce("label", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "n_copies"
    )
    return signed.select("doc_id", "content").join(labelled, "content").drop("content")
