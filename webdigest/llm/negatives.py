"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are dealt into cover trees of bounded size.  One more coordinate gives
all vectors of a tree the same length, so that the distance between an anchor
and a vector tells their inner product.  Each level of a tree halves the radius
within which its centres cover their vectors; distance and radius bound the
scores of a whole node, and nodes outside an anchor's score windows are left
out with all that they hold.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webdigest.llm.grouping import map_groups
from webdigest.session import checkpoint_root

# Vectors in a tree, anchors that visit a tree together, and children of a node.
TREE, BLOCK, CHILDREN = 4096, 2048, 64


class CoverTree:
    """Integer vectors (one a row) with their ids and labels; of rows that share an id, the first counts."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        _, first = np.unique(ids, return_index=True)
        self.ids, self.labels, self.vectors = ids[first], labels[first], vectors[first]
        squares = (self.vectors**2).sum(1)
        self.longest = float(squares.max())
        self.points = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        # By level: each node's centre, radius and parent in the level above, and the members of the leaves.
        self.levels = []
        nodes = [(0, np.arange(len(self.ids)), 0)]
        while nodes:
            radii, members, below = [], [], []
            for at, (centre, rows, _) in enumerate(nodes):
                apart = self._apart(rows, centre)
                radii.append(apart.max())
                children = self._children(rows, apart) if apart.max() > 0 else None
                members.append(rows if children is None else None)
                below += [(c, r, at) for c, r in children or []]
            self.levels.append((np.array([n[0] for n in nodes]), np.array(radii), np.array([n[2] for n in nodes]), members))
            nodes = below

    def _apart(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(1))

    def _children(self, rows: np.ndarray, apart: np.ndarray) -> list[tuple[int, np.ndarray]] | None:
        """Centres that lie over half the radius apart and cover all rows within it; None if it takes too many."""
        half, nearest, owner = apart.max() / 2, apart, np.zeros(len(rows), int)
        centres = [rows[apart.argmin()]]
        while nearest.max() > half:
            if len(centres) == min(CHILDREN, len(rows) // 2):
                return None
            centres.append(rows[nearest.argmax()])
            new = self._apart(rows, centres[-1])
            owner[new < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, new)
        return [(c, rows[owner == i]) for i, c in enumerate(centres) if (owner == i).any()]

    def search(
        self, queries: np.ndarray, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows in each window of each query, ties to smaller ids.

        Windows go from ``low`` to ``high``, both of shape (queries, windows).
        ``allowed(queries, rows)`` tells which pairs count.  Where fewer are
        found the score is -inf.
        """
        best = np.full((*low.shape, k), -np.inf)
        found = np.zeros(best.shape, np.int64)
        # The score that a row must reach to be of use: the window's end, then the k-th best.
        needed, highest = low.copy(), high.max(1)
        both = (queries**2).sum(1)[:, None] + self.longest
        slack = 1e-6 * (1 + np.sqrt(both))
        inside, leaves = np.ones((len(queries), 1), bool), []
        for centres, radii, parents, members in self.levels:
            away = np.sqrt(np.maximum(both - 2 * queries @ self.vectors[centres].T, 0))
            top = (both - np.maximum(away - radii - slack, 0) ** 2) / 2
            bottom = (both - (away + radii + slack) ** 2) / 2
            inside = inside[:, parents] & (top >= needed.min(1)[:, None]) & (bottom <= highest[:, None])
            leaves += [(np.where(inside[:, i], top[:, i], -np.inf), rows) for i, rows in enumerate(members) if rows is not None]
        for top, rows in sorted(leaves, key=lambda leaf: -leaf[0].max()):
            live = np.flatnonzero((top >= needed.min(1)) & (top > -np.inf))
            if not len(live):
                continue
            scores = queries[live] @ self.vectors[rows].T
            scores[~allowed(live, rows)] = -np.inf
            order = np.argsort(-scores, axis=1, kind="stable")
            scores = np.take_along_axis(scores, order, 1)
            for w in range(low.shape[1]):
                at = (scores > high[live, w, None]).sum(1)[:, None] + np.arange(k)
                inner = np.minimum(at, len(rows) - 1)
                new = np.take_along_axis(scores, inner, 1)
                new[(at >= len(rows)) | (new < low[live, w, None])] = -np.inf
                ids = self.ids[rows[np.take_along_axis(order, inner, 1)]]
                new, ids = np.hstack([best[live, w], new]), np.hstack([found[live, w], ids])
                first = np.lexsort((ids, -new))[:, :k]
                best[live, w], found[live, w] = np.take_along_axis(new, first, 1), np.take_along_axis(ids, first, 1)
            needed[live] = np.maximum(low[live], best[live, :, -1])
        return best, found


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(v, np.float64) for v in vectors.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows))))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _dealt(rows: DataFrame, pack: Callable[[pa.Table], object], size: int) -> DataFrame:
    """``part, data``: rows dealt by the hash of their id into parts of about ``size``, each packed into one row."""
    parts = max(1, -(-rows.count() // size))

    def packed(group: pa.Table) -> pa.Table:
        return pa.table({"part": group.column("part")[:1], "data": pa.array([pickle.dumps(pack(group))], pa.binary())})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return map_groups(dealt, ["part"], packed, "part int, data binary", order=["id", "label", "vector"])


def _tree(group: pa.Table) -> CoverTree:
    return CoverTree(group.column("id").to_numpy(), group.column("label").to_numpy(), _matrix(group.column("vector")))


def _visit(trees: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, positive_id, positive_score, id, score``: each tree's ``k`` best rows for each anchor's windows.

    ``anchors`` holds ``id, label, vector`` and ``positives`` (id and score of
    each).  A positive's window goes from 80% of its score to all of it;
    without positives there is one window for all scores.
    """

    def pack(group: pa.Table) -> tuple:
        ids = group.column("id").to_numpy()
        _, first = np.unique(ids, return_index=True)
        return ids[first], group.column("label").to_numpy()[first], _matrix(group.column("vector"))[first], [
            [(p["id"], p["score"]) for p in group.column("positives")[i].as_py() or []] for i in first.tolist()
        ]

    blocks = _dealt(anchors, pack, BLOCK).select(F.col("part").alias("block"), F.col("data").alias("anchors"))
    blocks = blocks.checkpoint()
    count = max(blocks.count(), 1)
    # Each block of anchors visits each tree.
    visits = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).join(blocks, "block")

    def search(batches):
        for batch in batches:
            for data, anchors in zip(batch.column("data"), batch.column("anchors")):
                tree, (ids, labels, vectors, positives) = pickle.loads(data.as_py()), pickle.loads(anchors.as_py())
                width = tree.vectors.shape[1]
                # Components beyond the shorter of two vectors add nothing.
                fitted = np.zeros((len(ids), width))
                fitted[:, : min(width, vectors.shape[1])] = vectors[:, :width]
                windows = 1 if same_label else max(1, *map(len, positives))
                low, high = np.full((2, len(ids), windows), np.inf)
                if same_label:
                    low[:] = -np.inf
                else:
                    high[:] = -np.inf
                    for i, some in enumerate(positives):
                        for w, (_, score) in enumerate(some):
                            low[i, w], high[i, w] = -(-4 * score // 5), score

                def allowed(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
                    same = labels[queries][:, None] == tree.labels[rows]
                    return same & (ids[queries][:, None] != tree.ids[rows]) if same_label else ~same

                scores, found = tree.search(fitted, allowed, low, high, k)
                i, w, at = np.nonzero(scores > -np.inf)
                of = [(None, None) if same_label else positives[a][b] for a, b in zip(i.tolist(), w.tolist())]
                columns = [ids[i], [p[0] for p in of], [p[1] for p in of], found[i, w, at], scores[i, w, at].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*"apsid"])

    spread = visits.repartition(F.col("part"), F.col("block")).select("data", "anchors")
    return spread.mapInArrow(search, "a bigint, p bigint, s bigint, i bigint, d bigint").toDF(
        "anchor_id", "positive_id", "positive_score", "id", "score"
    )


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, label, embedding``.  An anchor's positives are
    the ``k`` other rows of its label with the highest inner product.  Its
    negatives for a positive are the ``k`` best rows of other labels that
    score at least 80% of the positive and not more than it.  Ties go to
    smaller ids; where fewer rows qualify, all are returned.

    Components count as ``floor(scale * x)``; scores are exact while they stay
    below 2**53.  Rows without an id, a label or a vector, and those with a
    null, infinite or NaN component take no part.  Of rows that share an id,
    the one with the smallest label counts.
    """
    checkpoint_root(vectors.sparkSession)
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite
    whole = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), x.cast("array<double>").alias("vector"),
    )

    def scaled(batches):
        for batch in batches:
            data = [np.floor(scale * np.array(v, np.float64)).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(data, pa.binary())], batch.schema.names)

    whole = whole.mapInArrow(scaled, "id bigint, label bigint, is_anchor boolean, vector binary")
    trees = _dealt(whole.drop("is_anchor"), _tree, TREE).checkpoint()
    anchors = whole.where("is_anchor").drop("is_anchor")

    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    by_score = [F.desc("score"), F.col("id")]
    positives = _visit(trees, anchors.withColumn("positives", none), True, k)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))
    positives = positives.withColumn("rank", place).where(F.col("rank") <= k)
    positives = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))

    negatives = _visit(trees, anchors.join(positives, "id"), False, k)
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*by_score))
    return negatives.withColumn("rank", place).where(F.col("rank") <= k).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
