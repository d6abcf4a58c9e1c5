"""Exact search for the vectors with the highest inner product, in M-trees.

Vectors are dealt into trees of bounded size.  One more coordinate gives all
vectors of a tree the same length; then the highest inner product is the
smallest distance, and distances obey the triangle inequality.  A node keeps
its centre, covering radius and distance from its parent's centre, which rule
out most nodes and vectors before their own distance is computed.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webdigest.llm.grouping import map_groups

# Vectors in a tree, vectors or nodes in a node, and queries that visit a tree together.
TREE, PAGE, BLOCK = 4096, 256, 1024


@dataclass
class Node:
    """A ball around ``centre``. ``rows`` are the members of a leaf; ``apart`` how far members or children lie from the centre."""

    centre: np.ndarray
    radius: float
    apart: np.ndarray
    rows: np.ndarray | None = None
    children: list = field(default_factory=list)


class MTree:
    """Integer vectors (one a row) under their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        squares = (self.vectors**2).sum(1)
        self.longest = float(squares.max())
        self.points = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        self.root = self._node(np.arange(len(ids)), self.points.mean(0))

    def _node(self, rows: np.ndarray, centre: np.ndarray) -> Node:
        apart = np.sqrt(((self.points[rows] - centre) ** 2).sum(1))
        radius = float(apart.max())
        if len(rows) <= PAGE or apart.min() == radius == 0:
            return Node(centre, radius, apart, rows=rows)
        # Rows evenly spread by distance from the centre attract the others.
        count = min(PAGE, -(-len(rows) // PAGE) * 2)
        seeds = self.points[rows[np.argsort(apart, kind="stable")[np.linspace(0, len(rows) - 1, count).astype(int)]]]
        near = ((seeds**2).sum(1) - 2 * self.points[rows] @ seeds.T).argmin(1)
        if (near == near[0]).all():  # nothing to tell them apart by: cut them into pages
            near = np.arange(len(rows)) // PAGE
        groups = [rows[near == i] for i in np.unique(near)]
        children = [self._node(g, self.points[g].mean(0)) for g in groups]
        return Node(centre, radius, np.array([np.sqrt(((c.centre - centre) ** 2).sum()) for c in children]), children=children)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows but its own for each query, ties to smaller ids; nearest nodes first.

        All queries descend together, each only into the nodes that its bounds
        leave open.  Rows below the score that a query ``needed`` from the start
        may be missing; places without a row have the score -inf.
        """
        both = (queries**2).sum(1) + self.longest
        slack = 1e-6 * (1 + np.sqrt(both))
        best, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        needed = needed.copy()

        def reach(at: np.ndarray) -> np.ndarray:
            """The distance within which a row is of use to these queries."""
            return np.sqrt(np.maximum(both[at] - 2 * needed[at], 0)) + slack[at]

        def away(at: np.ndarray, centres: np.ndarray) -> np.ndarray:
            inner = queries[at] @ centres[:, :-1].T
            return np.sqrt(np.maximum(both[at, None] - self.longest + (centres**2).sum(1) - 2 * inner, 0))

        everyone = np.arange(len(queries))
        start = away(everyone, self.root.centre[None])[:, 0]
        queue, pushed = [(0.0, 0, everyone, start, self.root)], 0
        while queue:
            _, _, at, distance, node = heapq.heappop(queue)
            open_ = distance - node.radius <= reach(at)
            at, distance = at[open_], distance[open_]
            if not len(at):
                continue
            # What the triangle inequality says before any distance is computed.
            close, limit = np.abs(node.apart - distance[:, None]), reach(at)[:, None]
            if node.rows is None:
                radii = np.array([child.radius for child in node.children])
                some = np.flatnonzero((close - radii <= limit).any(0))
                if not len(some):
                    continue
                distances = away(at, np.array([node.children[i].centre for i in some]))
                inside = (distances - radii[some] <= limit) & (close[:, some] - radii[some] <= limit)
                for column, i in enumerate(some.tolist()):
                    if (chosen := inside[:, column]).any():
                        pushed += 1
                        nearest = float((distances[chosen, column] - radii[i]).min())
                        heapq.heappush(queue, (nearest, pushed, at[chosen], distances[chosen, column], node.children[i]))
                continue
            rows = node.rows[(close <= limit).any(0)]
            scores = queries[at] @ self.vectors[rows].T
            scores[own[at][:, None] == self.ids[rows]] = -np.inf
            useful = (scores >= needed[at][:, None]) & (scores > -np.inf)
            better = np.flatnonzero(useful.any(1))
            at = at[better]
            scores = np.hstack([best[at], np.where(useful[better], scores[better], -np.inf)])
            ids = np.hstack([found[at], np.broadcast_to(self.ids[rows], (len(at), len(rows)))])
            first = np.lexsort((ids, -scores))[:, :k]
            best[at], found[at] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)
            needed[at] = np.maximum(needed[at], best[at, -1])
        return best, found


def _matrix(group: pa.Table) -> np.ndarray:
    """The vectors of a group as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(v, np.float64) for v in group.column("vector").to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows))))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _packed(rows: DataFrame, make, size: int) -> DataFrame:
    """``part, data``: rows dealt by hash into parts of about ``size``, each part as what ``make(ids, vectors)`` gives."""
    parts = max(1, -(-rows.count() // size))

    def pack(group: pa.Table) -> pa.Table:
        data = pickle.dumps(make(group.column("id").to_numpy(), _matrix(group)))
        return pa.table({"part": group.column("part")[:1], "data": pa.array([data], pa.binary())})

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return map_groups(dealt, ["part"], pack, "part int, data binary")


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product for each query, itself left out.

    Components count as ``floor(scale * x)``; scores are exact while they stay
    below 2**53.  Ties go to the smaller id; with fewer than ``k`` other rows
    all are returned.  Vectors that are null or hold a null, infinite or NaN
    component take no part, neither do rows without an id.
    """
    x = F.col("embedding")
    usable = x.isNotNull() & F.col("vec_id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").alias("id"), is_query.alias("is_query"), x.cast("array<double>").alias("vector")
    )

    def scaled(batches):
        for batch in batches:
            data = [np.floor(scale * np.array(v)).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("is_query"), pa.array(data, pa.binary())], ["id", "is_query", "vector"])

    whole = whole.mapInArrow(scaled, "id bigint, is_query boolean, vector binary")
    trees = _packed(whole.drop("is_query"), MTree, TREE)
    blocks = _packed(whole.where("is_query").drop("is_query"), lambda ids, rows: (ids, rows), BLOCK)
    # Each block of queries visits each tree.
    count = blocks.count()
    visits = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))).join(
        blocks.select(F.col("part").alias("block"), F.col("data").alias("queries")), "block"
    )

    def search(batches):
        # The k-th best score of each query of a block so far, which later trees must reach.
        reached: dict[int, np.ndarray] = {}
        for batch in batches:
            for data, block, queries in zip(batch.column("data"), batch.column("block").to_pylist(), batch.column("queries")):
                tree, (ids, rows) = pickle.loads(data.as_py()), pickle.loads(queries.as_py())
                width = tree.vectors.shape[1]
                # Components beyond the shorter of two vectors add nothing.
                fitted = np.zeros((len(rows), width))
                fitted[:, : min(width, rows.shape[1])] = rows[:, :width]
                needed = reached.setdefault(block, np.full(len(ids), -np.inf))
                scores, found = tree.search(fitted, ids, k, needed)
                np.maximum(needed, scores[:, -1], out=needed)
                q, at = np.nonzero(scores > -np.inf)
                columns = [ids[q], found[q, at], scores[q, at].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    spread = visits.repartition(F.col("part"), F.col("block")).select("data", "block", "queries")
    found = spread.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
