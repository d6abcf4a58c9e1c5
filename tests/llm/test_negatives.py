"""Hard negatives against a full comparison, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from webdigest.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector string"


def compare_all(rows, k=5):
    usable = [
        r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[1])
    ]
    usable = list({r[0]: r for r in sorted(usable, key=lambda r: (r[0], r[2]), reverse=True)}.values())
    width = max(len(r[1]) for r in usable)
    vectors = {r[0]: np.array([math.floor(256 * x) for x in r[1]] + [0] * (width - len(r[1]))) for r in usable}
    labels = {r[0]: r[2] for r in usable}
    out = set()
    for anchor in [i for i in vectors if i % 10 == 0]:
        order = sorted((-int(v @ vectors[anchor]), i) for i, v in vectors.items() if i != anchor)
        for p, positive in [x for x in order if labels[x[1]] == labels[anchor]][:k]:
            window = [(s, i) for s, i in order if labels[i] != labels[anchor] and 80 * -p <= 100 * -s <= 100 * -p][:k]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(window, 1)}
    return out


def made_up(clustered):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * (4 if clustered else 0)
    vectors = centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8)) * (0.1 if clustered else 1)
    vectors = vectors.astype(np.float32).tolist()
    rows = [(i, v, int(label), "x", "x") for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 4, 700)))]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 8, [1.0, 2.0]]
    rows += [(1000 + 5 * i, v, 1, "x", "x") for i, v in enumerate(odd)]
    # Ties, a row without an id, one without a label, an id on two rows, and a repeated row.
    rows += [(2000 + i, vectors[0], i % 3, "x", "x") for i in range(30)]
    return [*rows, (None, vectors[1], 1, "x", "x"), (3000, vectors[1], None, "x", "x"), (10, vectors[2], 9, "x", "x"), rows[20]]


@pytest.mark.parametrize("clustered", [False, True])
@pytest.mark.parametrize("size", [4096, 100])
def test_all_pairs(spark, monkeypatch, clustered, size):
    monkeypatch.setattr(negatives, "TREE", size)
    monkeypatch.setattr(negatives, "BLOCK", size // 4)
    rows = made_up(clustered)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == compare_all(rows)


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_tree_leaves_far_nodes_out():
    rng = np.random.default_rng(1)
    vectors = np.floor(np.repeat(rng.normal(size=(40, 16)) * 5000, 100, 0) + rng.normal(size=(4000, 16)) * 20)
    tree = negatives.CoverTree(np.arange(4000), np.zeros(4000, int), vectors)
    seen = []

    def allowed(queries, rows):
        seen.append(len(rows))
        return np.ones((len(queries), len(rows)), bool)

    query = vectors[:1]
    best, found = tree.search(query, allowed, np.full((1, 1), -np.inf), np.full((1, 1), np.inf), 5)
    scores = vectors @ query[0]
    order = np.lexsort((np.arange(4000), -scores))[:5]
    assert found[0, 0].tolist() == order.tolist() and best[0, 0].tolist() == scores[order].tolist()
    assert sum(seen) < 1000
