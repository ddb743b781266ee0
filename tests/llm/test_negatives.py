"""Hard negatives against scoring every pair in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitpulse.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long, place int"


def _expected(rows, n_positives=5, n_negatives=10):
    known = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, label, vector, *_ in rows
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for a, label, vector in known:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, lab, v in known if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:n_positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found += [(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fitting[:n_negatives], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with copies, so that scores tie and the bounds pass rows over."""
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(8)]
    vectors = [[np.float32(x + rng.gauss(0, 0.05)).item() for x in rng.choice(centres)] for _ in range(700)]
    found = [(i, rng.randrange(4), v if i % 5 else vectors[0], 1, 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.5], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 6]
    return found + [(1000 + i, i % 4, v, 1, 2) for i, v in enumerate(odd)] + [(None, 1, vectors[1], 1, 2), (2000, None, vectors[1], 1, 2)]


@pytest.mark.parametrize("block, group, sliced", [(1024, 65_536, 4_000_000), (7, 20, 100)])
def test_negatives_match_all_pairs(spark, rows, monkeypatch, block, group, sliced):
    for name, value in {"BLOCK": block, "GROUP": group, "SLICE": sliced}.items():
        monkeypatch.setattr(negatives, name, value)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_pass_rows_over(monkeypatch):
    rng = np.random.default_rng(2)
    anchors = np.round(rng.normal(0, 1, 32) * 100 + rng.normal(0, 2, (50, 32))).astype(np.int64)
    parent, edge = negatives.spanning_tree(anchors)
    assert parent[0] == -1 and all(p < i for i, p in enumerate(parent))
    rows = np.round(rng.normal(0, 100, (4000, 32))).astype(np.int64)
    scored = []
    plain = negatives.products
    monkeypatch.setattr(negatives, "products", lambda a, b: scored.append(len(a) * len(b)) or plain(a, b))
    low, high = np.full((50, 1), -(2**62)), np.full((50, 1), 2**62)
    tree = negatives.Tree(np.arange(50), np.zeros(50, int), anchors, parent, edge, low, high, False, 3)
    for start in range(0, 4000, 500):
        tree.feed(np.arange(start, start + 500) + 100, np.ones(500, int), rows[start : start + 500])
    anchor, _, score, _ = tree.settle()
    exact = plain(anchors, rows)
    assert all(sorted(score[anchor == i])[::-1] == sorted(exact[i])[:-4:-1] for i in range(50))
    assert sum(scored) < exact.size / 2


def test_products_are_exact_for_large_steps():
    a = np.array([[2**28, 2**28 - 1, 3]])
    assert negatives.products(a, a)[0, 0] == 2**56 + (2**28 - 1) ** 2 + 9
