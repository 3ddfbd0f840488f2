"""Nearest neighbours and hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailrill.llm import vectors
from mailrill.llm.hard_negatives import bit_planes, mine_hard_negatives, scores_by_look_up, subset_sums
from mailrill.llm.nearest import find_nearest

SCHEMA = "vec_id long, embedding array<float>, label int, part string, score int"


def clusters(size: int, groups: int, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 16))
    rows = centres[rng.integers(groups, size=size)] + 0.3 * rng.normal(size=(size, 16))
    return [(k, [float(np.float32(x)) for x in row], int(rng.integers(3)), "x", 0) for k, row in enumerate(rows)]


def odd_rows(rows: list[tuple]) -> list[tuple]:
    """``rows`` with a third of them equal, and rows that take no part or repeat."""
    equal = [(k, rows[0][1] if k % 3 == 0 else v, *rest) for k, v, *rest in rows]
    unfit = [None, [None] * 16, [math.nan] * 16, [1.0] * 15 + [math.inf]]
    return equal + equal[:5] + [(-1 - k, v, 1, "x", 0) for k, v in enumerate(unfit)] + [(None, rows[0][1], 1, "x", 0), (9000, [2.0, 1.0], 1, "x", 0)]


def usable(rows: list[tuple]) -> dict[int, tuple]:
    """Vectors, filled up with zeros, and labels by id."""
    fit = {r[0]: r for r in rows if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    return {k: (r[1] + [0.0] * (16 - len(r[1])), r[2]) for k, r in fit.items()}


def inner_product(a: list[float], b: list[float]) -> float:
    total = 0.0  # sum() would round in another way
    for x, y in zip(a, b, strict=True):
        total += x * y
    return total


def nearest_by_all_pairs(rows: list[tuple], every: int, k: int) -> dict[int, list[tuple]]:
    known = {i: v for i, (v, _) in usable(rows).items() if any(v)}
    found = {}
    for q in (i for i in known if i % every == 0):
        scored = [(-inner_product(known[q], v), i) for i, v in known.items() if i != q]
        found[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return found


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 100)


def test_nearest_reach_most_true_neighbours(spark, small_blocks):
    rows = clusters(2000, groups=20)
    expected = nearest_by_all_pairs(rows, 20, 10)
    found = find_nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect()
    assert len(found) == len(expected) * 10
    hits = sum((r.vec_id, r.score) in expected[r.query_id] for r in found)
    assert hits >= 0.9 * len(found)


def test_nearest_of_equal_repeated_and_unfit_vectors(spark, small_blocks):
    rows = odd_rows(clusters(300, groups=2)) + [(8000, [0.0] * 16, 1, "x", 0)]
    expected = nearest_by_all_pairs(rows, 20, 5)
    found = find_nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5).collect()
    by_query = {q: [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in expected}
    assert {r.query_id for r in found} == set(expected)
    # Equal vectors share a part, so a query among them finds exactly the right ones.
    assert all(by_query[q] == expected[q] for q in expected if q % 60 == 0)
    assert {r["rank"] for r in found} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("size", [0, 1, 2, 4])
def test_nearest_in_tiny_tables(spark, size):
    rows = clusters(4, groups=1)[:size]
    found = find_nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") >= 0, k=20).collect()
    assert len(found) <= size * (size - 1)
    assert (len(found) > 0) == (size > 1)


def test_look_ups_give_inner_products():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-300, 300, (20, 24)), rng.integers(-70_000, 5, (30, 24))
    assert (scores_by_look_up(subset_sums(a), bit_planes(b)) == b @ a.T).all()
    assert (scores_by_look_up(subset_sums(a), bit_planes(b * 0)) == 0).all()


def negatives_by_all_pairs(rows: list[tuple], every: int) -> set[tuple]:
    known = {i: ([math.floor(256 * x) for x in v], label) for i, (v, label) in usable(rows).items() if label is not None}
    found = set()
    for a in (i for i in known if i % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(known[a][0], v, strict=True)), i) for i, (v, _) in known.items() if i != a)
        same = [(i, -s) for s, i in scored if known[i][1] == known[a][1]][:5]
        for positive, top in same:
            hard = [(i, -s) for s, i in scored if known[i][1] != known[a][1] and 80 * top <= -100 * s <= 100 * top][:5]
            found |= {(a, positive, k, i, top, s) for k, (i, s) in enumerate(hard, 1)}
    return found


def test_hard_negatives_equal_all_pairs(spark, small_blocks):
    rows = odd_rows(clusters(500, groups=3)) + [(7000, [1.0] * 16, None, "x", 0)]
    found = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 25 == 0).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == negatives_by_all_pairs(rows, 25)


def test_no_hard_negatives_without_rows_or_other_labels(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0], 1, "x", 0) for k in range(4)], SCHEMA)
    assert mine_hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
