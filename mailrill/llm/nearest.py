"""Approximate nearest neighbours by largest inner product, with learned partitions.

The partitions are learned from a bounded sample:

1. Each sampled vector is linked to its nearest ones. This graph is halved
   again and again into equal parts with few links between them.
2. A linear classifier learns in which parts the neighbours of a vector lie.
3. Vectors held back from the classifier tell how many of the most probable
   parts a query must visit for ``TARGET_RECALL`` of its neighbours.

Every row is then indexed under its most probable part, and a query is compared
in full precision with all rows of the parts that it visits. Where vectors form
clusters, these are few; vectors without any structure need most of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.llm.vectors import compare_in_blocks, first_of_each, matrix, usable_vectors, width
from mailrill.session import new_run_dir

#: Vectors that the partitions are learned from, at most.
SAMPLE_ROWS = 10_000
#: The neighbour graph is halved so many times.
HALVINGS = 5
GRAPH_NEIGHBOURS = 20
TARGET_RECALL = 0.96


@dataclass
class Partitions:
    """Weights of the classifier (with one for the constant at the end), and how many parts a query visits."""

    weights: np.ndarray
    visits: int


def _graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    found = []
    for first in range(0, len(x), 250):  # keeps the scores of a block small
        scores = x[first : first + 250] @ x.T
        scores[np.arange(len(scores)), np.arange(first, first + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())  # not a view of the whole block
    return np.concatenate(found)


def _halved(a: np.ndarray, b: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Which nodes of a graph with the links a-b are in its upper half: those beyond the median of its slowest wave."""
    scale = 1 / np.sqrt(np.bincount(a, minlength=size) + 1e-9)
    still = (1 / scale) / np.linalg.norm(1 / scale)
    wave = rng.normal(size=size)
    for _ in range(100):
        wave = wave + scale * np.bincount(a, (scale * wave)[b], size)
        wave -= still * (still @ wave)
        wave /= np.linalg.norm(wave) + 1e-300
    upper = np.zeros(size, bool)
    upper[np.argsort(scale * wave, kind="stable")[size // 2 :]] = True
    return upper


def _balanced_parts(neighbours: np.ndarray) -> np.ndarray:
    """The part of each node, after halving the graph ``HALVINGS`` times."""
    rng = np.random.default_rng(0)
    size = len(neighbours)
    a, b = np.repeat(np.arange(size), neighbours.shape[1]), neighbours.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part = np.zeros(size, np.int64)
    for _ in range(HALVINGS):
        upper = np.zeros(size, bool)
        for p in np.unique(part):
            nodes = np.flatnonzero(part == p)
            place = np.full(size, -1)
            place[nodes] = np.arange(len(nodes))
            inside = (place[a] >= 0) & (place[b] >= 0)
            upper[nodes] = _halved(place[a[inside]], place[b[inside]], len(nodes), rng)
        part = 2 * part + upper
    return part


def _probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = x @ weights[:-1] + weights[-1]
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _fit(x: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights that predict ``shares`` of parts from vectors, by accelerated gradient descent."""
    inputs = np.column_stack([x, np.ones(len(x))])
    step = 2 / (np.linalg.norm(inputs, 2) ** 2 / len(x))
    weights = ahead = np.zeros((inputs.shape[1], shares.shape[1]))
    for k in range(400):
        slope = inputs.T @ (_probabilities(x, ahead) - shares) / len(x) + 1e-5 * ahead
        before, weights = weights, ahead - step * slope
        ahead = weights + k / (k + 3) * (weights - before)
    return weights


def learn_partitions(x: np.ndarray) -> Partitions:
    """Partitions from sampled vectors, the rows of ``x``. Fewer than three vectors share one part."""
    count = 1 << HALVINGS
    if len(x) < 3:
        return Partitions(np.zeros((x.shape[1] + 1, count)), 1)
    neighbours = _graph(x, min(GRAPH_NEIGHBOURS, len(x) - 1))
    part = _balanced_parts(neighbours)
    shares = sum(np.eye(count)[part[column]] for column in neighbours.T) / neighbours.shape[1] + np.eye(count)[part]
    held_back = np.arange(len(x)) % 5 == 0
    weights = _fit(x[~held_back], shares[~held_back] / 2)

    probable = _probabilities(x, weights)
    indexed = probable.argmax(axis=1)
    turn = np.argsort(np.argsort(-probable[held_back], axis=1, kind="stable"), axis=1)
    visit = np.take_along_axis(turn, indexed[neighbours[held_back]], axis=1)
    reached = np.cumsum(np.bincount(visit.ravel(), minlength=count)) / visit.size
    return Partitions(weights, int(np.searchsorted(reached, TARGET_RECALL)) + 1)


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All inner products, each summed in the order of the components, so that equal vectors score the same."""
    scores = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T, strict=True):
        scores += np.multiply.outer(a, b)
    return scores


def _parts(partitions: Partitions) -> Column:
    """The parts that a query visits, most probable first; its own is the first."""
    weights, visits = partitions.weights, partitions.visits

    @F.pandas_udf("array<int>")
    def parts(vectors: pd.Series) -> pd.Series:
        x = matrix(pa.chunked_array([pa.array(vectors, pa.list_(pa.float64()))]), len(weights) - 1)
        order = np.argsort(-_probabilities(x, weights), axis=1, kind="stable")
        return pd.Series(list(order[:, :visits].astype(np.int32)))

    return parts("embedding")


def find_nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of all other rows for each row of ``vectors`` (vec_id, embedding) where ``queries`` holds.

    One row per query and neighbour: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product. Equal scores are ranked by
    smaller ``vec_id``. ``queries`` is a condition on ``vec_id``. Rows without
    an id, and vectors that are null, zero, or have a null or non-finite
    component, take no part. Rows with the same id count as one; a vector
    shorter than others counts as if zeros followed.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "nearest")
    usable_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0)).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    partitions = learn_partitions(matrix(sample["embedding"], size))
    rows.withColumn("parts", _parts(partitions)).write.parquet(f"{folder}/indexed")
    indexed = spark.read.parquet(f"{folder}/indexed")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("vec_id")
        ids, components = held["vec_id"].to_numpy(), width(asked, held)
        y, found = matrix(held["embedding"], components), []
        for first in range(0, len(asked) if len(held) else 0, 64):
            some = asked.slice(first, 64)
            for query, scores in zip(some["vec_id"].to_pylist(), inner_products(matrix(some["embedding"], components), y), strict=True):
                scores[ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                good = np.flatnonzero((scores >= least) & (scores > -np.inf))
                best = good[np.argsort(-scores[good], kind="stable")][:k]
                found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    asked = indexed.filter(queries).select("vec_id", "embedding", F.explode("parts").alias("part"))
    held = indexed.select("vec_id", "embedding", F.col("parts")[0].alias("part"))
    found = compare_in_blocks(asked, held, search, "query_id long, vec_id long, score double")
    return first_of_each(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
