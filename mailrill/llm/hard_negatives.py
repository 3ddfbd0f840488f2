"""Mining hard negatives: rows of another label that are nearly as near to an anchor as its positives.

Vectors count as whole numbers, so every score is exact. An anchor is scored
against all rows by table look-ups instead of multiplications:

* For every eight components, the anchor's table holds the sum of each of the
  256 subsets of them.
* A candidate's components are cut into bit planes. In each plane, the bits of
  eight components are one byte, the index into such a table.
* What is looked up in a plane is the anchor's sum over the components that
  have this bit. Planes are added from the highest on, doubling in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.llm.vectors import compare_in_blocks, first_of_each, matrix, usable_vectors, width
from mailrill.session import new_run_dir

#: Components are multiplied by this and rounded down.
SCALE = 256
#: A negative scores at least this share of the positive, in percent, and no more than the positive.
MIN_PERCENT = 80


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers, with zeros added up to a multiple of eight."""
    return np.pad(np.floor(SCALE * vectors).astype(np.int64), ((0, 0), (0, -vectors.shape[1] % 8)))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: the sum of an anchor's components in a subset of a group of eight."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """``[plane, candidate, group]``: a byte for the bits of eight components; the first plane is the sign's."""
    bits = int(np.maximum(candidates, ~candidates).max(initial=0)).bit_length()
    planes = [(candidates >> k) & 1 for k in range(bits, -1, -1)]
    return np.packbits(np.array(planes, np.uint8).reshape(len(planes), len(candidates), -1, 8), axis=-1, bitorder="little")[..., 0]


def scores_by_look_up(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[candidate, anchor]``: the exact inner products."""

    def of(plane: np.ndarray) -> np.ndarray:
        total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
        for table, subsets in zip(sums, plane.T, strict=True):
            total += table[subsets]
        return total

    scores = -of(planes[0])  # the sign's bit counts as negative
    for plane in planes[1:]:
        scores += scores
        scores += of(plane)
    return scores


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each anchor with its scores of all ``rows``, which are in the order of their ids, and their places by falling score."""
    components = width(anchors, rows)
    numbers = whole_numbers(matrix(rows["embedding"], components))
    for first in range(0, len(anchors), 128):
        some = anchors.slice(first, 128)
        sums = subset_sums(whole_numbers(matrix(some["embedding"], components)))
        scores = np.concatenate([scores_by_look_up(sums, bit_planes(numbers[k : k + 1024])) for k in range(0, len(rows), 1024)])
        for anchor, own in zip(some.drop_columns("embedding").to_pylist(), scores.T, strict=True):
            yield anchor, own, np.argsort(-own, kind="stable")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """Hard negatives for each row of ``vectors`` (vec_id, embedding, label) where ``anchors`` holds.

    An anchor's positives are the ``positives`` highest-scoring other rows of its
    label. For each, the first ``negatives`` rows of other labels that score from
    ``MIN_PERCENT`` of the positive's score up to that score are returned, one
    row each: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Equal scores are ordered by smaller
    ``vec_id``. ``anchors`` is a condition on ``vec_id``. Rows without an id, a
    label or a vector, or with a null or non-finite component, take no part.
    Rows with the same id count as one; a vector shorter than others counts as
    if zeros followed. Scores are exact as long as they fit into 64 bits.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    usable_vectors(vectors.filter("label IS NOT NULL"), "label").withColumn("part", F.lit(0)).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")

    def near(asked: pa.Table, held: pa.Table) -> pa.Table:
        held, found = held.sort_by("vec_id"), []
        ids, labels = held["vec_id"].to_numpy(), np.array(held["label"].to_pylist())
        for anchor, scores, order in _scored(asked, held) if len(held) else ():
            same = order[(labels[order] == anchor["label"]) & (ids[order] != anchor["vec_id"])][:positives]
            found += [(anchor["vec_id"], ids[k], scores[k]) for k in same]
        return pa.table([pa.array([r[k] for r in found], pa.int64()) for k in range(3)], ["anchor_id", "positive_id", "positive_score"])

    def hard(asked: pa.Table, held: pa.Table) -> pa.Table:
        held, found = held.sort_by("vec_id"), []
        ids, labels = held["vec_id"].to_numpy(), np.array(held["label"].to_pylist())
        for anchor, scores, order in _scored(asked, held) if len(held) else ():
            others = order[labels[order] != anchor["label"]]
            falling = -scores[others]
            for positive in anchor["positives"]:
                top = positive["positive_score"]
                first = int(np.searchsorted(falling, -top))
                found += [
                    (anchor["vec_id"], positive["positive_id"], top, ids[k], scores[k])
                    for k in others[first : first + negatives] if 100 * scores[k] >= MIN_PERCENT * top
                ]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([pa.array([r[k] for r in found], pa.int64()) for k in range(5)], names)

    asked = rows.filter(anchors)
    found = compare_in_blocks(asked, rows, near, "anchor_id long, positive_id long, positive_score long")
    chosen = first_of_each(found, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
    chosen = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").write.parquet(f"{folder}/anchors")
    asked = spark.read.parquet(f"{folder}/anchors")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = compare_in_blocks(asked, rows, hard, schema)
    order = [F.desc("negative_score"), F.col("negative_id")]
    return first_of_each(found, ["anchor_id", "positive_id"], order, negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
