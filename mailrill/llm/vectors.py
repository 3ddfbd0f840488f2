"""Comparing vectors with each other in blocks: shared by the search and the mining of hard negatives."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of either side that one task compares with each other.
BLOCK_ROWS = 8192


def usable_vectors(vectors: DataFrame, *further: str) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) and ``further`` columns of the rows that can be compared.

    Rows without an id or a vector, or with a null or non-finite component,
    are left out. Of rows with the same id one stays, the smallest.
    """
    vector = F.col("embedding").cast("array<double>")
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("embedding"), *further).filter(F.col("vec_id").isNotNull() & ~unfit)
    return rows.groupBy("vec_id").agg(F.min(F.struct("embedding", *further)).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    rows = np.zeros((len(vectors), width))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def width(*tables: pa.Table) -> int:
    """Components of the longest vector."""
    return max(max(t["embedding"].combine_chunks().value_lengths().to_pylist(), default=0) for t in tables)


def compare_in_blocks(
    queries: DataFrame, candidates: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``compare`` for blocks of ``queries`` with blocks of ``candidates``, so that all rows of the same ``part`` meet.

    Both have ``vec_id`` and ``part``. However many rows a part has, a task gets
    about ``BLOCK_ROWS`` of each side at most. Both are read twice.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))

    # One row for each part, whose number the caller sets.
    sizes = F.broadcast(blocks(queries, "query_blocks").join(blocks(candidates, "candidate_blocks"), "part"))
    key = ["part", "query_block", "candidate_block"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))
        placed = rows.join(sizes, "part").withColumns({own: F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")), other: others})
        # New names for columns that both sides may have from the same table.
        return placed.select(*[F.col(c).alias(c) for c in (*rows.columns, own, other)]).groupBy(*key)

    return dealt(queries, "query_block", "candidate_block").cogroup(
        dealt(candidates, "candidate_block", "query_block")
    ).applyInArrow(compare, schema)


def first_of_each(rows: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, with their ``rank`` from 1. Spark drops later ones before the shuffle, too."""
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
