"""Running values over the ordered rows of each key, however many rows a key has.

A window over a key sorts all of its rows in one task. Here the rows are
sorted by key and order over the whole cluster, so a key with a third of all
rows spreads over many stretches of the sorted order. Each stretch is windowed
by itself, and only what earlier stretches add up to is carried over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(
    rows: DataFrame, key: str, order: Column, value: Column, combine: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column], path: str,
) -> DataFrame:
    """``rows`` with ``before``: ``combine`` of ``value`` over the key's rows that come earlier, NULL if there are none.

    ``order`` is a whole number; rows with the same one do not count for each
    other. ``combine`` is an aggregate that can be applied to its own results
    (a sum, a minimum), and ``merge`` does the same for two of them, where
    either may be NULL. The sorted rows are written to ``path``.
    """
    spark = rows.sparkSession
    ordered = rows.withColumns({"_order": order, "_value": value}).repartitionByRange(key, "_order")
    ordered.withColumn("_stretch", F.spark_partition_id()).write.parquet(path)
    ordered = spark.read.parquet(path)

    # Only the first and the last key of a stretch can have rows in another one: two for each task at most.
    ends = ordered.groupBy("_stretch").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    ends = ends.select(F.explode(F.array("first", "last")).alias(key)).distinct()
    parts = ordered.join(F.broadcast(ends), key, "left_semi").groupBy(key, "_stretch").agg(combine(F.col("_value")).alias("_part"))
    stretches = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select(key, "_stretch", combine(F.col("_part")).over(stretches).alias("_earlier")).filter("_earlier IS NOT NULL")

    within = Window.partitionBy("_stretch", key).orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    running = ordered.withColumn("_within", combine(F.col("_value")).over(within))
    return running.join(F.broadcast(earlier), [key, "_stretch"], "left").select(
        *rows.columns, merge(F.col("_earlier"), F.col("_within")).alias("before")
    )


def running_minimum(rows: DataFrame, key: str, order: Column, value: Column, path: str) -> DataFrame:
    """``rows`` with ``before``, the least ``value`` of the key's earlier rows."""
    return with_running(rows, key, order, value, F.min, F.least, path)


def running_sum(rows: DataFrame, key: str, order: Column, value: Column, path: str) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over the key's earlier rows; 0 if there are none."""

    def add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return with_running(rows, key, order, value, F.sum, add, path)
