"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    For dimension tables whose size is checked at run time; beyond the limit
    Spark plans an ordinary shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_sequential_ids(df: DataFrame, start: int | Column, name: str = "id") -> DataFrame:
    """Adds ``name`` = start, start + 1, ... over the rows of ``df``, without a global sort.

    Rows are numbered within each input partition; a small per-partition
    count table (one row per partition, hence broadcast) supplies each
    partition's offset. ``df`` must produce the same partitions every time it
    is evaluated, as a scan of written files does.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    local = F.col("_mono") - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    return (
        tagged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, start_col + F.col("_off") + local)
        .drop("_pid", "_mono", "_off")
    )


def next_id(log: DataFrame, column: str = "id") -> int:
    """One more than the largest id in ``log`` (1 for an empty log)."""
    row = log.agg(F.max(column).alias("m")).collect()[0]
    return (row["m"] or 0) + 1


def left_join_non_null(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on an equi-key, with NULL-key rows kept out of the shuffle.

    Rows whose key is NULL can match nothing, yet a shuffled join would hash
    all of them to one partition; they bypass the join and get NULL columns.
    """
    keyed = left.filter(F.col(left_key).isNotNull())
    matched = keyed.join(right, keyed[left_key] == right[right_key], "left")
    unkeyed = left.filter(F.col(left_key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    )
    return matched.unionByName(unkeyed)


def with_columns_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Adds columns that are evaluated exactly once per row.

    The optimizer may push a filter below a projection by substituting the
    projected expressions into it, so a filter on a flag derived from a
    parsed JSON body would parse the body again for every reference. Columns
    produced by a generator cannot be substituted that way: the one-element
    ``inline`` below is such a generator and yields exactly one row per input
    row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
