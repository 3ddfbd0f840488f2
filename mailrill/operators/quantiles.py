"""Exact nearest-rank percentiles per group without sorting a whole group in one task.

The q-th nearest-rank percentile of n values is the k-th smallest value,
k = max(1, ceil(q * n)). Sorting each group with a window would put a hot
group (one category may hold a third of all rows) into a single task, and
``percentile_disc`` keeps every distinct value of a group in memory. Instead:

1. One aggregate per group gives n and, from ``percentile_approx``, a value
   bracket around each target rank (the sketch bounds rank error by
   n / accuracy, so a bracket of a few times that width contains rank k).
2. A second pass counts the values below each bracket and keeps only the
   values inside it, a small fraction of the group.
3. Only those values are ranked, each distinct one once with its count, so
   that a value shared by most rows of a group is still one row. The one whose
   ranks include k - below is the answer.

What a pass finds out about the groups is written once. Up to ``BROADCAST_GROUPS``
groups, it is sent to the values, which are then never shuffled by group.

A bracket that missed its rank (which the sketch's guarantee rules out, but a
correct result must not depend on it) is recomputed for that group over the
full range.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailrill.operators.util import broadcast_if_small
from mailrill.session import new_run_dir
from mailrill.sources.sinks import write_parquet

DEFAULT_ACCURACY = 100_000

#: A group's brackets take some hundred bytes.
BROADCAST_GROUPS = 100_000


def _bracket_fractions(q: float, accuracy: int) -> tuple[float | None, float | None]:
    margin = 3.0 / accuracy
    lo = q - margin
    hi = q + margin
    return (lo if lo > 0 else None, hi if hi < 1 else None)


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: dict[str, float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per group with non-NULL values: keys, ``n`` and one column per percentile.

    ``percentiles`` maps output column names to fractions in (0, 1]. NULL
    values are ignored; group keys may be NULL (NULL is its own group).
    """
    keys = list(keys)
    names = list(percentiles)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "percentiles")

    def stored(groups: DataFrame, name: str) -> DataFrame:
        return broadcast_if_small(spark.read.parquet(write_parquet(groups, f"{folder}/{name}")), BROADCAST_GROUPS)

    # Group keys are compared null-safely by carrying them in one struct.
    vals = vals.select(F.struct(*keys).alias("_g"), "_v")

    fractions = []
    for name in names:
        lo, hi = _bracket_fractions(percentiles[name], accuracy)
        fractions.append((name, percentiles[name], lo, hi))
    approx_points = sorted({f for _, _, lo, hi in fractions for f in (lo, hi) if f is not None})

    aggs = [F.count(F.lit(1)).alias("_n")]
    if approx_points:
        aggs.append(F.percentile_approx("_v", approx_points, accuracy).alias("_approx"))
    stats = stored(vals.groupBy("_g").agg(*aggs), "groups")

    point_index = {p: i for i, p in enumerate(approx_points)}
    bracket_cols = []
    for name, q, lo, hi in fractions:
        k = _target_rank(q, "_n")
        lo_v = F.col("_approx")[point_index[lo]] if lo is not None else F.lit(None).cast("double")
        hi_v = F.col("_approx")[point_index[hi]] if hi is not None else F.lit(None).cast("double")
        bracket_cols.append(F.struct(F.lit(name).alias("q"), k.alias("k"), lo_v.alias("lo"), hi_v.alias("hi")))
    brackets = stats.select("_g", "_n", F.array(*bracket_cols).alias("_b"))

    # Second pass: values below and inside each bracket. A bracket that does
    # not contain its rank (the sketch's guarantee rules this out, but the
    # result must not depend on it) is widened to the whole group.
    joined = vals.join(brackets.select("_g", "_b"), "_g", "inner")  # keeps the broadcast of ``stats``
    per_bracket = joined.select(
        "_g",
        F.explode(
            F.transform(
                "_b",
                lambda b: F.struct(
                    b["q"].alias("q"),
                    b["k"].alias("k"),
                    b["lo"].alias("lo"),
                    b["hi"].alias("hi"),
                    _below(b).cast("int").alias("below"),
                    _inside(b).cast("int").alias("inside"),
                ),
            )
        ).alias("x"),
    ).groupBy("_g", "x.q", "x.k", "x.lo", "x.hi").agg(
        F.sum("x.below").alias("below"), F.sum("x.inside").alias("inside")
    )
    holds = (F.col("below") < F.col("k")) & (F.col("k") <= F.col("below") + F.col("inside"))
    repaired = per_bracket.select(
        "_g",
        F.struct(
            "q",
            "k",
            F.when(holds, F.col("lo")).alias("lo"),
            F.when(holds, F.col("hi")).alias("hi"),
            F.when(holds, F.col("below")).otherwise(F.lit(0)).alias("below"),
        ).alias("b"),
    ).groupBy("_g").agg(F.collect_list("b").alias("_b"))
    repaired = stored(repaired, "brackets")

    # Third pass: rank only the values inside the (repaired) brackets.
    inside = vals.join(repaired, "_g", "inner").select(
        "_g", "_v", F.explode(F.filter("_b", lambda b: _inside(b))).alias("b")
    ).select("_g", "_v", F.col("b.q").alias("q"), F.col("b.k").alias("k"), F.col("b.below").alias("below"))
    up_to = Window.partitionBy("_g", "q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = count_ties(inside).withColumn("_last", F.sum("_ties").over(up_to))
    rank = F.col("k") - F.col("below")
    picked = ranked.filter((rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_ties"))).select("_g", "q", "_v")

    wide_result = picked.groupBy("_g").pivot("q", names).agg(F.first("_v"))
    out = stats.select("_g", "_n").join(wide_result, "_g", "left")
    return out.select(*[F.col("_g")[k].alias(k) for k in keys], F.col("_n").alias("n"), *names)


def count_ties(values: DataFrame) -> DataFrame:
    """Equal rows of ``values`` as one row with their number, ``_ties``; combined before the shuffle."""
    return values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("_ties"))


def _below(b) -> Column:
    return b["lo"].isNotNull() & (F.col("_v") < b["lo"])


def _inside(b) -> Column:
    return (b["lo"].isNull() | (F.col("_v") >= b["lo"])) & (b["hi"].isNull() | (F.col("_v") <= b["hi"]))


def _target_rank(q: float, n: str):
    """Rank max(1, ceil(q * n)) in exact integer arithmetic (q as a fraction)."""
    frac = Fraction(q).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    k = F.expr(f"(cast({n} as bigint) * {num} + {den - 1}) div {den}")
    return F.greatest(F.lit(1).cast("long"), k)


def nearest_rank_index(q: float, n: int) -> int:
    """1-based rank of the nearest-rank q-th percentile of n values."""
    frac = Fraction(q).limit_denominator(1_000_000)
    return max(1, -(-(frac.numerator * n) // frac.denominator))
