"""Analytics reports against their reference SQL; approximate ones against exact values with their error bounds."""

from __future__ import annotations

import math

import pytest

from mailrill.plans import reports
from mailrill.plans import reports_sql as sql
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (reports.dedupe_email_events, sql.DEDUPE_EMAIL_EVENTS_SQL),
    (reports.email_lifecycle, sql.EMAIL_LIFECYCLE_SQL),
    (reports.delivery_funnel_by_category_day, sql.DELIVERY_FUNNEL_BY_CATEGORY_DAY_SQL),
    (reports.user_engagement_summary, sql.USER_ENGAGEMENT_SUMMARY_SQL),
    (reports.time_to_open_percentiles, sql.TIME_TO_OPEN_PERCENTILES_SQL),
    (reports.event_ingest_latency, sql.EVENT_INGEST_LATENCY_SQL),
    (reports.late_events, sql.LATE_EVENTS_SQL),
    (reports.orphan_events, sql.ORPHAN_EVENTS_SQL),
    (reports.emails_without_events, sql.EMAILS_WITHOUT_EVENTS_SQL),
    (reports.top_emails_by_events, sql.TOP_EMAILS_BY_EVENTS_SQL),
    (reports.queue_status_distribution, sql.QUEUE_STATUS_DISTRIBUTION_SQL),
    (reports.events_per_email_histogram, sql.EVENTS_PER_EMAIL_HISTOGRAM_SQL),
    (reports.unsubscribes_after_reactivation, sql.UNSUBSCRIBES_AFTER_REACTIVATION_SQL),
    (reports.complaint_rate_by_category_day, sql.COMPLAINT_RATE_BY_CATEGORY_DAY_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), reference, tables)


def _sorted_values(tables, value_sql):
    groups = {}
    for g, v in duckdb_rows(value_sql, tables)[1]:
        groups.setdefault(g, []).append(v)
    return {g: sorted(vs) for g, vs in groups.items()}


def _rank_ok(values, got, q, slack):
    n = len(values)
    target = q * n
    lo = sum(1 for v in values if v < got - 1e-9)
    hi = sum(1 for v in values if v <= got + 1e-9)
    return lo - slack <= target <= hi + slack


def test_approx_time_to_open_within_bounds(spark, medium):
    vals = _sorted_values(medium, sql.TIME_TO_OPEN.replace("), ranked AS", "), unused AS", 1).split("), unused AS")[0]
                          .replace("firsts AS (", "WITH firsts AS (", 1) + ") SELECT \"categoryId\", v FROM vals")
    for r in reports.approx_time_to_open_quantiles(spark, medium).collect():
        values = vals[r.categoryId]
        assert r.n == len(values)
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(values, got, q, 0.01 * len(values) + 1)


def test_approx_latency_within_bounds(spark, medium):
    value_sql = """SELECT "statusId", (epoch_us("createdAt") - epoch_us("webhookReceivedAt")) / 1000000.0
                   FROM email_events WHERE "createdAt" IS NOT NULL"""
    vals = _sorted_values(medium, value_sql)
    for r in reports.approx_ingest_latency_quantiles(spark, medium).collect():
        values = vals[r.statusId]
        assert r.rows == len(values)
        for q, got in ((0.5, r.q50), (0.95, r.q95), (0.999, r.q999)):
            assert _rank_ok(values, got, q, 0.01 * len(values) + 1)


def test_approx_distinct_within_five_percent(spark, medium):
    exact_sql = """SELECT CAST("webhookReceivedAt" AT TIME ZONE 'UTC' AS DATE), "statusId", count(DISTINCT "resendEmailId")
                   FROM email_events GROUP BY ALL"""
    exact = {(d, s): n for d, s, n in duckdb_rows(exact_sql, medium)[1]}
    got = {(r.day, r.statusId): r.emails for r in reports.approx_distinct_emails_per_day(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_exact_percentiles_on_a_hot_group(spark):
    from mailrill.operators.quantiles import nearest_rank_index, nearest_rank_percentiles

    # One group holds most rows and many repeated values; NULL is its own group.
    rows = [("hot", float(i % 997)) for i in range(20000)] + [("cold", float(i)) for i in range(7)]
    rows += [(None, 3.0), (None, 1.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99, "p100": 1.0}).collect()}
    for g in ("hot", "cold", None):
        values = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g].n == len(values)
        for name, q in (("p50", 0.5), ("p99", 0.99), ("p100", 1.0)):
            assert getattr(got[g], name) == values[nearest_rank_index(q, len(values)) - 1]
    assert not math.isnan(got["hot"].p50)


def test_percentiles_rank_tied_values_once(spark):
    from mailrill.operators.quantiles import count_ties, nearest_rank_percentiles

    # Two thirds of all values are equal.
    df = spark.range(30000).selectExpr("'g' AS g", "CASE WHEN id % 3 = 0 THEN id ELSE 7 END AS v")
    assert count_ties(df.filter("v = 7")).collect() == [("g", 7, 20000)]
    got = nearest_rank_percentiles(df, ["g"], "v", {"p1": 0.01, "p50": 0.5, "p67": 0.67}).first()
    values = sorted(i if i % 3 == 0 else 7 for i in range(30000))
    assert (got.p1, got.p50, got.p67) == (values[299], values[14999], values[20099])


def test_percentiles_repair_a_bracket_that_misses(spark, monkeypatch):
    from mailrill.operators import quantiles

    # Brackets placed above the target rank, as a sketch that broke its guarantee would place them.
    monkeypatch.setattr(quantiles, "_bracket_fractions", lambda q, accuracy: (min(q + 0.2, 0.98), 0.99))
    rows = [("a", float(v)) for v in range(1000)] + [("b", float(v % 10)) for v in range(50)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in quantiles.nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p10": 0.1}).collect()}
    for g in ("a", "b"):
        values = sorted(v for k, v in rows if k == g)
        assert got[g].p50 == values[quantiles.nearest_rank_index(0.5, len(values)) - 1]
        assert got[g].p10 == values[quantiles.nearest_rank_index(0.1, len(values)) - 1]


@pytest.mark.parametrize("broadcast_groups", [100_000, 0])
def test_percentiles_shuffle_no_values_of_few_groups(spark, small, monkeypatch, broadcast_groups):
    from mailrill.operators import quantiles

    monkeypatch.setattr(quantiles, "BROADCAST_GROUPS", broadcast_groups)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = reports.event_ingest_latency(spark, small)
        plan = report._jdf.queryExecution().sparkPlan().toString()
        assert_same_rows(report, sql.EVENT_INGEST_LATENCY_SQL, small)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The values meet their groups in an inner join; results are then joined group by group.
    joins = [line for line in plan.split("\n") if "Join [_g" in line and "Inner" in line]
    assert joins and all(("BroadcastHashJoin" in line) == (broadcast_groups > 0) for line in joins)
