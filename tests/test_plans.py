"""Plan shape: built-in operators only, no all-pairs joins, partial aggregation, order independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp
from mailrill.operators import ingest as ig
from mailrill.operators import status_sync as ss
from mailrill.operators import unsubscribe as us
from mailrill.operators import webhooks as wh
from mailrill.plans import reports
from mailrill.policy import configured_signing
from mailrill.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def frames(spark, tables):
    ts = as_timestamp("2025-09-01T00:00:00Z")
    q, ev = read_table(spark, tables, "email_queue"), read_table(spark, tables, "email_events")
    return {
        "winners": ss.winning_event_per_email(ev),
        "changes": ss.status_changes(q, ev, ts),
        "ingest": ig.ingest_outcomes(read_table(spark, tables, "event_messages"), read_table(spark, tables, "email_status"), ts),
        "unsubscribe": us.decide_requests(us.parse_requests(read_table(spark, tables, "unsubscribe_requests")), q, read_table(spark, tables, "unsubscribes"), ts),
        "intake": wh.webhook_intake(spark, read_table(spark, tables, "webhook_deliveries"), configured_signing()),
        "lifecycle": reports.email_lifecycle(spark, tables),
        "percentiles": reports.time_to_open_percentiles(spark, tables),
    }


def test_no_python_and_no_all_pairs_joins(spark, small):
    for name, df in frames(spark, small).items():
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "CartesianProduct" not in plan, name
        if name == "intake":
            # The only nested-loop join is with the one-row key table.
            assert plan.count("BroadcastNestedLoopJoin") == 1
        else:
            assert "BroadcastNestedLoopJoin" not in plan, name


@pytest.mark.parametrize("name", ["winners", "lifecycle"])
def test_per_email_aggregates_combine_before_the_shuffle(spark, small, name):
    plan = plan_of(frames(spark, small)[name])
    assert "partial_" in plan
    assert "Window" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, small):
    plan = plan_of(frames(spark, small)["winners"])
    assert "ReadSchema: struct<resendEmailId:string,statusId:int,webhookReceivedAt:timestamp,createdAt:timestamp>" in plan
    assert "PushedFilters: [In(statusId" in plan


def test_results_do_not_depend_on_partitioning_or_order(spark, odd):
    ts = as_timestamp("2025-09-01T00:00:00Z")
    q, ev = read_table(spark, odd, "email_queue"), read_table(spark, odd, "email_events")
    base = sorted(tuple(r) for r in ss.status_changes(q, ev, ts).collect())
    shuffled_q = q.repartition(7).orderBy(F.rand(3))
    shuffled_ev = ev.repartition(5, "statusId").orderBy(F.rand(5))
    again = sorted(tuple(r) for r in ss.status_changes(shuffled_q, shuffled_ev, ts).collect())
    assert again == base
    msgs = read_table(spark, odd, "event_messages")
    status = read_table(spark, odd, "email_status")
    a = sorted(map(repr, ig.ingest_outcomes(msgs, status, ts).collect()))
    b = sorted(map(repr, ig.ingest_outcomes(msgs.repartition(11).orderBy(F.rand(7)), status, ts).collect()))
    assert a == b


def test_candidate_filters_reach_the_scan(spark, small):
    ts = as_timestamp("2025-09-01T00:00:00Z")
    queue = read_table(spark, small, "email_queue")
    for df in (ss.sync_candidates(queue, ts), ss.filter_open_queue(queue, ts)):
        scan = [line for line in plan_of(df).split("\n") if "PushedFilters" in line]
        assert scan and "In(statusId" in scan[0] and "GreaterThanOrEqual(createdAt" in scan[0]
