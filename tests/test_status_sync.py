"""Status-sync queries against their reference SQL, plus the sync's invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailrill.plans import status
from mailrill.plans import status_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (status.filter_open_queue, sql.FILTER_OPEN_QUEUE_SQL),
    (status.filter_rankable_events, sql.FILTER_RANKABLE_EVENTS_SQL),
    (status.status_priority_counts, sql.STATUS_PRIORITY_COUNTS_SQL),
    (status.semi_join_candidate_events, sql.SEMI_JOIN_CANDIDATE_EVENTS_SQL),
    (status.winning_event_per_email, sql.WINNING_EVENT_PER_EMAIL_SQL),
    (status.join_queue_winners, sql.JOIN_QUEUE_WINNERS_SQL),
    (status.status_changes, sql.STATUS_CHANGES_SQL),
    (status.cap_candidates, sql.CAP_CANDIDATES_SQL),
    (status.cap_updates, sql.CAP_UPDATES_SQL),
    (status.status_transition_counts, sql.STATUS_TRANSITION_COUNTS_SQL),
    (status.email_status_as_of, sql.EMAIL_STATUS_AS_OF_SQL),
    (status.email_status_history, sql.EMAIL_STATUS_HISTORY_SQL),
    (status.stale_open_statuses, sql.STALE_OPEN_STATUSES_SQL),
    (status.final_status_conflicts, sql.FINAL_STATUS_CONFLICTS_SQL),
    (status.sync_email_statuses, sql.SYNC_EMAIL_STATUSES_SQL),
    (status.sync_email_statuses_capped, sql.SYNC_EMAIL_STATUSES_CAPPED_SQL),
    (status.update_summary, sql.UPDATE_SUMMARY_SQL),
    (status.status_sync_backlog, sql.STATUS_SYNC_BACKLOG_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), reference, tables)


def test_second_sync_changes_nothing(spark, small):
    from mailrill.operators import status_sync as ss
    from mailrill.functions.times import as_timestamp
    from mailrill.sources.tables import read_table

    snapshot = status.sync_email_statuses(spark, small)
    events = read_table(spark, small, "email_events")
    again = ss.status_changes(snapshot, events, as_timestamp(None))
    assert again.count() == 0
    assert snapshot.count() == read_table(spark, small, "email_queue").count()


def test_winner_is_skew_safe_aggregate(spark, small):
    plan = status.winning_event_per_email(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan or "ObjectHashAggregate" in plan


def test_month_sync_writes_only_changed_months(spark, small):
    from pyspark.sql import functions as F

    from mailrill.sources.tables import read_table

    run = status.new_run_dir(spark, "month-sync-test")
    queue_path = f"{run}/queue"
    status.write_queue_by_month(read_table(spark, small, "email_queue"), queue_path)
    out = status.sync_statuses_by_month(spark, queue_path, read_table(spark, small, "email_events"), f"{run}/next")
    staged = spark.read.parquet(out.queue_path)
    months = [r.createdMonth for r in staged.select("createdMonth").distinct().collect()]
    assert months and all(str(m) >= "2025-03-01" for m in months)
    old = spark.read.parquet(queue_path)
    kept = old.filter(~F.coalesce(F.col("createdMonth").isin(months), F.lit(False)))
    got = kept.unionByName(staged).drop("createdMonth")
    expected = status.sync_email_statuses(spark, small)

    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(key, got.select(*expected.columns).collect())) == sorted(map(key, expected.collect()))


@pytest.mark.parametrize("caps", [(40, 5), (7, 7), (200, 60)])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_capped_run_ranks_only_its_candidates(spark, request, folder, caps):
    import dataclasses

    from mailrill.operators import status_sync as ss
    from mailrill.policy import DEFAULT_POLICY
    from mailrill.sources.tables import read_table

    tables = request.getfixturevalue(folder)
    policy = dataclasses.replace(DEFAULT_POLICY, candidate_cap=caps[0], update_cap=caps[1])
    queue, events = read_table(spark, tables, "email_queue"), read_table(spark, tables, "email_events")
    ts = status.as_of_col(None)
    full = ss.capped_status_changes(queue, ss.winning_event_per_email(events, policy), ts, policy)
    candidates = ss.cap_candidates(
        ss.sync_candidates(queue, ts, policy).select("id", "resendEmailId", "statusId"), policy.candidate_cap
    )
    narrow = ss.capped_changes_for(candidates, events, policy)
    rows = sorted(map(tuple, narrow.collect()))
    assert rows == sorted(map(tuple, full.collect()))
    assert 0 < len(rows) <= caps[1]
