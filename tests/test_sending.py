"""Jobs that decide what goes out: against reference SQL, what their snapshots keep, and that a second run does nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailrill.functions.text import is_valid_uuid
from mailrill.plans import refresh, sending
from mailrill.plans import sending_sql as sql
from mailrill.session import new_run_dir
from mailrill.sources.tables import read_table
from tests.conftest import assert_same_rows, duckdb_rows, normalize

AS_OF = dt.datetime(2025, 9, 1)


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_held_emails(spark, tables):
    assert_same_rows(sending.hold_suppressed_emails(spark, tables), sql.HELD_EMAILS_SQL, tables)


def test_holding_changes_only_held_emails_and_only_once(spark, small):
    run = new_run_dir(spark, "hold-test")
    queue, *others = [read_table(spark, small, name) for name in ("email_queue", "email_events", "unsubscribes")]
    queue = queue.withColumn("note", F.lit("kept"))
    held, snapshot = (spark.read.parquet(p) for p in sending.run_hold(spark, queue, *others, f"{run}/first"))
    ids = [r.id for r in held.collect()]
    changes = {"statusId": F.lit(10), "updatedAt": F.lit(AS_OF)}
    expected = queue.withColumns({c: F.when(F.col("id").isin(ids), v).otherwise(F.col(c)) for c, v in changes.items()})
    assert ids and snapshot.exceptAll(expected).count() == expected.exceptAll(snapshot).count() == 0
    again, _ = sending.run_hold(spark, snapshot, *others, f"{run}/second")
    assert spark.read.parquet(again).count() == 0


def test_reactivation_emails(spark, tables):
    emails = sending.queue_reactivation_emails(spark, tables)
    assert_same_rows(emails.drop("messageId"), sql.REACTIVATION_EMAILS_SQL, tables)
    valid = emails.filter(is_valid_uuid(F.col("messageId")) & (F.col("messageId") == F.lower("messageId")))
    assert valid.select("messageId").distinct().count() == emails.count() > 0


def test_queueing_adds_rows_with_new_ids_and_only_once(spark, small):
    run = new_run_dir(spark, "queueing-test")
    campaign, queue, *others = [
        read_table(spark, small, name) for name in ("reactivation_campaign", "email_queue", "email_events", "unsubscribes")
    ]
    new, snapshot = (spark.read.parquet(p) for p in sending.run_reactivation_queueing(spark, campaign, queue, *others, f"{run}/first"))
    added = snapshot.exceptAll(queue)
    assert snapshot.count() == queue.count() + new.count() and added.count() == new.count() == snapshot.select("id").distinct().count() - queue.count()
    assert added.filter("resendEmailId IS NULL AND lastEmailSentAt IS NULL").filter(F.col("updatedAt") == F.lit(AS_OF)).count() == new.count()
    again, _ = sending.run_reactivation_queueing(spark, campaign, snapshot, *others, f"{run}/second")
    assert spark.read.parquet(again).count() == 0


def test_both_syncs_report_their_runs(spark, tables):
    from mailrill.plans import campaign_sql, status_sql

    updated = len(duckdb_rows(status_sql.STATUS_CHANGES_SQL, tables)[1])
    before = duckdb_rows("SELECT * FROM reactivation_campaign", tables)[1]
    columns, after = duckdb_rows(campaign_sql.SYNC_CAMPAIGN_TIMESTAMPS_SQL, tables)
    stamped = [r for r in after if normalize(dict(zip(columns, r, strict=True))["updatedAt"]) == dt.datetime(2025, 9, 1)]
    assert len(before) == len(after) and updated and stamped
    time = "2025-09-01T00:00:00.000Z"
    assert sorted(map(tuple, refresh.sync_run_results(spark, tables).collect())) == [
        ("email_statuses", True, f"Email status sync completed: Updated {updated} queue records", time, updated, True),
        ("reactivation_campaign", True, f"At Risk reactivation campaign sync completed: Updated {len(stamped)} records", time, len(stamped), True),
    ]
