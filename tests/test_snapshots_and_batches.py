"""Snapshots keep every column of their table, and stream batches replace themselves."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from mailrill.plans import campaign, reports, status, streams
from mailrill.sources import batches
from mailrill.sources.tables import read_table, table_path


def test_snapshots_keep_undeclared_columns(spark, odd, tmp_path):
    tables = str(tmp_path)
    for name, key in (("email_queue", "id"), ("reactivation_campaign", "userId")):
        extended = spark.read.parquet(table_path(odd, name)).withColumn("templateVersion", F.xxhash64(key))
        extended.write.parquet(table_path(tables, name))
    queue, events = read_table(spark, tables, "email_queue"), read_table(spark, odd, "email_events")
    synced = status.run_status_sync(spark, queue, events, f"{tables}/sync")
    campaigns = read_table(spark, tables, "reactivation_campaign")
    stamped = campaign.run_campaign_sync(spark, campaigns, queue, f"{tables}/campaign")
    by_month = status.write_queue_by_month(queue, f"{tables}/months")
    months = status.sync_statuses_by_month(spark, by_month, events, f"{tables}/month-sync")
    for path, key, rows in (
        (synced.queue_path, "id", queue.count()), (stamped.campaign_path, "userId", campaigns.count()), (months.queue_path, "id", None),
    ):
        snapshot = spark.read.parquet(path)
        assert snapshot.filter(~F.col("templateVersion").eqNullSafe(F.xxhash64(key))).count() == 0
        assert rows is None or snapshot.count() == rows


@pytest.mark.parametrize(
    "query, table",
    [
        ("ingest_email_events_stream", "event_messages"), ("webhook_intake_stream", "webhook_deliveries"),
        ("process_unsubscribes_stream", "unsubscribe_requests"), ("hourly_event_counts_stream", "email_events"),
        ("webhook_outcomes_stream", "webhook_deliveries"), ("stream_status_sync", "email_events"),
    ],
)
def test_streams_over_an_empty_table(spark, small, tmp_path, query, table):
    names = ["email_status", "email_queue", "email_events", "event_messages", "webhook_deliveries", "unsubscribe_requests", "unsubscribes"]
    for name in names:
        if name == table:
            import pyarrow.parquet as pq

            pq.write_table(pq.read_table(table_path(small, name)).slice(0, 0), table_path(str(tmp_path), name))
        else:
            shutil.copy(table_path(small, name), tmp_path)
    expected = read_table(spark, small, "email_queue").count() if query == "stream_status_sync" else 0
    assert getattr(streams, query)(spark, str(tmp_path)).count() == expected


def test_a_replay_without_rows_replaces_the_first_attempt(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = spark.range(5)
    batches.write_batch(rows, path, 0)
    batches.write_batch(rows, path, 1)
    batches.write_batch(rows.limit(0), path, 1)
    assert batches.read_batches(spark, path, rows.schema).groupBy(batches.BATCH).count().collect() == [(0, 5)]
    assert batches.committed_batches(spark, f"{path}-missing", rows.schema) is None


def test_distinct_counts_of_small_and_large_groups(spark, tmp_path):
    sizes = {1: 1, 2: 40, 3: 3_000, 4: 60_000}
    rows = None
    for s, n in sizes.items():
        part = spark.range(2 * n).select(F.lit(s).alias("statusId"), F.concat(F.lit("mail-"), F.col("id") % n).alias("resendEmailId"))
        rows = part if rows is None else rows.unionByName(part)
    day = F.timestamp_micros(F.lit(1_740_000_000_000_000))
    rows.withColumn("webhookReceivedAt", day).write.parquet(table_path(str(tmp_path), "email_events"))
    counts = reports.approx_distinct_emails_per_day(spark, str(tmp_path))
    got = {r.statusId: r.emails for r in counts.collect()}
    assert got.keys() == sizes.keys() and all(abs(got[s] - n) <= 0.05 * n for s, n in sizes.items())
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") == 1
