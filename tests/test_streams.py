"""Streaming jobs: equal to the batch jobs for any split into micro-batches, and across restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp
from mailrill.operators import ingest as ig
from mailrill.operators import unsubscribe as us
from mailrill.operators import webhooks as wh
from mailrill.plans import streams
from mailrill.policy import configured_signing
from mailrill.schemas import EMAIL_EVENTS, EMAIL_QUEUE, INGEST_OUTCOMES, QUARANTINE
from mailrill.sources import batches
from mailrill.sources.tables import read_table, table_path
from mailrill.streaming import jobs
from tests.conftest import normalize


def split_table(tables: str, name: str, parts: int, sort_by: str | None = None) -> list:
    """The table's rows as ``parts`` Arrow tables (sorted first if asked)."""
    t = pq.read_table(table_path(tables, name))
    if sort_by:
        t = t.sort_by(sort_by)
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def add_files(src: Path, chunks, start: int) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, src / f"part-{i:04d}.parquet")
        # Distinct modification times keep the file source's arrival order.
        os.utime(src / f"part-{i:04d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def rows(df, cols):
    return collections.Counter(tuple(normalize(r[c]) for c in cols) for r in df.collect())


@pytest.fixture()
def scratch():
    return Path(tempfile.mkdtemp(prefix="stream-test-", dir="/tmp"))


def _ingest_paths(scratch):
    return streams.ingest_stream_paths(str(scratch / "run"))


def run_ingest(spark, tables, src, paths):
    source = jobs.stream_source(spark, str(src), "event_messages", max_files_per_trigger=1)
    q = jobs.start_ingest_stream(
        spark, source, read_table(spark, tables, "email_status"), paths,
        archived_log=read_table(spark, tables, "email_events"),
    )
    q.awaitTermination()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ingest_stream_equals_batch_across_restart(spark, request, scratch, folder):
    tables = request.getfixturevalue(folder)
    src = scratch / "src"
    src.mkdir()
    chunks = split_table(tables, "event_messages", 4)
    paths = _ingest_paths(scratch)
    add_files(src, chunks[:2], 0)
    run_ingest(spark, tables, src, paths)
    add_files(src, chunks[2:], 2)
    run_ingest(spark, tables, src, paths)

    cols = ["messageId", "outcome", "resendEmailId", "statusId", "webhookReceivedAt", "createdAt", "updatedAt"]
    got = streams.outcomes_of(spark, paths.outcomes)
    batch = ig.ingest_outcomes(
        read_table(spark, tables, "event_messages"), read_table(spark, tables, "email_status"),
        as_timestamp(None),
    )
    assert rows(got, cols) == rows(batch, cols)
    assert spark.read.parquet(paths.outcomes).select("batchId").distinct().count() == 4

    log = spark.read.parquet(paths.log)
    ids = [r.id for r in log.collect()]
    assert len(ids) == len(set(ids)) == got.filter("outcome = 'stored'").count()
    top = read_table(spark, tables, "email_events").agg(F.max("id")).collect()[0][0] or 0
    assert min(ids) > top
    counts = spark.read.parquet(paths.counts).agg(F.sum("received"), F.sum("processed"), F.sum("invalid")).collect()[0]
    assert counts[0] == got.count() == counts[1] + counts[2]
    assert spark.read.parquet(paths.quarantine).count() == counts[2]


def test_replayed_batch_is_not_duplicated(spark, small, scratch):
    src = scratch / "src"
    src.mkdir()
    add_files(src, split_table(small, "event_messages", 3), 0)
    paths = _ingest_paths(scratch)
    run_ingest(spark, small, src, paths)
    before = spark.read.parquet(paths.outcomes).count()
    log_before = spark.read.parquet(paths.log).count()
    # Forget that the last batch was committed, as if the job died after writing it.
    commits = sorted(p for p in (Path(paths.checkpoint) / "commits").iterdir() if p.name.isdigit())
    commits[-1].unlink()
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        crc.unlink()
    run_ingest(spark, small, src, paths)
    assert spark.read.parquet(paths.outcomes).count() == before
    log = spark.read.parquet(paths.log)
    assert log.count() == log_before
    assert log.select("id").distinct().count() == log_before


def test_a_crash_between_log_and_quarantine_shows_neither(spark, small, scratch, monkeypatch):
    src = scratch / "src"
    src.mkdir()
    add_files(src, split_table(small, "event_messages", 2), 0)
    paths = _ingest_paths(scratch)

    def read(path, schema):
        return batches.read_finished(spark, path, schema, paths.finished)

    write = jobs.write_batch

    def fail_at_second_quarantine(df, path, batch_id):
        if path == paths.quarantine and batch_id == 1:
            raise RuntimeError("made-up crash")
        write(df, path, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_batch", fail_at_second_quarantine)
        with pytest.raises(StreamingQueryException):
            run_ingest(spark, small, src, paths)
    assert spark.read.parquet(f"{paths.log}/batchId=1").count() > 0
    stored, rejected = read(paths.log, EMAIL_EVENTS).count(), read(paths.quarantine, QUARANTINE).count()
    first = read(paths.outcomes, INGEST_OUTCOMES)
    assert (stored, rejected) == (first.filter("outcome = 'stored'").count(), first.filter("outcome != 'stored'").count())
    assert stored + rejected == split_table(small, "event_messages", 2)[0].num_rows

    run_ingest(spark, small, src, paths)
    log = read(paths.log, EMAIL_EVENTS)
    assert log.count() == log.select("id").distinct().count() > stored
    assert log.count() + read(paths.quarantine, QUARANTINE).count() == read_table(spark, small, "event_messages").count()


def test_intake_stream_equals_batch(spark, odd, scratch):
    src = scratch / "src"
    src.mkdir()
    chunks = split_table(odd, "webhook_deliveries", 3)
    paths = streams.intake_stream_paths(str(scratch / "run"))
    for i, chunk in enumerate(chunks):
        add_files(src, [chunk], i)
        source = jobs.stream_source(spark, str(src), "webhook_deliveries", max_files_per_trigger=1)
        jobs.start_intake_stream(spark, source, configured_signing(), paths).awaitTermination()
    cols = ["deliveryId", "statusCode", "eventType", "resendEmailId", "webhookReceivedAt", "message"]
    batch = wh.webhook_intake(spark, read_table(spark, odd, "webhook_deliveries"), configured_signing())
    assert rows(streams.outcomes_of(spark, paths.outcomes), cols) == rows(batch, cols)
    published = spark.read.parquet(paths.messages)
    assert published.count() == published.select("messageId").distinct().count() == batch.filter("statusCode = 200").count()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_unsubscribe_stream_equals_batch(spark, request, scratch, folder):
    tables = request.getfixturevalue(folder)
    src = scratch / "src"
    src.mkdir()
    paths = streams.unsubscribe_stream_paths(str(scratch / "run"))
    queue = read_table(spark, tables, "email_queue")
    recorded = read_table(spark, tables, "unsubscribes")
    for i, chunk in enumerate(split_table(tables, "unsubscribe_requests", 3, sort_by="requestId")):
        add_files(src, [chunk], i)
        source = jobs.stream_source(spark, str(src), "unsubscribe_requests", max_files_per_trigger=1)
        jobs.start_unsubscribe_stream(spark, source, queue, recorded, paths).awaitTermination()
    cols = ["requestId", "token", "statusCode", "outcome", "unsubscribedAt"]
    batch = us.decide_requests(us.parse_requests(read_table(spark, tables, "unsubscribe_requests")), queue, recorded, as_timestamp(None))
    assert rows(streams.outcomes_of(spark, paths.outcomes), cols) == rows(batch, cols)
    appended = spark.read.parquet(paths.unsubscribes)
    assert appended.count() == appended.select("messageId").distinct().count() == batch.filter("statusCode = 200").count()


def test_hourly_counts_count_late_rows_across_restart(spark, odd, scratch):
    from mailrill.plans import reports_sql
    from tests.conftest import duckdb_rows

    src = scratch / "src"
    src.mkdir()
    # Rows sorted by insert time, so later files carry events that happened earlier.
    chunks = split_table(odd, "email_events", 3, sort_by="id")[::-1]
    run = scratch / "run"
    for i, chunk in enumerate(chunks):
        add_files(src, [chunk], i)
        source = jobs.stream_source(spark, str(src), "email_events", max_files_per_trigger=1)
        jobs.start_window_counts(
            spark, source, "webhookReceivedAt", "1 hour", [F.col("statusId")], str(run / "cp"), str(run / "out")
        ).awaitTermination()
    got = batches.latest_per_key(spark.read.parquet(str(run / "out")), ["windowStart", "statusId"])
    got = collections.Counter((normalize(r.windowStart), normalize(r.windowEnd), r.statusId, r.n) for r in got.collect())
    exp = collections.Counter(tuple(normalize(v) for v in r) for r in duckdb_rows(reports_sql.HOURLY_EVENT_COUNTS_SQL, odd)[1])
    assert got == exp


def test_status_stream_single_batch_equals_sync(spark, small):
    from mailrill.plans import status

    got = streams.stream_status_sync(spark, small)
    exp = status.sync_email_statuses(spark, small)
    cols = got.columns
    assert rows(got, cols) == rows(exp.select(*cols), cols)


def test_status_stream_many_batches_is_stable(spark, small, scratch):
    src = scratch / "src"
    src.mkdir()
    add_files(src, split_table(small, "email_events", 3, sort_by="id"), 0)
    paths = jobs.StatusStreamPaths(str(scratch / "cp"), str(scratch / "overlay"), str(scratch / "winners"))
    queue = read_table(spark, small, "email_queue")
    source = jobs.stream_source(spark, str(src), "email_events", max_files_per_trigger=1)
    jobs.start_status_stream(spark, source, queue, paths).awaitTermination()
    final = jobs.overlay_queue(queue, batches.read_batches(spark, paths.overlay, jobs.OVERLAY))
    assert final.count() == queue.count()
    assert final.select("id").distinct().count() == queue.count()
    # Applying the sync once per batch: replay the batches by hand with the batch operator.
    from mailrill.operators import status_sync as ss

    state = queue
    seen = None
    for i in range(3):
        part = spark.read.parquet(str(src / f"part-{i:04d}.parquet"))
        seen = part if seen is None else seen.unionByName(part)
        touched = part.select("resendEmailId").distinct()
        winners = ss.winning_event_per_email(seen.join(touched, "resendEmailId", "left_semi"))
        cand = ss.sync_candidates(state.join(touched, "resendEmailId", "left_semi"), as_timestamp(None))
        changes = ss.filter_changed_statuses(ss.join_queue_winners(cand, winners))
        # The test tables are tiny, so each state is collected to keep the plans short.
        state = spark.createDataFrame(ss.apply_status_changes(state, changes, as_timestamp(None)).collect(), queue.schema)
    cols = ["id", "statusId", "lastEmailSentAt", "updatedAt"]
    assert rows(final, cols) == rows(state, cols)


def test_status_stream_sees_new_emails_and_folds_its_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    src, emails = tmp_path / "src", str(tmp_path / "queue")
    paths = jobs.StatusStreamPaths(str(tmp_path / "cp"), str(tmp_path / "overlay"), str(tmp_path / "winners"))
    at = dt.datetime(2025, 8, 1)

    def read_queue():
        return spark.read.schema(EMAIL_QUEUE).parquet(emails)

    for batch in range(5):  # each batch brings a new email, its delivery, and a click on the one before
        row = {"id": batch, "resendEmailId": f"e{batch}", "statusId": 3, "createdAt": at}
        spark.createDataFrame([tuple(row.get(c) for c in EMAIL_QUEUE.names)], EMAIL_QUEUE).write.mode("append").parquet(emails)
        events = [(2 * batch, f"e{batch}", 4, at, at, at), (2 * batch + 1, f"e{batch - 1}", 8, at, at, at)]
        spark.createDataFrame(events, EMAIL_EVENTS).coalesce(1).write.mode("append").parquet(str(src))
        source = jobs.stream_source(spark, str(src), "email_events")
        jobs.start_status_stream(spark, source, read_queue, paths).awaitTermination()
    overlay = batches.state_batches(spark, paths.overlay, jobs.OVERLAY)
    assert {r.id: r.statusId for r in jobs.overlay_queue(read_queue(), overlay).collect()} == {0: 8, 1: 8, 2: 8, 3: 8, 4: 4}
    assert overlay.select("batchId").distinct().count() == 1


def test_webhook_outcome_counts_equal_batch_across_batches(spark, odd, scratch):
    src = scratch / "src"
    src.mkdir()
    run = scratch / "run"
    # Deliveries sorted by id, not by time, so windows reopen in later batches.
    for i, chunk in enumerate(split_table(odd, "webhook_deliveries", 3, sort_by="deliveryId")):
        add_files(src, [chunk], i)
        source = jobs.stream_source(spark, str(src), "webhook_deliveries", max_files_per_trigger=1)
        decided = wh.webhook_intake(spark, source, configured_signing())
        jobs.start_window_counts(
            spark, decided, "receivedAt", "1 minute", [F.col("statusCode")], str(run / "cp"), str(run / "out")
        ).awaitTermination()
    got = batches.latest_per_key(spark.read.parquet(str(run / "out")), ["windowStart", "statusCode"])
    got = collections.Counter((normalize(r.windowStart), r.statusCode, r.n) for r in got.collect())
    batch = wh.webhook_intake(spark, read_table(spark, odd, "webhook_deliveries"), configured_signing())
    exp = batch.groupBy(F.window("receivedAt", "1 minute").start.alias("w"), "statusCode").count()
    exp = collections.Counter((normalize(r.w), r.statusCode, r["count"]) for r in exp.collect())
    assert got == exp
