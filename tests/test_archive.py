"""The archive of settled events and the alerts on undelivered emails."""

from __future__ import annotations

import os

import pytest

from mailrill.functions.times import as_timestamp
from mailrill.operators import status_sync as ss
from mailrill.plans import archive, archive_sql, streams
from mailrill.schemas import EMAIL_EVENTS
from mailrill.session import new_run_dir
from mailrill.sources import batches
from mailrill.sources.tables import read_table
from mailrill.streaming import jobs
from tests.conftest import assert_same_rows
from tests.test_streams import add_files, split_table


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_archived_events(spark, tables):
    assert_same_rows(archive.archive_settled_events(spark, tables), archive_sql.SETTLED_EVENTS_SQL, tables)


def test_syncs_need_only_the_remaining_log(spark, small):
    queue, events = read_table(spark, small, "email_queue"), read_table(spark, small, "email_events")
    path = f"{new_run_dir(spark, 'archive-test')}/events"
    archived, log = (
        spark.read.schema(EMAIL_EVENTS).parquet(p).select(*EMAIL_EVENTS.names) for p in archive.run_archive(spark, queue, events, path)
    )
    assert archived.count() > 0 and archived.unionByName(log).exceptAll(events).count() == 0
    assert archived.count() + log.count() == events.count()
    changes = [sorted(map(tuple, ss.status_changes(queue, e, as_timestamp(None)).collect())) for e in (events, log)]
    assert changes[0] == changes[1] != []
    again, _ = archive.run_archive(spark, queue, log, f"{path}-again")
    assert not os.path.exists(again)


def test_a_damaged_archive_never_counts(spark, small, tmp_path, monkeypatch):
    queue, events = read_table(spark, small, "email_queue"), read_table(spark, small, "email_events")
    write = archive.write_parquet
    monkeypatch.setattr(archive, "write_parquet", lambda df, path, **options: write(df.filter("id % 50 != 0"), path, **options))
    with pytest.raises(RuntimeError):
        archive.run_archive(spark, queue, events, str(tmp_path / "events"))
    assert batches.finished_batches(spark, batches.own_markers(str(tmp_path / "events"))).count() == 0


def test_undelivered_alerts(spark, tables):
    assert_same_rows(streams.undelivered_alerts_stream(spark, tables), archive_sql.UNDELIVERED_ALERTS_SQL, tables)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    src, run = tmp_path / "src", str(tmp_path / "run")
    src.mkdir()
    # Outcomes first, so that alerts are raised by later batches; then the rest in reverse order of insertion.
    for k, chunk in enumerate(split_table(small, "email_events", 5, sort_by="id")[::-1]):
        add_files(src, [chunk], k)
        if k in (1, 4):
            source = jobs.stream_source(spark, str(src), "email_events", max_files_per_trigger=1)
            jobs.start_delivery_watch(spark, source, f"{run}/checkpoint", f"{run}/times").awaitTermination()
    assert_same_rows(jobs.undelivered_alerts(spark, f"{run}/times"), archive_sql.UNDELIVERED_ALERTS_SQL, small)


def test_an_outcome_in_time_withdraws_an_alert(spark, tmp_path):
    import datetime as dt

    def events(*rows: tuple[str, int, int]) -> None:
        table = [(1, e, s, dt.datetime(2025, 5, 1, 0) + dt.timedelta(minutes=m), None, None) for e, s, m in rows]
        spark.createDataFrame(table, EMAIL_EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
        source = jobs.stream_source(spark, str(tmp_path / "src"), "email_events")
        jobs.start_delivery_watch(spark, source, str(tmp_path / "cp"), str(tmp_path / "times")).awaitTermination()

    def alerts(minute: int) -> set[tuple]:
        found = jobs.undelivered_alerts(spark, str(tmp_path / "times"), dt.datetime(2025, 5, 1) + dt.timedelta(minutes=minute))
        return {(r.resendEmailId, r.resolvedAt and r.resolvedAt.minute) for r in found.collect()}

    events(("a", 3, 0), ("b", 3, 0), ("b", 5, 1), ("c", 3, 30), ("d", 3, 0), ("d", 4, 60))
    assert alerts(59) == set() and alerts(60) == {("a", None), ("b", None)} and alerts(90) == {("a", None), ("b", None), ("c", None)}
    events(("a", 9, 61), ("b", 7, 59))
    assert alerts(90) == {("a", 1), ("c", None)}
