"""Lost events: found by the reports, recovered by the backfill, and not recovered twice."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailrill.plans import ingest, webhooks
from mailrill.policy import configured_signing
from mailrill.schemas import EMAIL_EVENTS
from mailrill.session import new_run_dir
from mailrill.sources import batches
from mailrill.sources.tables import read_table
from tests import model
from tests.conftest import duckdb_rows, normalize
from tests.test_webhooks import SECRET, _deliveries

AS_OF = dt.datetime(2025, 9, 1)


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def stored_events(bodies: list[str], tables: str) -> list[tuple | None]:
    """The event (email, status, time) that ingest stores for each message body, or None."""
    status = model.status_lookup(duckdb_rows("SELECT id, status FROM email_status", tables)[1])
    outcomes = [model.message_outcome(body) for body in bodies]
    return [(o[1], status.get(o[3]), o[2]) if o[0] == "stored" else None for o in outcomes]


def logged(tables: str) -> set[tuple]:
    rows = duckdb_rows('SELECT "resendEmailId", "statusId", "webhookReceivedAt" FROM email_events', tables)[1]
    return {tuple(map(normalize, r)) for r in rows}


def test_messages_missing_from_log(spark, tables):
    messages = dict(duckdb_rows('SELECT "messageId", body FROM event_messages', tables)[1])
    events = zip(messages, stored_events(list(messages.values()), tables), strict=True)
    present = logged(tables)
    expected = {(m, *e) for m, e in events if e and e not in present}
    got = [tuple(map(normalize, r)) for r in ingest.messages_missing_from_log(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_webhook_rejection_report(spark, tables):
    expected = collections.Counter(
        (received.date(), model.webhook_outcome(headers, body, received, SECRET)[0]) for _, received, headers, body in _deliveries(tables)
    )
    got = {(r.day, r.statusCode): r.deliveries for r in webhooks.webhook_rejection_report(spark, tables).collect()}
    assert got == expected


def test_backfill_recovers_each_lost_event_once(spark, tables):
    outcomes = [model.webhook_outcome(headers, body, received, SECRET) for _, received, headers, body in _deliveries(tables)]
    archived = collections.Counter(e for e in stored_events([o[5] for o in outcomes if o[0] == 200], tables) if e)
    waiting = set(stored_events([r[0] for r in duckdb_rows("SELECT body FROM event_messages", tables)[1]], tables))
    present = logged(tables) | waiting
    expected = {(*event, AS_OF, AS_OF, n) for event, n in archived.items() if event not in present}
    got = [tuple(map(normalize, r)) for r in webhooks.backfill_event_log(spark, tables).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_backfill_can_be_repeated_and_survives_a_crash(spark, small, monkeypatch):
    run = new_run_dir(spark, "backfill-test")
    log_path, archived = f"{run}/email_events", read_table(spark, small, "email_events")
    inputs = [read_table(spark, small, name) for name in ("webhook_deliveries", "event_messages", "email_status")]

    def backfill(name: str) -> int:
        log = archived.unionByName(batches.read_finished(spark, log_path, EMAIL_EVENTS))
        out = webhooks.run_event_backfill(spark, *inputs, log, configured_signing(), log_path, f"{run}/{name}")
        return spark.read.parquet(out).count()

    def fail(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(batches, "finish_batch", fail)
        with pytest.raises(RuntimeError):
            backfill("first")
    assert batches.read_finished(spark, log_path, EMAIL_EVENTS).count() == 0
    lost = backfill("second")
    assert lost > 0 and backfill("third") == 0
    grown = archived.unionByName(batches.read_finished(spark, log_path, EMAIL_EVENTS))
    assert grown.count() == archived.count() + lost == grown.select("id").distinct().count()
    assert grown.filter(F.col("id").isNull()).count() == 0
