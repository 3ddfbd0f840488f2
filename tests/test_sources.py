"""Readers: JSON lines and batch envelopes keep bodies as raw text; declared schemas apply."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from mailrill.functions.times import as_timestamp, stamp_audit_times
from mailrill.sources import tables


def _write_lines(records) -> str:
    folder = Path(tempfile.mkdtemp(prefix="src-test-", dir="/tmp"))
    (folder / "part-0.json").write_text("\n".join(json.dumps(r) for r in records) + "\n")
    return str(folder)


def test_event_message_envelopes_flatten_to_rows(spark):
    # Envelopes and bodies made up for the test; one body is not JSON at all.
    path = _write_lines([
        {"Records": [{"messageId": "a", "body": '{"resendEmailId":"e1"}'}, {"messageId": "b", "body": "{bad"}]},
        {"Records": [{"messageId": "c", "body": "null"}]},
    ])
    rows = sorted((r.messageId, r.body) for r in tables.scan_event_messages(spark, path, envelopes=True).collect())
    assert rows == [("a", '{"resendEmailId":"e1"}'), ("b", "{bad"), ("c", "null")]


def test_request_body_object_is_kept_as_json_text(spark):
    path = _write_lines([
        {"requestId": 1, "body": {"messageId": "x"}},
        {"requestId": 2, "body": '{"messageId":"y"}', "pathParameters": {"messageId": "z"}},
    ])
    rows = {r.requestId: r for r in tables.scan_unsubscribe_requests(spark, path, fmt="json").collect()}
    assert json.loads(rows[1].body) == {"messageId": "x"}
    assert rows[2].body == '{"messageId":"y"}' and rows[2].pathParameters == {"messageId": "z"}


def test_deliveries_from_json_keep_headers_and_body(spark):
    body = '{"type":"email.opened","data":{"email_id":"e1"}}'
    path = _write_lines([{"deliveryId": 7, "receivedAt": "2025-01-01T00:00:00Z", "headers": {"svix-id": "m"}, "body": body}])
    r = tables.scan_webhook_deliveries(spark, path, fmt="json").collect()[0]
    assert (r.deliveryId, r.headers, r.body) == (7, {"svix-id": "m"}, body)


def test_stamp_audit_times(spark):
    df = spark.createDataFrame([(1,)], "id int")
    r = stamp_audit_times(df, as_timestamp("2025-09-01T00:00:00Z")).collect()[0]
    assert r.createdAt == r.updatedAt and r.createdAt.year == 2025


def test_only_own_run_folders_are_deleted(spark, small, monkeypatch):
    import os

    from mailrill import session
    from mailrill.plans import ingest

    monkeypatch.setattr(session, "_run_dirs", [])
    kept = f"{session.work_root(spark)}/quarantine/of-another-process"
    spark.range(1).write.parquet(kept)
    rows = ingest.quarantine_messages(spark, small)
    assert rows.count() > 0 and session.delete_run_dirs(spark) == 1
    assert os.path.exists(kept) and not any(os.path.exists(f) for f in (p.removeprefix("file:").removeprefix("//") for p in rows.inputFiles()))
    assert session.delete_run_dirs(spark) == 0
