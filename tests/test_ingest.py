"""Ingest queries checked row by row against the Python statement of the rules."""

from __future__ import annotations

import collections

import duckdb
import pytest

from mailrill.plans import ingest
from tests import model
from tests.conftest import normalize


def _rows(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql.replace("{t}", tables)).fetchall()


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_parse_message_fields(spark, tables):
    got = sorted(tuple(r) for r in ingest.parse_message_fields(spark, tables).collect())
    exp = []
    for mid, body in _rows(tables, "select messageId, body from '{t}/event_messages.parquet'"):
        parsed, f = model.message_fields(body)
        exp.append((mid, parsed, *(model.text(f[k]) if parsed else None for k in f)))
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_ingest_outcomes(spark, tables):
    df = ingest.ingest_email_events(spark, tables)
    assert df.columns == ingest.OUTCOME_COLUMNS
    status = model.status_lookup(_rows(tables, "select id, status from '{t}/email_status.parquet'"))
    exp = []
    for mid, body in _rows(tables, "select messageId, body from '{t}/event_messages.parquet'"):
        outcome, rid, when, etype = model.message_outcome(body)
        sid = status.get(etype) if outcome == "stored" else None
        stamp = normalize(model.dt.datetime(2025, 9, 1)) if outcome == "stored" else None
        exp.append((mid, outcome, rid, sid, when, stamp, stamp))
    got = [tuple(normalize(v) for v in r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_quarantine_reasons(spark, tables):
    got = collections.Counter((r.messageId, r.reason) for r in ingest.quarantine_messages(spark, tables).collect())
    reasons = {
        "parse_error": "JSON parse error",
        "missing_properties": "Missing required properties (resendEmailId, webhookReceivedAt, eventType)",
        "invalid_timestamp": "Invalid webhookReceivedAt",
    }
    exp = collections.Counter()
    for mid, body in _rows(tables, "select messageId, body from '{t}/event_messages.parquet'"):
        outcome = model.message_outcome(body)[0]
        if outcome != "stored":
            exp[(mid, reasons[outcome])] += 1
    assert got == exp


def test_summary_adds_up(spark, tables):
    row = ingest.ingest_summary(spark, tables).collect()[0]
    n = _rows(tables, "select count(*) from '{t}/event_messages.parquet'")[0][0]
    assert row.received == n == row.processed + row.invalid
    assert row.outcome == ("empty" if n == 0 else "no_valid" if row.processed == 0 else "stored")


def test_event_time_text(spark, tables):
    for r in ingest.parse_event_time_values(spark, tables).collect():
        assert normalize(r.receivedAt) == model.event_time(r.webhookReceivedAt)


def test_lookup_status_id(spark, small):
    got = {r.eventType: (r.statusId, r.messages) for r in ingest.lookup_status_id(spark, small).collect()}
    status = model.status_lookup(_rows(small, "select id, status from '{t}/email_status.parquet'"))
    counts = collections.Counter()
    for (body,) in _rows(small, "select body from '{t}/event_messages.parquet'"):
        parsed, f = model.message_fields(body)
        if parsed and all(model.truthy(f[k]) for k in f):
            counts[model.text(f["eventType"])] += 1
    assert got == {t: (status.get(t), c) for t, c in counts.items()}


def test_appended_rows_get_new_unique_ids(spark, small):
    from mailrill.sources.tables import read_table

    log = read_table(spark, small, "email_events")
    top = log.agg({"id": "max"}).collect()[0][0]
    run = ingest.new_run_dir(spark, "ingest-test")
    out = ingest.run_ingest(
        spark, read_table(spark, small, "event_messages"), read_table(spark, small, "email_status"),
        f"{run}/log", run, existing_log=log,
    )
    ids = [r.id for r in spark.read.parquet(out.log_path).collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


@pytest.mark.parametrize(
    "body,outcome",
    [
        ('{"resendEmailId":"e","webhookReceivedAt":"2025-01-01T00:00:00Z","eventType":"opened"}', "stored"),
        ('{"resendEmailId":"0","webhookReceivedAt":"2025-01-01T00:00:00Z","eventType":" "}', "stored"),
        ('{"resendEmailId":0,"webhookReceivedAt":"2025-01-01T00:00:00Z","eventType":"x"}', "missing_properties"),
        ('{"resendEmailId":"e","webhookReceivedAt":"2025-01-01T00:00:00Z","eventType":false}', "missing_properties"),
        ('{"resendEmailId":"","webhookReceivedAt":"2025-01-01T00:00:00Z","eventType":"x"}', "missing_properties"),
        ("[]", "missing_properties"),
        ('"x"', "missing_properties"),
        ("5", "missing_properties"),
        ("null", "parse_error"),
        ("", "parse_error"),
        ("{bad", "parse_error"),
        ("{'a':1}", "parse_error"),
        ('{"a":1} x', "parse_error"),
        ('{"a":1}/*c*/', "parse_error"),
        ('{"resendEmailId":"e","webhookReceivedAt":"not-a-time","eventType":"x"}', "invalid_timestamp"),
        ('{"resendEmailId":"e","webhookReceivedAt":"2025-02-30T00:00:00Z","eventType":"x"}', "invalid_timestamp"),
        ('{"resendEmailId":"e","webhookReceivedAt":"2025-01-01T00:00:00.1234567Z","eventType":"x"}', "invalid_timestamp"),
        ('{"resendEmailId":"e","webhookReceivedAt":"2025-01-01T00:00:00Z\\n","eventType":"x"}', "invalid_timestamp"),
        ('{"resendEmailId":"a","resendEmailId":"","webhookReceivedAt":"2025-01-01T00:00:00Z","eventType":"x"}', "missing_properties"),
        ('{"resendEmailId":"","resendEmailId":"b","webhookReceivedAt":"2025-01-01T00:00:00+02:00","eventType":"x"}', "stored"),
    ],
)
def test_edge_bodies(spark, body, outcome):
    from mailrill.operators import ingest as ig

    df = spark.createDataFrame([("m1", body)], "messageId string, body string")
    assert ig.classify_messages(df).collect()[0].outcome == outcome == model.message_outcome(body)[0]


def test_valid_messages_and_outcome_report(spark, tables):
    messages = _rows(tables, "select messageId, body, sentAt from '{t}/event_messages.parquet'")
    valid, days = [], collections.defaultdict(list)
    for mid, body, sent in messages:
        _, f = model.message_fields(body)
        if all(model.truthy(v) for v in f.values()):
            valid.append((mid, *map(model.text, f.values())))
        days[sent.date(), model.message_outcome(body)[0]].append(mid)
    assert sorted(map(tuple, ingest.filter_valid_messages(spark, tables).collect())) == sorted(valid)
    report = {(str(r.day)[:10], r.outcome): (r.messages, r.distinctMessages) for r in ingest.ingest_outcome_report(spark, tables).collect()}
    assert report == {(str(day), outcome): (len(ids), len(set(ids))) for (day, outcome), ids in days.items()}


def test_outcomes_keep_the_body_of_rejected_messages_only(spark, small):
    from mailrill.functions.times import as_timestamp
    from mailrill.operators.ingest import ingest_outcomes
    from mailrill.sources.tables import read_table

    outcomes = ingest_outcomes(
        read_table(spark, small, "event_messages"), read_table(spark, small, "email_status"), as_timestamp(None)
    )
    assert outcomes.filter("(outcome = 'stored') != (body IS NULL)").count() == 0
