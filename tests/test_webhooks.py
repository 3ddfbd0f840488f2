"""Webhook queries checked row by row against the Python statement of the rules."""

from __future__ import annotations

import base64
import collections
import datetime as dt
import hashlib
import hmac
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from mailrill.functions.signing import hmac_sha256, padded_keys, signing_key
from mailrill.plans import webhooks
from mailrill.policy import configured_signing
from tests import model
from tests.conftest import normalize

SECRET = configured_signing().secret


def _deliveries(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"select deliveryId, receivedAt, map_entries(headers), body from '{tables}/webhook_deliveries.parquet'"
    ).fetchall()
    out = []
    for d, recv, entries, body in rows:
        headers = [(e["key"], e["value"]) for e in entries] if entries is not None else []
        out.append((d, normalize(recv), headers, body))
    return out


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_verify_signatures(spark, tables):
    got = {r.deliveryId: r.isValid for r in webhooks.verify_signatures(spark, tables).collect()}
    exp = {d: model.verified(h, b, recv, SECRET) for d, recv, h, b in _deliveries(tables)}
    assert got == exp
    assert any(exp.values()) and not all(exp.values())


def test_webhook_intake(spark, tables):
    df = webhooks.webhook_intake(spark, tables)
    assert df.columns == webhooks.INTAKE_COLUMNS
    got = {r.deliveryId: tuple(r)[1:] for r in df.collect()}
    exp = {}
    for d, recv, h, b in _deliveries(tables):
        code, _reason, et, rid, created, msg = model.webhook_outcome(h, b, recv, SECRET)
        exp[d] = (code, et, rid, created, msg)
    assert got == exp


def test_classify_reasons(spark, tables):
    got = {r.deliveryId: (r.statusCode, r.reason) for r in webhooks.classify_webhook_outcomes(spark, tables).collect()}
    exp = {d: model.webhook_outcome(h, b, recv, SECRET)[:2] for d, recv, h, b in _deliveries(tables)}
    assert got == exp


def test_drop_empty_headers(spark, tables):
    got = {r.deliveryId: r.headers for r in webhooks.drop_empty_headers(spark, tables).collect()}
    exp = {d: {k: v for k, v in h if v} for d, _r, h, _b in _deliveries(tables)}
    assert got == exp


def test_normalize_and_prefix_counts(spark, tables):
    norm = {r.deliveryId: tuple(r)[1:] for r in webhooks.normalize_webhooks(spark, tables).collect()}
    counts = {r.eventType: r.deliveries for r in webhooks.strip_event_prefix_counts(spark, tables).collect()}
    exp_norm, exp_counts = {}, collections.Counter()
    for d, _recv, _h, b in _deliveries(tables):
        ok, v = model.strict_parse(b)
        if not ok or not isinstance(v, dict) or not isinstance(v.get("type"), str):
            continue
        t = v["type"][6:] if v["type"].startswith("email.") else v["type"]
        exp_counts[t] += 1
        if v.get("data") is None:
            continue
        data = v["data"] if isinstance(v["data"], dict) else {}
        exp_norm[d] = (t, model.text(data.get("email_id")), model.text(data.get("created_at")))
    assert norm == exp_norm
    assert counts == dict(exp_counts)


def test_published_messages_have_unique_ids(spark, small):
    df = webhooks.publish_event_messages(spark, small)
    ids = [r.messageId for r in df.collect()]
    assert len(ids) == len(set(ids)) > 0


def test_dedupe_deliveries(spark, tables):
    got = {r.svixId: tuple(r)[1:] for r in webhooks.dedupe_webhook_deliveries(spark, tables).collect()}
    groups = collections.defaultdict(list)
    for d, recv, h, b in _deliveries(tables):
        if model.verified(h, b, recv, SECRET):
            groups[model.header(h, "svix-id")].append((recv, d))
    exp = {k: (min(v)[1], len(v), min(v)[0], max(v)[0]) for k, v in groups.items()}
    got = {k: (v[0], v[1], normalize(v[2]), normalize(v[3])) for k, v in got.items()}
    assert got == exp


def _nearest_rank(values, q):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(q * len(ordered))) - 1]


def test_webhook_retry_latency(spark, tables):
    groups = collections.defaultdict(list)
    for _, recv, h, b in _deliveries(tables):
        if model.verified(h, b, recv, SECRET):
            groups[model.header(h, "svix-id")].append(recv)
    days = collections.defaultdict(list)
    for times in groups.values():
        days[min(times).date()].append((len(times), (max(times) - min(times)).total_seconds()))
    exp = {}
    for day, rows in days.items():
        spans = [span for n, span in rows if n > 1]
        exp[day] = (
            len(rows),
            len(spans),
            sum(n - 1 for n, _ in rows),
            _nearest_rank(spans, 0.5) if spans else None,
            _nearest_rank(spans, 0.99) if spans else None,
            max(spans) if spans else None,
        )
    got = {r.day: tuple(r)[1:] for r in webhooks.webhook_retry_latency(spark, tables).collect()}
    assert {k: tuple(normalize(x) for x in v) for k, v in got.items()} == {
        k: tuple(normalize(x) for x in v) for k, v in exp.items()
    }
    assert any(v[1] > 0 for v in exp.values())


def test_bounced_recipients(spark, tables):
    triples = set()
    for _, recv, h, b in _deliveries(tables):
        if not model.verified(h, b, recv, SECRET):
            continue
        ok, value = model.strict_parse(b)
        if not ok or not isinstance(value, dict) or not isinstance(value.get("type"), str):
            continue
        kind = value["type"][len("email."):] if value["type"].startswith("email.") else value["type"]
        data = value.get("data")
        email = model.text(data.get("email_id")) if isinstance(data, dict) else None
        to = data.get("to") if isinstance(data, dict) else None
        if kind not in ("bounced", "complained", "delivered") or email is None or not isinstance(to, list):
            continue
        for address in to:
            if isinstance(address, str):
                triples.add((address.lower(), kind, email))
    counts = collections.defaultdict(collections.Counter)
    for address, kind, _ in triples:
        counts[address][kind] += 1
    exp = {
        a: (c["bounced"], c["complained"], c["delivered"])
        for a, c in counts.items()
        if c["bounced"] or c["complained"]
    }
    got = {r.address: tuple(r)[1:] for r in webhooks.bounced_recipients(spark, tables).collect()}
    assert got == exp
    assert exp


def test_webhook_to_event_log(spark, small):
    df = webhooks.webhook_to_event_log(spark, small)
    got = {r.deliveryId: (r.outcome, r.resendEmailId, normalize(r.webhookReceivedAt)) for r in df.collect()}
    exp = {}
    for d, recv, h, b in _deliveries(small):
        code, _r, _et, _rid, _c, msg = model.webhook_outcome(h, b, recv, SECRET)
        if code == 200:
            outcome, rid, when, _t = model.message_outcome(msg)
            exp[d] = (outcome, rid, when)
    assert got == exp


@pytest.mark.parametrize("key", [b"fixture-signing-key", b"k" * 64, b"long" * 40, b""])
def test_hmac_matches_python(spark, key):
    # Message texts made up for the test.
    texts = ["", "msg_1.1700000000.{}", "ünïcødé ✓", "x" * 1000]
    inner, outer = padded_keys(key)
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t",
        F.base64(hmac_sha256(F.col("t").cast("binary"), F.lit(inner), F.lit(outer))).alias("mac"),
    )
    for r in df.collect():
        assert r.mac == base64.b64encode(hmac.new(key, r.t.encode(), hashlib.sha256).digest()).decode()


def test_rfc4231_case_2():
    # RFC 4231 test case 2: key "Jefe", data "what do ya want for nothing?".
    expected = "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"
    assert hmac.new(b"Jefe", b"what do ya want for nothing?", hashlib.sha256).hexdigest() == expected


def test_rfc4231_case_2_in_spark(spark):
    inner, outer = padded_keys(b"Jefe")
    df = spark.createDataFrame([("what do ya want for nothing?",)], "t string")
    mac = df.select(F.hex(hmac_sha256(F.col("t").cast("binary"), F.lit(inner), F.lit(outer)))).collect()[0][0]
    assert mac.lower() == "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"


def test_secret_stays_out_of_plans(spark, small):
    df = webhooks.verify_signatures(spark, small)
    inner, outer = padded_keys(signing_key(SECRET))
    plan = df._jdf.queryExecution().toString() + df._jdf.queryExecution().executedPlan().toString()
    for secret_text in (SECRET, SECRET[6:], inner.hex(), outer.hex(), inner.hex().upper(), outer.hex().upper()):
        assert secret_text not in plan


def test_stale_and_future_timestamps(spark):
    from mailrill.operators import webhooks as wh
    from mailrill.policy import SigningConfig

    key = b"fixture-signing-key"  # made up for the test
    secret = "whsec_" + base64.b64encode(key).decode()
    recv = dt.datetime(2025, 1, 1, 12, 0, 0, 500000)
    base = int(dt.datetime(2025, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc).timestamp())
    rows = []
    for i, ts in enumerate([base, base - 300, base - 301, base + 300, base + 301]):
        body = '{"type":"email.opened","data":{}}'
        mac = base64.b64encode(hmac.new(key, f"m{i}.{ts}.{body}".encode(), hashlib.sha256).digest()).decode()
        rows.append((i, recv, {"Svix-Id": f"m{i}", "svix-timestamp": str(ts), "svix-signature": f"v1,bad v1,{mac}"}, body))
    df = spark.createDataFrame(rows, "deliveryId long, receivedAt timestamp, headers map<string,string>, body string")
    got = [r.isValid for r in wh.verify_signatures(spark, df, SigningConfig(secret=secret)).orderBy("deliveryId").collect()]
    assert got == [True, False, False, True, False]  # received half a second past the full second
