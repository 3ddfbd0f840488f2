"""Hand-built tables with odd rows for the status sync, the campaign sync and unsubscribes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp
from mailrill.operators import campaign as cp
from mailrill.operators import status_sync as ss
from mailrill.operators import unsubscribe as us
from mailrill.schemas import EMAIL_EVENTS, EMAIL_QUEUE, REACTIVATION_CAMPAIGN, UNSUBSCRIBE_REQUESTS, UNSUBSCRIBES

AS_OF_TEXT = "2025-09-01T00:00:00Z"
T0 = dt.datetime(2025, 6, 1)
CUTOFF = dt.datetime(2025, 3, 1)


def t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def queue_rows(spark, rows):
    full = [(i, f"m{i}", rid, "u1", 42, s, created, None, created, "subject") for i, rid, s, created in rows]
    return spark.createDataFrame(full, EMAIL_QUEUE)


def event_rows(spark, rows):
    """(email id, status, insert hour or None); the event time is the insert hour minus one."""
    full = []
    for n, (rid, s, inserted) in enumerate(rows):
        created = t(inserted) if inserted is not None else None
        full.append((n, rid, s, t((inserted or 0) - 1), created, created))
    return spark.createDataFrame(full, EMAIL_EVENTS)


STATUS_CASES = [
    ("later status wins on priority", 3, [(4, 1), (9, 2), (8, 3)], 8),
    ("priority beats recency", 3, [(8, 1), (9, 2)], 8),
    ("equal priority, later insert wins", 3, [(7, 1), (6, 2)], 6),
    ("NULL insert time sorts first", 3, [(7, None), (6, 2)], 7),
    ("delivered beats delayed", 3, [(4, 1), (5, 2)], 4),
    ("delivered falls back to delayed", 4, [(5, 1)], 5),
    ("same status is no change", 4, [(4, 1)], None),
    ("final status never a candidate", 9, [(9, 1), (8, 2), (6, 3)], None),
    ("queued is not open", 1, [(4, 1)], None),
    ("unranked statuses only", 3, [(3, 1), (None, 2)], None),
]


@pytest.mark.parametrize("label,current,events,expected", STATUS_CASES, ids=[c[0] for c in STATUS_CASES])
def test_status_sync_cases(spark, label, current, events, expected):
    queue = queue_rows(spark, [(1, "e1", current, T0)])
    log = event_rows(spark, [("e1", s, h) for s, h in events])
    changes = {r.queue_id: r.new_status_id for r in ss.status_changes(queue, log, as_timestamp(AS_OF_TEXT)).collect()}
    assert changes.get(1) == expected


def test_status_sync_cutoff_null_ids_and_shared_ids(spark):
    queue = queue_rows(spark, [
        (1, "e1", 3, CUTOFF),
        (2, "e2", 3, CUTOFF - dt.timedelta(microseconds=1)),
        (3, None, 3, T0),
        (4, "e4", 3, T0),
        (5, "e4", 3, T0),
        (6, "e6", None, T0),
        (7, "e7", 3, None),
    ])
    log = event_rows(spark, [(rid, 4, 1) for rid in ("e1", "e2", "e4", "e6", "e7")] + [(None, 4, 1)])
    changes = {r.queue_id: r.new_status_id for r in ss.status_changes(queue, log, as_timestamp(AS_OF_TEXT)).collect()}
    assert changes == {1: 4, 4: 4, 5: 4}
    snapshot = ss.next_queue_snapshot(queue, ss.winning_event_per_email(log), as_timestamp(AS_OF_TEXT))
    assert snapshot.count() == 7
    untouched = {r.id: r.statusId for r in snapshot.collect()}
    assert untouched[2] == 3 and untouched[3] == 3 and untouched[6] is None and untouched[7] == 3


def test_candidate_cap_starves_changes(spark):
    import dataclasses

    from mailrill.policy import DEFAULT_POLICY

    queue = queue_rows(spark, [(1, "e1", 4, T0), (2, "e2", 4, T0), (3, "e3", 3, T0)])
    log = event_rows(spark, [("e1", 4, 1), ("e2", 4, 1), ("e3", 4, 1)])
    policy = dataclasses.replace(DEFAULT_POLICY, candidate_cap=2)
    winners = ss.winning_event_per_email(log)
    assert ss.capped_status_changes(queue, winners, as_timestamp(AS_OF_TEXT), policy).count() == 0


def campaign_rows(spark, rows):
    return spark.createDataFrame([(u, s, s, None if s is None else s + dt.timedelta(days=7), t(0)) for u, s in rows], REACTIVATION_CAMPAIGN)


def emails(spark, rows):
    full = [(i, f"m{i}", f"e{i}", u, cat, s, T0, sent, T0, None) for i, (u, s, cat, sent) in enumerate(rows)]
    return spark.createDataFrame(full, EMAIL_QUEUE)


def test_campaign_cases(spark):
    jan1, jan2, jan5, jan9 = (dt.datetime(2025, 1, d) for d in (1, 2, 5, 9))
    campaign = campaign_rows(spark, [
        ("delivered", None), ("bounced", None), ("delayed", None), ("other_category", None), ("no_email", None),
        ("stamped", jan1), ("two_emails", None), ("null_time", None), ("twice", None), ("twice", None),
    ])
    queue = emails(spark, [
        ("delivered", 4, 43, jan1), ("bounced", 7, 43, jan1), ("delayed", 5, 43, jan1),
        ("other_category", 4, 42, jan1), ("stamped", 4, 43, jan9), ("two_emails", 4, 43, jan5),
        ("two_emails", 9, 43, jan2), ("null_time", 4, 43, None), ("twice", 8, 43, jan2),
    ])
    out = cp.stamp_campaign(campaign, cp.campaign_send_times(queue), as_timestamp(AS_OF_TEXT)).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r.userId, []).append(r)
    assert by_user["delivered"][0].emailSentAt == jan1 and by_user["delivered"][0].bonusExpiresAt == dt.datetime(2025, 1, 8)
    assert by_user["bounced"][0]._stamped
    assert not any(by_user[u][0]._stamped for u in ("delayed", "other_category", "no_email", "stamped"))
    assert by_user["stamped"][0].emailSentAt == jan1
    assert by_user["two_emails"][0].emailSentAt == jan2
    nt = by_user["null_time"][0]
    assert nt._stamped and nt.emailSentAt is None and nt.bonusExpiresAt is None and nt.updatedAt == dt.datetime(2025, 9, 1)
    assert len(by_user["twice"]) == 2 and all(r.emailSentAt == jan2 for r in by_user["twice"])


U = "3f2b8c1e-9d4a-4b6e-8f1a-2c3d4e5f6a7b"  # made up for the test


def requests_df(spark, rows):
    full = [(i, T0, pp, raw, qp, body, mid) for i, (pp, raw, qp, body, mid) in enumerate(rows, 1)]
    return spark.createDataFrame(full, UNSUBSCRIBE_REQUESTS)


UNSUBSCRIBE_CASES = [
    ("path parameter", ({"messageId": U}, None, None, None, None), U, 200),
    ("raw path", (None, f"/unsubscribe/{U}", None, None, None), U, 200),
    ("raw path other case", (None, f"/prod/UNSUBSCRIBE/{U}", None, None, None), U, 200),
    ("query string", (None, None, {"messageId": U}, None, None), U, 200),
    ("json body", (None, None, None, f'{{"messageId":"{U}"}}', None), U, 200),
    ("message id", (None, None, None, None, U), U, 200),
    ("empty path parameter falls through", ({"messageId": ""}, f"/unsubscribe/{U}", None, None, None), U, 200),
    ("other path does not fall through", (None, "/other", {"messageId": U}, None, None), None, 400),
    ("empty body object", (None, None, None, "{}", U), None, 400),
    ("trailing slash", (None, f"/unsubscribe/{U}/", None, None, None), U + "/", 400),
    ("trailing newline", ({"messageId": U + "\n"}, None, None, None, None), U + "\n", 400),
    ("nil uuid", ({"messageId": "00000000-0000-0000-0000-000000000000"}, None, None, None, None), "00000000-0000-0000-0000-000000000000", 400),
    ("broken body", (None, None, None, "{", None), None, 500),
    ("null body", (None, None, None, "null", None), None, 500),
    ("unknown email", ({"messageId": "11111111-2222-4333-8444-555555555555"}, None, None, None, None), "11111111-2222-4333-8444-555555555555", 404),
    ("upper case id", ({"messageId": U.upper()}, None, None, None, None), U.upper(), 200),
]


@pytest.mark.parametrize("label,request_row,token,code", UNSUBSCRIBE_CASES, ids=[c[0] for c in UNSUBSCRIBE_CASES])
def test_unsubscribe_cases(spark, label, request_row, token, code):
    queue = emails(spark, [("u", 4, 42, T0)]).withColumn("messageId", F.lit(U))
    recorded = spark.createDataFrame([], UNSUBSCRIBES)
    r = us.decide_requests(us.parse_requests(requests_df(spark, [request_row])), queue, recorded, as_timestamp(AS_OF_TEXT)).collect()[0]
    assert (r.token, r.statusCode) == (token, code)


def test_unsubscribe_repeats_and_records(spark):
    queue = emails(spark, [("u", 4, 42, T0), ("v", 4, 42, T0)])
    queue = queue.withColumn("messageId", F.when(F.col("userId") == "u", F.lit(U)).otherwise(F.lit(U.replace("3f", "4f", 1))))
    recorded = spark.createDataFrame([(U.replace("3f", "4f", 1).upper(), T0, T0)], UNSUBSCRIBES)
    rows = [({"messageId": U}, None, None, None, None)] * 3 + [({"messageId": U.replace("3f", "4f", 1)}, None, None, None, None)]
    got = {r.requestId: r.statusCode for r in us.decide_requests(us.parse_requests(requests_df(spark, rows)), queue, recorded, as_timestamp(AS_OF_TEXT)).collect()}
    assert got == {1: 200, 2: 409, 3: 409, 4: 409}


def test_null_event_time_loses_ties(spark):
    created = t(5)
    log = spark.createDataFrame(
        [(1, "e1", 7, None, created, created), (2, "e1", 6, t(1), created, created)], EMAIL_EVENTS
    )
    w = ss.winning_event_per_email(log).collect()[0]
    assert (w.statusId, w.webhookReceivedAt) == (6, t(1))
