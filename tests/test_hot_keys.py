"""One key holding a third of the rows: results stay exact and whole."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from mailrill.operators import status_sync as ss
from mailrill.schemas import EMAIL_EVENTS

PRIORITY = {7: 1, 6: 1, 8: 2, 9: 3, 4: 4, 5: 5}


def test_winners_and_counts_with_a_hot_email(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 5, 1)
    rows = []
    for n in range(9000):
        rid = "hot" if n % 3 == 0 else f"e{rng.randrange(2000)}"
        status = rng.choice([4, 5, 6, 7, 8, 9, 3, None])
        created = None if rng.random() < 0.02 else base + dt.timedelta(minutes=rng.randrange(5000))
        received = base + dt.timedelta(seconds=rng.randrange(10_000_000))
        rows.append((n, rid, status, received, created, created))
    events = spark.createDataFrame(rows, EMAIL_EVENTS).repartition(12)
    got = {r.resendEmailId: (r.statusId, r.webhookReceivedAt, r.createdAt, r.events)
           for r in ss.winning_event_per_email(events).collect()}

    best = {}
    counts = {}
    for _n, rid, status, received, created, _u in rows:
        if status not in PRIORITY:
            continue
        counts[rid] = counts.get(rid, 0) + 1
        # Lower tuples win: priority, then latest insert (missing first), then latest event time, then highest status.
        key = (PRIORITY[status], 0 if created is None else 1, -(created.timestamp() if created else 0),
               -received.timestamp(), -status)
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, (status, received, created))
    expected = {rid: (*v[1], counts[rid]) for rid, v in best.items()}
    assert got == expected
    assert got["hot"][3] == sum(1 for r in rows if r[1] == "hot" and r[2] in PRIORITY)


def test_semi_join_keeps_every_event_of_a_hot_candidate(spark):
    from mailrill.schemas import EMAIL_QUEUE

    created = dt.datetime(2025, 6, 1)
    queue = spark.createDataFrame(
        [(1, "m1", "hot", "u", 42, 3, created, None, created, None), (2, "m2", "cold", "u", 42, 3, created, None, created, None)],
        EMAIL_QUEUE,
    )
    events = spark.range(30000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("x"), F.col("id").cast("string"))).alias("resendEmailId"),
        F.lit(4).alias("statusId"),
        F.lit(created).cast("timestamp").alias("webhookReceivedAt"),
        F.lit(created).cast("timestamp").alias("createdAt"),
        F.lit(created).cast("timestamp").alias("updatedAt"),
    )
    kept = ss.semi_join_candidate_events(events, queue)
    assert kept.count() == 10000
    assert kept.select("id").distinct().count() == 10000


def test_bounced_recipients_with_a_hot_address(spark):
    import base64
    import collections
    import hashlib
    import hmac
    import json

    from mailrill.operators import webhooks as wh
    from mailrill.policy import SigningConfig

    key = b"fixture-signing-key"  # made up for the test
    secret = "whsec_" + base64.b64encode(key).decode()
    rng = random.Random(11)
    recv = dt.datetime(2025, 6, 1, 12, 0, 0)
    ts = str(int(recv.replace(tzinfo=dt.timezone.utc).timestamp()))
    rows, triples = [], set()
    for n in range(3000):
        kind = rng.choice(["bounced", "complained", "delivered", "opened"])
        email = f"em{rng.randrange(1200)}"
        # Invented addresses; one of them is on a third of all lists, some entries are not strings.
        to = [f"User{rng.randrange(400)}@Example.org" for _ in range(rng.randrange(1, 6))]
        if n % 3 == 0:
            to.append("HOT@example.org")
        if n % 50 == 0:
            to.append(42)
        body = json.dumps({"type": f"email.{kind}", "data": {"email_id": email, "to": to}})
        mid = f"msg{n}"
        mac = base64.b64encode(hmac.new(key, f"{mid}.{ts}.{body}".encode(), hashlib.sha256).digest()).decode()
        signature = f"v1,{mac}" if n % 17 else "v1,bad"
        rows.append((n, recv, {"svix-id": mid, "svix-timestamp": ts, "svix-signature": signature}, body))
        if n % 17 and kind != "opened":
            triples.update((a.lower(), kind, email) for a in to if isinstance(a, str))
    deliveries = spark.createDataFrame(
        rows, "deliveryId long, receivedAt timestamp, headers map<string,string>, body string"
    ).repartition(12)
    counts = collections.defaultdict(collections.Counter)
    for address, kind, _ in triples:
        counts[address][kind] += 1
    exp = {
        a: (c["bounced"], c["complained"], c["delivered"]) for a, c in counts.items() if c["bounced"] or c["complained"]
    }
    got = {r.address: tuple(r)[1:] for r in wh.bounced_recipients(spark, deliveries, SigningConfig(secret=secret)).collect()}
    assert got == exp
    assert got["hot@example.org"][0] > 100
