"""The drain loop against a row-at-a-time simulation, and the daily chain against its steps."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random

import pytest

from mailrill.plans import status, status_sql
from mailrill.policy import DEFAULT_POLICY
from mailrill.sources.tables import read_table
from tests.conftest import duckdb_rows, normalize

AS_OF = dt.datetime(2025, 9, 1)
CUTOFF = dt.datetime(2025, 3, 1)


def simulate_drain(tables, candidate_cap, update_cap):
    winners_sql = f"WITH {status_sql.WINNERS} SELECT \"resendEmailId\", \"statusId\", \"webhookReceivedAt\" FROM winners"
    winners = {r: (s, normalize(w)) for r, s, w in duckdb_rows(winners_sql, tables)[1]}
    cols, queue = duckdb_rows(
        'SELECT id, "resendEmailId", "statusId", "createdAt", "lastEmailSentAt", "updatedAt" FROM email_queue', tables
    )
    state = {r[0]: [r[1], r[2], normalize(r[3]), normalize(r[4]), normalize(r[5]), None] for r in queue}
    return _drain(state, winners, candidate_cap, update_cap)


def _drain(state, winners, candidate_cap, update_cap):
    run = 0
    while True:
        run += 1
        cands = sorted(
            i for i, (rid, s, created, *_rest) in state.items()
            if s in (2, 3, 4, 5, 10, 11) and created is not None and created >= CUTOFF and rid is not None
        )[:candidate_cap]
        changes = [i for i in cands if state[i][0] in winners and winners[state[i][0]][0] != state[i][1]][:update_cap]
        if not changes:
            break
        for i in changes:
            new_status, when = winners[state[i][0]]
            state[i][1], state[i][3], state[i][4], state[i][5] = new_status, when, AS_OF, run
    return {i: (v[1], v[3], v[4], v[5], run) for i, v in state.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("caps", [(40, 5), (10_000, 3_000)])
def test_drain_matches_simulation(spark, request, folder, caps):
    tables = request.getfixturevalue(folder)
    policy = dataclasses.replace(DEFAULT_POLICY, candidate_cap=caps[0], update_cap=caps[1])
    out = status.drain_status_sync_job(
        spark, read_table(spark, tables, "email_queue"), read_table(spark, tables, "email_events"),
        status.new_run_dir(spark, "drain-test"), policy=policy,
    )
    got = {r.id: (r.statusId, normalize(r.lastEmailSentAt), normalize(r.updatedAt), r.lastRun, r.runs) for r in out.collect()}
    assert got == simulate_drain(tables, *caps)


def test_drain_on_built_queue_with_blocked_front(spark):
    """Settled rows pin the window's front, rows that change to an open status stay in it,
    and emails without events fill it without changing."""
    from mailrill.schemas import EMAIL_EVENTS, EMAIL_QUEUE

    rng = random.Random(7)
    recent, old = dt.datetime(2025, 8, 1), dt.datetime(2024, 1, 1)
    queue, events, winners = [], [], {}
    for n in range(80):
        qid = 10 + 10 * n + rng.randrange(3)
        rid = None if rng.random() < 0.1 else f"e{n}"
        current = rng.choice([3, 3, 4, 5, 7, 1])
        created = old if rng.random() < 0.15 else recent
        queue.append((qid, None, rid, None, 43, current, created, None, created, None))
        event_status = rng.choice([None, 3, 4, 5, 6, 7, 8, 9])
        if rid is not None and event_status is not None:
            when = recent + dt.timedelta(minutes=n)
            events.append((n, rid, event_status, when, when, when))
            if event_status != 3:
                winners[rid] = (event_status, when)
    # The front of the queue: settled candidates (winner equals status) that never leave.
    for k in range(4):
        rid = f"front{k}"
        queue.append((k, None, rid, None, 43, 4, recent, None, recent, None))
        events.append((1000 + k, rid, 4, recent, recent, recent))
        winners[rid] = (4, recent)
    runs = []
    open_front = [row for row in queue if row[0] >= 10]
    for rows, all_caps in [(queue, [(5, 1), (6, 2), (9, 9)]), (open_front, [(3, 1), (12, 1), (8, 2)])]:
        q = spark.createDataFrame(rows, EMAIL_QUEUE)
        e = spark.createDataFrame(events, EMAIL_EVENTS)
        for caps in all_caps:
            policy = dataclasses.replace(DEFAULT_POLICY, candidate_cap=caps[0], update_cap=caps[1])
            out = status.drain_status_sync_job(spark, q, e, status.new_run_dir(spark, "drain-built"), policy=policy)
            got = {
                r.id: (r.statusId, normalize(r.lastEmailSentAt), normalize(r.updatedAt), r.lastRun, r.runs)
                for r in out.collect()
            }
            state = {row[0]: [row[2], row[5], row[6], row[7], row[8], None] for row in rows}
            assert got == _drain(state, winners, *caps), caps
            runs.append(next(iter(got.values()))[4])
    assert max(runs) >= 5


def test_daily_refresh_chains_committed_steps(spark, small):
    from mailrill.plans import refresh
    from mailrill.schemas import EMAIL_QUEUE

    out = refresh.run_daily_refresh(spark, small, status.new_run_dir(spark, "refresh-test"))
    appended = spark.read.parquet(out.log_segment)
    outcomes = spark.read.parquet(out.log_segment.rsplit("/", 1)[0] + "/ingest/outcomes")
    assert appended.count() == outcomes.filter("outcome = 'stored'").count() > 0
    queue = spark.read.schema(EMAIL_QUEUE).parquet(out.queue)
    assert queue.count() == read_table(spark, small, "email_queue").count()
    campaign = spark.read.parquet(out.campaign)
    assert campaign.count() == read_table(spark, small, "reactivation_campaign").count()
    # The campaign step saw the synced queue: re-running it on that queue gives the same snapshot.
    from mailrill.functions.times import as_timestamp
    from mailrill.operators import campaign as cp

    again = cp.sync_campaign_timestamps(read_table(spark, small, "reactivation_campaign"), queue, as_timestamp(AS_OF))
    def key(r):
        return tuple(normalize(v) for v in r)

    assert sorted(map(key, again.collect()), key=repr) == sorted(map(key, campaign.collect()), key=repr)
