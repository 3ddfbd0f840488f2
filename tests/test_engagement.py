"""Engagement reports against their reference SQL and row-at-a-time checks; the forecast on later data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mailrill.operators import engagement as en
from mailrill.operators import forecast as fc
from mailrill.operators.running import running_minimum, running_sum
from mailrill.operators.status_sync import email_status_history
from mailrill.plans import engagement, status
from mailrill.plans import engagement_sql as sql
from mailrill.schemas import EMAIL_EVENTS, EMAIL_QUEUE, UNSUBSCRIBES
from mailrill.session import new_run_dir
from mailrill.sources.tables import read_table
from tests.conftest import assert_same_rows, normalize

CASES = [
    (engagement.engagement_retention_cohorts, sql.RETENTION_COHORTS_SQL),
    (engagement.send_frequency_fatigue, sql.SEND_FREQUENCY_SQL),
    (engagement.bonus_engagement_lift, sql.BONUS_LIFT_SQL),
    (engagement.event_volume_drops, sql.VOLUME_DROPS_SQL),
    (engagement.best_send_hour, sql.BEST_SEND_HOUR_SQL),
    (engagement.subject_line_test, sql.SUBJECT_LINE_TEST_SQL),
    (engagement.reactivation_outcomes, sql.REACTIVATION_OUTCOMES_SQL),
    (engagement.enroll_at_risk_users, sql.AT_RISK_USERS_SQL),
]


@pytest.fixture
def many_partitions(spark):
    """Keeps Spark from joining the small partitions of test tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), reference, tables)


def test_running_values_of_a_key_with_most_rows(spark, many_partitions, tmp_path):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.8 else rng.choice("abc"), rng.randrange(2000), rng.randrange(100)) for _ in range(5000)]
    table = spark.createDataFrame(rows, "k string, at long, v long")
    sums = running_sum(table, "k", F.col("at"), F.col("v"), str(tmp_path / "sum"))
    least = running_minimum(table, "k", F.col("at"), F.col("v"), str(tmp_path / "min"))
    assert spark.read.parquet(str(tmp_path / "sum")).filter("k = 'hot'").select("_stretch").distinct().count() > 2

    def expected(combine):
        return sorted((k, at, v, combine([w for j, t, w in rows if j == k and t < at])) for k, at, v in set(rows))

    assert sorted(set(map(tuple, sums.collect()))) == expected(sum)
    assert {(r.k, r.at, r.v, r.before) for r in least.collect()} == set(expected(lambda values: min(values, default=None)))
    assert sums.count() == least.count() == len(rows)


def test_history_of_an_email_with_most_events(spark, many_partitions, tmp_path):
    """Bounces and complaints take turns, so the status of one email changes again and again."""
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 1)
    times = [start + dt.timedelta(seconds=rng.randrange(4000)) for _ in range(3000)]
    rows = [(k, "hot", rng.choice([4, 5, 6, 7, 7, 6, 9]), at, at, at) for k, at in enumerate(times)]
    periods = email_status_history(spark.createDataFrame(rows, EMAIL_EVENTS), str(tmp_path)).collect()
    priority, winner, expected = {7: 1, 6: 1, 8: 2, 9: 3, 4: 4, 5: 5}, None, []
    for at in sorted(set(times)):
        best = min((priority[r[2]], -r[2]) for r in rows if r[3] == at)
        if winner is None or best[0] <= winner[0]:
            if winner is None or best[1] != winner[1]:
                expected.append((-best[1], at))
            winner = best
    assert len(expected) > 100
    assert sorted((normalize(p.validFrom), p.statusId) for p in periods) == [(at, s) for s, at in expected]
    ends = {normalize(p.validFrom): p.validTo and normalize(p.validTo) for p in periods}
    assert ends == dict(zip([at for _, at in expected], [at for _, at in expected[1:]] + [None], strict=True))


def test_history_agrees_with_the_view_at_a_time(spark, small):
    at = F.lit(status.STATUS_VIEW_AT)
    history = status.email_status_history(spark, small)
    then = history.filter((F.col("validFrom") <= at) & (F.col("validTo").isNull() | (F.col("validTo") > at)))
    view = status.email_status_as_of(spark, small)
    assert sorted(map(tuple, then.select("resendEmailId", "statusId").collect())) == sorted(
        map(tuple, view.select("resendEmailId", "statusId").collect())
    )


def test_enrolment_keeps_the_campaign_and_is_done_once(spark, small):
    run = new_run_dir(spark, "enrolment-test")
    inputs = [read_table(spark, small, name) for name in ("email_queue", "email_events", "unsubscribes")]
    campaign = read_table(spark, small, "reactivation_campaign").withColumn("note", F.lit("kept"))
    enrolled, snapshot = (spark.read.parquet(p) for p in engagement.run_enrolment(spark, *inputs, campaign, f"{run}/first"))
    assert enrolled.count() > 0 and snapshot.columns == campaign.columns
    assert snapshot.filter("note = 'kept'").exceptAll(campaign).count() == 0
    assert snapshot.count() == campaign.count() + enrolled.count()
    added = snapshot.filter("note IS NULL").collect()
    assert all(normalize(r.updatedAt) == dt.datetime(2025, 9, 1) and r.emailSentAt is r.bonusStartAt is r.bonusExpiresAt is None for r in added)
    again, _ = engagement.run_enrolment(spark, *inputs, snapshot, f"{run}/second")
    assert spark.read.parquet(again).count() == 0


def test_silent_hours_are_drops_and_half_is_none(spark):
    hour, first = dt.timedelta(hours=1), dt.datetime(2025, 6, 2)
    week = 168 * hour
    # Four events in each of four weeks; in the fifth none in the first hour, two in the second and one in the third.
    hours = [first + w * week + h * hour for w in range(4) for h in range(3) for _ in range(4)]
    hours += [first + 4 * week + hour] * 2 + [first + 4 * week + 2 * hour]
    rows = [(None, f"e{n}", 4, at + n * dt.timedelta(seconds=1), None, None) for n, at in enumerate(hours)]
    events = spark.createDataFrame(rows + rows[-3:], EMAIL_EVENTS)
    found = en.volume_drops(events, F.lit(first + 5 * week)).collect()
    assert sorted((normalize(r.hour), r.events, r.expected) for r in found) == [(first + 4 * week, 0, 4.0), (first + 4 * week + 2 * hour, 1, 4.0)]


def test_forecast_ranks_engaged_users_higher(spark, medium):
    rows = engagement.engagement_forecast(spark, medium).collect()
    engaged, others = [r.score for r in rows if r.engaged], [r.score for r in rows if not r.engaged]
    assert len(engaged) > 50 and all(0 <= r.score <= 1 for r in rows)
    better = sum((a > b) + 0.5 * (a == b) for a in engaged for b in others)
    assert better >= 0.7 * len(engaged) * len(others)


def test_later_rows_change_no_score(spark, small):
    queue, events, gone = (read_table(spark, small, name) for name in ("email_queue", "email_events", "unsubscribes"))
    months = [dt.datetime(2025, m, 1) for m in (7, 8, 9)]
    scores = {r.userId: r.score for r in fc.forecast_engagement(queue, events, gone, *months).collect()}
    later = F.lit(dt.datetime(2025, 8, 1))
    more_queue = queue.withColumns({"createdAt": later, "id": F.col("id") + 10**9, "statusId": F.lit(7)})
    more_events = events.withColumns({"createdAt": later, "statusId": F.lit(8)})
    more_gone = queue.select("messageId", later.alias("createdAt"), later.alias("updatedAt"))
    changed = queue.withColumns({"statusId": F.lit(1), "lastEmailSentAt": later, "updatedAt": later})
    grown = [changed.unionByName(more_queue), events.unionByName(more_events), gone.unionByName(more_gone)]
    again = {r.userId: r.score for r in fc.forecast_engagement(*grown, *months).collect()}
    assert again.keys() == scores.keys() and all(abs(again[u] - s) < 1e-6 for u, s in scores.items())


def test_forecast_without_rows(spark):
    empty = [spark.createDataFrame([], schema) for schema in (EMAIL_QUEUE, EMAIL_EVENTS, UNSUBSCRIBES)]
    assert fc.forecast_engagement(*empty, *[dt.datetime(2025, m, 1) for m in (7, 8, 9)]).count() == 0
