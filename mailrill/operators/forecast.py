"""Forecasting who engages next month, from what was known at a point in time.

The model learns from the month before: what was known of each user at its
start, and whether they engaged in it. The same features at the forecast's
instant then give the scores. Rows inserted later are not read for either.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp, seconds_between
from mailrill.operators.engagement import engaged_events, user_emails

FEATURES = ["emails", "recentEmails", "engaged", "silentDays", "unsubscribed"]
#: Days within which an email is recent.
RECENT_DAYS = 60
#: Counts as the silence of users who never engaged, and as the longest of others.
MAX_SILENT_DAYS = 365


def features_at(queue: DataFrame, events: DataFrame, unsubscribes: DataFrame, at: Column) -> DataFrame:
    """``userId`` and ``FEATURES`` of every user with an email before ``at``, from rows inserted before it."""
    engaged = engaged_events(events).filter(F.col("createdAt") < at).groupBy("resendEmailId").agg(F.max("webhookReceivedAt").alias("engagedAt"))
    gone = unsubscribes.filter(F.col("createdAt") < at).select(F.lower("messageId").alias("_gone")).distinct()
    emails = queue.filter(F.col("userId").isNotNull() & (F.col("createdAt") < at)).select("userId", "resendEmailId", "messageId", "createdAt")
    emails = emails.join(engaged, "resendEmailId", "left").join(gone, F.lower("messageId") == F.col("_gone"), "left")
    recent = F.col("createdAt") >= at - F.make_interval(days=F.lit(RECENT_DAYS))
    silent = F.coalesce(seconds_between(at, F.max("engagedAt")) / 86_400, F.lit(MAX_SILENT_DAYS))
    return emails.groupBy("userId").agg(
        F.log1p(F.count(F.lit(1))).alias("emails"), F.log1p(F.count_if(recent)).alias("recentEmails"),
        F.log1p(F.count("engagedAt")).alias("engaged"), F.least(silent, F.lit(MAX_SILENT_DAYS)).cast("double").alias("silentDays"),
        F.log1p(F.count("_gone")).alias("unsubscribed"),
    )


def engaged_users(queue: DataFrame, events: DataFrame, start: Column, end: Column) -> DataFrame:
    """``userId`` of everyone who opens or clicks one of their emails from ``start`` until before ``end``."""
    at = F.col("webhookReceivedAt")
    emails = engaged_events(events).filter((at >= start) & (at < end)).select("resendEmailId")
    return user_emails(queue).join(emails, "resendEmailId", "left_semi").select("userId").distinct()


def with_engaged(users: DataFrame, engaged: DataFrame) -> DataFrame:
    found = engaged.withColumn("_found", F.lit(True))
    return users.join(found, "userId", "left").withColumn("engaged_next", F.col("_found").isNotNull()).drop("_found")


def forecast_engagement(
    queue: DataFrame, events: DataFrame, unsubscribes: DataFrame, month_before: datetime, month: datetime, month_after: datetime
) -> DataFrame:
    """``userId``, ``score`` (the chance that the user engages in ``month``) and ``engaged`` (whether they did).

    The three instants are the starts of consecutive months. One row per user
    with an email before ``month``.
    """
    before, at, after = as_timestamp(month_before), as_timestamp(month), as_timestamp(month_after)
    known_queue, known_events = queue.filter(F.col("createdAt") < at), events.filter(F.col("createdAt") < at)
    learned = with_engaged(features_at(queue, events, unsubscribes, before), engaged_users(known_queue, known_events, before, at))
    learned = learned.select(*FEATURES, F.col("engaged_next").cast("double").alias("label"))
    # One made-up user of each kind, so that a model exists for any table.
    neutral = queue.sparkSession.range(2).select(*[F.lit(0.0).alias(c) for c in FEATURES], F.col("id").cast("double").alias("label"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned.unionByName(neutral))
    model = LogisticRegression(regParam=0.001).fit(rows)

    known = features_at(queue, events, unsubscribes, at)
    logit = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    scored = known.select("userId", (1 / (1 + F.exp(-logit))).alias("score"))
    return with_engaged(scored, engaged_users(queue, events, at, after)).withColumnRenamed("engaged_next", "engaged")
