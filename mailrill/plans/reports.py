"""Analytics over the event log and the queue: timelines, funnels, latencies and skew.

Every per-email figure is first reduced with a grouped aggregate on the email
id (map-side combine absorbs hot ids such as a seed inbox hit by link
scanners), and only that reduced table is joined to the queue. Exact
percentiles use :mod:`mailrill.operators.quantiles`, which never sorts a
whole group in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp, seconds_between, utc_day, utc_month
from mailrill.operators.quantiles import nearest_rank_percentiles
from mailrill.operators.util import left_join_non_null
from mailrill.session import configure, new_run_dir
from mailrill.sources.sinks import write_parquet
from mailrill.sources.tables import read_table

# An event row counts as late when it reached the log more than this long after it happened.
LATE_AFTER_SECONDS = 3600
# Sent emails without any event older than this instant point at lost webhooks.
SILENT_BEFORE = datetime.fromisoformat("2025-08-31T00:00:00+00:00")
# Sketch accuracy of the approximate quantile reports (rank error 1 / accuracy).
APPROX_ACCURACY = 10_000
# Registers of a distinct-count sketch, as a power of two: 16 gives a standard error of about 0.4 %.
DISTINCT_SKETCH_LG_K = 16
TOP_EMAILS = 20


def _events(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "email_events")


def _queue(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "email_queue")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per group of copies (same email id, status and event time).

    The kept row has the earliest insert time (NULL after any time), then
    the lowest id; ``copies`` counts the group.
    """
    key = F.struct(
        F.col("createdAt").isNull().alias("n"), F.col("createdAt").alias("c"), F.col("id").alias("id")
    )
    groups = events.groupBy("resendEmailId", "statusId", "webhookReceivedAt").agg(
        F.min(key).alias("k"), F.count(F.lit(1)).alias("copies")
    )
    return groups.select(
        F.col("k.id").alias("id"), "resendEmailId", "statusId", "webhookReceivedAt",
        F.col("k.c").alias("createdAt"), "copies",
    )


def dedupe_email_events(spark: SparkSession, tables: str) -> DataFrame:
    """Collapses redelivered copies; the deduplicated log is written to a new location."""
    path = f"{new_run_dir(spark, 'dedupe_email_events')}/email_events"
    write_parquet(dedupe_events(_events(spark, tables)), path)
    return spark.read.parquet(path)


def email_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """One timeline row per provider email id."""
    events = _events(spark, tables)

    def first(status: int):
        return F.min(F.when(F.col("statusId") == status, F.col("webhookReceivedAt")))

    return events.groupBy("resendEmailId").agg(
        first(3).alias("sentAt"),
        first(4).alias("deliveredAt"),
        first(9).alias("firstOpenedAt"),
        first(8).alias("firstClickedAt"),
        first(7).alias("bouncedAt"),
        first(6).alias("complainedAt"),
        F.count_if(F.col("statusId") == 5).alias("delays"),
        F.count(F.lit(1)).alias("events"),
    )


def _email_flags(events: DataFrame) -> DataFrame:
    """Per email id (as ``_rid``): which statuses it reached, and its last event time."""
    return events.groupBy(F.col("resendEmailId").alias("_rid")).agg(
        *[F.bool_or(F.col("statusId") == s).alias(f"_s{s}") for s in (4, 6, 7, 8, 9)],
        F.max("webhookReceivedAt").alias("_last"),
    )


def delivery_funnel_by_category_day(spark: SparkSession, tables: str) -> DataFrame:
    """Queued, sent, delivered, opened, clicked, bounced and complained per category and day."""
    queue = _queue(spark, tables).filter(F.col("createdAt").isNotNull())
    flagged = left_join_non_null(queue, _email_flags(_events(spark, tables)), "resendEmailId", "_rid")

    def reached(s: int):
        return F.count_if(F.coalesce(F.col(f"_s{s}"), F.lit(False)))

    return flagged.groupBy("categoryId", utc_day(F.col("createdAt")).alias("day")).agg(
        F.count(F.lit(1)).alias("queued"),
        F.count_if(F.col("resendEmailId").isNotNull()).alias("sent"),
        reached(4).alias("delivered"),
        reached(9).alias("opened"),
        reached(8).alias("clicked"),
        reached(7).alias("bounced"),
        reached(6).alias("complained"),
    )


def user_engagement_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per user: emails, how many were opened, clicked or bounced, and the last activity."""
    queue = _queue(spark, tables).filter(F.col("userId").isNotNull())
    flagged = left_join_non_null(queue, _email_flags(_events(spark, tables)), "resendEmailId", "_rid")

    def any_of(*statuses: int):
        cond = F.lit(False)
        for s in statuses:
            cond = cond | F.coalesce(F.col(f"_s{s}"), F.lit(False))
        return F.count_if(cond)

    return flagged.groupBy("userId").agg(
        F.count(F.lit(1)).alias("emails"),
        any_of(9, 8).alias("opened"),
        any_of(8).alias("clicked"),
        any_of(7, 6).alias("bounced"),
        F.max("_last").alias("lastEventAt"),
    )


def time_to_open_values(queue: DataFrame, events: DataFrame) -> DataFrame:
    """Per queue row with both times: categoryId and seconds from first delivery to first open."""
    firsts = events.filter(F.col("statusId").isin(4, 9)).groupBy(F.col("resendEmailId").alias("_rid")).agg(
        F.min(F.when(F.col("statusId") == 4, F.col("webhookReceivedAt"))).alias("_delivered"),
        F.min(F.when(F.col("statusId") == 9, F.col("webhookReceivedAt"))).alias("_opened"),
    )
    q = queue.filter(F.col("resendEmailId").isNotNull())
    joined = q.join(firsts, q["resendEmailId"] == firsts["_rid"], "inner")
    both = joined.filter(
        F.col("_delivered").isNotNull() & F.col("_opened").isNotNull() & (F.col("_opened") >= F.col("_delivered"))
    )
    return both.select("categoryId", seconds_between(F.col("_opened"), F.col("_delivered")).alias("seconds"))


def time_to_open_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact nearest-rank delivery-to-open percentiles per category."""
    values = time_to_open_values(_queue(spark, tables), _events(spark, tables))
    return nearest_rank_percentiles(values, ["categoryId"], "seconds", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_time_to_open_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate delivery-to-open quantiles per category (bounded memory per group)."""
    values = time_to_open_values(_queue(spark, tables), _events(spark, tables))
    agg = values.groupBy("categoryId").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], APPROX_ACCURACY).alias("q"),
    )
    return agg.select("categoryId", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q50", "q90", "q99"])])


def _lags(events: DataFrame) -> DataFrame:
    logged = events.filter(F.col("createdAt").isNotNull())
    return logged.withColumn("lag", seconds_between(F.col("createdAt"), F.col("webhookReceivedAt")))


def event_ingest_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Daily event-to-log lag: rows, exact p50 and p99, the maximum and the late rows."""
    lags = _lags(_events(spark, tables)).withColumn("day", utc_day(F.col("webhookReceivedAt")))
    pct = nearest_rank_percentiles(lags, ["day"], "lag", {"p50": 0.5, "p99": 0.99})
    other = lags.groupBy(F.col("day").alias("_day")).agg(
        F.max("lag").alias("maxLag"), F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late")
    )
    joined = pct.join(other, pct["day"] == other["_day"], "inner")
    return joined.select("day", F.col("n").alias("rows"), "p50", "p99", "maxLag", "late")


def approx_ingest_latency_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate event-to-log lag quantiles per status."""
    agg = _lags(_events(spark, tables)).groupBy("statusId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", [0.5, 0.95, 0.999], APPROX_ACCURACY).alias("q"),
    )
    return agg.select("statusId", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(["q50", "q95", "q999"])])


def late_events(spark: SparkSession, tables: str) -> DataFrame:
    """Event rows that reached the log more than an hour after they happened."""
    lags = _lags(_events(spark, tables)).filter(F.col("lag") > LATE_AFTER_SECONDS)
    return lags.select("id", "resendEmailId", "statusId", "webhookReceivedAt", "createdAt", F.col("lag").alias("lagSeconds"))


def orphan_events(spark: SparkSession, tables: str) -> DataFrame:
    """Email ids in the log that no queue row knows."""
    per_email = _events(spark, tables).groupBy("resendEmailId").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("webhookReceivedAt").alias("firstAt"),
        F.max("webhookReceivedAt").alias("lastAt"),
    )
    known = _queue(spark, tables).select(F.col("resendEmailId").alias("_rid")).filter(F.col("_rid").isNotNull())
    return per_email.join(known, per_email["resendEmailId"] == known["_rid"], "left_anti")


def emails_without_events(spark: SparkSession, tables: str, before=SILENT_BEFORE) -> DataFrame:
    """Sent queue emails the provider never reported on."""
    queue = _queue(spark, tables).filter(
        F.col("resendEmailId").isNotNull()
        & F.col("lastEmailSentAt").isNotNull()
        & (F.col("lastEmailSentAt") < as_timestamp(before))
    )
    seen = _events(spark, tables).select(F.col("resendEmailId").alias("_rid")).distinct()
    silent = queue.join(seen, queue["resendEmailId"] == seen["_rid"], "left_anti")
    return silent.select("id", "resendEmailId", "statusId", "lastEmailSentAt")


def approx_distinct_emails_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct email ids with events per UTC day and status.

    One HyperLogLog sketch for each group, combined before the shuffle, so
    memory and traffic follow the number of groups and not of emails. Small
    groups come out exact, large ones within about 1 %.
    """
    events = _events(spark, tables)
    sketch = F.hll_sketch_agg("resendEmailId", DISTINCT_SKETCH_LG_K)
    return events.groupBy(utc_day(F.col("webhookReceivedAt")).alias("day"), "statusId").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("emails")
    )


def top_emails_by_events(spark: SparkSession, tables: str, n: int = TOP_EMAILS) -> DataFrame:
    """The email ids with the most logged events (a bounded top-k), with their share of the log."""
    events = _events(spark, tables)
    total = events.select(F.count(F.lit(1))).scalar()
    counts = events.groupBy("resendEmailId").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("resendEmailId").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("resendEmailId").asc())).cast("int")
    )
    return ranked.select("rank", "resendEmailId", "events", (F.col("events").cast("double") / total).alias("share"))


def queue_status_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Queue emails per UTC month of creation, category and current status."""
    queue = _queue(spark, tables)
    return queue.groupBy(utc_month(F.col("createdAt")).alias("month"), "categoryId", "statusId").agg(
        F.count(F.lit(1)).alias("emails")
    )


def events_per_email_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How many email ids have exactly k logged events."""
    per_email = _events(spark, tables).groupBy("resendEmailId").agg(F.count(F.lit(1)).alias("events"))
    return per_email.groupBy("events").agg(F.count(F.lit(1)).alias("emails"))


# Unsubscribes this soon after a user's reactivation email count against the campaign.
UNSUBSCRIBE_WINDOW_DAYS = 7


def unsubscribes_after_reactivation(spark: SparkSession, tables: str, days: int = UNSUBSCRIBE_WINDOW_DAYS) -> DataFrame:
    """Users who unsubscribed from any of their emails within ``days`` after their first
    reactivation email went out: userId, emailSentAt, firstUnsubscribedAt, hoursToUnsubscribe."""
    from mailrill.operators import campaign as cp
    from mailrill.functions.times import days_after

    queue = _queue(spark, tables).filter(F.col("userId").isNotNull())
    sent = cp.campaign_send_times(queue).filter(F.col("emailSentAt").isNotNull()).select("userId", "emailSentAt")
    recorded = read_table(spark, tables, "unsubscribes").groupBy(F.lower(F.col("messageId")).alias("_k")).agg(
        F.min("createdAt").alias("_at")
    )
    per_email = queue.join(recorded, F.lower(queue["messageId"]) == recorded["_k"], "inner").select("userId", "_at")
    joined = per_email.join(sent, "userId", "inner").filter(
        (F.col("_at") >= F.col("emailSentAt")) & (F.col("_at") <= days_after(F.col("emailSentAt"), days))
    )
    first = joined.groupBy("userId", "emailSentAt").agg(F.min("_at").alias("firstUnsubscribedAt"))
    return first.withColumn(
        "hoursToUnsubscribe", seconds_between(F.col("firstUnsubscribedAt"), F.col("emailSentAt")) / F.lit(3600.0)
    )


def complaint_rate_by_category_day(spark: SparkSession, tables: str) -> DataFrame:
    """Sent emails per category and UTC day of queueing, with the share that bounced or drew a
    complaint: the figures a sender-reputation alert watches."""
    queue = _queue(spark, tables).filter(F.col("createdAt").isNotNull() & F.col("resendEmailId").isNotNull())
    flagged = queue.join(
        _email_flags(_events(spark, tables)), queue["resendEmailId"] == F.col("_rid"), "left"
    )
    agg = flagged.groupBy("categoryId", utc_day(F.col("createdAt")).alias("day")).agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.coalesce(F.col("_s7"), F.lit(False))).alias("bounced"),
        F.count_if(F.coalesce(F.col("_s6"), F.lit(False))).alias("complained"),
    )
    return agg.select(
        "categoryId", "day", "sent", "bounced", "complained",
        (F.col("bounced") / F.col("sent")).alias("bounceRate"),
        (F.col("complained") / F.col("sent")).alias("complaintRate"),
    )
