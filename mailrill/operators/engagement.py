"""How users engage with their emails: who opens or clicks, how often, and what changes it.

An engagement is a logged open or click. Events name only the provider's email
id, so they are first reduced to what a report needs of each email, then joined
with the queue, which knows the user. An email id that link scanners hit
thousands of times is thereby one row, or one row a month, before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.functions.times import days_after, utc_month
from mailrill.operators.running import running_sum
from mailrill.policy import CLICKED, COMPLAINED, DEFAULT_POLICY, OPENED, Policy

ENGAGED_STATUSES = [CLICKED, OPENED]
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def engaged_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("statusId").isin(ENGAGED_STATUSES))


def user_emails(queue: DataFrame) -> DataFrame:
    """Queue rows that belong to a user and were handed to the provider."""
    return queue.filter(F.col("userId").isNotNull() & F.col("resendEmailId").isNotNull())


def retention_cohorts(queue: DataFrame, events: DataFrame, last_month: Column) -> DataFrame:
    """Users by the month of their first email, and how many engage in it and in each month until ``last_month``.

    One row per cohort and ``monthsSince``, months without activity included:
    cohort, monthsSince, users, active, share.
    """
    users = queue.filter("userId IS NOT NULL").groupBy("userId").agg(utc_month(F.min("createdAt")).alias("cohort"))
    users = users.filter(F.col("cohort") <= last_month)
    months = engaged_events(events).select("resendEmailId", utc_month(F.col("webhookReceivedAt")).alias("month")).distinct()
    active = user_emails(queue).join(months, "resendEmailId").select("userId", "month").distinct().join(users, "userId")
    since = F.months_between("month", "cohort").cast("int")
    active = active.filter(F.col("month").between(F.col("cohort"), last_month)).groupBy("cohort", since.alias("monthsSince"))
    active = active.agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per month or pair of months.
    sizes = users.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    reach = F.sequence(F.lit(0), F.months_between(last_month, "cohort").cast("int"))
    grid = sizes.withColumn("monthsSince", F.explode(reach))
    return grid.join(active, ["cohort", "monthsSince"], "left").select(
        "cohort", "monthsSince", "users", F.coalesce("active", F.lit(0)).alias("active"), (F.coalesce("active", F.lit(0)) / F.col("users")).alias("share")
    )


def send_frequency(queue: DataFrame, events: DataFrame, unsubscribes: DataFrame, path: str) -> DataFrame:
    """Opens, complaints and unsubscribes by the number of emails that the user already got in the 7 days before.

    One row per ``priorEmails``: emails, opened, complained, unsubscribed,
    openRate, unsubscribeRate. Emails that a user gets at the same instant do
    not count for each other. Users may have any number of emails; sorted
    intermediate rows are written below ``path``.
    """
    flags = events.filter(F.col("statusId").isin([*ENGAGED_STATUSES, COMPLAINED])).groupBy("resendEmailId").agg(
        F.bool_or(F.col("statusId").isin(ENGAGED_STATUSES)).alias("opened"), F.bool_or(F.col("statusId") == COMPLAINED).alias("complained")
    )
    gone = unsubscribes.select(F.lower("messageId").alias("_key")).distinct()
    emails = user_emails(queue).filter("createdAt IS NOT NULL").join(flags, "resendEmailId", "left")
    emails = emails.join(gone, F.lower("messageId") == F.col("_key"), "left")

    # Everything a user got at one instant has the same prior emails.
    counts = ["emails", "opened", "complained", "unsubscribed"]
    instants = emails.groupBy("userId", F.unix_micros("createdAt").alias("at")).agg(
        F.count(F.lit(1)).alias("emails"), F.count_if("opened").alias("opened"), F.count_if("complained").alias("complained"),
        F.count("_key").alias("unsubscribed"),
    )
    # The emails of the last 7 days are those before the instant less those before the start of the 7 days.
    ends = F.inline(F.array(
        F.struct(F.col("at").alias("point"), F.lit(1).alias("sign")), F.struct((F.col("at") - WEEK_MICROS).alias("point"), F.lit(-1).alias("sign"))
    ))
    points = instants.select("*", ends)
    points = running_sum(points, "userId", F.col("point"), F.when(F.col("sign") == 1, F.col("emails")).otherwise(0), f"{path}/points")
    prior = points.groupBy("userId", "at").agg(F.sum(F.col("sign") * F.col("before")).alias("priorEmails"), *[F.max(c).alias(c) for c in counts])
    totals = prior.groupBy("priorEmails").agg(*[F.sum(c).alias(c) for c in counts])
    return totals.select(
        "priorEmails", *counts, (F.col("opened") / F.col("emails")).alias("openRate"), (F.col("unsubscribed") / F.col("emails")).alias("unsubscribeRate")
    )


def bonus_lift(campaign: DataFrame, queue: DataFrame, events: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Engagement in the days before each user's reactivation bonus and in those of it, by month of its start.

    Users whose bonus has not ended by ``as_of`` are left out, and so are the
    campaign's own emails. Columns: month, users, activeBefore, activeDuring,
    emailsBefore, emailsDuring.
    """
    users = campaign.groupBy("userId").agg(F.min("bonusStartAt").alias("start"))
    users = users.filter(days_after(F.col("start"), policy.bonus_days) <= as_of)
    other = ~F.col("categoryId").eqNullSafe(policy.campaign_category)
    emails = user_emails(queue).filter(other).select("userId", "resendEmailId").distinct().join(users, "userId")
    at, start = F.col("webhookReceivedAt"), F.col("start")
    during = (at >= start) & (at < days_after(start, policy.bonus_days))
    before = (at < start) & (at >= days_after(start, -policy.bonus_days))
    engaged = engaged_events(events).select("resendEmailId", "webhookReceivedAt").distinct()
    per_email = emails.join(engaged, "resendEmailId").filter(before | during).groupBy("userId", "resendEmailId").agg(
        F.bool_or(before).alias("before"), F.bool_or(during).alias("during")
    )
    per_user = per_email.groupBy("userId").agg(F.count_if("before").alias("before"), F.count_if("during").alias("during"))
    return users.join(per_user, "userId", "left").groupBy(utc_month(start).alias("month")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("before") > 0).alias("activeBefore"),
        F.count_if(F.col("during") > 0).alias("activeDuring"), F.coalesce(F.sum("before"), F.lit(0)).alias("emailsBefore"),
        F.coalesce(F.sum("during"), F.lit(0)).alias("emailsDuring"),
    )


def last_engagements(queue: DataFrame, events: DataFrame, before: Column) -> DataFrame:
    """``userId`` and ``lastEngagedAt``, the latest open or click of any of the user's emails before an instant."""
    latest = engaged_events(events).filter(F.col("webhookReceivedAt") < before).groupBy("resendEmailId").agg(
        F.max("webhookReceivedAt").alias("at")
    )
    return user_emails(queue).join(latest, "resendEmailId").groupBy("userId").agg(F.max("at").alias("lastEngagedAt"))


def volume_drops(events: DataFrame, as_of: Column, weeks: int = 4) -> DataFrame:
    """Hours before ``as_of`` with less than half of the usual events: hour, events, expected.

    Usual is the mean of the same hour in the ``weeks`` weeks before, all of which
    must have events. Copies of an event count once. Each hour's count is sent
    to the hours that it is compared with, so one without events is found too.
    """
    distinct = events.select("resendEmailId", "statusId", "webhookReceivedAt").distinct()
    hours = distinct.groupBy(F.date_trunc("hour", "webhookReceivedAt").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    sent = hours.select("at", "n", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("ago"))
    later = F.timestamp_micros(F.unix_micros("at") + F.col("ago") * WEEK_MICROS)
    own, usual = F.when(F.col("ago") == 0, F.col("n")), F.when(F.col("ago") > 0, F.col("n"))
    compared = sent.groupBy(later.alias("hour")).agg(
        F.coalesce(F.sum(own), F.lit(0)).alias("events"), F.avg(usual).alias("expected"), F.count(usual).alias("known")
    )
    drop = (F.col("known") == weeks) & (F.col("hour") < as_of) & (F.col("events") < F.col("expected") / 2)
    return compared.filter(drop).select("hour", "events", "expected")


def best_hours(queue: DataFrame, events: DataFrame) -> DataFrame:
    """The UTC hour in which each user first opens most emails: userId, bestHour, emails.

    Of equal hours the one in which all users together open more, then the
    lowest. Users who opened nothing get the best hour of all.
    """
    opened = engaged_events(events).groupBy("resendEmailId").agg(F.hour(F.min("webhookReceivedAt")).alias("hour"))
    emails = user_emails(queue).select("userId", "resendEmailId").distinct().join(opened, "resendEmailId")
    counts = emails.groupBy("userId", "hour").agg(F.count(F.lit(1)).alias("emails"))
    overall = counts.groupBy("hour").agg(F.sum("emails").alias("all"))  # 24 rows at most
    ranked = counts.join(F.broadcast(overall), "hour")
    own = ranked.groupBy("userId").agg(F.max(F.struct("emails", "all", -F.col("hour"), "hour")).alias("best"))
    usual = overall.agg(F.max(F.struct("all", -F.col("hour"), "hour"))["hour"]).first()[0]
    users = queue.filter("userId IS NOT NULL").select("userId").distinct().join(own, "userId", "left")
    return users.select(
        "userId", F.coalesce("best.hour", F.lit(usual)).cast("int").alias("bestHour"), F.coalesce("best.emails", F.lit(0)).alias("emails")
    )


def subject_lines(queue: DataFrame, events: DataFrame) -> DataFrame:
    """The open rate of each subject line against the rest of its category, with the z-score of the difference.

    Columns: categoryId, subject, emails, opened, openRate, others,
    otherOpenRate, zScore. A missing category or subject is a value of its own.
    """
    opened = engaged_events(events).select("resendEmailId", F.lit(True).alias("opened")).distinct()
    emails = queue.filter("resendEmailId IS NOT NULL").join(opened, "resendEmailId", "left")
    lines = emails.groupBy("categoryId", "subject").agg(F.count(F.lit(1)).alias("emails"), F.count("opened").alias("opened"))
    totals = lines.groupBy(F.col("categoryId").alias("_category")).agg(F.sum("emails").alias("_emails"), F.sum("opened").alias("_opened"))
    compared = lines.join(totals, F.col("categoryId").eqNullSafe(F.col("_category"))).withColumn("others", F.col("_emails") - F.col("emails"))
    compared = compared.withColumns({
        "openRate": F.col("opened") / F.col("emails"),
        "otherOpenRate": F.when(F.col("others") > 0, F.try_divide(F.col("_opened") - F.col("opened"), "others")),
        "_share": F.col("_opened") / F.col("_emails"),
    })
    deviation = F.sqrt(F.col("_share") * (1 - F.col("_share")) * (1 / F.col("emails") + F.try_divide(F.lit(1), "others")))
    score = F.when(deviation > 0, F.try_divide(F.col("openRate") - F.col("otherOpenRate"), deviation))
    return compared.select("categoryId", "subject", "emails", "opened", "openRate", "others", "otherOpenRate", score.alias("zScore"))
