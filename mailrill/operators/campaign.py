"""Campaign sync: start the reactivation bonus of users whose campaign email went out.

A *qualifying* email is a queue row of the reactivation category whose status
shows it went out (delivered, complained, bounced, clicked or opened), of any
age. An unstamped campaign row (``emailSentAt`` NULL) of a user with a
qualifying email is stamped: the send time is the earliest non-NULL
``lastEmailSentAt`` of the user's qualifying emails (NULL when all are NULL),
the bonus starts then and expires ``bonus_days`` later, and ``updatedAt``
becomes ``as_of``. A row stamped with a NULL time stays unstamped, so every
run stamps it again.

The per-user send time is a grouped ``min`` with map-side combine, so a user
holding many queue rows costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.functions.times import days_after
from mailrill.policy import DEFAULT_POLICY, Policy

CAMPAIGN_COLUMNS = ["userId", "emailSentAt", "bonusStartAt", "bonusExpiresAt", "updatedAt"]


def filter_campaign_emails(queue: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Queue rows of the campaign category whose status shows the email went out."""
    return queue.filter(
        (F.col("categoryId") == F.lit(policy.campaign_category))
        & F.col("statusId").isin(list(policy.campaign_sent_statuses))
    )


def filter_unstamped_campaign(campaign: DataFrame) -> DataFrame:
    """Campaign rows without a send time, repeats and copies kept."""
    return campaign.filter(F.col("emailSentAt").isNull())


def campaign_send_times(queue: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per user with a qualifying email: ``emailSentAt`` (earliest non-NULL send time) and ``emails``."""
    return (
        filter_campaign_emails(queue, policy)
        .filter(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.min("lastEmailSentAt").alias("emailSentAt"), F.count(F.lit(1)).alias("emails"))
    )


def bonus_window(sent_at: Column, policy: Policy = DEFAULT_POLICY) -> tuple[Column, Column]:
    """Start and expiry of the bonus for a send time; NULL stays NULL."""
    return sent_at, days_after(sent_at, policy.bonus_days)


def stamp_campaign(
    campaign: DataFrame, send_times: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The next campaign snapshot plus a ``_stamped`` flag per row.

    One output row per input row; stamping never overwrites a send time.
    """
    cols = campaign.columns
    st = send_times.select(
        F.col("userId").alias("_uid"), F.col("emailSentAt").alias("_sent"), F.lit(True).alias("_has")
    )
    joined = campaign.join(st, campaign["userId"] == st["_uid"], "left")
    stamped = F.col("emailSentAt").isNull() & F.coalesce(F.col("_has"), F.lit(False))
    start, expiry = bonus_window(F.col("_sent"), policy)
    replaced = {
        "emailSentAt": F.when(stamped, F.col("_sent")).otherwise(F.col("emailSentAt")),
        "bonusStartAt": F.when(stamped, start).otherwise(F.col("bonusStartAt")),
        "bonusExpiresAt": F.when(stamped, expiry).otherwise(F.col("bonusExpiresAt")),
        "updatedAt": F.when(stamped, as_of).otherwise(F.col("updatedAt")),
    }
    return joined.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in cols], stamped.alias("_stamped")
    )


def sync_campaign_timestamps(
    campaign: DataFrame, queue: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The next campaign snapshot (without the flag)."""
    stamped = stamp_campaign(campaign, campaign_send_times(queue, policy), as_of, policy)
    return stamped.drop("_stamped")


def campaign_eligibility(campaign: DataFrame, send_times: DataFrame) -> DataFrame:
    """Each campaign row with ``class``: what the campaign sync does with it.

    already_stamped, stamped, stamped_null_time or no_qualifying_email.
    """
    st = send_times.select(
        F.col("userId").alias("_uid"), F.col("emailSentAt").alias("_sent"), F.lit(True).alias("_has")
    )
    joined = campaign.join(st, campaign["userId"] == st["_uid"], "left")
    cls = (
        F.when(F.col("emailSentAt").isNotNull(), F.lit("already_stamped"))
        .when(F.col("_has") & F.col("_sent").isNotNull(), F.lit("stamped"))
        .when(F.col("_has"), F.lit("stamped_null_time"))
        .otherwise(F.lit("no_qualifying_email"))
    )
    return joined.select(*campaign.columns, cls.alias("class"))


def enrol_users(campaign: DataFrame, users: DataFrame, as_of: Column) -> DataFrame:
    """The campaign with an unstamped row for each of ``users``; columns that it does not know are NULL there."""
    added = users.select("userId", as_of.alias("updatedAt"))
    return campaign.unionByName(added, allowMissingColumns=True)


def campaign_outcomes(
    campaign: DataFrame, queue: DataFrame, engaged: DataFrame, suppressed: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """How far enrolled users got: stage, users, share of all enrolled ones.

    The stages are enrolled, queued (the campaign's email exists), sent,
    bonus_started, engaged_again (an open or click since the bonus started) and
    unsubscribed. ``engaged`` has each user's ``lastEngagedAt``, ``suppressed`` the
    users who must not be mailed.
    """
    users = campaign.filter("userId IS NOT NULL").groupBy("userId").agg(F.min("bonusStartAt").alias("start"))
    emails = queue.filter((F.col("categoryId") == policy.campaign_category) & F.col("userId").isNotNull()).groupBy("userId").agg(
        F.lit(True).alias("queued"), F.bool_or(F.col("statusId").isin(list(policy.campaign_sent_statuses))).alias("sent")
    )
    gone = suppressed.filter("unsubscribed").select("userId", "unsubscribed")
    reached = users.join(emails, "userId", "left").join(engaged, "userId", "left").join(gone, "userId", "left")
    stages = {
        "enrolled": F.lit(True), "queued": F.col("queued"), "sent": F.col("sent"), "bonus_started": F.col("start").isNotNull(),
        "engaged_again": F.col("lastEngagedAt") >= F.col("start"), "unsubscribed": F.col("unsubscribed"),
    }
    counts = reached.agg(*[F.count_if(reaches).alias(stage) for stage, reaches in stages.items()])
    rows = F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("users")) for s in stages]))
    return counts.select("enrolled", rows).select("stage", "users", F.try_divide("users", "enrolled").alias("share"))
