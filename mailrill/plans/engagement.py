"""Engagement reports and forecasts over a table folder, and enrolment in the reactivation campaign."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp, utc_month
from mailrill.operators import campaign as cp
from mailrill.operators import engagement as en
from mailrill.operators import forecast as fc
from mailrill.plans.unsubscribe import suppressed_users
from mailrill.policy import DEFAULT_POLICY, Policy, run_time
from mailrill.session import configure, new_run_dir
from mailrill.sources.sinks import write_parquet
from mailrill.sources.tables import read_table


def _tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, tables, name) for name in names]


def engagement_retention_cohorts(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Monthly retention of users by the month of their first email, until the last whole month."""
    queue, events = _tables(spark, tables, "email_queue", "email_events")
    last = F.trunc(utc_month(as_timestamp(as_of)) - 1, "month")
    return en.retention_cohorts(queue, events, last)


def send_frequency_fatigue(spark: SparkSession, tables: str) -> DataFrame:
    """Opens, complaints and unsubscribes by the emails that a user already got that week."""
    inputs = _tables(spark, tables, "email_queue", "email_events", "unsubscribes")
    return en.send_frequency(*inputs, new_run_dir(spark, "send_frequency"))


def bonus_engagement_lift(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Engagement in the week before each user's reactivation bonus and in the week of it, by month."""
    inputs = _tables(spark, tables, "reactivation_campaign", "email_queue", "email_events")
    return en.bonus_lift(*inputs, as_timestamp(as_of), policy)


def best_send_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The hour of day at which each user tends to open emails."""
    return en.best_hours(*_tables(spark, tables, "email_queue", "email_events"))


def subject_line_test(spark: SparkSession, tables: str) -> DataFrame:
    """Open rates of subject lines against the rest of their category, and whether chance explains the gap."""
    return en.subject_lines(*_tables(spark, tables, "email_queue", "email_events"))


def event_volume_drops(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Hours with less than half of the events that are usual for their hour of the week."""
    (events,) = _tables(spark, tables, "email_events")
    return en.volume_drops(events, as_timestamp(as_of))


def month_start(day: datetime) -> datetime:
    return day.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def engagement_forecast(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """The chance that each user engaged in the last whole month, as forecast at its start, and whether they did."""
    inputs = _tables(spark, tables, "email_queue", "email_events", "unsubscribes")
    after = month_start(as_of or run_time())
    month = month_start(after - timedelta(days=1))
    return fc.forecast_engagement(*inputs, month_start(month - timedelta(days=1)), month, after)


def run_enrolment(
    spark: SparkSession, queue: DataFrame, events: DataFrame, unsubscribes: DataFrame, campaign: DataFrame, out_dir: str, as_of=None,
    policy: Policy = DEFAULT_POLICY,
) -> tuple[str, str]:
    """Enrols users who stopped engaging: writes the enrolled users and the next campaign snapshot, and returns both paths.

    The snapshot keeps every row and column of ``campaign`` and adds a row for
    each enrolled user, whose times the campaign sync fills in later.
    """
    configure(spark)
    ts = as_timestamp(as_of)
    enrolled_path, campaign_path = f"{out_dir}/enrolled", f"{out_dir}/campaign"
    seen = en.last_engagements(queue, events, ts)
    lapsed = seen.filter(F.col("lastEngagedAt") < ts - F.make_interval(days=F.lit(policy.lapsed_days)))
    eligible = lapsed.join(campaign.select("userId"), "userId", "left_anti")
    write_parquet(eligible.join(suppressed_users(queue, events, unsubscribes), "userId", "left_anti"), enrolled_path)
    enrolled = spark.read.parquet(enrolled_path)
    write_parquet(cp.enrol_users(campaign, enrolled, ts), campaign_path)
    return enrolled_path, campaign_path


def enroll_at_risk_users(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users who used to open or click emails but stopped, newly enrolled in the reactivation campaign."""
    inputs = _tables(spark, tables, "email_queue", "email_events", "unsubscribes", "reactivation_campaign")
    enrolled, _ = run_enrolment(spark, *inputs, new_run_dir(spark, "enrolment"), as_of, policy)
    return spark.read.parquet(enrolled).select("userId", "lastEngagedAt")


def reactivation_outcomes(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How far the users of the reactivation campaign got, from enrolment to engaging again."""
    campaign, *others = _tables(spark, tables, "reactivation_campaign", "email_queue", "email_events", "unsubscribes")
    queue, events, _ = others
    own_emails = F.col("categoryId").eqNullSafe(policy.campaign_category)
    engaged = en.last_engagements(queue.filter(~own_emails), events, as_timestamp(as_of))
    return cp.campaign_outcomes(campaign, queue, engaged, suppressed_users(*others), policy)
