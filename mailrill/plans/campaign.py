"""Campaign-sync queries and the campaign-sync job over a table folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp
from mailrill.operators import campaign as cp
from mailrill.operators.results import CAMPAIGN_SYNC, run_result
from mailrill.policy import DEFAULT_POLICY, Policy
from mailrill.schemas import REACTIVATION_CAMPAIGN
from mailrill.session import configure, new_run_dir
from mailrill.sources.sinks import write_parquet
from mailrill.sources.tables import read_table

# Instant at which the active-bonus report looks at the stamped campaign.
ACTIVE_BONUS_AT = datetime.fromisoformat("2025-08-28T00:00:00+00:00")


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, tables, "reactivation_campaign"), read_table(spark, tables, "email_queue")


def filter_campaign_emails(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Queue emails of the reactivation category that went out."""
    _, queue = _inputs(spark, tables)
    return cp.filter_campaign_emails(queue, policy).select("id", "userId", "statusId", "lastEmailSentAt")


def filter_unstamped_campaign(spark: SparkSession, tables: str) -> DataFrame:
    """Campaign rows not stamped yet."""
    campaign, _ = _inputs(spark, tables)
    return cp.filter_unstamped_campaign(campaign).select(*cp.CAMPAIGN_COLUMNS)


def _eligible_send_times(campaign: DataFrame, queue: DataFrame, policy: Policy) -> DataFrame:
    unstamped_users = cp.filter_unstamped_campaign(campaign).select("userId")
    return cp.campaign_send_times(queue, policy).join(unstamped_users, "userId", "left_semi")


def campaign_send_times(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per unstamped user with a qualifying email: the send time that starts the bonus."""
    campaign, queue = _inputs(spark, tables)
    return _eligible_send_times(campaign, queue, policy).select("userId", "emailSentAt", "emails")


def bonus_window(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Bonus start and expiry for each user the campaign sync stamps."""
    campaign, queue = _inputs(spark, tables)
    times = _eligible_send_times(campaign, queue, policy)
    start, expiry = cp.bonus_window(F.col("emailSentAt"), policy)
    return times.select("userId", start.alias("bonusStartAt"), expiry.alias("bonusExpiresAt"))


def campaign_eligibility_report(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Campaign rows and users per outcome of the campaign sync."""
    campaign, queue = _inputs(spark, tables)
    classes = cp.campaign_eligibility(campaign, cp.campaign_send_times(queue, policy))
    return classes.groupBy("class").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("users")
    )


@dataclass(frozen=True)
class CampaignOutputs:
    campaign_path: str
    changes_path: str
    summary_path: str


def run_campaign_sync(
    spark: SparkSession,
    campaign: DataFrame,
    queue: DataFrame,
    out_dir: str,
    as_of=None,
    policy: Policy = DEFAULT_POLICY,
) -> CampaignOutputs:
    """Writes the next campaign snapshot, the stamped rows and the run summary."""
    configure(spark)
    out = CampaignOutputs(f"{out_dir}/campaign", f"{out_dir}/changes", f"{out_dir}/summary")
    ts = as_timestamp(as_of)
    flagged = cp.stamp_campaign(campaign, cp.campaign_send_times(queue, policy), ts, policy)
    staged = f"{out_dir}/stamped"
    write_parquet(flagged, staged)
    flagged = spark.read.parquet(staged)
    write_parquet(flagged.drop("_stamped"), out.campaign_path)
    changes = flagged.filter("_stamped").drop("_stamped")
    write_parquet(changes, out.changes_path)
    write_parquet(run_result(spark.read.parquet(out.changes_path), CAMPAIGN_SYNC, ts), out.summary_path)
    return out


def sync_campaign_timestamps(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stamps send times and bonus windows; returns the next campaign snapshot it wrote."""
    campaign, queue = _inputs(spark, tables)
    out = run_campaign_sync(spark, campaign, queue, new_run_dir(spark, "campaign_sync"), as_of, policy)
    return spark.read.schema(REACTIVATION_CAMPAIGN).parquet(out.campaign_path).select(*cp.CAMPAIGN_COLUMNS)


def active_bonus_users_in(snapshot: DataFrame, at) -> DataFrame:
    """Users whose bonus runs at ``at`` in a campaign snapshot, with their latest such window."""
    ts = as_timestamp(at)
    running = snapshot.filter((F.col("bonusStartAt") <= ts) & (ts < F.col("bonusExpiresAt")))
    latest = running.groupBy("userId").agg(F.max(F.struct("bonusStartAt", "bonusExpiresAt")).alias("w"))
    return latest.select("userId", F.col("w.bonusStartAt").alias("bonusStartAt"), F.col("w.bonusExpiresAt").alias("bonusExpiresAt"))


def active_bonus_users(spark: SparkSession, tables: str, at=ACTIVE_BONUS_AT, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Users whose reactivation bonus is running at ``at``, after the campaign sync."""
    campaign, queue = _inputs(spark, tables)
    snapshot = cp.sync_campaign_timestamps(campaign, queue, as_timestamp(as_of), policy)
    return active_bonus_users_in(snapshot, at)
