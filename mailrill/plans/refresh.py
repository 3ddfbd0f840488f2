"""The scheduled daily chain: ingest, then status sync, then campaign sync.

Each step reads the previous step's committed output, never its lazy plan:
the status sync reads the archived log plus the segment the ingest step
wrote, and the campaign sync reads the queue snapshot the status sync wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mailrill.operators import campaign as cp
from mailrill.plans.campaign import run_campaign_sync
from mailrill.plans.ingest import run_ingest
from mailrill.plans.status import run_status_sync
from mailrill.policy import DEFAULT_POLICY, Policy, run_time
from mailrill.schemas import EMAIL_EVENTS, REACTIVATION_CAMPAIGN
from mailrill.session import configure, new_run_dir
from mailrill.sources.batches import read_finished
from mailrill.sources.tables import read_parquet, read_table


@dataclass(frozen=True)
class RefreshOutputs:
    log_segment: str
    quarantine: str
    queue: str
    queue_changes: str
    campaign: str
    campaign_changes: str


def run_daily_refresh(
    spark: SparkSession,
    tables: str,
    out_dir: str,
    as_of=None,
    policy: Policy = DEFAULT_POLICY,
) -> RefreshOutputs:
    """Runs the three steps over the table folder ``tables``, writing under ``out_dir``."""
    configure(spark)
    as_of = as_of or run_time()  # one instant for all steps
    archived = read_table(spark, tables, "email_events")
    ingest = run_ingest(
        spark,
        read_table(spark, tables, "event_messages"),
        read_table(spark, tables, "email_status"),
        f"{out_dir}/email_events",
        f"{out_dir}/ingest",
        as_of,
        existing_log=archived,
    )
    grown_log = archived.unionByName(read_finished(spark, ingest.log_path, EMAIL_EVENTS))
    status = run_status_sync(
        spark, read_table(spark, tables, "email_queue"), grown_log, f"{out_dir}/status", as_of, policy
    )
    next_queue = read_parquet(spark, status.queue_path, "email_queue")
    campaign = run_campaign_sync(
        spark, read_table(spark, tables, "reactivation_campaign"), next_queue, f"{out_dir}/campaign", as_of, policy
    )
    return RefreshOutputs(
        ingest.log_path, ingest.quarantine_path, status.queue_path, status.changes_path,
        campaign.campaign_path, campaign.changes_path,
    )


def daily_email_refresh(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The chain's final campaign snapshot, one row per campaign row."""
    out = run_daily_refresh(spark, tables, new_run_dir(spark, "daily_refresh"), as_of, policy)
    return spark.read.schema(REACTIVATION_CAMPAIGN).parquet(out.campaign).select(*cp.CAMPAIGN_COLUMNS)


def sync_run_results(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What the status sync and the campaign sync report after a run over the same tables."""
    configure(spark)
    as_of, run = as_of or run_time(), new_run_dir(spark, "sync_results")
    queue, events = read_table(spark, tables, "email_queue"), read_table(spark, tables, "email_events")
    status = run_status_sync(spark, queue, events, f"{run}/status", as_of, policy)
    campaign = run_campaign_sync(spark, read_table(spark, tables, "reactivation_campaign"), queue, f"{run}/campaign", as_of, policy)
    return spark.read.parquet(status.summary_path).unionByName(spark.read.parquet(campaign.summary_path))
