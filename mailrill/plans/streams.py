"""Streaming queries over a table folder: each table is consumed as a stream of files.

Every function starts a checkpointed streaming query over the table's files,
runs it until everything available is consumed (``availableNow``), and returns
the committed output read back. Run again against the same checkpoint, a query
resumes where it stopped; run here, each call uses a fresh checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.operators import webhooks as wh
from mailrill.plans.ingest import OUTCOME_COLUMNS
from mailrill.plans.webhooks import INTAKE_COLUMNS
from mailrill.policy import DEFAULT_POLICY, Policy, SigningConfig, configured_signing
from mailrill.schemas import EMAIL_QUEUE, INGEST_OUTCOMES
from mailrill.session import configure, new_run_dir
from mailrill.sources.batches import BATCH, latest_per_key, read_finished, state_batches
from mailrill.sources.tables import read_table, table_path
from mailrill.streaming import jobs


def ingest_stream_paths(run: str) -> jobs.IngestStreamPaths:
    return jobs.IngestStreamPaths(
        f"{run}/checkpoint", f"{run}/outcomes", f"{run}/email_events", f"{run}/quarantine", f"{run}/counts",
        f"{run}/finished",
    )


def ingest_email_events_stream(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Continuous ingest of the message table; the outcome of every message."""
    configure(spark)
    paths = ingest_stream_paths(new_run_dir(spark, "ingest_stream"))
    source = jobs.stream_source(spark, table_path(tables, "event_messages"), "event_messages")
    query = jobs.start_ingest_stream(
        spark, source, lambda: read_table(spark, tables, "email_status"), paths,
        archived_log=read_table(spark, tables, "email_events"), as_of=as_of,
    )
    query.awaitTermination()
    return read_finished(spark, paths.outcomes, INGEST_OUTCOMES, paths.finished).select(*OUTCOME_COLUMNS)


def outcomes_of(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BATCH)


def intake_stream_paths(run: str) -> jobs.IntakeStreamPaths:
    return jobs.IntakeStreamPaths(f"{run}/checkpoint", f"{run}/outcomes", f"{run}/messages")


def webhook_intake_stream(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """Continuous webhook intake; every delivery's outcome and message."""
    configure(spark)
    paths = intake_stream_paths(new_run_dir(spark, "intake_stream"))
    source = jobs.stream_source(spark, table_path(tables, "webhook_deliveries"), "webhook_deliveries")
    query = jobs.start_intake_stream(spark, source, signing or configured_signing(), paths)
    query.awaitTermination()
    return outcomes_of(spark, paths.outcomes).select(*INTAKE_COLUMNS)


def unsubscribe_stream_paths(run: str) -> jobs.UnsubscribeStreamPaths:
    return jobs.UnsubscribeStreamPaths(f"{run}/checkpoint", f"{run}/parsed", f"{run}/outcomes", f"{run}/unsubscribes")


def process_unsubscribes_stream(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Continuous unsubscribe decisions; every request's response."""
    configure(spark)
    paths = unsubscribe_stream_paths(new_run_dir(spark, "unsubscribe_stream"))
    source = jobs.stream_source(spark, table_path(tables, "unsubscribe_requests"), "unsubscribe_requests")
    query = jobs.start_unsubscribe_stream(
        spark, source, lambda: read_table(spark, tables, "email_queue"), lambda: read_table(spark, tables, "unsubscribes"),
        paths, as_of,
    )
    query.awaitTermination()
    return outcomes_of(spark, paths.outcomes).select("requestId", "token", "statusCode", "outcome", "unsubscribedAt")


def live_unsubscribe_paths(run: str) -> jobs.LiveUnsubscribePaths:
    return jobs.LiveUnsubscribePaths(
        f"{run}/checkpoint", f"{run}/parsed", f"{run}/outcomes", f"{run}/unsubscribes", f"{run}/finished"
    )


def live_unsubscribes_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Continuous unsubscribe decisions, each as of the request's own arrival; every request's response."""
    configure(spark)
    paths = live_unsubscribe_paths(new_run_dir(spark, "live_unsubscribes"))
    source = jobs.stream_source(spark, table_path(tables, "unsubscribe_requests"), "unsubscribe_requests")
    query = jobs.start_live_unsubscribe_stream(
        spark, source, lambda: read_table(spark, tables, "email_queue"), lambda: read_table(spark, tables, "unsubscribes"), paths
    )
    query.awaitTermination()
    return jobs.live_outcomes(spark, paths).select("requestId", "token", "statusCode", "outcome", "unsubscribedAt")


def undelivered_alerts_stream(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Emails that had neither arrived nor bounced an hour after they were sent, watched while events stream in."""
    configure(spark)
    run = new_run_dir(spark, "undelivered_alerts")
    source = jobs.stream_source(spark, table_path(tables, "email_events"), "email_events")
    jobs.start_delivery_watch(spark, source, f"{run}/checkpoint", f"{run}/times").awaitTermination()
    return jobs.undelivered_alerts(spark, f"{run}/times", as_of)


def hourly_event_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming counts per event hour and status; late rows are counted."""
    configure(spark)
    run = new_run_dir(spark, "hourly_event_counts")
    source = jobs.stream_source(spark, table_path(tables, "email_events"), "email_events")
    query = jobs.start_window_counts(
        spark, source, "webhookReceivedAt", "1 hour", [F.col("statusId")], f"{run}/checkpoint", f"{run}/counts"
    )
    query.awaitTermination()
    latest = latest_per_key(spark.read.parquet(f"{run}/counts"), ["windowStart", "statusId"])
    return latest.select("windowStart", "windowEnd", "statusId", F.col("n").alias("events"))


def webhook_outcomes_stream(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """Streaming per-minute delivery counts by response code."""
    configure(spark)
    run = new_run_dir(spark, "webhook_outcomes")
    source = jobs.stream_source(spark, table_path(tables, "webhook_deliveries"), "webhook_deliveries")
    decided = wh.webhook_intake(spark, source, signing or configured_signing())
    query = jobs.start_window_counts(
        spark, decided, "receivedAt", "1 minute", [F.col("statusCode")], f"{run}/checkpoint", f"{run}/counts"
    )
    query.awaitTermination()
    latest = latest_per_key(spark.read.parquet(f"{run}/counts"), ["windowStart", "statusCode"])
    return latest.select("windowStart", "statusCode", F.col("n").alias("deliveries"))


def stream_status_sync(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Status sync re-run per micro-batch of arriving log rows; the queue after the last batch."""
    configure(spark)
    run = new_run_dir(spark, "status_stream")
    paths = jobs.StatusStreamPaths(f"{run}/checkpoint", f"{run}/overlay", f"{run}/winners")
    queue = read_table(spark, tables, "email_queue")
    source = jobs.stream_source(spark, table_path(tables, "email_events"), "email_events")
    query = jobs.start_status_stream(spark, source, lambda: read_table(spark, tables, "email_queue"), paths, as_of, policy)
    query.awaitTermination()
    overlay = state_batches(spark, paths.overlay, jobs.OVERLAY)
    return jobs.overlay_queue(queue, overlay).select(*[f.name for f in EMAIL_QUEUE.fields])
