"""Webhook queries and the intake job over a table folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp, seconds_between, utc_day
from mailrill.operators import ingest as ig
from mailrill.operators import webhooks as wh
from mailrill.operators.quantiles import nearest_rank_percentiles
from mailrill.operators.util import next_id, with_sequential_ids
from mailrill.policy import SigningConfig, configured_signing
from mailrill.schemas import EMAIL_EVENTS
from mailrill.session import configure, new_run_dir
from mailrill.sources.batches import append_batch
from mailrill.sources.sinks import append_parquet, write_parquet
from mailrill.sources.tables import read_table

INTAKE_COLUMNS = ["deliveryId", "statusCode", "eventType", "resendEmailId", "webhookReceivedAt", "message"]


def _deliveries(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "webhook_deliveries")


def drop_empty_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivery's headers without entries whose value is NULL or empty."""
    return wh.drop_empty_headers(_deliveries(spark, tables)).select("deliveryId", "headers")


def verify_signatures(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """Whether each delivery's signature is authentic and fresh."""
    verified = wh.verify_signatures(spark, _deliveries(spark, tables), signing or configured_signing())
    return verified.select("deliveryId", "isValid")


def classify_webhook_outcomes(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """The response code and reason of each delivery."""
    intake = wh.webhook_intake(spark, _deliveries(spark, tables), signing or configured_signing())
    return intake.select("deliveryId", "statusCode", "reason")


def normalize_webhooks(spark: SparkSession, tables: str) -> DataFrame:
    """Parsable payloads reduced to the three event-log fields, signatures not checked."""
    return wh.normalize_webhooks(_deliveries(spark, tables))


def strip_event_prefix_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries per event type after removing the provider prefix."""
    parsed = wh.parse_payload(_deliveries(spark, tables)).filter("_type_ok")
    return parsed.groupBy("eventType").agg(F.count(F.lit(1)).alias("deliveries"))


def webhook_rejection_report(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """Deliveries per UTC day of receipt and response code."""
    intake = wh.webhook_intake(spark, _deliveries(spark, tables), signing or configured_signing())
    return intake.groupBy(utc_day(F.col("receivedAt")).alias("day"), "statusCode").agg(
        F.count(F.lit(1)).alias("deliveries")
    )


def dedupe_webhook_deliveries(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """One verified delivery per provider message id, with the number of attempts."""
    # Only the signature check matters here; the payload is never parsed.
    verified = wh.verify_signatures(spark, _deliveries(spark, tables), signing or configured_signing())
    return wh.dedupe_verified_deliveries(verified)


def webhook_retry_latency(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """Provider retries per UTC day of a message's first verified attempt.

    Per day: ``messages`` (verified provider message ids), ``retried`` (those
    delivered more than once), ``extraAttempts`` (deliveries beyond the
    first), and over the retried messages the exact nearest-rank p50 and p99
    and the maximum of the seconds (with microseconds) from first to last attempt (NULL on days
    without retries). A rising p99 means the endpoint answers slowly or not
    at all and the provider keeps backing off.
    """
    verified = wh.verify_signatures(spark, _deliveries(spark, tables), signing or configured_signing())
    per_message = wh.dedupe_verified_deliveries(verified).select(
        utc_day(F.col("firstReceivedAt")).alias("day"),
        "attempts",
        seconds_between(F.col("lastReceivedAt"), F.col("firstReceivedAt")).alias("span"),
    )
    daily = per_message.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.sum(F.col("attempts") - 1).alias("extraAttempts"),
        F.max(F.when(F.col("attempts") > 1, F.col("span"))).alias("maxSpanSeconds"),
    )
    retried = per_message.filter(F.col("attempts") > 1)
    pct = nearest_rank_percentiles(retried, ["day"], "span", {"p50SpanSeconds": 0.5, "p99SpanSeconds": 0.99})
    pct = pct.select(F.col("day").alias("_day"), "p50SpanSeconds", "p99SpanSeconds")
    joined = daily.join(pct, daily["day"] == pct["_day"], "left")
    return joined.select(
        "day",
        "messages",
        "retried",
        "extraAttempts",
        "p50SpanSeconds",
        "p99SpanSeconds",
        "maxSpanSeconds",
    )


def bounced_recipients(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """Recipient addresses with a verified bounce or complaint, for suppression lists."""
    return wh.bounced_recipients(spark, _deliveries(spark, tables), signing or configured_signing())


@dataclass(frozen=True)
class IntakeOutputs:
    outcomes_path: str
    messages_path: str


def run_webhook_intake(
    spark: SparkSession, deliveries: DataFrame, signing: SigningConfig, out_dir: str, messages_path: str | None = None
) -> IntakeOutputs:
    """Decides every delivery, writes the outcomes, then publishes one message per 200.

    Messages are derived from the written outcomes, in one committed write,
    so a run publishes all of its messages or none. Message ids are the
    delivery ids with a prefix, so a replayed run publishes the same ids.
    """
    configure(spark)
    out = IntakeOutputs(f"{out_dir}/outcomes", messages_path or f"{out_dir}/messages")
    write_parquet(wh.webhook_intake(spark, deliveries, signing), out.outcomes_path)
    outcomes = spark.read.parquet(out.outcomes_path)
    published = outcomes.filter(F.col("statusCode") == F.lit(200)).select(
        "messageId", F.col("message").alias("body"), F.col("receivedAt").alias("sentAt")
    )
    append_parquet(published, out.messages_path)
    return out


def webhook_intake(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """Every delivery's response code and normalised message; also publishes the messages."""
    run = new_run_dir(spark, "webhook_intake")
    out = run_webhook_intake(spark, _deliveries(spark, tables), signing or configured_signing(), run)
    return spark.read.parquet(out.outcomes_path).select(*INTAKE_COLUMNS)


def publish_event_messages(spark: SparkSession, tables: str, signing: SigningConfig | None = None) -> DataFrame:
    """The transport messages published for accepted deliveries."""
    run = new_run_dir(spark, "publish_messages")
    out = run_webhook_intake(spark, _deliveries(spark, tables), signing or configured_signing(), run)
    outcomes = spark.read.parquet(out.outcomes_path).filter(F.col("statusCode") == F.lit(200))
    return outcomes.select("deliveryId", "messageId", F.col("message").alias("body"))


def _event_outcomes(accepted: DataFrame, status: DataFrame, as_of: Column) -> DataFrame:
    """What ingest decides about the messages of accepted deliveries (deliveryId, messageId, body)."""
    outcomes = ig.lookup_status_id(ig.classify_messages(accepted), status)
    stored = F.col("outcome") == F.lit(ig.STORED)
    return outcomes.select(
        "deliveryId",
        "messageId",
        "body",
        "outcome",
        "reason",
        F.when(stored, F.col("resendEmailId")).alias("resendEmailId"),
        F.when(stored, F.col("statusId")).alias("statusId"),
        F.col("eventTime").alias("webhookReceivedAt"),
        F.when(stored, as_of).alias("createdAt"),
        F.when(stored, as_of).alias("updatedAt"),
    )


def webhook_to_event_log(spark: SparkSession, tables: str, as_of=None, signing: SigningConfig | None = None) -> DataFrame:
    """Accepted deliveries carried through ingest: each one's outcome and event-log fields.

    Writes the stored rows to a new event-log segment (ids after the archived
    log's) and the rejected messages to a quarantine table.
    """
    deliveries = _deliveries(spark, tables)
    status = read_table(spark, tables, "email_status")
    run = new_run_dir(spark, "webhook_to_event_log")
    intake = run_webhook_intake(spark, deliveries, signing or configured_signing(), run)
    accepted = spark.read.parquet(intake.outcomes_path).filter(F.col("statusCode") == F.lit(200)).select(
        "deliveryId", "messageId", F.col("message").alias("body")
    )
    decided = _event_outcomes(accepted, status, as_timestamp(as_of))
    decided_path = f"{run}/decided"
    write_parquet(decided, decided_path)
    decided = spark.read.parquet(decided_path)
    start = next_id(read_table(spark, tables, "email_events"))
    log_rows = with_sequential_ids(decided.filter(F.col("outcome") == F.lit(ig.STORED)), start).select(*EMAIL_EVENTS.names)
    write_parquet(ig.quarantine_rows(decided), f"{run}/quarantine")
    append_batch(log_rows, f"{run}/email_events")
    return decided.select("deliveryId", "outcome", "resendEmailId", "statusId", "webhookReceivedAt", "createdAt")


def run_event_backfill(
    spark: SparkSession,
    deliveries: DataFrame,
    messages: DataFrame,
    status: DataFrame,
    log: DataFrame,
    signing: SigningConfig,
    log_path: str,
    out_dir: str,
    as_of=None,
) -> str:
    """Appends to the log at ``log_path`` what archived deliveries carry and neither ``log`` nor ``messages`` hold.

    ``log`` is the whole event log, with what earlier runs appended. The missing
    events are written to ``out_dir`` first, whose path is returned; the append
    follows as one marked batch, so a run that ends early can simply be repeated.
    """
    configure(spark)
    ts, out = as_timestamp(as_of), f"{out_dir}/recovered"
    accepted = wh.webhook_intake(spark, deliveries, signing).filter(F.col("statusCode") == F.lit(200))
    accepted = accepted.select("deliveryId", "messageId", F.col("message").alias("body"))
    archived = _event_outcomes(accepted, status, ts).filter(F.col("outcome") == F.lit(ig.STORED))
    waiting = ig.ingest_outcomes(messages, status, ts).filter(F.col("outcome") == F.lit(ig.STORED))
    missing = ig.missing_events(archived, [log, waiting])
    write_parquet(missing.withColumns({"createdAt": ts, "updatedAt": ts}), out)
    append_batch(with_sequential_ids(spark.read.parquet(out), next_id(log)).select(*EMAIL_EVENTS.names), log_path)
    return out


def backfill_event_log(spark: SparkSession, tables: str, as_of=None, signing: SigningConfig | None = None) -> DataFrame:
    """Events of verified webhooks that never reached the log, with the deliveries that carry each; also appended to it."""
    run = new_run_dir(spark, "backfill_event_log")
    recovered = run_event_backfill(
        spark, _deliveries(spark, tables), read_table(spark, tables, "event_messages"), read_table(spark, tables, "email_status"),
        read_table(spark, tables, "email_events"), signing or configured_signing(), f"{run}/email_events", run, as_of,
    )
    return spark.read.parquet(recovered).select(*ig.EVENT_KEY, "createdAt", "updatedAt", "deliveries")
