"""Ingest queries and the ingest job over a table folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp, parse_event_time, utc_day
from mailrill.operators import ingest as ig
from mailrill.operators.util import next_id, with_sequential_ids
from mailrill.schemas import EMAIL_EVENTS
from mailrill.session import configure, new_run_dir
from mailrill.sources.batches import append_batch
from mailrill.sources.sinks import write_parquet
from mailrill.sources.tables import read_table

OUTCOME_COLUMNS = ["messageId", "outcome", "resendEmailId", "statusId", "webhookReceivedAt", "createdAt", "updatedAt"]
LOG_COLUMNS = [f.name for f in EMAIL_EVENTS.fields]


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "event_messages")


def parse_message_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Each message's body parsed, with its three fields as text."""
    parsed = ig.parse_message_fields(_messages(spark, tables))
    return parsed.select("messageId", "parsed", *ig.FIELDS)


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return ig.parse_message_fields(_messages(spark, tables)).filter("_valid")


def filter_valid_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose three required fields are present and truthy."""
    return _valid(spark, tables).select("messageId", *ig.FIELDS)


def quarantine_messages_in(messages: DataFrame) -> DataFrame:
    return ig.quarantine_rows(ig.classify_messages(messages))


def quarantine_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages with raw body and reason; also written as a quarantine table."""
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    write_parquet(quarantine_messages_in(_messages(spark, tables)), path)
    return spark.read.parquet(path).select("messageId", "body", "reason")


def parse_event_time_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct time text of valid messages with the UTC instant it names."""
    texts = _valid(spark, tables).select("webhookReceivedAt").distinct()
    return texts.select("webhookReceivedAt", parse_event_time(F.col("webhookReceivedAt")).alias("receivedAt"))


def lookup_status_id(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct event type of valid messages with its status id and message count."""
    status = read_table(spark, tables, "email_status")
    counts = _valid(spark, tables).groupBy("eventType").agg(F.count(F.lit(1)).alias("messages"))
    return ig.lookup_status_id(counts, status).select("eventType", "statusId", "messages")


def ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the whole message table taken as one ingest batch."""
    return ig.ingest_summary(ig.classify_messages(_messages(spark, tables)))


def dedupe_event_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per transport message id, with its number of copies."""
    return ig.dedupe_messages(_messages(spark, tables))


def ingest_outcome_report(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per UTC day of sending and ingest outcome."""
    classified = ig.classify_messages(_messages(spark, tables))
    return classified.groupBy(utc_day(F.col("sentAt")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("messageId").alias("distinctMessages")
    )


def messages_missing_from_log(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Storable messages whose event has no row in the event log."""
    messages = _messages(spark, tables)
    status = read_table(spark, tables, "email_status")
    log = read_table(spark, tables, "email_events")
    stored = (
        ig.ingest_outcomes(messages, status, as_timestamp(as_of))
        .filter(F.col("outcome") == F.lit(ig.STORED))
        .select("messageId", "resendEmailId", "statusId", "webhookReceivedAt")
        .dropDuplicates(["messageId"])
    )
    keys = log.select(
        F.col("resendEmailId").alias("_r"), F.col("webhookReceivedAt").alias("_w"), F.col("statusId").alias("_s")
    )
    cond = (
        (stored["resendEmailId"] == keys["_r"])
        & (stored["webhookReceivedAt"] == keys["_w"])
        & stored["statusId"].eqNullSafe(keys["_s"])
    )
    return stored.join(keys, cond, "left_anti")


@dataclass(frozen=True)
class IngestOutputs:
    outcomes_path: str
    log_path: str
    quarantine_path: str
    summary_path: str


def run_ingest(
    spark: SparkSession,
    messages: DataFrame,
    status: DataFrame,
    log_path: str,
    out_dir: str,
    as_of=None,
    start_id: int | None = None,
    existing_log: DataFrame | None = None,
) -> IngestOutputs:
    """Validates a batch of messages, appends the stored rows to the log at ``log_path``.

    The decisions are written once to ``out_dir`` and every output is derived
    from that written copy, so ids and outcomes cannot drift between outputs.
    The append is one marked batch, after everything else is written:
    ``read_finished`` shows all of its rows or none. New ids continue after ``start_id`` or, when not given, after the
    largest id in ``existing_log``.
    """
    configure(spark)
    out = IngestOutputs(f"{out_dir}/outcomes", log_path, f"{out_dir}/quarantine", f"{out_dir}/summary")
    write_parquet(ig.ingest_outcomes(messages, status, as_timestamp(as_of)), out.outcomes_path)
    outcomes = spark.read.parquet(out.outcomes_path)
    if start_id is None:
        start_id = next_id(existing_log) if existing_log is not None else 1
    stored = outcomes.filter(F.col("outcome") == F.lit(ig.STORED))
    rows = with_sequential_ids(stored, start_id).select(*LOG_COLUMNS)
    write_parquet(ig.quarantine_rows(outcomes), out.quarantine_path)
    write_parquet(ig.ingest_summary(outcomes), out.summary_path)
    append_batch(rows, out.log_path)
    return out


def ingest_email_events(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Ingests the message table into a new log segment; returns each message's outcome."""
    messages = _messages(spark, tables)
    status = read_table(spark, tables, "email_status")
    run = new_run_dir(spark, "ingest")
    out = run_ingest(
        spark, messages, status, f"{run}/email_events", run, as_of,
        existing_log=read_table(spark, tables, "email_events"),
    )
    return spark.read.parquet(out.outcomes_path).select(*OUTCOME_COLUMNS)
