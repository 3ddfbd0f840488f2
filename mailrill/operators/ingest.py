"""Ingest: validate transport messages and turn the valid ones into event-log rows.

Every message gets exactly one outcome, the first that applies:

* ``parse_error``: the body is not one strict JSON value, or is JSON ``null``;
* ``missing_properties``: ``resendEmailId``, ``webhookReceivedAt`` or
  ``eventType`` is not truthy (a non-object body has none of them);
* ``invalid_timestamp``: the time text is not an ISO-8601 instant;
* ``stored``: the row goes to the event log, with the status id whose name
  equals the event type exactly (lowest id on repeats, NULL if none).

Everything is a projection plus one broadcast join with the status table,
so messages are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.functions import json as js
from mailrill.functions.times import parse_event_time
from mailrill.operators.util import broadcast_if_small, with_columns_once

PARSE_ERROR = "parse_error"
MISSING_PROPERTIES = "missing_properties"
INVALID_TIMESTAMP = "invalid_timestamp"
STORED = "stored"

# Quarantine reasons stored with each rejected message.
REASONS = {
    PARSE_ERROR: "JSON parse error",
    MISSING_PROPERTIES: "Missing required properties (resendEmailId, webhookReceivedAt, eventType)",
    INVALID_TIMESTAMP: "Invalid webhookReceivedAt",
}

# What makes two events the same; an unknown status equals an unknown status.
EVENT_KEY = ("resendEmailId", "statusId", "webhookReceivedAt")

FIELDS = ("resendEmailId", "webhookReceivedAt", "eventType")

# The status table is a dimension of a few dozen codes at most; anything
# larger is joined without a broadcast.
STATUS_BROADCAST_ROWS = 10_000


def parse_message_fields(messages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``parsed`` and the three fields as text, plus ``_valid`` (all three truthy).

    ``parsed`` is true for strict JSON other than ``null``. Field text is as
    stored: strings unchanged, other values as compact JSON. The parse and
    each field lookup are materialised as columns once, so no expression is
    evaluated twice per row.
    """
    value = F.col("_json")
    parsed = with_columns_once(messages, {"_json": js.strict_json(F.col(body))})
    parsed = parsed.withColumn("parsed", F.coalesce(value.isNotNull() & ~js.is_json_null(value), F.lit(False)))
    fields = with_columns_once(parsed, {
        f"_v_{name}": F.when(F.col("parsed"), js.field(value, f"$.{name}")) for name in FIELDS
    })
    flags = with_columns_once(fields, {
        **{name: js.json_text(F.col(f"_v_{name}")) for name in FIELDS},
        **{f"_t_{name}": js.is_truthy(F.col(f"_v_{name}")) for name in FIELDS},
    })
    valid = F.col("parsed") & F.col("_t_resendEmailId") & F.col("_t_webhookReceivedAt") & F.col("_t_eventType")
    return flags.withColumn("_valid", valid).drop(
        "_json", *[f"_v_{name}" for name in FIELDS], *[f"_t_{name}" for name in FIELDS]
    )


def classify_messages(messages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``outcome``, ``reason`` and ``eventTime`` (the parsed instant of stored rows)."""
    parsed = with_columns_once(
        parse_message_fields(messages, body), {"_time": parse_event_time(F.col("webhookReceivedAt"))}
    )
    outcome = (
        F.when(~F.col("parsed"), F.lit(PARSE_ERROR))
        .when(~F.col("_valid"), F.lit(MISSING_PROPERTIES))
        .when(F.col("_time").isNull(), F.lit(INVALID_TIMESTAMP))
        .otherwise(F.lit(STORED))
    )
    with_outcome = parsed.withColumn("outcome", outcome)
    reason = F.when(F.col("outcome") == F.lit(PARSE_ERROR), F.lit(REASONS[PARSE_ERROR])).when(
        F.col("outcome") == F.lit(MISSING_PROPERTIES), F.lit(REASONS[MISSING_PROPERTIES])
    ).when(F.col("outcome") == F.lit(INVALID_TIMESTAMP), F.lit(REASONS[INVALID_TIMESTAMP]))
    return (
        with_outcome.withColumn("reason", reason)
        .withColumn("eventTime", F.when(F.col("outcome") == F.lit(STORED), F.col("_time")))
        .drop("_valid", "_time")
    )


def status_ids_by_name(status: DataFrame) -> DataFrame:
    """Lowest status id per exact status name (a repeated name resolves to its lowest id)."""
    return status.filter(F.col("status").isNotNull()).groupBy("status").agg(F.min("id").alias("statusId"))


def lookup_status_id(events: DataFrame, status: DataFrame, type_col: str = "eventType") -> DataFrame:
    """Adds ``statusId`` for ``type_col``; unknown names keep the row with NULL."""
    names = broadcast_if_small(status_ids_by_name(status), STATUS_BROADCAST_ROWS)
    names = names.select(F.col("status").alias("_status_name"), "statusId")
    return events.join(names, events[type_col] == names["_status_name"], "left").drop("_status_name")


def ingest_outcomes(messages: DataFrame, status: DataFrame, as_of: Column) -> DataFrame:
    """One row per message: messageId, body, outcome, reason and the event-log fields.

    Stored rows carry resendEmailId, statusId, webhookReceivedAt (the
    instant), createdAt and updatedAt (both ``as_of``); the other rows have
    those five columns NULL, and only they keep their body.
    """
    classified = lookup_status_id(classify_messages(messages), status)
    stored = F.col("outcome") == F.lit(STORED)
    return classified.select(
        "messageId",
        F.when(~stored, F.col("body")).alias("body"),
        "outcome",
        "reason",
        F.when(stored, F.col("resendEmailId")).alias("resendEmailId"),
        F.when(stored, F.col("statusId")).alias("statusId"),
        F.col("eventTime").alias("webhookReceivedAt"),
        F.when(stored, as_of).alias("createdAt"),
        F.when(stored, as_of).alias("updatedAt"),
    )


def ingest_summary(outcomes: DataFrame) -> DataFrame:
    """One row: received, processed (stored), invalid, and the run outcome."""
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("outcome") == F.lit(STORED)).alias("processed"),
    )
    return counts.select(
        "received",
        "processed",
        (F.col("received") - F.col("processed")).alias("invalid"),
        F.when(F.col("received") == 0, F.lit("empty"))
        .when(F.col("processed") == 0, F.lit("no_valid"))
        .otherwise(F.lit("stored"))
        .alias("outcome"),
    )


def quarantine_rows(outcomes: DataFrame) -> DataFrame:
    """Rejected messages with the raw body and the reason."""
    return outcomes.filter(F.col("outcome") != F.lit(STORED)).select("messageId", "body", "reason")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per transport message id: its body, sentAt and number of copies.

    Redeliveries are exact copies, so any copy's body and time represent all.
    The aggregate combines on the map side, so a hot message id costs one
    partial row per task.
    """
    return messages.groupBy("messageId").agg(
        F.first("body").alias("body"), F.first("sentAt").alias("sentAt"), F.count(F.lit(1)).alias("copies")
    )


def missing_events(candidates: DataFrame, present: list[DataFrame]) -> DataFrame:
    """The distinct events of ``candidates`` that none of ``present`` holds, with the candidate rows of each as ``deliveries``.

    All sources are counted by event in one aggregate, which matches missing
    statuses like any other value and combines repeated events before its shuffle.
    """
    rows = candidates.select(*EVENT_KEY, F.lit(1).alias("candidate"))
    for source in present:
        rows = rows.unionByName(source.select(*EVENT_KEY, F.lit(0).alias("candidate")))
    counts = rows.groupBy(*EVENT_KEY).agg(F.sum("candidate").alias("deliveries"), F.min("candidate").alias("_new"))
    return counts.filter("_new = 1").drop("_new")
