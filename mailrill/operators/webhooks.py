"""Webhook intake: authenticate provider deliveries and reduce them to transport messages.

A delivery is *verified* when, after dropping header entries with empty
values, the id, timestamp and signature headers are present (names compared
ignoring case), the timestamp is an integer number of epoch seconds within the
tolerance of the delivery's own ``receivedAt`` (never the processing clock,
so archived and streamed deliveries give the same answer), and one of the
space-separated ``v1,<base64>`` entries equals the HMAC-SHA256 of
``<id>.<timestamp>.<body>``. Any failure means "not verified", never an error.

Response codes, first that applies: 403 not verified; 500 when the body is not
strict JSON, has no string ``type``, or has no non-NULL ``data``; else 200.
Accepted deliveries become a message with ``resendEmailId`` (``data.email_id``),
``webhookReceivedAt`` (``data.created_at``, the payload's time) and
``eventType`` (``type`` without one leading ``email.``).

All of it is row-local: the only join is with the one-row key table, which is
broadcast, so deliveries are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions import json as js
from mailrill.functions.signing import hmac_sha256, key_frame
from mailrill.functions.text import drop_empty_values, header_value, strip_event_prefix
from mailrill.operators.util import with_columns_once
from mailrill.policy import SigningConfig

INVALID_SIGNATURE = "invalid_signature"
BAD_JSON = "bad_json"
BAD_TYPE = "bad_type"
NO_DATA = "no_data"

# Event types the recipient report counts, as they read after the prefix is removed.
RECIPIENT_EVENTS = ("bounced", "complained", "delivered")

# Transport ids of published messages: this prefix and the delivery id.
MESSAGE_ID_PREFIX = "wh_"


def drop_empty_headers(deliveries: DataFrame) -> DataFrame:
    """``headers`` without entries whose value is NULL or empty."""
    return deliveries.withColumn("headers", drop_empty_values(F.col("headers")))


def signature_headers(deliveries: DataFrame, signing: SigningConfig) -> DataFrame:
    """Adds ``svixId``, ``svixTimestamp`` and ``svixSignature`` from the cleaned headers."""
    h = drop_empty_values(F.col("headers"))
    return deliveries.withColumns({
        "svixId": header_value(h, signing.id_header),
        "svixTimestamp": header_value(h, signing.timestamp_header),
        "svixSignature": header_value(h, signing.signature_header),
    })


def verify_signatures(spark: SparkSession, deliveries: DataFrame, signing: SigningConfig) -> DataFrame:
    """Adds ``isValid`` (never NULL) to each delivery."""
    # The key table has exactly one row, so this join only adds its two key
    # columns to each delivery: output rows equal input rows.
    keys = F.broadcast(key_frame(spark, signing.secret))
    with_headers = signature_headers(deliveries, signing).crossJoin(keys)
    ts = F.col("svixTimestamp")
    ts_num = F.when(ts.rlike(r"\A[0-9]{1,18}\z"), ts.try_cast("long"))
    now = F.unix_micros(F.col("receivedAt")) / 1e6
    fresh = (now - ts_num <= F.lit(signing.tolerance_seconds)) & (ts_num - now <= F.lit(signing.tolerance_seconds))
    present = F.col("svixId").isNotNull() & ts.isNotNull() & F.col("svixSignature").isNotNull() & F.col("body").isNotNull()
    signed = F.concat_ws(".", F.col("svixId"), ts, F.col("body")).cast("binary")
    # The expected signature is computed once per row, only for rows that can
    # still pass, and outside the per-entry comparison.
    expected = F.when(
        present & fresh,
        F.concat(
            F.lit(f"{signing.signature_version},"),
            F.base64(hmac_sha256(signed, F.col("_hmac_inner"), F.col("_hmac_outer"))),
        ),
    )
    staged = with_columns_once(with_headers, {"_expected": expected})
    matches = F.exists(F.split(F.col("svixSignature"), " "), lambda e: e == F.col("_expected"))
    valid = F.coalesce(F.col("_expected").isNotNull() & matches, F.lit(False))
    return staged.withColumn("isValid", valid).drop(
        "_hmac_inner", "_hmac_outer", "svixTimestamp", "svixSignature", "_expected"
    )


def parse_payload(deliveries: DataFrame) -> DataFrame:
    """Adds the payload fields: ``_parsed``, ``_type_ok``, ``_data_ok`` and the three message fields.

    ``_type_ok``: the body is strict JSON with a string ``type``;
    ``_data_ok``: it also has a non-NULL ``data``. The parse and each field
    lookup become columns once, so nothing is parsed twice per row.
    """
    value = F.col("_json")
    staged = with_columns_once(deliveries, {"_json": js.strict_json(F.col("body"))})
    staged = with_columns_once(staged, {
        "_type_v": js.field(value, "$.type"),
        "_data_v": js.field(value, "$.data"),
        "_email_raw": js.field(value, "$.data.email_id"),
        "_created_raw": js.field(value, "$.data.created_at"),
    })
    type_ok = F.coalesce(js.is_json_string(F.col("_type_v")), F.lit(False))
    data_ok = F.col("_type_ok") & F.coalesce(
        F.col("_data_v").isNotNull() & ~F.is_variant_null(F.col("_data_v")), F.lit(False)
    )
    flags = with_columns_once(staged.withColumn("_parsed", value.isNotNull()), {"_type_ok": type_ok})
    flags = flags.withColumn("_data_ok", data_ok)
    event_type = strip_event_prefix(F.try_variant_get(F.col("_type_v"), "$", "string"))
    out = flags.withColumns({
        "eventType": F.when(F.col("_type_ok"), event_type),
        "resendEmailId": js.json_text(F.col("_email_raw")),
        "webhookReceivedAt": js.json_text(F.col("_created_raw")),
        "_email_v": F.when(~F.is_variant_null(F.col("_email_raw")), F.col("_email_raw")),
        "_created_v": F.when(~F.is_variant_null(F.col("_created_raw")), F.col("_created_raw")),
    })
    return out.drop("_json", "_type_v", "_data_v", "_email_raw", "_created_raw")


def payload_recipients(deliveries: DataFrame) -> DataFrame:
    """Adds ``eventType``, ``emailId`` and ``recipients`` from each payload.

    ``eventType`` is the string ``type`` without one leading ``email.``,
    ``emailId`` the text of ``data.email_id``, and ``recipients`` the string
    entries of the ``data.to`` list in lower case (other entries are
    skipped; no list gives an empty array). The body is parsed here on its
    own, so the intake plans do not carry recipient lists they never read.
    """
    value = F.col("_json")
    staged = with_columns_once(deliveries, {"_json": js.strict_json(F.col("body"))})
    staged = with_columns_once(staged, {
        "_type_v": js.field(value, "$.type"),
        "_email_raw": js.field(value, "$.data.email_id"),
        "_to_v": F.try_variant_get(value, "$.data.to", "array<variant>"),
    })
    event_type = strip_event_prefix(F.try_variant_get(F.col("_type_v"), "$", "string"))
    strings = F.filter(F.coalesce(F.col("_to_v"), F.array()), lambda v: js.is_json_string(v))
    return staged.withColumns({
        "eventType": F.when(js.is_json_string(F.col("_type_v")), event_type),
        "emailId": js.json_text(F.col("_email_raw")),
        "recipients": F.transform(strings, lambda v: F.lower(F.try_variant_get(v, "$", "string"))),
    }).drop("_json", "_type_v", "_email_raw", "_to_v")


def bounced_recipients(spark: SparkSession, deliveries: DataFrame, signing: SigningConfig) -> DataFrame:
    """Recipient addresses with a verified bounce or complaint, for suppression lists.

    Per lower-case address listed in a verified payload's ``data.to``: the
    distinct provider emails that bounced, drew a complaint, and were
    delivered to a list holding it. Provider retries repeat an email's event,
    so counting distinct (address, event, email) triples counts each once.
    The first aggregate is keyed by the email id as well, so an address on
    a third of all lists still spreads over many tasks.
    """
    verified = verify_signatures(spark, deliveries, signing).filter("isValid")
    parsed = payload_recipients(verified)
    listed = parsed.filter(F.col("eventType").isin(*RECIPIENT_EVENTS) & F.col("emailId").isNotNull()).select(
        "eventType", "emailId", F.explode(F.array_distinct("recipients")).alias("address")
    )
    per_address = listed.distinct().groupBy("address").agg(
        F.count_if(F.col("eventType") == "bounced").alias("bounces"),
        F.count_if(F.col("eventType") == "complained").alias("complaints"),
        F.count_if(F.col("eventType") == "delivered").alias("deliveries"),
    )
    return per_address.filter((F.col("bounces") > 0) | (F.col("complaints") > 0))


def message_body(email_v: Column, created_v: Column, event_type: Column) -> Column:
    """Compact JSON of the three message fields in order; NULL and absent fields omitted."""
    return F.to_json(
        F.struct(email_v.alias("resendEmailId"), created_v.alias("webhookReceivedAt"), event_type.alias("eventType"))
    )


def classify_webhook_outcomes(verified: DataFrame) -> DataFrame:
    """Adds ``statusCode`` and ``reason`` to verified-flagged, payload-parsed deliveries."""
    code = (
        F.when(~F.col("isValid"), F.lit(403))
        .when(~F.col("_parsed") | ~F.col("_type_ok") | ~F.col("_data_ok"), F.lit(500))
        .otherwise(F.lit(200))
    )
    reason = (
        F.when(~F.col("isValid"), F.lit(INVALID_SIGNATURE))
        .when(~F.col("_parsed"), F.lit(BAD_JSON))
        .when(~F.col("_type_ok"), F.lit(BAD_TYPE))
        .when(~F.col("_data_ok"), F.lit(NO_DATA))
    )
    return verified.withColumn("statusCode", code).withColumn("reason", reason)


def webhook_intake(spark: SparkSession, deliveries: DataFrame, signing: SigningConfig) -> DataFrame:
    """Per delivery: deliveryId, receivedAt, statusCode, reason, eventType, resendEmailId,
    webhookReceivedAt, message (the transport message body) and messageId, the
    last four NULL unless the code is 200."""
    decided = classify_webhook_outcomes(parse_payload(verify_signatures(spark, deliveries, signing)))
    ok = F.col("statusCode") == F.lit(200)
    return decided.select(
        "deliveryId",
        "receivedAt",
        "statusCode",
        "reason",
        F.when(ok, F.col("eventType")).alias("eventType"),
        F.when(ok, F.col("resendEmailId")).alias("resendEmailId"),
        F.when(ok, F.col("webhookReceivedAt")).alias("webhookReceivedAt"),
        F.when(ok, message_body(F.col("_email_v"), F.col("_created_v"), F.col("eventType"))).alias("message"),
        F.when(ok, F.concat(F.lit(MESSAGE_ID_PREFIX), F.col("deliveryId").cast("string"))).alias("messageId"),
        "svixId",
        "isValid",
    )


def normalize_webhooks(deliveries: DataFrame) -> DataFrame:
    """Parsable payloads (strict JSON, string type, non-NULL data) reduced to the three fields."""
    return parse_payload(deliveries).filter("_data_ok").select(
        "deliveryId", "eventType", "resendEmailId", "webhookReceivedAt"
    )


def dedupe_verified_deliveries(checked: DataFrame) -> DataFrame:
    """One row per signature id among verified deliveries: the kept delivery and the attempts.

    ``checked`` needs ``svixId``, ``isValid``, ``receivedAt`` and ``deliveryId``
    (the output of :func:`verify_signatures` or :func:`webhook_intake`).
    """
    verified = checked.filter(F.col("isValid") & F.col("svixId").isNotNull())
    agg = verified.groupBy(F.col("svixId")).agg(
        F.min(F.struct("receivedAt", "deliveryId")).alias("k"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("receivedAt").alias("firstReceivedAt"),
        F.max("receivedAt").alias("lastReceivedAt"),
    )
    return agg.select("svixId", F.col("k.deliveryId").alias("deliveryId"), "attempts", "firstReceivedAt", "lastReceivedAt")
