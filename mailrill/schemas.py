"""Declared schemas of the pipeline's tables and streams.

Readers always pass these, so a stream or a JSON source never infers types,
and a batch read of Parquet fails fast if a column changes type.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR_MAP = T.MapType(T.StringType(), T.StringType())

EMAIL_STATUS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

EMAIL_QUEUE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("messageId", T.StringType()),
    T.StructField("resendEmailId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("categoryId", T.IntegerType()),
    T.StructField("statusId", T.IntegerType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("lastEmailSentAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
    T.StructField("subject", T.StringType()),
])

EMAIL_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("resendEmailId", T.StringType()),
    T.StructField("statusId", T.IntegerType()),
    T.StructField("webhookReceivedAt", T.TimestampType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
])

EVENT_MESSAGES = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sentAt", T.TimestampType()),
])

WEBHOOK_DELIVERIES = T.StructType([
    T.StructField("deliveryId", T.LongType()),
    T.StructField("receivedAt", T.TimestampType()),
    T.StructField("headers", STR_MAP),
    T.StructField("body", T.StringType()),
])

UNSUBSCRIBE_REQUESTS = T.StructType([
    T.StructField("requestId", T.LongType()),
    T.StructField("receivedAt", T.TimestampType()),
    T.StructField("pathParameters", STR_MAP),
    T.StructField("rawPath", T.StringType()),
    T.StructField("queryStringParameters", STR_MAP),
    T.StructField("body", T.StringType()),
    T.StructField("messageId", T.StringType()),
])

UNSUBSCRIBES = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
])

REACTIVATION_CAMPAIGN = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("emailSentAt", T.TimestampType()),
    T.StructField("bonusStartAt", T.TimestampType()),
    T.StructField("bonusExpiresAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# What ingest decided about each message, with the event-log fields of stored ones.
INGEST_OUTCOMES = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("resendEmailId", T.StringType()),
    T.StructField("statusId", T.IntegerType()),
    T.StructField("webhookReceivedAt", T.TimestampType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
])

# Unsubscribe requests after parsing: the email id that each names, and whether it is one.
PARSED_REQUESTS = T.StructType([
    T.StructField("requestId", T.LongType()),
    T.StructField("receivedAt", T.TimestampType()),
    T.StructField("token", T.StringType()),
    T.StructField("badBody", T.BooleanType()),
    T.StructField("isValid", T.BooleanType()),
    T.StructField("key", T.StringType()),
])

# Answers to unsubscribe requests.
UNSUBSCRIBE_OUTCOMES = T.StructType([
    T.StructField("requestId", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("statusCode", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("unsubscribedAt", T.TimestampType()),
])

# Unsubscribes that a live stream records, with the request that each came from.
LIVE_UNSUBSCRIBES = T.StructType([
    *UNSUBSCRIBES.fields,
    T.StructField("requestId", T.LongType()),
    T.StructField("token", T.StringType()),
])

# When each email was sent, and when it first arrived or failed for good.
DELIVERY_TIMES = T.StructType([
    T.StructField("resendEmailId", T.StringType()),
    T.StructField("sentAt", T.TimestampType()),
    T.StructField("resolvedAt", T.TimestampType()),
])

TABLES = {
    "email_status": EMAIL_STATUS,
    "email_queue": EMAIL_QUEUE,
    "email_events": EMAIL_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "webhook_deliveries": WEBHOOK_DELIVERIES,
    "unsubscribe_requests": UNSUBSCRIBE_REQUESTS,
    "unsubscribes": UNSUBSCRIBES,
    "reactivation_campaign": REACTIVATION_CAMPAIGN,
}
