"""Unsubscribe: decide every request and record each newly unsubscribed email once.

The email id (a UUID) is taken from the first place that carries one, with no
fall-through: a non-empty path parameter; else a non-empty raw path (the text
after ``/unsubscribe/``, which may yield nothing); else a non-empty query
parameter; else a non-empty JSON body (a body that does not parse is a 500);
else the request's own ``messageId`` field. Then, first that applies:
500 bad body, 400 missing, 400 invalid UUID, 404 unknown email, 409 already
recorded, and among the remaining requests for one email (ids compared in
lower case) the lowest request id gets 200 and the others 409.

Deciding reads the requests several times, so it takes them parsed
(:func:`parse_requests`) and best written once.

Only requests with a valid UUID take part in joins and aggregates, so junk and
missing tokens never form a hot key. The existence checks look only at the ids
that are asked for: the queue and the records are cut to those before anything
is shuffled. The first-request rule is a grouped ``min``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.functions import json as js
from mailrill.functions.text import extract_path_token, is_valid_uuid, non_empty
from mailrill.operators.util import left_join_non_null, with_columns_once
from mailrill.schemas import PARSED_REQUESTS

PATH_PARAMETER, RAW_PATH, QUERY_STRING, BODY, MESSAGE_ID = (
    "path_parameter", "raw_path", "query_string", "body", "message_id",
)

# The ids of up to this many requests are broadcast to the queue; more are joined by a shuffle.
REQUEST_BROADCAST_ROWS = 500_000

# Before any row of the tables.
LONG_AGO = datetime(1, 1, 2, tzinfo=timezone.utc)

OUTCOME_COLUMNS = ["requestId", "token", "statusCode", "outcome", "unsubscribedAt"]


def _param(map_col: str, key: str = "messageId") -> Column:
    return non_empty(F.try_element_at(F.col(map_col), F.lit(key)))


def resolve_message_id(requests: DataFrame) -> DataFrame:
    """Adds ``route``, ``token`` and ``badBody`` to each request.

    Each candidate value is computed into a column once; the route and the
    token then only compare columns.
    """
    staged = with_columns_once(requests, {
        "_pp": _param("pathParameters"),
        "_qp": _param("queryStringParameters"),
        "_json": js.strict_json(F.col("body")),
    })
    bad_body = F.col("_json").isNull() | js.is_json_null(F.col("_json"))
    staged = staged.withColumn("_bad", bad_body)
    staged = with_columns_once(staged, {"_body_id": F.when(~F.col("_bad"), js.field(F.col("_json"), "$.messageId"))})
    staged = with_columns_once(staged, {
        "_body_token": F.when(js.is_truthy(F.col("_body_id")), js.json_text(F.col("_body_id")))
    })
    has_path = F.col("rawPath").isNotNull() & (F.col("rawPath") != F.lit(""))
    has_body = F.col("body").isNotNull() & (F.col("body") != F.lit(""))
    route = (
        F.when(F.col("_pp").isNotNull(), F.lit(PATH_PARAMETER))
        .when(has_path, F.lit(RAW_PATH))
        .when(F.col("_qp").isNotNull(), F.lit(QUERY_STRING))
        .when(has_body, F.lit(BODY))
        .when(non_empty(F.col("messageId")).isNotNull(), F.lit(MESSAGE_ID))
    )
    routed = staged.withColumn("route", route)
    token = (
        F.when(F.col("route") == F.lit(PATH_PARAMETER), F.col("_pp"))
        .when(F.col("route") == F.lit(RAW_PATH), extract_path_token(F.col("rawPath")))
        .when(F.col("route") == F.lit(QUERY_STRING), F.col("_qp"))
        .when(F.col("route") == F.lit(BODY), F.col("_body_token"))
        .when(F.col("route") == F.lit(MESSAGE_ID), F.col("messageId"))
    )
    out = with_columns_once(routed, {"token": token}).withColumn(
        "badBody", F.coalesce((F.col("route") == F.lit(BODY)) & F.col("_bad"), F.lit(False))
    )
    return out.drop("_pp", "_qp", "_json", "_bad", "_body_id", "_body_token")


def validate_tokens(resolved: DataFrame) -> DataFrame:
    """Adds ``isValid`` (UUID of versions 1 to 5) and ``key``, the lower-case token of valid ones."""
    valid = F.coalesce(is_valid_uuid(F.col("token")), F.lit(False))
    return resolved.withColumn("isValid", valid).withColumn("key", F.when(valid, F.lower(F.col("token"))))


def parse_requests(requests: DataFrame) -> DataFrame:
    """What deciding needs of each request: requestId, receivedAt, token, badBody, isValid and key."""
    return validate_tokens(resolve_message_id(requests)).select(*PARSED_REQUESTS.names)


def known_keys(table: DataFrame, wanted: DataFrame, column: str = "messageId") -> DataFrame:
    """Which of the ``wanted`` lower-case ids (column ``key``) a table holds, each once."""
    ids = table.select(F.lower(F.col(column)).alias("_k"))
    return ids.join(wanted, ids["_k"] == wanted["key"], "left_semi").distinct()


def _asked(parsed: DataFrame) -> DataFrame:
    """The keys of valid requests, repeats included, broadcast if the requests are few."""
    wanted = parsed.filter("isValid").select("key")
    return F.broadcast(wanted) if parsed.limit(REQUEST_BROADCAST_ROWS + 1).count() <= REQUEST_BROADCAST_ROWS else wanted


def key_status(parsed: DataFrame, queue: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """One row per valid lower-case key: ``first`` and ``requests`` over its requests,
    ``inQueue`` and ``recorded``.

    The flags depend on the key alone, so every request of a key shares them,
    and the lowest request id of a key is also the lowest among the key's
    requests that may succeed. The queue and the records are each scanned once.
    """
    wanted = _asked(parsed)
    per_key = parsed.filter("isValid").groupBy("key").agg(
        F.min("requestId").alias("first"), F.count(F.lit(1)).alias("requests")
    )
    q = known_keys(queue, wanted).select(F.col("_k").alias("_qk"), F.lit(True).alias("_in_queue"))
    u = known_keys(unsubscribes, wanted).select(F.col("_k").alias("_uk"), F.lit(True).alias("_recorded"))
    flagged = per_key.join(q, per_key["key"] == q["_qk"], "left").join(u, F.col("key") == u["_uk"], "left")
    return flagged.select(
        "key",
        "first",
        "requests",
        F.coalesce(F.col("_in_queue"), F.lit(False)).alias("inQueue"),
        F.coalesce(F.col("_recorded"), F.lit(False)).alias("recorded"),
    )


def token_checks(parsed: DataFrame, queue: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """Valid requests with ``inQueue``, ``recorded``, ``isFirst`` and the key's ``requests``."""
    keys = key_status(parsed, queue, unsubscribes)
    valid = parsed.filter("isValid")
    joined = valid.join(keys, "key", "inner")
    return joined.withColumn("isFirst", F.col("requestId") == F.col("first")).drop("first")


def first_requests(checked: DataFrame) -> DataFrame:
    """Requests that may succeed, with ``isFirst`` (lowest request id of its key) and ``requests``."""
    return checked.filter(F.col("inQueue") & ~F.col("recorded"))


def _answer(accepted: Column, known: Column, recorded: Column) -> tuple[Column, Column]:
    """Response code and outcome of a parsed request: the first that applies."""
    steps = [
        (F.col("badBody"), 500, "bad_body"),
        (F.col("token").isNull(), 400, "missing"),
        (~F.col("isValid"), 400, "invalid"),
        (~known, 404, "not_found"),
        (recorded, 409, "already_unsubscribed"),
        (accepted, 200, "unsubscribed"),
    ]
    code, outcome = F, F
    for applies, number, name in steps:
        code, outcome = code.when(applies, F.lit(number)), outcome.when(applies, F.lit(name))
    return code.otherwise(F.lit(409)), outcome.otherwise(F.lit("already_unsubscribed"))


def decide_requests(parsed: DataFrame, queue: DataFrame, unsubscribes: DataFrame, as_of: Column) -> DataFrame:
    """One row per request: requestId, receivedAt, token, key, statusCode, outcome, unsubscribedAt."""
    keys = key_status(parsed, queue, unsubscribes)
    # Invalid requests carry a NULL key and bypass the join.
    everything = left_join_non_null(parsed, keys.withColumnRenamed("key", "_key"), "key", "_key")
    code, outcome = _answer(F.col("requestId") == F.col("first"), F.col("inQueue"), F.col("recorded"))
    decided = everything.withColumn("statusCode", code).withColumn("outcome", outcome)
    return decided.select(
        "requestId", "receivedAt", "token", "key", "statusCode", "outcome",
        F.when(F.col("statusCode") == F.lit(200), as_of).alias("unsubscribedAt"),
    )


def _known_since(table: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """``_<name>`` (the key) and ``name``: from when on a table has each wanted id. A row without a time was always there."""
    ids = table.select(F.lower("messageId").alias(f"_{name}"), F.coalesce("createdAt", F.lit(LONG_AGO)).alias(name))
    return ids.join(wanted, F.col(f"_{name}") == F.col("key"), "left_semi").groupBy(f"_{name}").agg(F.min(name).alias(name))


def decide_requests_live(parsed: DataFrame, accepted: DataFrame, queue: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """Answers requests as of the time each arrived, and revises earlier answers where an older request comes late.

    Of the requests for one email that could succeed, the first by arrival
    time, then by id, gets 200. ``accepted`` holds earlier successes (the
    columns of ``LIVE_UNSUBSCRIBES``), none of whose emails count as recorded in
    ``unsubscribes``. One row per new request, and one for each earlier success
    that an older request replaces: requestId, token, key, statusCode, outcome,
    unsubscribedAt.
    """
    wanted = _asked(parsed)
    before = accepted.join(wanted, accepted["messageId"] == wanted["key"], "left_semi").select(
        "requestId", F.col("createdAt").alias("receivedAt"), "token", F.lit(False).alias("badBody"),
        F.lit(True).alias("isValid"), F.col("messageId").alias("key"), F.lit(True).alias("_earlier"),
    )
    rows = parsed.withColumn("_earlier", F.lit(False)).unionByName(before)
    rows = left_join_non_null(rows, _known_since(queue, wanted, "queuedAt"), "key", "_queuedAt")
    rows = left_join_non_null(rows, _known_since(unsubscribes, wanted, "recordedAt"), "key", "_recordedAt")
    known = F.col("_earlier") | F.coalesce(F.col("queuedAt") <= F.col("receivedAt"), F.lit(False))
    recorded = ~F.col("_earlier") & F.coalesce(F.col("recordedAt") <= F.col("receivedAt"), F.lit(False))
    rows = rows.withColumn("_known", known).withColumn("_recorded", recorded)

    order = F.struct("receivedAt", "requestId")
    may_succeed = rows.filter(F.col("isValid") & F.col("_known") & ~F.col("_recorded"))
    firsts = may_succeed.groupBy(F.col("key").alias("_first_key")).agg(F.min(order).alias("_first"))
    rows = left_join_non_null(rows, firsts, "key", "_first_key")
    is_first = F.coalesce(order == F.col("_first"), F.lit(False))
    code, outcome = _answer(is_first, F.col("_known"), F.col("_recorded"))
    return rows.filter(~(F.col("_earlier") & is_first)).select(
        "requestId", "token", "key", code.alias("statusCode"), outcome.alias("outcome"), F.when(code == 200, F.col("receivedAt")).alias("unsubscribedAt")
    )


def new_unsubscribes(decided: DataFrame, as_of: Column) -> DataFrame:
    """The rows to record: one lower-case message id per accepted request."""
    return decided.filter(F.col("statusCode") == F.lit(200)).select(
        F.col("key").alias("messageId"), as_of.alias("createdAt"), as_of.alias("updatedAt")
    )
