"""Unsubscribe queries and the unsubscribe job over a table folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions.text import extract_path_token
from mailrill.functions.times import as_timestamp, utc_day
from mailrill.operators import unsubscribe as us
from mailrill.operators.util import left_join_non_null
from mailrill.schemas import PARSED_REQUESTS
from mailrill.session import configure, new_run_dir
from mailrill.sources.sinks import append_parquet, write_parquet
from mailrill.sources.tables import read_table


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables, "unsubscribe_requests")


def _parsed(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """The parsed requests, written once, because deciding reads them several times."""
    write_parquet(us.parse_requests(requests), path)
    return spark.read.schema(PARSED_REQUESTS).parquet(path)


def resolve_message_id(spark: SparkSession, tables: str) -> DataFrame:
    """Where each request carries its email id, and the id."""
    return us.resolve_message_id(_requests(spark, tables)).select("requestId", "route", "token", "badBody")


def extract_path_token_values(spark: SparkSession, tables: str) -> DataFrame:
    """The email id in each non-empty unsubscribe path."""
    req = _requests(spark, tables).filter(F.col("rawPath").isNotNull() & (F.col("rawPath") != F.lit("")))
    return req.select("requestId", "rawPath", extract_path_token(F.col("rawPath")).alias("token"))


def validate_uuid(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each resolved token is a UUID of versions 1 to 5."""
    validated = us.validate_tokens(us.resolve_message_id(_requests(spark, tables)))
    return validated.filter(F.col("token").isNotNull()).select("requestId", "token", "isValid")


def _checked(spark: SparkSession, tables: str) -> DataFrame:
    queue, recorded = read_table(spark, tables, "email_queue"), read_table(spark, tables, "unsubscribes")
    parsed = _parsed(spark, _requests(spark, tables), f"{new_run_dir(spark, 'token_checks')}/parsed")
    return us.token_checks(parsed, queue, recorded)


def unsubscribe_token_checks(spark: SparkSession, tables: str) -> DataFrame:
    """For each valid token: is the email in the queue, is it already recorded."""
    return _checked(spark, tables).select("requestId", F.col("key").alias("token"), "inQueue", "recorded")


def first_request_per_message(spark: SparkSession, tables: str) -> DataFrame:
    """Among requests that may succeed, which one does for each email."""
    firsts = us.first_requests(_checked(spark, tables))
    return firsts.select("requestId", F.col("key").alias("token"), "isFirst", "requests")


@dataclass(frozen=True)
class UnsubscribeOutputs:
    outcomes_path: str
    unsubscribes_path: str


def run_unsubscribes(
    spark: SparkSession,
    requests: DataFrame,
    queue: DataFrame,
    unsubscribes: DataFrame,
    unsubscribes_path: str,
    out_dir: str,
    as_of=None,
) -> UnsubscribeOutputs:
    """Decides every request, then appends one record per accepted email to ``unsubscribes_path``.

    Decisions are written before anything is appended: appending first and
    re-evaluating lazily would let the job see its own records and turn its
    200s into 409s.
    """
    configure(spark)
    ts = as_timestamp(as_of)
    out = UnsubscribeOutputs(f"{out_dir}/outcomes", unsubscribes_path)
    parsed = _parsed(spark, requests, f"{out_dir}/parsed")
    write_parquet(us.decide_requests(parsed, queue, unsubscribes, ts), out.outcomes_path)
    decided = spark.read.parquet(out.outcomes_path)
    append_parquet(us.new_unsubscribes(decided, ts), out.unsubscribes_path)
    return out


def process_unsubscribes(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Every request's response; newly accepted emails are recorded once."""
    run = new_run_dir(spark, "unsubscribe")
    out = run_unsubscribes(
        spark, _requests(spark, tables), read_table(spark, tables, "email_queue"),
        read_table(spark, tables, "unsubscribes"), f"{run}/unsubscribes", run, as_of,
    )
    return spark.read.parquet(out.outcomes_path).select(*us.OUTCOME_COLUMNS)


def unsubscribe_outcome_report(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Requests per UTC day of receipt, response code and outcome."""
    parsed = _parsed(spark, _requests(spark, tables), f"{new_run_dir(spark, 'unsubscribe_outcomes')}/parsed")
    queue, recorded = read_table(spark, tables, "email_queue"), read_table(spark, tables, "unsubscribes")
    decided = us.decide_requests(parsed, queue, recorded, as_timestamp(as_of))
    return decided.groupBy(utc_day(F.col("receivedAt")).alias("day"), "statusCode", "outcome").agg(
        F.count(F.lit(1)).alias("requests")
    )


def _recorded_keys(unsubscribes: DataFrame) -> DataFrame:
    """Recorded unsubscribes per lower-case id, with first and last record times."""
    return unsubscribes.groupBy(F.lower(F.col("messageId")).alias("_k")).agg(
        F.min("createdAt").alias("_first"), F.max("createdAt").alias("_last")
    )


def unsubscribe_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each category's queue emails whose recipient unsubscribed through them."""
    configure(spark)
    queue = read_table(spark, tables, "email_queue")
    keys = _recorded_keys(read_table(spark, tables, "unsubscribes")).select("_k", F.lit(True).alias("_hit"))
    joined = queue.join(keys, F.lower(queue["messageId"]) == keys["_k"], "left")
    agg = joined.groupBy("categoryId").agg(
        F.count(F.lit(1)).alias("emails"), F.count_if(F.col("_hit").isNotNull()).alias("unsubscribed")
    )
    return agg.withColumn("rate", F.col("unsubscribed").cast("double") / F.col("emails").cast("double"))


def unsubscribed_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users with at least one unsubscribed email, with first and last unsubscribe times."""
    configure(spark)
    queue = read_table(spark, tables, "email_queue").filter(F.col("userId").isNotNull())
    keys = _recorded_keys(read_table(spark, tables, "unsubscribes"))
    joined = queue.join(keys, F.lower(queue["messageId"]) == keys["_k"], "inner")
    return joined.groupBy("userId").agg(
        F.count(F.lit(1)).alias("emails"),
        F.min("_first").alias("firstUnsubscribedAt"),
        F.max("_last").alias("lastUnsubscribedAt"),
    )


def suppressed_users(queue: DataFrame, events: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """Users to stop mailing, and why: userId, bounced, complained, unsubscribed."""
    queue = queue.filter(F.col("userId").isNotNull())
    flags = events.filter(F.col("statusId").isin(6, 7)).groupBy(F.col("resendEmailId").alias("_rid")).agg(
        F.bool_or(F.col("statusId") == 7).alias("_b"), F.bool_or(F.col("statusId") == 6).alias("_c")
    )
    keys = _recorded_keys(unsubscribes).select("_k", F.lit(True).alias("_u"))
    with_flags = left_join_non_null(queue, flags, "resendEmailId", "_rid")
    joined = with_flags.join(keys, F.lower(F.col("messageId")) == keys["_k"], "left")
    per_user = joined.groupBy("userId").agg(
        F.coalesce(F.bool_or("_b"), F.lit(False)).alias("bounced"),
        F.coalesce(F.bool_or("_c"), F.lit(False)).alias("complained"),
        F.coalesce(F.bool_or(F.col("_u").isNotNull()), F.lit(False)).alias("unsubscribed"),
    )
    return per_user.filter(F.col("bounced") | F.col("complained") | F.col("unsubscribed"))


def suppression_list(spark: SparkSession, tables: str) -> DataFrame:
    """Users to stop mailing: a bounce, a complaint or an unsubscribe on any of their emails."""
    configure(spark)
    return suppressed_users(*[read_table(spark, tables, name) for name in ("email_queue", "email_events", "unsubscribes")])
