"""Jobs that decide what goes out: hold back unwanted mail, and queue reactivation emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp
from mailrill.operators.util import next_id, with_sequential_ids
from mailrill.plans.unsubscribe import suppressed_users
from mailrill.policy import DEFAULT_POLICY, FAILED, QUEUED, SCHEDULED, Policy
from mailrill.session import configure, new_run_dir
from mailrill.sources.sinks import write_parquet
from mailrill.sources.tables import read_table


def _tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, tables, name) for name in names]


def run_hold(
    spark: SparkSession, queue: DataFrame, events: DataFrame, unsubscribes: DataFrame, out_dir: str, as_of=None
) -> tuple[str, str]:
    """Fails the waiting emails of suppressed users: writes those emails and the next queue snapshot, and returns both paths.

    An unsubscribe, a bounce or a complaint on any email of a user covers all
    that are still to come. Only waiting rows take part in the join.
    """
    configure(spark)
    held_path, queue_path = f"{out_dir}/held", f"{out_dir}/queue"
    waiting = F.coalesce(F.col("statusId").isin(QUEUED, SCHEDULED) & F.col("userId").isNotNull(), F.lit(False))
    suppressed = suppressed_users(queue, events, unsubscribes)
    write_parquet(queue.filter(waiting).select("id", "userId").join(suppressed, "userId"), held_path)
    held = spark.read.parquet(held_path).select("id", F.lit(True).alias("_held"))
    stopped = F.col("_held").isNotNull()
    changed = queue.filter(waiting).join(held, "id", "left").withColumns({
        "statusId": F.when(stopped, F.lit(FAILED)).otherwise(F.col("statusId")),
        "updatedAt": F.when(stopped, as_timestamp(as_of)).otherwise(F.col("updatedAt")),
    })
    write_parquet(queue.filter(~waiting).unionByName(changed.select(*queue.columns)), queue_path)
    return held_path, queue_path


def hold_suppressed_emails(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Waiting emails that are held back, with the reasons of their users."""
    inputs = _tables(spark, tables, "email_queue", "email_events", "unsubscribes")
    held, _ = run_hold(spark, *inputs, new_run_dir(spark, "hold_suppressed"), as_of)
    return spark.read.parquet(held).select("id", "userId", "bounced", "complained", "unsubscribed")


def run_reactivation_queueing(
    spark: SparkSession, campaign: DataFrame, queue: DataFrame, events: DataFrame, unsubscribes: DataFrame, out_dir: str, as_of=None,
    policy: Policy = DEFAULT_POLICY,
) -> tuple[str, str]:
    """Queues the reactivation email of enrolled users without one: writes the new emails and the next queue snapshot.

    Returns both paths. The new emails are written before anything else reads
    them, because their message ids are random.
    """
    configure(spark)
    new_path, queue_path, ts = f"{out_dir}/new", f"{out_dir}/queue", as_timestamp(as_of)
    users = campaign.groupBy("userId").agg(F.count("emailSentAt").alias("sent")).filter("sent = 0 AND userId IS NOT NULL")
    mailed = queue.filter(F.col("categoryId") == policy.campaign_category).select("userId")
    users = users.join(mailed, "userId", "left_anti").join(suppressed_users(queue, events, unsubscribes), "userId", "left_anti")
    # A random UUID of version 4 has 122 free bits, so it meets no earlier one.
    write_parquet(users.select(
        "userId", F.expr("uuid()").alias("messageId"), F.lit(policy.campaign_category).alias("categoryId"), F.lit(QUEUED).alias("statusId"),
        ts.alias("createdAt"),
    ), new_path)
    added = with_sequential_ids(spark.read.parquet(new_path), next_id(queue)).withColumn("updatedAt", ts)
    write_parquet(queue.unionByName(added, allowMissingColumns=True), queue_path)
    return new_path, queue_path


def queue_reactivation_emails(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reactivation emails newly queued for enrolled users."""
    inputs = _tables(spark, tables, "reactivation_campaign", "email_queue", "email_events", "unsubscribes")
    new, _ = run_reactivation_queueing(spark, *inputs, new_run_dir(spark, "queue_reactivation"), as_of, policy)
    return spark.read.parquet(new).select("userId", "messageId", "categoryId", "statusId", "createdAt")
