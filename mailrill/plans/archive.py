"""Moving settled events out of the log, so that status syncs read a log that does not grow for ever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.functions.times import as_timestamp, utc_month
from mailrill.operators import status_sync as ss
from mailrill.policy import DEFAULT_POLICY, Policy
from mailrill.schemas import EMAIL_EVENTS
from mailrill.session import configure, new_run_dir
from mailrill.sources.batches import finish_batch, own_markers
from mailrill.sources.sinks import write_parquet
from mailrill.sources.tables import read_table


def _fingerprint(events: DataFrame) -> tuple:
    """The same for the same rows in any order: their number and the sum of their hashes."""
    return tuple(events.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*EMAIL_EVENTS.names).cast("decimal(38,0)"))).first())


def run_archive(
    spark: SparkSession, queue: DataFrame, events: DataFrame, path: str, as_of=None, policy: Policy = DEFAULT_POLICY
) -> tuple[str, str]:
    """Splits the log into an archive by month and the log that stays; returns the paths of both.

    An email is settled when no status sync can change any of its queue rows any
    more. Events of emails that the queue does not know stay. Both parts come
    from one write. They count as valid once the marker beside ``path`` exists,
    which is written after the parts are found to hold every event once.
    """
    configure(spark)
    final, old = F.col("statusId").isin(*policy.final_statuses), F.col("createdAt") < ss.lookback_cutoff(as_timestamp(as_of), policy)
    settled = queue.filter("resendEmailId IS NOT NULL").groupBy("resendEmailId").agg(
        F.bool_and(F.coalesce(final, F.lit(False)) | F.coalesce(old, F.lit(False))).alias("_settled")
    )
    settled = settled.filter("_settled").withColumnRenamed("resendEmailId", "_email")
    goes = F.col("_settled").isNotNull()
    split = events.join(settled, F.col("resendEmailId") == F.col("_email"), "left").select(
        *events.columns, F.when(goes, F.lit("archive")).otherwise(F.lit("log")).alias("part"),
        F.when(goes, utc_month(F.col("webhookReceivedAt"))).alias("month"),
    )
    write_parquet(split, path, partition_by=["part", "month"])
    if _fingerprint(events) != _fingerprint(spark.read.parquet(path)):
        raise RuntimeError(f"the parts in {path} do not hold every event once; the log stays as it is")
    finish_batch(spark, own_markers(path), 0)
    return f"{path}/part=archive", f"{path}/part=log"


def archive_settled_events(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Events that go to the archive, with their month."""
    configure(spark)
    queue, events = read_table(spark, tables, "email_queue"), read_table(spark, tables, "email_events")
    path = f"{new_run_dir(spark, 'archive')}/events"
    run_archive(spark, queue, events, path, as_of, policy)
    return spark.read.parquet(path).filter("part = 'archive'").select("id", F.col("month").cast("date").alias("month"))
