"""The record that a scheduled job reports after its run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.functions.times import format_iso_millis

STATUS_SYNC = ("email_statuses", "Email status sync completed: Updated %d queue records")
CAMPAIGN_SYNC = ("reactivation_campaign", "At Risk reactivation campaign sync completed: Updated %d records")


def run_result(changes: DataFrame, job: tuple[str, str], as_of: Column) -> DataFrame:
    """One row for a run that updated the rows ``changes``, also if there are none.

    Columns: job, success, message, timestamp (UTC text), batchSize and
    moreToProcess, which tells whether the run updated anything.
    """
    name, message = job
    return changes.agg(F.count(F.lit(1)).alias("batchSize")).select(
        F.lit(name).alias("job"), F.lit(True).alias("success"), F.format_string(message, "batchSize").alias("message"),
        format_iso_millis(as_of).alias("timestamp"), "batchSize", (F.col("batchSize") > 0).alias("moreToProcess"),
    )
