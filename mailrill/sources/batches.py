"""Tables written in numbered batches, of which readers see whole ones only.

A batch is a partition folder ``batchId=<n>`` of each table that it writes to.
When all of them are written, :func:`finish_batch` adds a marker with the
batch's number, and :func:`read_finished` returns the rows of marked batches
alone. So a reader sees a batch in every table or in none, also if the job
ended between two writes. A batch that is written again replaces what an
unfinished attempt left; a finished one is never touched.

One job at a time writes to a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batchId"

#: A marker is a single row, hence a single file, which appears at once.
MARKER = T.StructType([T.StructField("finishedAt", T.TimestampType())])

#: After so many batches a state table's newest rows are written as one batch.
FOLD_EVERY = 20


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes ``df`` as partition ``batchId=<batch_id>`` of ``path``, replacing an earlier attempt.

    The partition's own folder is overwritten, so a replay without rows also
    replaces what an earlier attempt left, and an empty batch leaves its schema.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batch partitions of ``path`` (optionally only those before a batch id)."""
    df = spark.read.schema(with_batch(schema)).parquet(path)
    if before is not None:
        df = df.filter(F.col(BATCH) < before)
    return df


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows one batch wrote to ``path`` (partition pruning reads only that partition)."""
    return spark.read.schema(with_batch(schema)).parquet(path).filter(F.col(BATCH) == batch_id).drop(BATCH)


def committed_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """Like :func:`read_batches`, or None while nothing was ever written to ``path``."""
    try:
        return read_batches(spark, path, schema, before)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def finish_batch(spark: SparkSession, markers: str, batch_id: int) -> None:
    """Makes a batch visible in all tables that share the folder ``markers``."""
    write_batch(spark.range(1, numPartitions=1).select(F.current_timestamp().alias("finishedAt")), markers, batch_id)


def finished_batches(spark: SparkSession, markers: str) -> DataFrame:
    """The numbers of all finished batches, one row each."""
    rows = committed_batches(spark, markers, MARKER)
    return spark.createDataFrame([], f"{BATCH} long") if rows is None else rows.filter("finishedAt IS NOT NULL").select(BATCH)


def is_finished(spark: SparkSession, markers: str, batch_id: int) -> bool:
    return not finished_batches(spark, markers).filter(F.col(BATCH) == batch_id).isEmpty()


def read_finished(
    spark: SparkSession, path: str, schema: T.StructType, markers: str | None = None, keep_batch: bool = False
) -> DataFrame:
    """The rows that finished batches wrote to ``path``. A table with markers of its own has them beside it."""
    rows = committed_batches(spark, path, schema)
    if rows is None:
        rows = spark.createDataFrame([], with_batch(schema))
    # One row for each batch, never for each row of the table.
    rows = rows.join(F.broadcast(finished_batches(spark, markers or own_markers(path))), BATCH, "left_semi")
    return rows if keep_batch else rows.drop(BATCH)


def own_markers(path: str) -> str:
    return f"{path.rstrip('/')}-finished"


def append_batch(df: DataFrame, path: str) -> int:
    """Appends ``df`` to the table at ``path``, all of its rows or none; returns the batch's number.

    What an attempt that ended early left is replaced by the next one.
    """
    spark = df.sparkSession
    last = finished_batches(spark, own_markers(path)).agg(F.max(BATCH)).first()[0]
    batch_id = 0 if last is None else last + 1
    write_batch(df, path, batch_id)
    finish_batch(spark, own_markers(path), batch_id)
    return batch_id


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For rows written per batch: the newest row of each key."""
    value_cols = [c for c in updates.columns if c not in keys and c != BATCH]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def state_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The batches that hold the newest row of every key of a state table: the last fold and those after it.

    With ``before``, the state before that batch. None while nothing was written.
    """
    rows = committed_batches(spark, path, schema, before)
    if rows is None:
        return None
    last = before - 1 if before is not None else rows.agg(F.max(BATCH)).first()[0] or 0
    return rows.filter(F.col(BATCH) >= last // FOLD_EVERY * FOLD_EVERY)


def write_state(changed: DataFrame, path: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
    """Writes the rows of a state table that a batch changed; at every ``FOLD_EVERY``-th batch, all newest rows.

    Batches are numbered without gaps, as a stream numbers them. Which of them
    are folds follows from the number, so a replayed batch writes the same again.
    """
    earlier = state_batches(changed.sparkSession, path, schema, batch_id) if batch_id and batch_id % FOLD_EVERY == 0 else None
    if earlier is not None:
        changed = changed.select(*schema.names, F.lit(batch_id).cast("long").alias(BATCH))
        changed = latest_per_key(earlier.unionByName(changed), keys).select(*schema.names)
    write_batch(changed, path, batch_id)
