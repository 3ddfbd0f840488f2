"""Readers for the pipeline's tables and streams, always with a declared schema.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files). Rows that this library appended are read by
:func:`mailrill.sources.batches.read_finished`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailrill.schemas import TABLES

SNAPSHOT_TABLES = ("email_queue", "reactivation_campaign")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a table folder, read as Parquet with its declared schema."""
    return read_parquet(spark, table_path(base, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A Parquet dataset at ``path`` holding rows of table ``name``.

    Tables that jobs write anew as snapshots keep the columns that the schema
    does not declare, behind the declared ones, so that no snapshot loses them.
    """
    schema = TABLES[name]
    if name in SNAPSHOT_TABLES:
        further = [f for f in spark.read.parquet(path).schema.fields if f.name not in schema.names]
        schema = T.StructType([*schema.fields, *further])
    return spark.read.schema(schema).parquet(path)


def read_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON-lines records of table ``name``; string fields such as ``body`` stay raw text."""
    return spark.read.schema(TABLES[name]).option("mode", "PERMISSIVE").json(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table of the operational database, read in parallel ranges of a numeric key.

    Filters and column selections on the result are pushed into the database
    query by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of table ``name`` arriving as files under ``path``, as a stream."""
    reader = spark.readStream.schema(TABLES[name]).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def explode_envelopes(envelopes: DataFrame, records_col: str = "Records") -> DataFrame:
    """Flattens archived batch envelopes (an array of ``messageId``/``body`` records) to rows."""
    return envelopes.select(F.explode(records_col).alias("r")).select("r.*")


def _read(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return read_parquet(spark, path, name)
    if fmt == "json":
        return read_json(spark, path, name)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'json'")


def scan_webhook_deliveries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Provider webhook calls: deliveryId, receivedAt, header map and the unmodified body text."""
    return _read(spark, path, "webhook_deliveries", fmt)


def scan_event_messages(spark: SparkSession, path: str, fmt: str = "parquet", envelopes: bool = False) -> DataFrame:
    """Transport messages (messageId, body, sentAt).

    With ``envelopes``, ``path`` holds JSON batch envelopes, each with a
    ``Records`` array of ``{messageId, body}``, flattened to one row per record
    (``sentAt`` is NULL: envelopes carry no enqueue time).
    """
    if not envelopes:
        return _read(spark, path, "event_messages", fmt)
    envelope = T.StructType([
        T.StructField("Records", T.ArrayType(T.StructType([
            T.StructField("messageId", T.StringType()),
            T.StructField("body", T.StringType()),
        ]))),
    ])
    records = explode_envelopes(spark.read.schema(envelope).json(path))
    return records.withColumn("sentAt", F.lit(None).cast("timestamp"))


def scan_unsubscribe_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Unsubscribe calls with every field that can carry the email id.

    From JSON, a body given as an object rather than a string is kept as its
    JSON text, so it is parsed like any other body.
    """
    return _read(spark, path, "unsubscribe_requests", fmt)


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table (status, queue, event log, unsubscribes, campaign) of a table folder."""
    return read_table(spark, base, name)
