"""Exact de-duplication by sorting the texts themselves.

Sampled splitters range-partition the texts, each partition is sorted (on
disk if need be), and equal texts then stand side by side, where each row is
compared in full with its neighbour. The splitters see only the first
characters and a digest of each text, so the sample stays small, and the
document id, so that a text shared by a third of all rows spreads over as many
partitions as it fills. The runs at the partitions' edges, two for each
partition, are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.session import new_run_dir

_RUNS = "doc_id long, text_sha256 string, keep_id long, size long, first boolean, edge boolean, part int"


def _runs_of_equals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, digest) in order -> each row with its run's first id and size."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    ids: list[int | None] = []
    text = digest = None
    first_run = True

    def run(edge: bool) -> pa.RecordBatch:
        n = len(ids)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()), pa.array([digest] * n), pa.array([ids[0]] * n, pa.int64()),
                pa.array([n] * n, pa.int64()), pa.array([k == 0 for k in range(n)]), pa.array([edge] * n),
                pa.array([part] * n, pa.int32()),
            ],
            ["doc_id", "text_sha256", "keep_id", "size", "first", "edge", "part"],
        )

    done = []
    for batch in batches:
        for doc_id, row_text, row_digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ids and row_text != text:
                done.append(run(first_run))
                ids, first_run = [], False
            text, digest = row_text, row_digest
            ids.append(doc_id)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if ids:
        yield run(True)


def find_exact_copies(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Which rows of ``docs`` have equal texts, and which of them stays: the one with the largest ``doc_id``.

    ``text`` is the normalised text to compare; by default the column
    ``text`` as it is. Null counts as empty. One row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Exactly one row of a group is kept, also when ids repeat; rows without an
    id stay only if no copy has one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact-dedup")
    text = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    order = [F.substring("text", 1, 16), F.col("digest"), F.col("doc_id").desc_nulls_last()]
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("digest", F.sha2("text", 256))
    runs = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_runs_of_equals, _RUNS)
    runs.write.parquet(folder)
    runs = spark.read.parquet(folder)

    # At most two runs for each partition.
    edges = runs.filter("edge AND first").groupBy("text_sha256").agg(
        F.max("keep_id").alias("edge_keep"), F.sum("size").alias("edge_size"), F.min("part").alias("first_part")
    )
    merged = runs.join(F.broadcast(edges), "text_sha256", "left")
    return merged.select(
        "doc_id",
        F.when(F.col("edge"), F.col("edge_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(F.col("edge"), F.col("edge_size")).otherwise(F.col("size")).alias("group_size"),
        (F.col("first") & (~F.col("edge") | (F.col("part") == F.col("first_part")))).alias("kept"),
        "text_sha256",
    )
