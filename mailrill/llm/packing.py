"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into full sequences and one shorter rest each. Only the
histogram of the rests' lengths decides how they share sequences: lengths are
placed longest first, each into the open packing pattern with the fewest
tokens that still has room for it. A pattern is a list of lengths with the
number of sequences that follow it, so the plan's size depends on the sequence
length, not on the number of documents. Rests are then matched to their places
by their rank among the rests of the same length.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailrill.llm.tokens import encoder
from mailrill.session import new_run_dir

#: Words that each Python worker remembers the ids of. Packing runs after other steps, whose memory the executor still holds.
REMEMBERED_WORDS = 600_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, block int, rank_in_block long"


def packing_plan(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns for ``histogram`` (length -> number of pieces), as (lengths, number of sequences).

    Longest lengths first; each goes to the pattern with the fewest tokens if
    it fits there. Otherwise it opens a new one, which takes as many pieces of
    that length as fit, and another one for those left over. A pattern with more
    sequences than there are pieces left is split, so every piece gets one place.
    """
    patterns: list[tuple[int, tuple[int, ...], int]] = []  # (tokens, lengths, sequences), fewest tokens first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not patterns or patterns[0][0] + length > size:
                together = min(left, size // length)
                insort(patterns, (together * length, (length,) * together, left // together))
                left %= together
                continue
            tokens, lengths, count = patterns.pop(0)
            used = min(count, left)
            if count > used:
                insort(patterns, (tokens, lengths, count - used))
            insort(patterns, (tokens + length, (*lengths, length), used))
            left -= used
    return [(lengths, count) for _, lengths, count in patterns]


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Each document's pieces: as many of ``size`` tokens as it fills, then the rest.

    ``block`` and ``rank_in_block`` number the pieces of one length within
    the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        enc, end = encoder(tokenizer, REMEMBERED_WORDS), np.array([end_id], "<u4").tobytes()
        block, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            rows = []
            for doc_id, tokens in zip(batch.column(0).to_pylist(), enc.encode(batch.column(1).to_pylist()), strict=True):
                tokens += end
                total = len(tokens) // 4
                for start in range(0, total, size):
                    length = min(size, total - start)
                    crc = zlib.crc32(memoryview(tokens)[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, total, block, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k == 5 else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "block", "rank_in_block"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Places every token of every document in a sequence of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Each document's ids end with ``end_id``, so a null or empty text
    is one piece of one token. Rows with equal or null ``doc_id`` are packed
    like any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    cut_into_pieces(docs, tokenizer, end_id, size).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Pieces per task and length; the sum over tasks before a task numbers its pieces within their length.
    counts = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # Where the pieces of a length go: from first_rank on, one per sequence from first_sequence on.
    places, placed, sequences = [], dict.fromkeys(histogram, 0), 0
    for lengths, count in packing_plan(histogram, size):
        offset = 0
        for length in lengths:
            places.append((length, placed[length], placed[length] + count, sequences, offset))
            placed[length] += count
            offset += length
        sequences += count
    plan = spark.createDataFrame(
        places,
        "length long, first_rank long, end_rank long, first_sequence long, offset long"
    )

    ranked = (
        pieces.join(counts.select("length", "block", "before"), ["length", "block"])
        .withColumn("rank", F.col("before") + F.col("rank_in_block"))
        .alias("p")
    )
    # The plan has a few rows for each possible length, whatever the number of documents.
    return ranked.join(
        F.broadcast(plan.alias("s")),
        (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
    ).select(
        "doc_id", "start", "p.length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
    )
