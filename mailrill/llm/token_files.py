"""Token files: flat arrays of token ids with a 64-bit offset per document.

A token folder holds, for each of its parts in ascending document order:

``part-<k>.tokens``   the ids of all its documents in a row, unsigned
                      little-endian integers of 16 bits (32 for vocabularies
                      over 65,536 ids)
``part-<k>.offsets``  int64, where each document starts in the part, then the
                      part's number of ids
``part-<k>.docs``     int64, the documents' ids

and a Parquet table ``parts`` with one row per part: its number of documents
and ids, and ``base``, the number of ids in all parts before it. A trainer
memory-maps the three arrays and finds any document by its offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrill.llm.tokens import encoder

_PARTS = "part int, docs long, ids long, width int"


def _read_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """An array file: memory-mapped from a mounted folder, read whole from any other store."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        local = f"{path}/{name}"
        return np.memmap(local, dtype, "r") if store.get_file_info(local).size else np.zeros(0, dtype)
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read(), dtype)


def _uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encodes every text and writes a token folder; returns its table of parts.

    Each document's ids are followed by ``end_id``. A null text has no ids of
    its own; repeated document ids are all written; rows without an id are
    written first, as -1. An empty table gives a folder without parts.

    Each task encodes one range of documents and appends their ids to its part's
    files as it goes. The files get their final names when they are complete,
    so a lost or repeated task leaves no partial part.
    """
    spark = docs.sparkSession
    folder = _uri(folder)

    from tokenizers import Tokenizer

    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    width = 2 if size <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        enc, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, draft = f"{path}/part-{part:05d}", f"{path}/draft-{uuid.uuid4().hex}"
        ids, ends = [], [0]
        with store.open_output_stream(f"{draft}.tokens") as out:
            for batch in batches:
                ids += batch.column(0).to_pylist()
                for tokens in enc.encode(batch.column(1).to_pylist()):
                    out.write(np.frombuffer(tokens + end, "<u4").astype(f"<u{width}").tobytes())
                    ends.append(ends[-1] + len(tokens) // 4 + 1)
        for kind, values in (("offsets", ends), ("docs", ids)):
            with store.open_output_stream(f"{draft}.{kind}") as out:
                out.write(np.array(values, "<i8").tobytes())
        for kind in ("tokens", "offsets", "docs"):
            store.move(f"{draft}.{kind}", f"{name}.{kind}")
        if ids:
            row = {"part": part, "docs": len(ids), "ids": ends[-1], "width": width}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", "int32"), ("docs", "int64"), ("ids", "int64"), ("width", "int32")]))

    ordered = (
        docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    ordered.mapInArrow(write, _PARTS).write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder}/written").withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    parts.write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: ``id``, ``start`` (ids of all documents before it) and ``ids`` (uint32 bytes)."""
    folder = _uri(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"part-{row['part']:05d}"
                tokens = _read_array(folder, f"{name}.tokens", f"<u{row['width']}")
                offsets = _read_array(folder, f"{name}.offsets", "<i8")
                ids = _read_array(folder, f"{name}.docs", "<i8")
                for k in range(0, len(ids), 1000):
                    ends = offsets[k : k + 1001]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": pa.array(np.asarray(ids[k : k + 1000])),
                            "start": pa.array(row["base"] + np.asarray(ends[:-1])),
                            "ids": pa.array(
                                [tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)],
                                pa.binary(),
                            ),
                        }
                    )

    parts = spark.read.parquet(f"{folder}/parts")
    # One task for each part: the table is tiny, the files it names are not.
    return parts.repartitionByRange(max(1, parts.count()), "part").mapInArrow(read, "id long, start long, ids binary")
