"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are cut into words by the tokenizer's split pattern. Each block of texts
lists its distinct words, and notes for every text which of them stand at its
positions. The lists are shuffled by word, so all blocks' copies of a word
meet in one task, which encodes it once; the ids go back to the blocks, and
each text is put together again by position. A word that fills a third of the
corpus still reaches the shuffle only once for each block.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabularies cut a text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_TEXTS = 2500
#: Texts that are put together at a time, and words whose ids a task remembers.
OUTPUT_TEXTS = 250
KNOWN_WORDS = 300_000

IDS = "doc_id long, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes of a rank file, with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(items: list[bytes]) -> bytes:
    sizes = np.array([len(items), *map(len, items)], "<u4").tobytes()
    return zstandard.compress(sizes + b"".join(items), 1)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    ends = np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int64) + 4 * (count + 1)
    starts = [4 * (count + 1), *ends[:-1].tolist()]
    return [data[a:b] for a, b in zip(starts, ends.tolist(), strict=False)]


def _blocks(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[tuple]:
    """For each block of texts: its key, document ids, words by group, and each text's word numbers."""
    import regex
    import xxhash

    split = regex.compile(SPLIT_PATTERN).findall
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK_TEXTS):
            part = batch.slice(k, BLOCK_TEXTS)
            first_seen: dict[str, int] = {}
            number = first_seen.setdefault
            texts = [
                np.array([number(w, len(first_seen)) for w in split(text or "")], np.int64)
                for text in part.column(1).to_pylist()
            ]
            words = [w.encode() for w in first_seen]
            group = np.array([xxhash.xxh3_64_intdigest(w) % groups for w in words], np.int64)
            order = np.argsort(group, kind="stable")
            place = np.empty(len(words), "<u4")
            place[order] = np.arange(len(words))
            ends = np.searchsorted(group[order], np.arange(groups + 1))
            by_group = [[words[i] for i in order[a:b]] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            # The key follows from the words, so a task that runs again names its blocks alike.
            key = xxhash.xxh3_64_intdigest(b"\n".join(words)) >> 1
            yield key, part.column(0), by_group, [place[t] for t in texts]


def _with_ids(doc_ids: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def encode_by_word(
    docs: DataFrame, ranks_path: str, finish: Callable[[list[int | None], list[bytes]], pa.RecordBatch] = _with_ids, schema: str = IDS
) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) for every text.

    Special tokens in a text are ordinary text. A null or empty text has no
    ids; repeated rows are encoded like any other. ``docs`` is read twice and
    must give the same rows in the same order, as files do.

    ``finish`` makes rows of ``schema`` from some texts' ids and ids alone. It
    runs where texts are put together: each further Python step of Spark's would
    be another process for every core.
    """
    spark = docs.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, by_group, _ in _blocks(batches, groups):
            filled = [(g, _pack(words)) for g, words in enumerate(by_group) if words]
            if filled:
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([key] * len(filled), pa.int64()),
                        "word_group": pa.array([g for g, _ in filled], pa.int32()),
                        "words": pa.array([w for _, w in filled], pa.binary()),
                    }
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = read_ranks(ranks_path)
        tokenizer = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            packed = []
            for words in map(_unpack, batch.column(2).to_pylist()):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for w in words:
                    if w not in known:
                        known[w] = np.array(tokenizer.encode_ordinary(w.decode()), "<u4").tobytes()
                packed.append(_pack([known[w] for w in words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.nulls(len(packed), pa.int64()), pa.array(packed, pa.binary())],
                ["block", "word_group", "doc_id", "data"],
            )

    def place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, doc_ids, _, texts in _blocks(batches, groups):
            data = [zstandard.compress(t.tobytes(), 1) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([key] * len(data), pa.int64()), pa.array([groups] * len(data), pa.int32()),
                    doc_ids, pa.array(data, pa.binary()),
                ],
                ["block", "word_group", "doc_id", "data"],
            )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last_group, ids = None, -1, []
        doc_ids, encoded = [], []
        for batch in batches:
            for key, group, doc_id, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != block:
                    block, last_group, ids = key, -1, []
                if group < groups:
                    if group != last_group:  # blocks with the same words have the same lists
                        ids += _unpack(data)
                    last_group = group
                    continue
                places = np.frombuffer(zstandard.decompress(data), "<u4").tolist()
                doc_ids.append(doc_id)
                encoded.append(b"".join([ids[p] for p in places]))
                if len(doc_ids) == OUTPUT_TEXTS:
                    yield finish(doc_ids, encoded)
                    doc_ids, encoded = [], []
        if doc_ids:
            yield finish(doc_ids, encoded)

    packed = "block long, word_group int, doc_id long, data binary"
    words = rows.mapInArrow(list_words, "block long, word_group int, words binary")
    encoded = words.repartition("word_group").mapInArrow(encode, packed)
    together = encoded.unionByName(rows.mapInArrow(place_words, packed))
    ordered = together.repartition("block").sortWithinPartitions("block", "word_group")
    return ordered.mapInArrow(reassemble, schema)


class TokenBytes:
    """The bytes of token ids, from a table that is read when first needed."""

    def __init__(self, ranks_path: str):
        self._path = ranks_path
        self._table: dict[int, bytes] = {}

    def decode(self, ids: bytes) -> bytes:
        if not self._table:
            self._table = {rank: token for token, rank in read_ranks(self._path).items()}
        return b"".join([self._table[i] for i in np.frombuffer(ids, "<u4").tolist()])


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``bytes``: the token bytes of all ids in a row."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(ranks_path)
        for batch in batches:
            texts = [tokens.decode(b) for b in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, bytes binary")
