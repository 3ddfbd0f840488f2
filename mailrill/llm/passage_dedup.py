"""Removing passages that repeat across or within documents.

Two kinds of spans are hashed and joined over the whole corpus: every run of a
few consecutive sentences, and windows of a fixed number of words that start at
anchors. Anchors are chosen by the words around them alone, so a passage has
the same ones wherever it stands, in mid-sentence or without punctuation, and
one of over 50 words always holds a whole window. The first occurrence of each
span stays, and every word that any later occurrence covers is removed. Spans
overlap, so a repeated passage goes up to less than ``ANCHOR_WORDS`` words at
an end that is not the end of a sentence. A passage that a third of all
documents share is counted before the shuffle and never held in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrill.session import new_run_dir

SPAN_SENTENCES = 3
#: Shorter spans are common phrases, such as a greeting and a signature; further sentences lengthen them.
MIN_SPAN_WORDS = 12
#: Words in a window; with the next constant, a passage of 50 words holds a whole one.
WINDOW_WORDS = 40
#: Of so many words in a row, at least one is an anchor.
ANCHOR_WORDS = 10

_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+|\n+|$)\s*")
_WORD = re.compile(r"\S+")
_PLACE = np.uint64((1 << 32) - 1)


def sentences(text: str | None) -> list[str]:
    """``text`` cut after each sentence or line; joined again they give ``text``."""
    return [s for s in _SENTENCE.findall(text or "") if s]


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """Places of the words with the smallest hash among ``ANCHOR_WORDS`` in a row, the last of equal ones."""
    size = max(0, len(hashes) - ANCHOR_WORDS + 1)
    keys = (hashes & ~_PLACE) | (_PLACE - np.arange(len(hashes), dtype=np.uint64))
    least = np.minimum.reduce([keys[k : k + size] for k in range(ANCHOR_WORDS)]) if size else keys[:0]
    return np.unique(_PLACE - (least & _PLACE)).astype(np.int64)


def _spans(text: str | None) -> Iterator[tuple[int | None, int, int]]:
    """Hash, first word and end of every span; white space and the case of letters do not matter.

    Stretches that repeat an earlier place of the same text have no hash.
    """
    plain = [s.lower().split() for s in sentences(text)]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for s in plain for w in s], np.uint64)
    at = np.cumsum([0, *map(len, plain)])
    first = np.arange(len(plain))
    last = np.maximum(first + SPAN_SENTENCES, np.searchsorted(at, at[:-1] + MIN_SPAN_WORDS))
    whole = last <= len(plain)
    # Fewer sentences will do if they are as long as a window.
    long = np.searchsorted(at, at[:-1] + WINDOW_WORDS)
    few = (long < last) & (long <= len(plain))
    starts = np.union1d(_anchors(hashes), at[:-1][long == first + 1])
    starts = starts[starts + WINDOW_WORDS <= len(hashes)]
    begins = np.concatenate([at[first[whole]], at[first[few]], starts])
    ends = np.concatenate([at[last[whole]], at[long[few]], starts + WINDOW_WORDS])

    data, seen, again = hashes.tobytes(), {}, []
    for start, end in sorted(set(zip(begins.tolist(), ends.tolist(), strict=True))):
        span = xxhash.xxh3_64_intdigest(data[8 * start : 8 * end]) - (1 << 63)
        if span not in seen:
            seen[span] = end
            yield span, start, end
        elif end > seen[span]:
            again.append((max(start, seen[span]), end))  # the first place stays whole
    for start, end in _merged(again):
        if end - start >= MIN_SPAN_WORDS:  # less is the end of an overlap, such as one word said twice
            yield None, start, end


def _merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _word_starts(text: str) -> list[int]:
    """Where each word begins, the first with the white space before it, and the end of ``text``."""
    starts, at = [], 0
    for sentence in sentences(text):
        starts += [at + m.start() for m in _WORD.finditer(sentence)]
        at += len(sentence)
    return [0, *starts[1:], at]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, and the ``removed`` stretches (start, end in code points) of every row.

    The first occurrence is the one in the document with the smallest
    ``doc_id``, at its earliest place. Texts without repeats, null texts and
    rows without an id come back as they are. Rows that share an id count as
    one document and lose the same words.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "passage-dedup")
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                rows = [
                    (span, doc_id, start, end)
                    for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True)
                    for span, start, end in _spans(text)
                ]
                kinds = {"span": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds)
                )

    spans = texts.filter("doc_id IS NOT NULL").mapInArrow(hash_spans, "span long, doc_id long, start int, end int")
    spans.write.option("compression", "zstd").parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    repeated = spans.filter("span IS NOT NULL").groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = spans.join(repeated.filter("first != last").select("span", "first"), "span").filter("doc_id != first")
    place = ["doc_id", "start", "end"]
    later.select(place).unionByName(spans.filter("span IS NULL").select(place)).distinct().write.parquet(f"{folder}/later")
    # At most a few entries for each sentence or anchor of a document.
    covered = spark.read.parquet(f"{folder}/later").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            kept_texts, removed = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                starts = _word_starts(text) if text and spans else [0]
                kept, out, at = [], [], 0
                for first, end in _merged([(s["start"], s["end"]) for s in spans or ()]):
                    # Rows that share an id can differ in length.
                    start, end = (starts[min(k, len(starts) - 1)] for k in (first, end))
                    if start < end:
                        kept.append(text[at:start])
                        out.append({"start": start, "end": end})
                        at = end
                kept_texts.append("".join([*kept, text[at:]]) if out else text)
                removed.append(out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept_texts, pa.string()), pa.array(removed, pa.list_(stretch))],
                ["doc_id", "text", "removed"],
            )

    return texts.join(covered, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, removed array<struct<start: int, end: int>>"
    )
