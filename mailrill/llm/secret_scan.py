"""Finding secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to a password, secret, token or API key, cloud
access keys, and long hexadecimal strings. Beyond those, a window slides over
every candidate string and keeps its Shannon entropy up to date from running
character counts; the threshold depends on the string's character class.
Identifiers and placeholders that merely look random are on an allow-list; what
stands beside them in the same string is scanned. Strings without digits are
mostly words and count as random only if they also mix upper and lower case evenly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGNED_LENGTH = 8
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Bits per character from which a window of each class counts as random, the narrowest class first.
_CLASSES = (
    (re.compile(r"[0-9]+"), None),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.6),
    (re.compile(r".+"), 3.8),
)
#: Parts of strings that are allowed: a documented example key, UUIDs, dates in names, and words that mark example values.
_ALLOWED = re.compile(
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
    r"|\d{4}-\d{2}-\d{2}|example|sample|placeholder|changeme",
    re.IGNORECASE,
)
_NO_DIGITS = re.compile(r"[^0-9]+")
#: Bits per character from which a window of a string without digits counts as random, and the least capitals and small letters in it.
_LETTERS_THRESHOLD, _LETTERS_OF_A_CASE = 3.7, 6
_WEIGHT = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def _mixes_cases(window: str) -> bool:
    return min(sum(map(str.isupper, window)), sum(map(str.islower, window))) >= _LETTERS_OF_A_CASE


def _candidates(text: str) -> Iterator[tuple[int, str]]:
    """Start and characters of every string to scan, without its allowed parts."""
    for match in _CANDIDATE.finditer(text):
        at = match.start()
        for allowed in _ALLOWED.finditer(match[0]):
            yield at, text[at : match.start() + allowed.start()]
            at = match.start() + allowed.end()
        yield at, text[at : match.end()]


def random_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of ``text`` covered by windows of high entropy."""
    for first, word in _candidates(text):
        if len(word) < WINDOW:
            continue
        letters = _NO_DIGITS.fullmatch(word) is not None
        if letters and not _mixes_cases(word):
            continue
        threshold = _LETTERS_THRESHOLD if letters else next(t for pattern, t in _CLASSES if pattern.fullmatch(word))
        if threshold is None:
            continue
        most = (log2(WINDOW) - threshold) * WINDOW  # entropy = log2(W) - sum(n log2 n) / W
        counts: dict[str, int] = {}
        weight, start, end = 0.0, None, 0
        for k, char in enumerate(word):
            n = counts.get(char, 0)
            counts[char] = n + 1
            weight += _WEIGHT[n + 1] - _WEIGHT[n]
            if k >= WINDOW - 1:
                if weight <= most and (not letters or _mixes_cases(word[k - WINDOW + 1 : k + 1])):
                    if start is not None and k - WINDOW + 1 > end:
                        yield first + start, first + end
                        start = None
                    start = k - WINDOW + 1 if start is None else start
                    end = k + 1
                gone = word[k - WINDOW + 1]
                n = counts[gone]
                counts[gone] = n - 1
                weight -= _WEIGHT[n] - _WEIGHT[n - 1]
        if start is not None:
            yield first + start, first + end


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every secret, in that order; positions count code points."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += [(start, 3, end) for start, end in random_spans(text)]
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; by start, then kind) for every row of ``docs``.

    Starts and ends count code points, ends exclusive. Spans of different
    kinds may overlap. A null or empty text has an empty list; repeated rows
    are scanned like any other.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in secret_spans(text)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def without_secrets(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with ``mark`` in place of each secret; overlapping spans give one mark."""
    parts, done = [], 0
    for start, _, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; null texts stay null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(without_secrets, na_action="ignore")

    return docs.withColumn("text", redact("text"))
