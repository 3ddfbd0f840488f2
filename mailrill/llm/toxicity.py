"""Toxicity scores from weak supervision.

Many weak voters each look for one sign of abuse: a word stem from a lexicon,
part given here and part mined from labelled documents, or a pattern such as a
direct insult or shouting. A generative label model estimates how often each
voter fires on toxic and on clean documents, and how strongly voters repeat
each other, and turns their votes into posterior labels. A linear classifier
is then trained on those posteriors and scores every document.

Only the model is learned on a bounded sample; scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model learns from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 20_000
#: Stems that vote, the most telling first.
MAX_STEMS = 150
STEM_LENGTHS = (3, 4, 5, 6)
#: Standard errors by which a stem must be more frequent in toxic documents.
MIN_DEVIATION = 5.0

#: Common insults, the part of the lexicon that needs no labels.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "coward", "disgusting", "dumb", "filth", "fool", "idiot", "imbecile",
    "liar", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
PATTERNS = (
    re.compile(r"\b(you|you're|they|he|she) (are |is |'re )?(all |such |just )?(an? )?(" + "|".join(INSULTS) + r")\b", re.I),
    re.compile(r"\b(shut up|go away|hate you|get lost|drop dead)\b", re.I),
    re.compile(r"(\b[A-Z]{4,}\b\W+){4,}"),
)
#: A voter's count enters the classifier as one feature for each level that it reaches.
LEVELS = (1, 2, 4)

_WORD = re.compile(r"[^\W\d_]+")


def _stems(text: str) -> set[str]:
    return {w[:n] for w in set(_WORD.findall(text.lower())) for n in STEM_LENGTHS if len(w) >= n}


class _Voters:
    """Counts how often each voter fires in a text: stems at the start of words, then the patterns."""

    def __init__(self, stems: list[str]):
        import ahocorasick

        self._stems = ahocorasick.Automaton()
        for k, stem in enumerate(stems):
            self._stems.add_word(stem, (k, len(stem)))
        self._stems.make_automaton()
        self._first_pattern = len(stems)

    def count(self, text: str | None) -> dict[int, int]:
        if not text:
            return {}
        low, counts = text.lower(), Counter()
        for end, (k, size) in self._stems.iter(low):
            start = end - size + 1
            if not start or not low[start - 1].isalpha():
                counts[k] += 1
        for k, pattern in enumerate(PATTERNS, self._first_pattern):
            if n := sum(1 for _ in pattern.finditer(text)):
                counts[k] = n
        return counts


@dataclass
class ToxicityModel:
    """Stems in voting order, a weight for each voter and level, and the intercept."""

    stems: list[str]
    weights: np.ndarray
    intercept: float


def mine_stems(sample: DataFrame) -> list[str]:
    """Word stems that are much more frequent in the toxic documents of ``sample`` (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[toxic].update(_stems(text))
            stems = list(seen[1])  # a stem of clean documents alone cannot be a sign
            clean = list(seen[0].keys() - seen[1].keys())
            yield pa.RecordBatch.from_pydict(
                {
                    "stem": stems + clean,
                    "toxic": pa.array([seen[1][s] for s in stems] + [0] * len(clean), pa.int64()),
                    "clean": pa.array([seen[0][s] for s in stems + clean], pa.int64()),
                }
            )

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return []
    counts = sample.select("text", "toxic").mapInArrow(count, "stem string, toxic long, clean long")
    p1, p0 = F.col("toxic") / n1, F.col("clean") / n0
    p = (F.col("toxic") + F.col("clean")) / (n1 + n0)
    deviation = (p1 - p0) / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n0) + 1e-12)
    best = (
        counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= 3)
        .select("stem", deviation.alias("deviation"))
        .filter(F.col("deviation") >= MIN_DEVIATION)
        .orderBy(F.desc("deviation"), "stem")
        .limit(20 * MAX_STEMS)
    )
    scores = {r["stem"]: r["deviation"] for r in best.collect()}
    # A longer stem is worth a vote of its own only if it tells more than the shorter one it contains.
    told = [s for s in scores if all(scores[s] > 1.02 * scores.get(s[:n], 0) for n in range(min(STEM_LENGTHS), len(s)))]
    return told[:MAX_STEMS]


def posterior_labels(fired: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each document is toxic, from its votes and its (possibly wrong) label.

    ``fired`` is documents x voters. Expectation maximisation over the rates
    at which voters, the label among them, fire on toxic and clean documents.
    Voters that still correlate once the class is known share one vote.
    """
    votes = np.column_stack([labels, fired]).astype(float)
    posterior = labels * 0.96 + 0.02
    for _ in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        on_toxic = (posterior @ votes + 0.5) / (toxic + 1)
        on_clean = ((1 - posterior) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        share = 1 / np.where(correlation > 0.1, correlation, 0).sum(axis=0).clip(1)
        share[0] = 1
        odds = np.log((toxic + 1) / (clean + 1)) + votes @ (share * np.log(on_toxic / on_clean))
        odds += (1 - votes) @ (share * np.log((1 - on_toxic) / (1 - on_clean)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _fit(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Logistic regression with soft targets by Newton's method; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        w += np.linalg.solve(hessian, x.T @ (target - p) - ridge * w)
    return w


def _count_votes(docs: DataFrame, stems: list[str]) -> list[tuple[int, dict[int, int]]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = _Voters(stems)
        for batch in batches:
            counts = [list(voters.count(t).items()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(counts, pa.map_(pa.int32(), pa.int32()))], ["toxic", "votes"]
            )

    rows = docs.select("text", "toxic").mapInArrow(count, "toxic int, votes map<int, int>").collect()
    return [(r["toxic"], r["votes"]) for r in rows]


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learns from at most ``sample_documents`` of the ``labels`` (doc_id, toxic 0 or 1).

    Labels that are null or belong to no document are passed over. Without
    both toxic and clean examples the given lexicon alone decides.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    stems = mine_stems(sample)
    stems += [w for w in INSULTS if not any(w.startswith(s) for s in stems)]
    width = len(stems) + len(PATTERNS)
    rows = _count_votes(sample, stems)
    target = np.array([toxic for toxic, _ in rows])
    if len(set(target.tolist())) < 2:
        weights = np.zeros((width, len(LEVELS)))
        weights[:, 0], weights[:, 1] = 1.5, 1.5
        return ToxicityModel(stems, weights, -2.5)
    reached = np.zeros((len(rows), width, len(LEVELS)), np.float32)
    for k, (_, votes) in enumerate(rows):
        for voter, n in votes.items():
            reached[k, voter] = [n >= level for level in LEVELS]
    posterior = posterior_labels(reached[:, :, 0], target)
    w = _fit(reached.reshape(len(rows), -1), posterior)
    return ToxicityModel(stems, w[:-1].reshape(width, len(LEVELS)), float(w[-1]))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The score of a text, from 0 to 1; higher means more likely toxic.

    A null or empty text gets the score of one in which no voter fires.
    """
    gained = np.cumsum(model.weights, axis=1)
    reach = [sum(n >= level for level in LEVELS) - 1 for n in range(LEVELS[-1] + 1)]

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = _Voters(model.stems)
        for texts in batches:
            odds = [
                model.intercept + sum(gained[k, reach[min(n, LEVELS[-1])]] for k, n in voters.count(t).items()) for t in texts
            ]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))))

    return scores(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (see :func:`toxicity_of`) for every row of ``docs``, repeated ones too. Reads the text alone."""
    return docs.select(F.col("doc_id").cast("long"), toxicity_of(F.col("text"), model).alias("score"))
