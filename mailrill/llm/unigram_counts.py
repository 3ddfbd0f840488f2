"""Token counts under a unigram vocabulary, without building the tokens.

An automaton finds every vocabulary piece at every position of a text, and
dynamic programming keeps, for each position, only the best score of a
segmentation that ends there and its number of pieces. Characters that no
piece covers count as one unknown piece each run, as the tokenizer has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrill.llm.tokens import MAX_WORD_LENGTH

#: What an unknown character scores below the vocabulary's lowest score.
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model file with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = [i for i in range(model.vocab_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in kept]


class PieceCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self._pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        """Best segmentation of ``word``; of equal scores the one whose last piece starts first wins."""
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for end, found in self._pieces.iter(word):
            ending[end + 1].append(found)
        # score, pieces, and whether the last piece is unknown: neighbouring unknown characters are one piece
        best: list[tuple[float, int, bool]] = [(0.0, 0, False)]
        for end in range(1, size + 1):
            top = None
            for length, score in sorted(ending[end], reverse=True):
                before = best[end - length]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if not any(length == 1 for length, _ in ending[end]):
                before = best[end - 1]
                if top is None or before[0] + self._unknown > top[0]:
                    top = (before[0] + self._unknown, before[1] + (not before[2]), True)
            best.append(top)
        return best[size][1]

    def count(self, text: str | None) -> int:
        """Pieces of ``text``, each word with its leading space written as the vocabulary writes it."""
        if not text:
            return 0
        total, known = 0, self._known
        written = text.replace("▁", " ")
        for word in written.removeprefix(" ").split(" "):
            count = known.get(word)
            if count is None:
                count = self._count_word("▁" + word)
                if len(known) > 400_000:
                    known.clear()
                if len(word) <= MAX_WORD_LENGTH:
                    known[word] = count
            total += count
        return total


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``docs``; a null or empty text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for batch in batches:
            counts = [counter.count(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")
