"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from mailrill.llm.spelling import count_words, group_variants


def are_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if are_near(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def found(spark, counts: dict[str, int]) -> set[tuple]:
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {tuple(r) for r in rows}


def test_random_words_of_few_letters(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(250)}
    counts = {w: rng.choice([1, 1, 2, 3, 4, 9, 20]) for w in sorted(words)}
    assert found(spark, counts) == expected(counts)


def test_long_words_chains_ties_and_letters_beyond_16_bits(spark):
    long = "ab" * 1500
    counts = {
        long: 9, long[:700] + long[701:]: 2, long[:-1] + "c": 1, long[:-2]: 1,  # the last lacks two letters of the first
        "house": 64, "hose": 20, "hoses": 5, "noses": 2, "nosesy": 1,
        "tie": 1, "pie": 2, "die": 2, "\U0001f600ab": 3, "\U0001f600\U0001f601ab": 7, "aaaa": 5, "aaa": 2,
    }
    rows = found(spark, counts)
    assert rows == expected(counts)
    assert {r[0]: r[2] for r in rows}["nosesy"] == "house"


def test_no_words_and_rows_without_values(spark):
    words = spark.createDataFrame([(None, 3), ("alone", None), ("word", 2)], "word string, n long")
    assert [tuple(r) for r in group_variants(words).collect()] == [("word", None, "word", 2, 0, None)]
    assert group_variants(words.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(make_docs):
    text = "Straße straße ÉTÉ-words words! WORDS \U0001f600 abcd " + "many " * 30_000 + "words"
    docs = make_docs([(1, text), (2, None), (3, ""), (4, "words once"), (4, "words once"), (None, "straße")])
    expected_counts = Counter({"words": 6, "straße": 3})
    assert dict(count_words(docs).collect()) == expected_counts
