"""Grouping the spelling variants of a corpus's words.

Two words are near if one code point inserted, deleted or replaced turns one
into the other. They are found without comparing words:

1. Every beginning of a word is a node of a forward trie, and every ending one
   of a reversed trie. The nodes of both are numbered.
2. A word names the pair of nodes on both sides of each of its letters, with
   that letter skipped, and the pair on both sides of each place between
   letters, where one could be inserted. These pairs of integers are the dictionary.
3. Words that skip a letter at the same pair differ in that letter alone. A
   word that has the pair at a place between letters is the others without theirs.
   So each pair tells at once how many near words its members have and which
   of them is the most frequent; pairs of words are never listed.

Of the words at one pair, each has another letter in the gap, so their number
is bounded by the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailrill.operators.util import with_sequential_ids
from mailrill.session import new_run_dir

#: Latin letters, and the two signs between them that the range includes.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
#: A variant's form is at least so many times as frequent.
MIN_RATIO = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of enough letters and occurrences.

    Null and empty texts have no words; repeated rows count each time.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD_PATTERN), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _gaps(words: DataFrame) -> DataFrame:
    """A row for each letter of each word and for each place between letters, with what stands before and after.

    Both are digests of 96 bits, so a word of many thousand letters takes no more
    room than its number of letters. Of equal letters in a row only the ``last`` counts
    as deleted, because deleting any of them gives the same word.
    """
    places = F.expr(
        """transform(sequence(0, 2 * length(word)), k -> struct(
            unhex(left(md5(left(word, k div 2)), 24)) AS head,
            unhex(left(md5(substring(word, (k + 1) div 2 + 1)), 24)) AS tail,
            k % 2 = 0 AS whole,
            k % 2 = 1 AND substring(word, k div 2 + 1, 1) != substring(word, k div 2 + 2, 1) AS last))"""
    )
    return words.select("word", "n", F.inline(places))


def _with_node_numbers(gaps: DataFrame, nodes_of: DataFrame, side: str, folder: str) -> DataFrame:
    """``gaps`` with the number of the trie node in place of the digest in column ``side``.

    A node that one word has alone gets no number, and gaps beside it go: no other word can have the same pair.
    """
    shared = nodes_of.filter("whole").groupBy(side).agg(F.count(F.lit(1)).alias("words")).filter("words > 1")
    shared.select(side).write.parquet(f"{folder}/{side}s")
    nodes = with_sequential_ids(gaps.sparkSession.read.parquet(f"{folder}/{side}s"), 0, "node")
    return gaps.join(nodes, side).drop(side).withColumnRenamed("node", side)


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word``, ``n_near`` and ``best``, the near word (as ``less``, its negative count, and ``word``) that comes first."""
    places = _gaps(words)
    gaps = _with_node_numbers(_with_node_numbers(places, places, "head", folder), places, "tail", folder)
    pair = Window.partitionBy("head", "tail")
    me = F.struct((-F.col("n")).alias("less"), "word")
    whole, last = F.col("whole"), F.col("last")
    seen = gaps.select(
        "word", "whole", "last", me.alias("me"),
        F.count_if(~whole).over(pair).alias("others"), F.min(F.when(~whole, me)).over(pair).alias("best_other"),
        F.count_if(last).over(pair).alias("longer"), F.min(F.when(last, me)).over(pair).alias("best_longer"),
        F.min(F.when(whole, me)).over(pair).alias("shorter"),
    )
    shorter = F.when(last, F.col("shorter"))
    # The best word of a pair sees none there, as no other can be its form.
    other = F.when(F.col("best_other") != F.col("me"), F.col("best_other"))
    return (
        seen.select(
            "word",
            F.when(whole, F.col("longer")).otherwise(F.col("others") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
            F.when(whole, F.col("best_longer")).otherwise(F.least(other, shorter)).alias("best"),
        )
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the last of its forms. Each step doubles how far the words see."""
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/roots-0")
    step, moved = 0, True
    while moved:
        roots = spark.read.parquet(f"{folder}/roots-{step}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/roots-{step}")
        moved = not spark.read.parquet(f"{folder}/roots-{step}").filter("moved").isEmpty()
    return spark.read.parquet(f"{folder}/roots-{step}").select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """Each word's more frequent spelling, for ``words`` (word, n) with every word once.

    One row per word: ``word``, ``form`` (its near word of largest ``n``, the
    first in code-point order of equal ones, if it is ``MIN_RATIO`` times as
    frequent; else null), ``root`` (where following the forms ends; the word
    itself without a form), ``n``, ``n_near`` (all its near words) and
    ``form_n``. Rows without a word or a count are left out; an empty table gives none.
    """
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    words.select("word", F.col("n").cast("long")).dropna().write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    found = -F.col("best.less") >= MIN_RATIO * F.col("n")
    words.join(near_words(words, folder), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(found, F.col("best.word")).alias("form"), F.when(found, -F.col("best.less")).alias("form_n")
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.filter("form IS NOT NULL"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
