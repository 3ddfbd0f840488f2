"""Quality rules that compare a document with the usual text of its language.

Two histograms describe a document: its characters by class, and its most
common function words. The reference of a language is the mean histogram of
the documents in it, each counting once whatever its length. A document far
from its reference, by Jensen-Shannon distance, is not running text of that
language: a table, a symbol dump, a word list. Documents too short for a
histogram to mean anything are judged by the base rules alone.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.session import new_run_dir

#: The function words that the word histogram counts, by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}

#: Character classes besides spaces and small letters, as sets for a regular expression.
#: Symbols are counted by the base rules too.
SYMBOLS = r"#*$%&|<>"
CHARACTER_CLASSES = ["A-Z", "0-9", r"\n\t\r", r".,;:!?'\"()-", r"\x{80}-\x{10FFFF}", SYMBOLS]

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Histograms of shorter texts say little.
MIN_HISTOGRAM_CHARACTERS = 200
MIN_HISTOGRAM_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.8

_RUN = 5


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t\n\x0B\f\r]+"))


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in a run of five words that occurs twice or more.

    Runs are compared by 64-bit hashes. Only documents that repeat a run sort
    theirs, keep those equal to a neighbour, and add up the words they cover.
    """
    size = F.size("words")
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    runs = F.transform(
        F.sequence(F.lit(0), size - _RUN), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(_RUN)])
    )
    rows = rows.withColumn("runs", F.when(size >= _RUN, runs))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))
    rows = rows.withColumn("placed", F.when(repeats, F.sort_array(placed)))
    equal = F.filter(
        "placed",
        lambda x, i: (x["run"] == F.get("placed", i - 1)["run"]) | (x["run"] == F.get("placed", i + 1)["run"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(equal, lambda x: x["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda s, at: F.struct(
            (at + _RUN).alias("end"), (s["words"] + at + _RUN - F.greatest(s["end"], at)).alias("words")
        ),
        lambda s: s["words"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "runs", "placed")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1.0)))


def _js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms (0: equal, 1: nothing in common, or one of them empty)."""

    def half(a: Column, b: Column) -> Column:
        terms = F.zip_with(a, b, lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0))
        return F.aggregate(terms, F.lit(0.0), lambda s, t: s + t)

    empty = F.forall(p, lambda x: x == 0)
    return F.when(empty, 1.0).otherwise(F.sqrt(F.greatest(F.lit(0.0), (half(p, q) + half(q, p)) / 2)))


def describe_texts(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text: one row per row of ``docs``."""
    lists = F.create_map(*[c for k, v in COMMON_WORDS.items() for c in (F.lit(k), F.array(*map(F.lit, v)))])
    known = F.col("lang").isin(*COMMON_WORDS)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.when(known, F.col("lang")).otherwise("").alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumn("words", _words(F.col("text")))
    rows = _with_repeated_words(rows)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    # Most characters are spaces or small letters, so the other classes are counted in what these leave.
    spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit("")))
    rows = rows.withColumn("spaces", spaces).withColumn("rest", F.regexp_replace("text", "[ a-z]+", ""))
    small = F.length("text") - F.length("rest") - F.col("spaces")
    others = [F.length(F.regexp_replace("rest", f"[^{c}]+", "")) for c in CHARACTER_CLASSES]
    rows = rows.select(
        "doc_id", "lang", "text", "n_repeat_words", lines.alias("lines"),
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.array("spaces", small, *others).cast("array<double>").alias("characters"),
        F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), r"[^\p{L}]+", "  "), F.lit(" ")).alias("spaced"),
    )

    def times(word: Column) -> Column:
        found = F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))
        return (found / (F.octet_length(word) + 2)).cast("double")

    common = F.transform(F.element_at(lists, F.col("lang")), times)
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars",
        F.element_at("characters", -1).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        _shares(F.col("characters")).alias("characters"), F.length("text").alias("n_characters"),
        common.alias("common"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Which documents are running text, with the counts behind the verdict.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too
    few words, or too many of them repeated), ``kept``, and the distances
    ``character_distance`` and ``word_distance`` (null where the text is too
    short or no reference exists). A null text has no words and fails the
    base rules. Languages without a word list share one reference of
    characters.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "quality-rules")
    describe_texts(docs).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    long_enough = ~F.col("base_failed") & (F.col("n_characters") >= MIN_HISTOGRAM_CHARACTERS)
    rows = rows.withColumn("measured", long_enough).withColumn(
        "common", F.when(long_enough & (F.col("n_words") >= MIN_HISTOGRAM_WORDS), _shares(F.col("common")))
    )

    def mean(column: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.avg(F.get(column, F.lit(k))), F.lit(0.0)) for k in range(size)])

    # One row for each language that has a word list, and one for all others.
    references = rows.filter("measured").groupBy("lang").agg(
        mean("characters", len(CHARACTER_CLASSES) + 2).alias("usual_characters"), mean("common", 10).alias("usual_common")
    )
    rows = rows.join(F.broadcast(references), "lang", "left").select(
        "*",
        F.when(F.col("measured"), _js_distance(F.col("characters"), F.col("usual_characters"))).alias("character_distance"),
        F.when(F.col("common").isNotNull(), _js_distance(F.col("common"), F.col("usual_common"))).alias("word_distance"),
    )
    near = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE
    )
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "character_distance", "word_distance",
    )
