"""Cleans a corpus and packs it for training, stage by stage.

Every stage takes ``(spark, docs, tables)``, with ``docs`` as read from Parquet
files, and returns a DataFrame that is written as Parquet and read again for
the next one. Stages decide on rows, not on ids, which may repeat or be null. ``tables`` is the folder
with the labels that the toxicity model learns from. All stages but the last
return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.llm.exact_dedup import find_exact_copies
from mailrill.llm.near_dedup import find_near_copies
from mailrill.llm.packing import pack_documents
from mailrill.llm.queries import PACKING_END_ID, documents, held_out
from mailrill.llm.secret_scan import redact_secrets
from mailrill.llm.tokens import tokenizer_file
from mailrill.llm.toxicity import learn_toxicity, toxicity_of
from mailrill.session import configure, new_run_dir
from mailrill.sources.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``: a number of its own for each row, the same whenever the files are read."""
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    firsts = docs.sparkSession.createDataFrame([(f, k << 40) for k, f in enumerate(files)], "_file string, _first long")
    return placed.join(F.broadcast(firsts), "_file").select(*docs.columns, (F.col("_first") + F.col("_index")).alias("_row"))


def _by_row(numbered: DataFrame) -> DataFrame:
    """The same rows with their number as ``doc_id``."""
    return numbered.withColumn("doc_id", F.col("_row")).drop("_row")


def _only(numbered: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose number is among ``chosen``."""
    return numbered.join(chosen.select("_row"), "_row", "left_semi").drop("_row")


def _one_of_each(numbered: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """The ``best`` row, a struct with ``_row``, of each ``part`` of ``groups`` (_row, part)."""
    chosen = numbered.select("_row", "doc_id").join(groups, "_row").groupBy("part").agg(best.alias("best"))
    return _only(numbered, chosen.select("best._row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are more likely clean than toxic, those without text among them."""
    labels = configure(spark).read.parquet(table_path(tables, "labels")).filter(~held_out(F.col("doc_id")))
    return docs.filter(toxicity_of(F.col("text"), learn_toxicity(docs, labels)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    rows = _numbered(docs)
    groups = find_exact_copies(_by_row(rows)).select(F.col("doc_id").alias("_row"), F.col("text_sha256").alias("part"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", "_row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 % or more, the one with the smallest id."""
    rows = _numbered(docs)
    groups = find_near_copies(_by_row(rows), min_percent=80).select(F.col("doc_id").alias("_row"), F.col("component_id").alias("part"))
    return _one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")))


def redact(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` to match; those without text stay as they are."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 2,048 tokens; one without text is a piece of one token."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), PACKING_END_ID, size=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs, folder = documents(spark, tables), new_run_dir(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
