"""Queries over a table folder's documents and embeddings, one for each operator.

Each takes the session and the folder that holds the tables. Texts
come back as digests, so that results of a whole corpus stay small; the
operators' own modules return the texts, spans, ids and files themselves.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrill.llm.exact_dedup import find_exact_copies
from mailrill.llm.near_dedup import find_near_copies
from mailrill.llm.nearest import find_nearest
from mailrill.llm.packing import pack_documents
from mailrill.llm.passage_dedup import remove_repeated_passages
from mailrill.llm.quality_rules import judge_quality
from mailrill.llm.secret_scan import KINDS, find_secrets
from mailrill.llm.token_files import read_token_files, write_token_files
from mailrill.llm.tokens import tokenizer_file
from mailrill.llm.toxicity import learn_toxicity, score_toxicity
from mailrill.llm.unigram_counts import count_tokens, read_pieces
from mailrill.llm.word_encoding import TokenBytes, encode_by_word
from mailrill.session import configure, new_run_dir
from mailrill.sources.tables import table_path

#: Ends each document in token files, and in packed sequences.
FILE_END_ID = 2
PACKING_END_ID = 1


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(tables, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(tables, "embeddings"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document by a model learned from the labels that are not held out."""
    docs = documents(spark, tables)
    labels = spark.read.parquet(table_path(tables, "labels")).filter(~held_out(F.col("doc_id")))
    scores = score_toxicity(docs, learn_toxicity(docs, labels))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are running text of their language, with the counts behind it."""
    return judge_quality(documents(spark, tables))


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the corpus as token files and reports every document as read back from them."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, tables), folder, tokenizer_file("byte_bpe_50k.json"), FILE_END_ID)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array([len(b) // 4 for b in ids], pa.int64()),
                    pa.array([zlib.crc32(b) for b in ids], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_token_files(spark, folder).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary, counted without building them."""
    return count_tokens(documents(spark, tables), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays."""
    return find_exact_copies(documents(spark, tables))


def word_encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes the corpus with each distinct word encoded once, decodes it again, and reports digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = TokenBytes(ranks)

    def digest(doc_ids: list[int | None], encoded: list[bytes]) -> pa.RecordBatch:
        listed = [",".join(map(str, np.frombuffer(b, "<u4").tolist())) for b in encoded]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids, pa.int64()), pa.array([len(b) // 4 for b in encoded], pa.int64()),
                pa.array([hashlib.sha256(ids.encode()).hexdigest() for ids in listed]),
                pa.array([hashlib.sha256(tokens.decode(b)).hexdigest() for b in encoded]),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_by_word(documents(spark, tables), ranks, digest, schema)


def secret_spans_by_document(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans as text."""
    found = find_secrets(documents(spark, tables))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of every document that an earlier place in the corpus has already, and a digest of the rest."""
    rows = remove_repeated_passages(documents(spark, tables))
    spans = F.transform("removed", lambda s: F.concat_ws(":", s["start"], s["end"]))
    return rows.select(
        "doc_id", F.size("removed").cast("long").alias("n_removed"), F.array_join(spans, ",").alias("removed"),
        F.length("text").cast("long").alias("chars_left"), F.sha2("text", 256).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Connected groups of documents whose five-word shingles overlap by 85 % or more."""
    return find_near_copies(documents(spark, tables), min_percent=85)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2,048 tokens."""
    return pack_documents(documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), PACKING_END_ID, size=2048)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding among all others."""
    return find_nearest(embeddings(spark, tables), F.col("vec_id") % 20 == 0, k=20)
