"""The corpus stages on tables with repeated rows and rows without an id."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_exact_copies, drop_toxic

from mailrill.session import configure


@pytest.fixture
def stored(spark, make_docs, tmp_path):
    def store(rows):
        make_docs(rows).write.parquet(f"{tmp_path}/docs")
        return spark.read.parquet(f"{tmp_path}/docs")

    return store


def left(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_exact_copies_go_by_row(spark, stored):
    docs = stored([(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "c"), (None, "c"), (None, "d"), (None, "a"), (3, None), (4, "")])
    got = drop_exact_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert left(got) == Counter([(1, "a"), (2, "b"), (None, "c"), (None, "d"), (4, "")])


def test_toxic_rows_go_by_row(spark, stored, tmp_path):
    # Invented insults.
    toxic, clean = "you idiot, you moron, you stupid idiot, shut up moron", "The day was warm and the cat slept."
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = stored([(None, toxic), (None, clean), (1, toxic), (1, clean), (1, clean)])
    assert left(drop_toxic(spark, docs, str(tmp_path))) == Counter({(None, clean): 1, (1, clean): 2})


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = configure(spark).range(0, 20, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    got = texts.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r.rows for r in got) == 20 and max(r.bytes for r in got) < 6_000_000
