import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from (doc_id, text) rows, with columns whose names the operators use too."""

    def make(rows):
        full = [(i, t, "en", "web", len(t or "")) for i, t in rows]
        docs = spark.createDataFrame(full, DOCUMENTS)
        return docs.selectExpr("*", "'x' AS hash", "0 AS rank", "1 AS kept", "'y' AS words", "2 AS hub").repartition(3)

    return make


#: Null, empty and blank texts, ties, repeated rows, rows without an id, and one long text.
ODD_ROWS = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "Same words in both of these texts."), (5, "Same words in both of these texts."),
    (5, "Same words in both of these texts."), (None, "A row without an id."), (None, None),
    (6, "Größe, niño: 日本語 \U0001f600 x  y\n\n\nz "), (7, "word " * 30_000), (8, "<|endoftext|> it's 12,5%"),
]
