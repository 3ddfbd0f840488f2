"""The query functions over a small table folder, column by column against plain Python."""

import hashlib
import re
import shutil
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mailrill.llm import queries
from mailrill.llm.tokens import tokenizer_file
from mailrill.llm.word_encoding import SPLIT_PATTERN, read_ranks
from .test_tokens import library_ids


@pytest.fixture(scope="module")
def texts(small):
    table = pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))


def by_id(frame) -> dict[int, tuple]:
    rows = frame.collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_toxicity_scores(spark, small, texts):
    rows = by_id(queries.toxicity_scores(spark, small))
    assert {i: r[0] for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows.values())


def test_token_file_documents(spark, small, texts):
    expected, at = {}, 0
    for i in sorted(texts):
        ids = library_ids(texts[i]) + [2]
        expected[i] = (at, len(ids), crc32(ids))
        at += len(ids)
    assert by_id(queries.token_file_documents(spark, small)) == expected


def test_exact_copies(spark, small, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    rows = queries.exact_copies(spark, small).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert by_id(rows) == {i: (max(g), len(g), i == max(g), sha256(t)) for t, g in groups.items() for i in g}


def test_word_encoded_documents(spark, small, texts):
    import tiktoken

    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: whole.encode_ordinary(t or "") for i, t in texts.items()}
    expected = {i: (len(t), sha256(",".join(map(str, t))), sha256(texts[i] or "")) for i, t in ids.items()}
    assert by_id(queries.word_encoded_documents(spark, small)) == expected


def test_secret_spans_by_document(spark, small, texts):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": (assign, 2, 8), "access": ("(AKIA[A-Z0-9]+)", 1, 16), "hex": ("([0-9a-f]+)", 1, 32)}
    rows = by_id(queries.secret_spans_by_document(spark, small))
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "") if len(m[group]) >= least
        ]
        listed = [s for _, _, s in sorted(spans)]
        assert rows[i][:4] == (*[sum(s.startswith(f"{k}:") for s in listed) for k in kinds], sha256(",".join(listed)))
        assert set(listed) <= set(rows[i][4].split(","))


def test_packed_documents(spark, small, texts):
    ids = {i: library_ids(t) + [1] for i, t in texts.items()}
    sequences, tokens = defaultdict(list), dict.fromkeys(ids, 0)
    for p in sorted(queries.packed_documents(spark, small).collect(), key=lambda p: (p.doc_id, p.start)):
        assert (p.start, p.doc_tokens) == (tokens[p.doc_id], len(ids[p.doc_id]))
        assert p.ids_crc32 == crc32(ids[p.doc_id][p.start : p.start + p.length])
        tokens[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert tokens == {i: len(t) for i, t in ids.items()}
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *[n for _, n in sorted(places)]]).tolist()[:-1]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= 1.02 * sum(tokens.values()) / 2048 + 1


def test_quality_and_passages_report_every_document(spark, small, texts):
    for query in (queries.quality_verdicts, queries.repeated_passages, queries.unigram_token_counts):
        assert by_id(query(spark, small)).keys() == texts.keys()


def test_nearest_vectors(spark, small):
    table = pq.read_table(f"{small}/embeddings.parquet")
    ids, x = table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist(), np.float64)
    hits = 0
    rows = queries.nearest_vectors(spark, small).collect()
    for query in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[query]
        scores[query] = -np.inf
        true = set(ids[np.argsort(-scores)[:20]].tolist())
        found = sorted((r for r in rows if r.query_id == ids[query]), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 21))
        assert np.allclose([r.score for r in found], [scores[ids == r.vec_id][0] for r in found], atol=1e-12)
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        hits += len(true & {r.vec_id for r in found})
    assert hits >= 0.9 * len(rows)


def test_pipeline_packs_what_its_stages_keep(spark, small, texts):
    pieces = corpus_pipeline.run(spark, small).collect()
    assert {p.doc_id for p in pieces} < texts.keys() and len({p.doc_id for p in pieces}) > 0.5 * len(texts)


def test_pipeline_over_an_empty_table(spark, small, tmp_path):
    shutil.copy(f"{small}/labels.parquet", tmp_path)
    pq.write_table(pq.read_table(f"{small}/documents.parquet").slice(0, 0), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
