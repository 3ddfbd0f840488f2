"""Token files, packing, word-wise encoding and unigram counts against the tokenizer libraries."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailrill.llm.packing import pack_documents, packing_plan
from mailrill.llm.token_files import read_token_files, write_token_files
from mailrill.llm.tokens import TextEncoder, encoder, tokenizer_file
from mailrill.llm.unigram_counts import count_tokens, read_pieces
from mailrill.llm.word_encoding import SPLIT_PATTERN, decode_ids, encode_by_word, read_ranks
from mailrill.session import new_run_dir

from .conftest import ODD_ROWS

BPE = tokenizer_file("byte_bpe_50k.json")


def library_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("max_words", [2, 100_000])
def test_encoder_gives_the_library_s_ids(max_words):
    texts = [t for _, t in ODD_ROWS] + ["a\n\n\nb", " a, b.\n c", "a\t\nb", "x ,y", "l'. x\x1c b", "\na", "a,, b."]
    got = TextEncoder(BPE, max_words).encode(texts)
    assert [np.frombuffer(b, "<u4").tolist() for b in got] == [library_ids(t) for t in texts]


def test_encoder_remembers_no_more_words_than_the_task_allows():
    texts = [f"made{k} up{k} words{k}" for k in range(1000)]
    list(encoder(BPE).encode(texts))
    known = encoder(BPE, max_words=500)
    got = [np.frombuffer(b, "<u4").tolist() for b in known.encode(texts[:100])]
    assert len(known._known) <= 500 and got == [library_ids(t) for t in texts[:100]]


def test_token_files_hold_all_documents_in_order(spark, make_docs):
    folder = new_run_dir(spark, "test-token-files")
    write_token_files(make_docs(ODD_ROWS), folder, BPE, end_id=2)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted(-1 if i is None else i for i, _ in ODD_ROWS)
    texts = Counter((-1 if i is None else i, tuple(library_ids(t) + [2])) for i, t in ODD_ROWS)
    assert Counter((r.id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == texts
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4


def test_token_files_of_an_empty_table(spark, make_docs):
    folder = new_run_dir(spark, "test-token-files")
    assert write_token_files(make_docs(ODD_ROWS).limit(0), folder, BPE, end_id=2).count() == 0
    assert read_token_files(spark, folder).count() == 0


def test_packing_places_every_token_once(make_docs):
    rows = [(i, t) for i, t in ODD_ROWS if i != 5]
    pieces = pack_documents(make_docs(rows), BPE, end_id=1, size=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append(p)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id, text in rows:
        if doc_id is None:
            continue
        ids, at = library_ids(text) + [1], 0
        for p in sorted(documents[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)


def test_packing_plan_uses_up_the_histogram():
    histogram = {100: 3, 60: 10, 40: 25, 7: 1000, 1: 3}
    plan = packing_plan(histogram, 100)
    assert sum((Counter({n: c * lengths.count(n) for n in set(lengths)}) for lengths, c in plan), Counter()) == histogram
    assert max(sum(lengths) for lengths, _ in plan) <= 100


@pytest.mark.parametrize("histogram", [{100: 1000}, {30: 5000, 31: 77, 2: 9}, {2048: 3, 2000: 50, 47: 60, 1: 10}, {700: 1000, 600: 1000}])
def test_packing_plan_leaves_few_sequences_unfilled(histogram):
    sequences = sum(count for _, count in packing_plan(histogram, 2048))
    fullest = max(-(-sum(n * count for n, count in histogram.items()) // 2048), -(-sum(c for n, c in histogram.items() if n > 512) // 3))
    assert sequences <= 1.02 * fullest + 1


def test_word_encoding_is_tiktoken_s_and_decodes_to_the_text(make_docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = decode_ids(encode_by_word(make_docs(ODD_ROWS), path), path).collect()
    expected = Counter((i, tuple(whole.encode_ordinary(t or "")), (t or "").encode()) for i, t in ODD_ROWS)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.bytes)) for r in rows) == expected
    assert encode_by_word(make_docs(ODD_ROWS).limit(0), path).count() == 0


def test_unigram_counts_are_the_library_s(make_docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", split=True)
    rows = [r for r in ODD_ROWS if r[0] != 7] + [(9, "▁a"), (10, " a "), (11, "aaaa aaaaaa b\U0001f600\U0001f600")]
    got = count_tokens(make_docs(rows), pieces).collect()
    expected = Counter((i, len(library.encode(t, add_special_tokens=False).ids) if t else 0) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in got) == expected
