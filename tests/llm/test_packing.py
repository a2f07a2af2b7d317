"""Packing: every token once, sequences full, ids as the tokenizers library gives them."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpair.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_best_fill_is_a_best_subset():
    rng = np.random.default_rng(4)
    for _ in range(200):
        lengths = rng.integers(1, 30, rng.integers(1, 9)).tolist()
        capacity = int(rng.integers(20, 64))
        counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        taken = packing.best_fill(counts, capacity)
        assert all(n <= counts[length] for length, n in taken.items())
        # All sums beside the longest piece that fits.
        longest = max((n for n in lengths if n <= capacity), default=0)
        others = list(lengths)
        if longest:
            others.remove(longest)
        sums = {longest}
        for n in others:
            sums |= {s + n for s in sums}
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= capacity)


def packed(spark, rows, window):
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string")
    return packing.pack_sequences(packing.token_bytes(documents, TOKENIZER), window).collect()


@pytest.mark.parametrize("window,block", [(16, 50), (1024, 4_000_000), (100, 300)])
def test_pieces_hold_every_token_once(spark, monkeypatch, window, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    texts = [None, "", "a", "Two words", "<|endoftext|> quoted <|endo", "naïve 東京 🙂 \n\n  x", "word " * 3000, "x" * 5000]
    texts += ["the same text of nine tokens, more or less"] * 200
    rows = [(i, text, "other") for i, text in enumerate(texts)]
    library = Tokenizer.from_file(TOKENIZER)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed(spark, rows, window):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        pieces = sorted(documents[i])
        joined = [t for _, ids, _ in pieces for t in ids]
        assert joined == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert {n for *_, n in pieces} == {len(joined)}
        assert [start for start, *_ in pieces] == np.cumsum([0, *(len(ids) for _, ids, _ in pieces[:-1])]).tolist()
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total == window or total < window and total & (total - 1) == 0


def test_no_documents(spark):
    assert packed(spark, [], 16) == []
