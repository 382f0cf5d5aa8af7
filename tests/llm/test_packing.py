"""Packing: ids equal those of the tokenizer, every id lies in one piece, windows are filled."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from addrforge.llm.packing import Encoder, best_fit_decreasing, default_tokenizer_file, pack_documents

PARTS = st.sampled_from([" ", "  ", "\n", "\t", "a", "é", "word", "'s", ".", ",", "12", "½", "<|endoftext|>", "漢", "🙂", "\x1c"])


@pytest.fixture(scope="module")
def both():
    return Encoder(default_tokenizer_file()), Tokenizer.from_file(default_tokenizer_file())


@settings(max_examples=400, deadline=None)
@given(parts=st.lists(PARTS, max_size=12))
def test_ids_are_those_of_the_tokenizer(both, parts):
    text = "".join(parts)
    assert np.frombuffer(both[0].encode(text), "<u4").tolist() == both[1].encode(text, add_special_tokens=False).ids


def test_every_token_encodes_to_itself(both):
    """The condition under which merging by rank equals merging by the tokenizer's list."""
    vocabulary = both[1].get_vocab(with_added_tokens=False)
    model = both[1].model
    assert all([t.id for t in model.tokenize(token)] == [i] for token, i in vocabulary.items())


@given(lengths=st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_decreasing_equals_a_plain_search(lengths):
    place, offset = best_fit_decreasing(lengths, 64)
    fill: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(fill) if f + length <= 64]
        if fits:
            fill[max(fits, key=fill.__getitem__)] += length
        else:
            fill.append(length)
    used = [sum(n for n, p in zip(lengths, place) if p == w) for w in range(max(place, default=-1) + 1)]
    assert sorted(used) == sorted(fill)
    for w in range(len(used)):
        own = sorted((o, n) for o, n, p in zip(offset, lengths, place) if p == w)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]


def test_pieces_rebuild_every_document(spark, both):
    texts = [None, "", "one two", "one two", "long " * 700, "x" * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pack_documents(docs, window=256).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == both[1].encode(text or "", add_special_tokens=False).ids + [1]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert sum(n for _, n in own) <= 256 and own[0][0] == 0
    assert pack_documents(docs.limit(0)).count() == 0
