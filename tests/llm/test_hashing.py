"""Tests that words and shingles map one-to-one to hashes, regardless of position in the batch."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm import batches
from ratinglab.llm.hashing import Ragged, min_hashes, mix64, shingle_hashes, word_hashes
from tests.llm.support import EDGE_CASE_TEXTS, build_shingles, split_words

TEXTS = st.lists(st.none() | st.text("aAbé \t\n\x00\x1c😀", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = word_hashes(pa.array(["before", *texts], pa.string())[1:])
    assert hashed.sizes.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(
        zip(
            (word for text in texts for word in split_words(text)),
            hashed.values.tolist(),
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values.tolist()))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashed = (
        shingle_hashes(word_hashes(pa.array(texts, pa.string())), width)
        .distinct()
        .runs()
    )
    shingle_sets = [build_shingles(split_words(text), width) for text in texts]
    assert [len(np.intersect1d(a, b)) for a in hashed for b in hashed] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [f"{'a' * i}b{'a' * (39 - i)}" for i in range(40)]
    words += ["a" * size for size in range(1, 41)] + [
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    assert len(set(word_hashes(pa.array(words)).values)) == len(words)


def test_minhash_match_rate_approximates_jaccard_similarity():
    elements = mix64(np.arange(1, 301, dtype=np.uint64))
    sets = Ragged(
        np.concatenate([elements[:200], elements[100:]]), np.array([200, 0, 200])
    )
    signatures = min_hashes(sets, 4000)
    assert abs((signatures[:, 0] == signatures[:, 2]).mean() - 1 / 3) < 0.025


def test_chunking_keeps_each_text_intact(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 50)
    chunks = list(batches.chunk_texts(pa.array(EDGE_CASE_TEXTS)))
    assert len(chunks) > 2 and pa.concat_arrays(chunks).to_pylist() == EDGE_CASE_TEXTS
