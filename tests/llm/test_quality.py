"""The quality classifier separates corrupted from clean text on held-out synthetic data."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ratinglab.llm import quality
from ratinglab.llm.corpus import labelled_examples
from ratinglab.llm.quality import QualityModel, features
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_docs_df,
    edge_case_rows,
    reference_extend_hash,
    reference_splitmix64,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:8] for _ in range(12)),
]


def create_labelled_docs(spark, seed, n_docs):
    rng = random.Random(seed)
    formatters = [
        rng.choice(TEXT_CORRUPTIONS) if doc_id % 4 == 0 else " ".join
        for doc_id in range(n_docs)
    ]
    texts = [
        formatter(generate_words(rng, rng.randint(10, 200))) for formatter in formatters
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(n_docs)]
    docs = create_docs_df(spark, enumerate(texts))
    return docs, create_small_table(spark, labels, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return QualityModel.fit(*create_labelled_docs(spark, 1, 300))


def compute_accuracy(spark, model):
    docs, labels = create_labelled_docs(spark, 2, 200)
    scored = model.score(docs).join(labels, "doc_id").collect()
    return np.mean([(row.quality_score > 0.5) == row.quality for row in scored])


def test_classifies_held_out_documents(spark, model):
    assert compute_accuracy(spark, model) >= 0.98


def test_averaging_across_shards_preserves_accuracy(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_BYTES", 30_000)
    assert (
        compute_accuracy(spark, QualityModel.fit(*create_labelled_docs(spark, 1, 300)))
        >= 0.98
    )


def test_score_is_softmax_of_full_text_mean_embedding(spark, model):
    docs = with_conflicting_columns(
        create_docs_df(spark, edge_case_rows()), "quality_score"
    )
    scored = model.score(docs)
    assert_columns_preserved(scored)
    assert scored.count() == len(edge_case_rows())
    for row in scored.collect():
        buckets = np.concatenate(
            [group.values for group in features(pa.array([row.text or ""]))]
        )
        exp_logits = np.exp(
            model.output @ model.embeddings[buckets].mean(axis=0, dtype=float)
        )
        assert row.quality_score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-4
        )


def plain_features(text):
    """Return reference hash buckets for the end marker, words, bigrams and character n-grams."""

    def hash_word(word):
        chunks = (
            (len(word) - offset, word[offset : offset + 8])
            for offset in range(0, len(word), 8)
        )
        hashes = (
            reference_extend_hash(
                reference_splitmix64(n), int.from_bytes(chunk, "little")
            )
            for n, chunk in chunks
        )
        return sum(hashes) % 2**64

    def hash_ngram(ngram):
        terms = (
            ord(char) * 0x9E3779B1 ** (len(ngram) - i) for i, char in enumerate(ngram)
        )
        return sum(terms) % 2**32

    word_hashes = [hash_word(word) for word in re.findall(rb"\S+", text.encode())]
    bigram_hashes = [
        reference_extend_hash(1, curr - prev)
        for prev, curr in zip(word_hashes, word_hashes[1:])
    ]
    padded = f"    {text}    "
    ngrams = (padded[i : i + size] for size in (3, 4, 5) for i in range(len(text) + 4))
    return [
        0,
        *(h >> 46 for h in word_hashes + bigram_hashes),
        *(hash_ngram(ngram) >> 14 for ngram in ngrams),
    ]


def test_features_match_reference_implementation():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    features_by_text = zip(*(group.runs() for group in features(pa.array(texts))))
    assert [np.concatenate(groups).tolist() for groups in features_by_text] == list(
        map(plain_features, texts)
    )


def test_sgd_update_matches_numerical_cross_entropy_gradient(monkeypatch):
    monkeypatch.setattr(quality, "_MIN_STEPS_PER_ROUND", 2)
    text, learning_rate = "la la Lo", 1e-6
    buckets = plain_features(text)
    weights = np.random.default_rng(6).normal(
        size=(2**quality.BUCKET_BITS + 2, quality.DIMENSIONS)
    )
    example = pa.table({"text": [text], "label": [1]})
    weight_delta = quality._run_sgd(
        SimpleNamespace(value=weights), example, learning_rate, seed=0
    )

    def compute_loss():
        logits = weights[-2:] @ weights[buckets].mean(axis=0)
        return np.logaddexp(*logits) - logits[1]

    # SGD takes two steps, the second at half the learning rate, with per-layer scaling.
    frequencies = np.unique_counts(buckets).counts / len(buckets)
    mean = weights[buckets].mean(axis=0)
    scales = dict.fromkeys(buckets, frequencies @ frequencies) | {
        -1: quality.DIMENSIONS * (1 + mean @ mean)
    }
    for row, scale in scales.items():
        base_loss = compute_loss()
        weights[row, 3] += 1e-7
        gradient = (compute_loss() - base_loss) / 1e-7
        assert weight_delta[row, 3] == pytest.approx(
            -1.5 * learning_rate * gradient / scale, rel=1e-3
        )


def test_filter_scores_long_texts_without_truncation(spark, model):
    words = generate_words(random.Random(3), 100_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:5000]) + TEXT_CORRUPTIONS[1](words)),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "quality_score")
    assert to_multiset(model.keep_good(docs, 0.3)) == to_multiset(
        docs.where("doc_id = 1")
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    docs = create_docs_df(spark, edge_case_rows())
    assert to_multiset(
        QualityModel.load(spark, str(tmp_path)).score(docs)
    ) == to_multiset(model.score(docs))


def test_sample_is_bounded_and_deterministic(spark):
    docs, labels = create_labelled_docs(spark, 1, 100)
    sample = to_multiset(labelled_examples(docs, labels, "quality", 30))
    assert sample.total() == 30
    assert (
        to_multiset(
            labelled_examples(docs.union(docs), labels.repartition(3), "quality", 30)
        )
        == sample
    )


def test_untrained_model_scores_every_text_one_half(spark, model):
    untrained = QualityModel.fit(*create_labelled_docs(spark, 1, 0))
    scored = untrained.score(create_docs_df(spark, edge_case_rows()))
    assert {row.quality_score for row in scored.collect()} == {0.5}
    assert model.score(create_docs_df(spark, [])).collect() == []
