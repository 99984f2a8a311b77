"""Tests that the Bloom filter never undercounts and that scores match a reference n-gram model."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ratinglab.llm import routed_scoring
from ratinglab.llm.bloom import FilterLayout
from ratinglab.llm.language_model import BloomLanguageModel
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, recorded_writes

END_TOKEN = " end"


def build_ngrams(text, n):
    tokens = [END_TOKEN] * (n - 1) + split_words(text) + [END_TOKEN]
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def generate_sentences(seed, n_texts):
    """Generate synthetic texts from a Markov chain with only a few successors per word."""
    grammar_rng = random.Random(0)
    rng = random.Random(seed)
    words = generate_words(grammar_rng, 150)
    successors = {word: grammar_rng.sample(words, 3) for word in words}
    texts, word = [], words[0]
    for _ in range(n_texts):
        texts.append(" ".join(word := rng.choice(successors[word]) for _ in range(60)))
    return texts


@pytest.fixture(scope="module")
def training():
    return [*enumerate(generate_sentences(1, 300)), *edge_case_rows()]


@pytest.fixture(scope="module")
def scored_rows():
    return [
        *enumerate(generate_sentences(2, 150)),
        *edge_case_rows(),
        (-1, "Never seen WORDS"),
    ]


@pytest.mark.parametrize("base", [2.0, 1.25])
def test_filter_never_undercounts_and_rarely_overcounts(base):
    rng = np.random.default_rng(1)
    layout = FilterLayout(1, base)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = np.concatenate([rng.zipf(1.8, 50_000), np.zeros(50_000, int)])
    bitset = layout.build(keys, counts)
    starts = np.zeros(len(keys), int)
    estimates = layout.counts(layout.levels(keys, bitset, starts, starts + len(bitset)))
    assert (estimates >= counts / math.sqrt(base)).all()
    assert (estimates > counts * math.sqrt(base)).mean() < 0.025


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_quantised_counts(
    spark, training, scored_rows, order
):
    counts = Counter(
        g for _, text in training for n in (1, 2, 3) for g in build_ngrams(text, n)
    )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]

    def get_quantised_count(ngram):
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def log10_probability(ngram):
        probability = (get_quantised_count(ngram[-1:]) + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for suffix in (ngram[-length:] for length in range(2, order + 1)):
            if context_count := get_quantised_count(
                (END_TOKEN,) if suffix[-2] == END_TOKEN else suffix[:-1]
            ):
                weight = 0.5 * context_count / (context_count + 100)
                probability = (
                    weight * get_quantised_count(suffix) / context_count
                    + (1 - weight) * probability
                )
        return math.log10(probability)

    model = BloomLanguageModel.fit(
        create_docs_df(spark, training), order, bits_per_entry=5000
    )
    actual = model.score(create_docs_df(spark, scored_rows)).collect()
    expected = [
        sum(map(log10_probability, build_ngrams(row.text, order))) for row in actual
    ]
    assert len(actual) == len(scored_rows)
    assert [row.log10_probability for row in actual] == pytest.approx(expected)


@pytest.mark.parametrize("max_broadcast", [2**22, 100, 1])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    spark, training, scored_rows, max_broadcast
):
    counts = Counter(token for _, text in training for token in build_ngrams(text, 1))
    vocabulary = BloomLanguageModel.fit(create_docs_df(spark, training)).vocabulary
    assert (vocabulary.n_tokens, vocabulary.n_distinct) == (counts.total(), len(counts))
    docs = with_conflicting_columns(
        create_docs_df(spark, scored_rows).selectExpr("*", "text AS copy")
    )
    scored = vocabulary.score(docs, max_broadcast)
    assert_columns_preserved(scored)
    total = counts.total() + 0.5 * (len(counts) + 1)
    for row in scored.collect():
        token_counts = [counts[token] for token in build_ngrams(row.copy, 1)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(n > 0 for n in token_counts),
        )
        assert row.unigram_log10 == pytest.approx(
            sum(math.log10((n + 0.5) / total) for n in token_counts)
        )


def test_routed_scores_match_broadcast_scores(spark, training, scored_rows):
    model = BloomLanguageModel.fit(
        create_docs_df(spark, training[:8]), order=3, bits_per_entry=4
    )
    docs = with_conflicting_columns(
        create_docs_df(spark, scored_rows + [(5, "x")] * 2000)
    )
    routed = model.score(docs, max_broadcast_bytes=0)
    assert_tables_equal(routed.toArrow(), model.score(docs).toArrow())


def get_shuffled_columns(df):
    """Return the names of all columns shuffled in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    exchanges = (node for node in nodes if node.nodeName() == "Exchange")
    return {name for node in exchanges for name in node.schema().fieldNames()}


def test_chunked_routing_scores_long_documents_in_full_without_shuffling_text(
    spark, training, scored_rows, monkeypatch
):
    monkeypatch.setattr(routed_scoring, "TOKENS_PER_CHUNK", 500)
    long_text = " ".join(generate_sentences(5, 15_000))
    model = BloomLanguageModel.fit(create_docs_df(spark, training))
    docs = create_docs_df(
        spark, [(-3, long_text), (-2, f"{long_text} unseen"), *scored_rows]
    ).coalesce(2)
    with recorded_writes() as written_dfs:
        routed = model.score_with_baseline(docs, max_broadcast_bytes=0)
    io_columns = set().union(
        *({*df.columns} | get_shuffled_columns(df) for df in [*written_dfs, routed])
    )
    assert "content" in io_columns and "text" not in io_columns
    assert_tables_equal(
        routed.toArrow(), model.score_with_baseline(docs)[routed.columns].toArrow()
    )
    base, extended = sorted(routed.where("doc_id < -1").collect())
    assert (
        extended.n_tokens == base.n_tokens + 1
        and extended.log10_probability < base.log10_probability
    )


def test_handles_skew_on_a_rare_training_token(spark, training):
    vocabulary = BloomLanguageModel.fit(create_docs_df(spark, training)).vocabulary
    docs = spark.range(0, 20_000, 1, 8).selectExpr(
        "concat('another another ', id) AS text"
    )
    assert vocabulary.score(docs, 100).groupBy("n_known").count().collect() == [
        (3, 20_000)
    ]


def test_held_out_text_scores_higher_than_shuffled_text(spark, training):
    texts = generate_sentences(3, 20)
    shuffled = [" ".join(random.Random(4).sample(text.split(), 60)) for text in texts]
    model = BloomLanguageModel.fit(create_docs_df(spark, training))
    rows = sorted(
        model.score(create_docs_df(spark, enumerate(texts + shuffled))).collect()
    )
    scores = [row.log10_probability for row in rows]
    assert min(scores[:20]) > max(scores[20:])


def test_save_and_load_preserves_scores(spark, training, scored_rows, tmp_path):
    fitted = BloomLanguageModel.fit(create_docs_df(spark, training))
    docs = create_docs_df(spark, scored_rows)
    fitted.save(str(tmp_path))
    models = BloomLanguageModel.load(spark, str(tmp_path)), fitted
    assert_tables_equal(
        *(model.vocabulary.score(model.score(docs)).toArrow() for model in models)
    )


def test_handles_empty_input(spark):
    model = BloomLanguageModel.fit(create_docs_df(spark, []))
    assert (
        model.vocabulary.score(model.score(create_docs_df(spark, []))).collect() == []
    )
    for limit in (2**20, -1):
        scored = model.vocabulary.score(
            model.score(create_docs_df(spark, edge_case_rows()), limit)
        )
        assert {row[1:] for row in scored.drop("n_tokens").collect()} == {(0.0, 0, 0.0)}
