"""Near-duplicate groups match a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ratinglab.llm.bayes_lsh import Verifier, compute_signatures
from ratinglab.llm.block_linking import BlockLinker
from ratinglab.llm.hashing import Ragged
from ratinglab.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ratinglab.llm.parity import fold_sketches, may_be_similar, parity_sketch
from ratinglab.sources.scratch import materialize
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    replace_random_words,
    jaccard,
    edge_case_rows,
    generate_words,
    build_shingles,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset


def brute_force_groups(rows, threshold, width):
    sets = [build_shingles(split_words(text), width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            old, new = labels[b], labels[a]
            labels = [new if label == old else label for label in labels]
    expected = []
    for (doc_id, _), shingles, doc_label in zip(rows, sets, labels):
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return to_multiset(expected)


def generate_near_duplicate_rows():
    """Generate variants above and below the threshold, an edit chain, boilerplate and edge cases."""
    rng = random.Random(1)
    original, passage, chain_words = (
        generate_words(rng, 120),
        generate_words(rng, 40),
        generate_words(rng, 100),
    )
    texts = [
        replace_random_words(rng, original, rng.choice([0, 1, 1, 2, 3, 4, 6]))
        for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[:40]]
    texts += [passage + generate_words(rng, rng.randint(1, 30)) for _ in range(60)]
    texts += [
        chain_words := replace_random_words(rng, chain_words, 2) for _ in range(40)
    ]
    texts += [generate_words(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    return [
        (3 * i - 50, " ".join(words)) for i, words in enumerate(texts)
    ] + edge_case_rows()


@pytest.mark.parametrize(
    ("threshold", "width", "block"), [(0.85, 3, 1024), (0.85, 3, 48), (0.8, 5, 7)]
)
def test_groups_match_brute_force_for_any_block_size(spark, threshold, width, block):
    rows = generate_near_duplicate_rows()
    groups_df = near_duplicate_groups(
        create_docs_df(spark, rows), threshold, width, block_documents=block
    )
    assert to_multiset(groups_df) == brute_force_groups(rows, threshold, width)


def test_links_pair_at_threshold_but_not_below(spark, join_strategy):
    words_a, words_b = ([f"{letter}{i}" for i in range(200)] for letter in "ab")
    rows = enumerate(map(" ".join, [words_a, words_a[:170], words_b, words_b[:169]]))
    groups_df = near_duplicate_groups(
        create_docs_df(spark, rows), 0.85, 1, block_documents=1
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


@pytest.mark.parametrize("n_own_words", [1, 18], ids=["close copies", "boilerplate"])
def test_large_bucket_needs_no_cross_block_text_comparisons(
    spark, monkeypatch, n_own_words
):
    rng = random.Random(3)
    visit_counts = []
    original_visits = BlockLinker._visits
    passage = generate_words(rng, 60)
    rows = [
        (doc_id, " ".join(passage + generate_words(rng, n_own_words)))
        for doc_id in range(1500)
    ]

    def spy_visits(*args):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(BlockLinker, "_visits", spy_visits)
    groups_df = near_duplicate_groups(create_docs_df(spark, rows), block_documents=50)
    assert groups_df.where("kept").count() == (1 if n_own_words == 1 else len(rows))
    assert visit_counts == [0]


def test_template_variants_are_grouped_without_shuffling_most_texts(spark, monkeypatch):
    slots = np.random.default_rng(4).integers(20, size=(6000, 13))
    slots[1:200:2, :8] = slots[:200:2, :8]
    words = [f"w{i}" for i in range(200)]

    def render_template(values):
        words[10::15] = [f"slot{slot}value{value}" for slot, value in enumerate(values)]
        return " ".join(words)

    def record_row_count(method):
        def wrapper(*args):
            result_df = materialize(method(*args))
            row_counts.append(result_df.count())
            return result_df

        return wrapper

    row_counts = []
    for name in ("_meetings", "_visits"):
        monkeypatch.setattr(
            BlockLinker, name, record_row_count(getattr(BlockLinker, name))
        )
    groups_df = near_duplicate_groups(
        create_docs_df(spark, enumerate(map(render_template, slots))), 0.85, 3
    )

    # Each slot appears in three of the 198 shingles, so variants are linked if eight slots match.
    expected = np.arange(len(slots))
    for doc_slots in slots:
        linked = expected[(slots == doc_slots).sum(axis=1) >= 8]
        expected[np.isin(expected, linked)] = linked.min()
    assert [
        row.component_id for row in sorted(groups_df.collect())
    ] == expected.tolist()
    n_sketches_shuffled, n_texts_shuffled = row_counts
    assert n_sketches_shuffled < 2 * len(slots) and n_texts_shuffled < 0.15 * len(slots)


def test_folded_parity_sketches_have_no_false_negatives():
    elements = np.random.default_rng(5).integers(2**64, size=700, dtype=np.uint64)
    sets = [
        elements[start:end] for start in range(0, 120, 7) for end in range(480, 700, 31)
    ]
    sketches = fold_sketches([parity_sketch(hashes) for hashes in sets])
    indices = np.arange(len(sets))
    sizes = np.array([len(hashes) for hashes in sets])
    is_candidate = may_be_similar(sketches, sizes, indices, indices, Fraction(17, 20))
    python_sets = [set(hashes.tolist()) for hashes in sets]
    similarity = np.array([[jaccard(a, b) for b in python_sets] for a in python_sets])
    assert (
        is_candidate[similarity >= 0.85].all()
        and not is_candidate[similarity < 0.78].any()
    )


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(2)
    words = generate_words(rng, 60_000)
    texts = [
        words,
        replace_random_words(rng, words, 300),
        words[:40_000] + generate_words(rng, 20_000),
    ]
    groups_df = near_duplicate_groups(
        create_docs_df(spark, enumerate(map(" ".join, texts)))
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
    }


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        *edge_case_rows(),
        (1, "TWO words"),
        (None, "x"),
        (5, "same row"),
        (5, "same row"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(deduplicated_df)
    dropped = [(9004, "Two WORDS"), (9004, "Two WORDS"), (None, "x"), (5, "same row")]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        rows
    ) - to_multiset(dropped)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    verifier = Verifier.tuned(0.8, 1e-5)
    rng = np.random.default_rng(0)

    def compute_pass_rate(n_common):
        elements = rng.integers(2**63, size=(1500, 100), dtype=np.uint64)
        size = (100 + n_common) // 2
        left, right = (
            compute_signatures(Ragged(side.ravel(), np.full(1500, size)))
            for side in (elements[:, :size], elements[:, -size:])
        )
        return np.mean(
            [len(verifier.survivors(a, b[None])) for a, b in zip(left, right)]
        )

    assert compute_pass_rate(80) == 1 and compute_pass_rate(50) == 0


def test_lower_miss_probability_prunes_more_conservatively():
    aggressive = Verifier.tuned(0.8, 1e-2)
    conservative = Verifier.tuned(0.8, 1e-9)
    assert conservative.band_bytes < aggressive.band_bytes
    assert all(
        a < b for a, b in zip(conservative.min_agreements, aggressive.min_agreements)
    )
    with pytest.raises(ValueError):
        Verifier.tuned(0.01, 1e-9)
