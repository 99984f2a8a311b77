"""Tests that benchmark decontamination finds the same matches as a brute-force comparison."""

import random

import pyarrow as pa
import pytest
import regex

from ratinglab.llm import containment
from ratinglab.llm.decontamination import Decontaminator
from ratinglab.llm.hashing import shingle_hashes, word_hashes
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    replace_random_words,
    edge_case_rows,
    generate_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import to_multiset, physical_plan


def create_items_df(spark, rows):
    return create_small_table(spark, rows, "item_id bigint, text string")


def reference_split_words(text):
    spaced = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \g<0> ", (text or "").lower()
    )
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced)


@pytest.mark.parametrize(
    ("threshold", "max_index_bytes"), [(0.8, 2**26), (0.5, 15_000)]
)
def test_matches_equal_brute_force(spark, threshold, max_index_bytes):
    rng = random.Random(3)
    passages = [
        generate_words(rng, size)
        for size in (5, 6, 9, 14, 20, 21, 36, 37, 59, 150, 700) * 2
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [(80 + size, " ".join(passages[8][:size])) for size in (1, 2, 3, 4)] + [
        (85, "句読点")
    ]
    items += [items[3], (90, None), (91, " ?! "), (92, "two words"), (93, "la " * 40)]
    rows = edge_case_rows()
    for doc_id in range(200):
        passage = replace_random_words(
            rng, rng.choice(passages), rng.choice([0, 0, 1, 2, 4])
        )
        prefix, suffix = (
            generate_words(rng, rng.choice([0, 3, 50, 3000])) for _ in range(2)
        )
        rows.append(
            (
                doc_id,
                " ".join([*prefix, "“" + ",\n".join(passage).upper() + "”", *suffix]),
            )
        )

    decontaminator = Decontaminator(
        create_items_df(spark, items), threshold, max_index_bytes=max_index_bytes
    )
    annotated_df = decontaminator.annotate(
        with_conflicting_columns(create_docs_df(spark, rows), "matches")
    )
    assert_columns_preserved(annotated_df)
    actual_rows = annotated_df.collect()
    shingles_by_item = {
        item_id: shingles
        for item_id, text in items
        if (shingles := build_shingles(reference_split_words(text), 5))
    }
    for row in actual_rows:
        words = reference_split_words(row.text)
        doc_shingles = {
            shingle for width in range(1, 6) for shingle in build_shingles(words, width)
        }
        scores = [
            (item_id, len(doc_shingles & item_shingles) / len(item_shingles))
            for item_id, item_shingles in shingles_by_item.items()
        ]
        assert row.matches == [score for score in scores if score[1] >= threshold]
    assert (
        len(actual_rows) == len(rows)
        and sum(bool(row.matches) for row in actual_rows) > 80
    )


def test_finds_short_and_unsegmented_items_at_end_of_long_documents(spark):
    items = [
        "Who wrote Moby Dick?",
        "中国最长的河流是哪一条？",
        "ประเทศไทยมีกี่จังหวัด",
    ]
    long_text = " ".join(generate_words(random.Random(4), 200_000))
    texts = [
        f"{long_text} who wrote Moby Dick",
        f"{long_text}请问{items[1]}答",
        f"ถาม{items[2]}ครับ",
    ]
    texts.append("who wrote")
    decontaminator = Decontaminator(create_items_df(spark, enumerate(items)))
    matches_df = decontaminator.annotate(
        create_docs_df(spark, enumerate(texts))
    ).select("doc_id", "matches.item_id")
    assert dict(matches_df.collect()) == {0: [0], 1: [1], 2: [2], 3: []}


def test_common_phrase_does_not_inflate_candidates(monkeypatch):
    monkeypatch.setattr(containment, "_ENTRIES_AT_ONCE", 100)
    rng = random.Random(5)
    phrase = "which of the following statements is true".split()
    items = [phrase + generate_words(rng, rng.randint(4, 30)) for _ in range(2000)]
    texts = [
        generate_words(rng, 100) + phrase + generate_words(rng, 100) for _ in range(100)
    ]
    texts += [generate_words(rng, 100) + item for item in items[:50]]
    item_shingles, text_shingles = (
        shingle_hashes(word_hashes(pa.array(map(" ".join, word_lists))), 5)
        for word_lists in (items, texts)
    )
    index = containment.build_index(item_shingles, 0.8, 1e-6)
    candidates = list(zip(*containment.find_candidates(index, text_shingles)))
    assert [pair[:2] for pair in candidates if pair[2] >= 0.8] == [
        (100 + i, i) for i in range(50)
    ]
    assert len(candidates) < len(texts)


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    item = "which river flows through the old town"
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*edge_case_rows(), (1, f"Quiz: {item}?")]), "matches"
    )
    clean_df = Decontaminator(create_items_df(spark, [(None, item)])).drop_contaminated(
        docs_df
    )
    assert clean_df.columns == docs_df.columns and "Exchange" not in physical_plan(
        clean_df
    )
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        edge_case_rows()
    )
    assert_columns_preserved(clean_df)


def test_handles_empty_tables(spark):
    docs_df = create_docs_df(spark, edge_case_rows())
    assert (
        Decontaminator(create_items_df(spark, [])).drop_contaminated(docs_df).count()
        == docs_df.count()
    )
    assert (
        Decontaminator(create_items_df(spark, [(1, "x")]))
        .annotate(create_docs_df(spark, []))
        .collect()
        == []
    )
