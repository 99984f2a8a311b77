"""Tests that the phrase prefilter skips tokenising most texts without dropping any mentions.

The texts in this file are synthetic and deliberately garbled.
"""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratinglab.llm import mentions
from ratinglab.llm.expressions import row_key
from ratinglab.sources.tables import create_small_table
from tests.llm.support import create_docs_df

TEXT_FRAGMENTS = (
    *"call Me on it's x-ray École İki 电 话 7 = : , . ... ( ) \" ' -- _ 😀".split(),
    *[" "] * 9,
    *("\n", " ", '","', "long-" * 20, "-" * 70),
)


def test_phrase_regex_matches_every_plain_token_pattern(spark):
    rng = random.Random(1)
    docs = create_docs_df(
        spark,
        enumerate("".join(rng.choices(TEXT_FRAGMENTS, k=16)) for _ in range(1500)),
    )
    tokens = mentions._extract_mentions(docs, mentions._TOKEN, F.isnotnull).where(
        "NOT is_code"
    )
    occurrences = tokens.select("row_key", F.explode("patterns").alias("pattern"))
    texts = docs.select(row_key().alias("row_key"), "text")
    rows = (
        occurrences.join(texts, "row_key")
        .select("text", mentions._pattern_sides())
        .collect()
    )
    assert sum(len(sides) == 2 for _, sides in rows) > 1000

    cases = [(text, mentions._build_phrase_regex([sides])) for text, sides in rows]
    cases_df = create_small_table(spark, cases, "text string, phrase string")
    assert cases_df.where("NOT lower(text) RLIKE phrase").collect() == []


def test_prefilter_drops_texts_with_pattern_words_but_no_phrase_match(spark):
    patterns = create_small_table(
        spark, [("call me _",), ("to _ now",)], "pattern string"
    )
    matching = ["Call me, Ishmael", "write to x-ray (now)"]
    non_matching = [
        "me call",
        "recall me",
        "call men",
        "to be here now",
        "to" + "- " * 300_000,
        "",
        None,
    ]
    docs = create_docs_df(spark, enumerate(matching + non_matching))
    candidates = docs.where(
        mentions._build_pattern_prefilter(patterns)(F.lower("text"))
    )
    assert sorted(row.text for row in candidates.collect()) == matching


def test_prefilter_uses_phrase_matching_for_hundreds_of_patterns(spark):
    words = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    pattern_rows = [
        (template.format(word),)
        for word in words
        for template in ("{} me _", "to _ {}")
    ]
    patterns = create_small_table(spark, pattern_rows, "pattern string")
    matching = [
        template.format(word)
        for word in words
        for template in ("{} me now", "to x-ray, {}")
    ]
    docs = create_docs_df(
        spark, enumerate(matching + [f"me {word} to" for word in words])
    )
    candidates = docs.where(
        mentions._build_pattern_prefilter(patterns)(F.lower("text"))
    )
    assert sorted(row.text for row in candidates.collect()) == sorted(matching)


@pytest.mark.parametrize("most_phrases", [0, 100], ids=["by words", "by phrases"])
def test_passage_mentions_match_full_text_mentions(spark, monkeypatch, most_phrases):
    monkeypatch.setattr(mentions, "_PATTERNS_SOUGHT_AS_PHRASES", most_phrases)
    rng = random.Random(2)
    fragments = [
        *TEXT_FRAGMENTS,
        "+1 (555) 010 0199",
        "\f",
        "\v",
        *["call me ", "on ", "to ", "да "] * 3,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)]
    docs = create_docs_df(spark, enumerate([*texts, "", None]))
    all_mentions = mentions._extract_mentions(docs, mentions._TOKEN, F.isnotnull)
    plain_mentions = mentions._extract_mentions(
        docs, mentions._TOKEN, mentions._is_plain_token
    )
    pattern_strings = ["call me _", "on = _", "to _ on", "_ да to", "电 _", '"x ray"']
    patterns = create_small_table(spark, zip(pattern_strings), "pattern string")
    has_pattern = F.arrays_overlap("patterns", F.lit(pattern_strings))
    for actual, expected in (
        (mentions.find_code_mentions(docs), all_mentions.where("is_code")),
        (
            mentions.find_plain_mentions(docs, patterns).where(has_pattern),
            plain_mentions.where(has_pattern),
        ),
    ):
        rows = sorted(actual.collect())
        assert len(rows) > 100
        assert rows == sorted(expected.collect())
