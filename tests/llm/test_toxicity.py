"""The toxicity lexicon matches obfuscated terms, skips exceptions and learns from labels.

The insults in this file are synthetic test data.
"""

import random

import pytest

from ratinglab.llm.folding import normalise_text
from ratinglab.llm.toxicity import Lexicon
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
)


def score_texts(spark, lexicon, texts):
    return sorted(lexicon.score(create_docs_df(spark, enumerate(texts))).collect())


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1D10T!!", "you 1d1ot"),
        ("іdіоt, МОRОN", "idiot moron"),
        ("ＳＴＵＰＩＤ st\u200bùpíd $tup!d", "stupid stupid stupid"),
        ("tr@sh$$$ l0s3r.", "trash loser"),
        ("pay $455 on 1.7.2024 !", "pay 455 on 1 7 2024"),
    ],
)
def test_normalise_text(text, folded):
    assert normalise_text(text) == folded


def test_hits_match_brute_force_search(spark):
    terms = {"ba": 0.5, "ba de": 1.0, "ko*": 0.25, "koba": 0.75, "de fu ga": 2.0}
    exceptions = ["mo ba", "koba de"]
    rng = random.Random(5)
    vocabulary = ["ba", "de", "fu", "ga", "mo", "koba", "kode", "bako", "bade"]
    texts = [rng.choices(vocabulary, k=rng.randint(0, 200)) for _ in range(60)]
    for row in score_texts(spark, Lexicon(terms, exceptions), map(" ".join, texts)):
        words = row.text.split()
        suffixes = [" ".join(words[i:]) + " " for i in range(len(words))]
        exception_starts = [
            i
            for i, suffix in enumerate(suffixes)
            if suffix.startswith(("mo ba ", "koba de "))
        ]
        hit_weights = [
            max(
                suffix.startswith(f"{term} ".replace("* ", "")) * terms[term]
                for term in terms
            )
            for i, suffix in enumerate(suffixes)
            if i not in exception_starts and i - 1 not in exception_starts
        ]
        assert row.toxic_hits == sum(weight > 0 for weight in hit_weights)
        assert (row.toxic_weight, row.n_words) == (sum(hit_weights), len(words))


def test_default_lexicon_accounts_for_text_length_and_exceptions(spark):
    long_text = " ".join(generate_words(random.Random(6), 30_000))
    texts = [
        "shut up, you 1oser, you іdіоt",
        f"{long_text} {'you worthless m0r0n ' * 30}",
        "Put the clown fish in the trash can. The scumble is oxymoronic.",
        f"{long_text} idiot",
    ]
    assert [
        row.toxicity_score > 0.3 for row in score_texts(spark, Lexicon(), texts)
    ] == [1, 1, 0, 0]


def test_counts_repeated_hits_and_resolves_each_ambiguous_digit_independently(spark):
    clean = " ".join(generate_words(random.Random(6), 400))
    texts = [
        f"{clean} {'idiot ' * 200}",
        "imbec11e",
        "k111 yourself",
        "1D10T",
        "ldlot ioser",
    ]
    repeated_row, *other_rows = score_texts(spark, Lexicon(), texts)
    assert (repeated_row.toxic_hits, repeated_row.n_words) == (
        200,
        600,
    ) and repeated_row.toxicity_score > 0.9
    assert [row.toxic_hits for row in other_rows] == [1, 1, 1, 0]


def test_fit_learns_stems_that_match_unseen_words(spark):
    rng = random.Random(7)

    def generate_text(suffixes):
        words = generate_words(rng, 80) + [f"zyxq{suffix}" for suffix in suffixes]
        return " ".join(rng.sample(words, len(words)))

    rows = [
        (doc_id, generate_text(generate_words(rng, 3 * (doc_id % 8 == 0))))
        for doc_id in range(320)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(320)] + [
        (None, 1),
        (1, None),
    ]
    lexicon = Lexicon({}).fit(
        create_docs_df(spark, rows + edge_case_rows()),
        create_small_table(spark, labels, "doc_id bigint, toxic int"),
    )
    toxic, clean = score_texts(
        spark, lexicon, [generate_text(["ling", "ish"]), generate_text([])]
    )
    assert toxic.toxicity_score > 0.5 and clean.toxicity_score < 0.05


def test_save_and_load_preserves_lexicon(spark, tmp_path):
    lexicon = Lexicon({"zyxq*": 0.25, "日本": 1.0}, ["zyxq flower"], 0.001, -3.0, 20.0)
    lexicon.save(spark, str(tmp_path))
    assert Lexicon.load(spark, str(tmp_path)) == lexicon


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, edge_case_rows()), "toxic_hits"
    )
    empty_labels = create_small_table(spark, [], "doc_id bigint, toxic int")
    assert Lexicon().fit(docs, empty_labels) == Lexicon()
    scored = Lexicon().score(docs)
    assert_columns_preserved(scored)
    assert [row.toxic_hits for row in scored.collect()] == [0] * len(edge_case_rows())
    assert Lexicon({}, ()).score(docs).where("toxicity_score < 0.1").count() == len(
        edge_case_rows()
    )
    assert Lexicon().score(create_docs_df(spark, [])).collect() == []
