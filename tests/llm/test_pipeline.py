"""Each pipeline stage affects only the test documents injected to trigger it."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    replace_random_words,
    edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_tokenizer import reference_encoding
from tests.support import to_multiset


def write_corpus(spark, folder, rows, labels, benchmark_items):
    documents = create_docs_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    tables = {
        "documents": documents,
        "labels": create_small_table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_table(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_drops_or_redacts_injected_documents_and_encodes_clean_ones(spark, tmp_path):
    rng = random.Random(9)
    clean = {doc_id: " ".join(generate_words(rng, 150)) for doc_id in range(60)}
    low_quality = {
        doc_id: "!! ".join(generate_words(rng, 150)).upper()
        for doc_id in range(100, 120)
    }
    benchmark_text, filler = (" ".join(generate_words(rng, size)) for size in (25, 150))
    # The email address is synthetic test data.
    injected = {
        200: clean[5],
        201: " ".join(replace_random_words(rng, clean[6].split(), 1)),
        202: " ".join([*generate_words(rng, 400), benchmark_text]),
        203: f"{filler} ann@example.org",
    }
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality]
        if doc_id % 2
    ]
    rows = (clean | low_quality | injected).items()
    tokens = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    )
    decode = reference_encoding().decode
    actual = {
        row.doc_id: decode(row.token_ids)
        for row in tokens.where("round_trips").collect()
    }
    assert actual == clean | {203: f"{filler} [EMAIL]"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_columns(corpus, name, stage):
    sample_rows = corpus.documents.select("doc_id", "text").take(5)
    docs = with_conflicting_columns(
        create_docs_df(corpus.spark, edge_case_rows() + sample_rows), "spans", "matches"
    )
    result = materialize(stage(corpus.spark, docs, corpus.folder))
    if name == "bpe":
        assert result.where("round_trips").count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert_columns_preserved(result)


def test_each_stage_keeps_expected_edge_case_rows(spark, tmp_path):
    rng = random.Random(10)
    leak_prefix, pii_prefix = (" ".join(generate_words(rng, 150_000)) for _ in range(2))
    # The email address is synthetic test data.
    rows = [
        *edge_case_rows(),
        (1, f"{leak_prefix} name the river"),
        (2, f"{pii_prefix} ann@example.org"),
    ]
    folder = write_corpus(
        spark, tmp_path, rows, [], [(1, "Name the river."), (2, None)]
    )
    changes_by_stage = {
        "near_dedup": ([(9004, "Two WORDS")], []),
        "decontamination": ([rows[-2]], []),
        "pii": ([rows[-1]], [(2, f"{pii_prefix} [EMAIL]")]),
    }
    docs = create_docs_df(spark, rows)
    expected = to_multiset(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        removed, added = changes_by_stage.get(name, ([], []))
        expected = expected - to_multiset(removed) + to_multiset(added)
        assert to_multiset(docs) == expected, name


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
