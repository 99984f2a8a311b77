"""Reports on the sample corpora agree with reference SQL, pure Python and held-out labels."""

import hashlib
import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratinglab.llm import queries
from ratinglab.llm.corpus import in_fold
from tests.llm.support import split_words
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_tokenizer import reference_encoding
from tests.support import assert_tables_equal, run_sql


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def with_texts(query, corpus):
    rows = query(corpus.spark, corpus.folder).join(corpus.documents, "doc_id").collect()
    assert len(rows) == corpus.documents.count()
    return rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
        (queries.infilling_examples, queries.INFILLING_EXAMPLES_SQL),
    ],
    ids=["near_duplicates", "benchmark_leaks", "infilling_examples"],
)
def test_report_matches_reference_sql(corpus, query, sql):
    assert_tables_equal(
        query(corpus.spark, corpus.folder).toArrow(), run_sql(sql, corpus.folder)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_classifiers_meet_minimum_per_class_recall_on_held_out_data(
    larger_corpus, query, label, least_recall
):
    scored = query(larger_corpus.spark, larger_corpus.folder)
    rows = scored.join(larger_corpus.labels, "doc_id").where("held_out").toPandas()
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == rows[label]).groupby(
        rows[label]
    ).mean().min() >= least_recall


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.quality_scores, "quality", (0, 5)),
        (queries.toxicity_scores, "toxic", (2, 4)),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    corpus, tmp_path, query, label, fold
):
    flipped = F.when(in_fold(*fold), 1 - F.col(label)).otherwise(F.col(label))
    corpus.labels.withColumn(label, flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus.documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    results = (
        query(corpus.spark, folder).toArrow()
        for folder in (corpus.folder, str(tmp_path))
    )
    assert_tables_equal(*results, tolerance=1e-6)


def test_token_digests(corpus):
    reference = reference_encoding()
    for row in with_texts(queries.token_round_trip, corpus):
        ids = reference.encode_ordinary(row.text)
        assert row[1:4] == (len(ids), sha256(" ".join(map(str, ids))), sha256(row.text))


def test_personal_data_counts_and_digests(corpus):
    for row in with_texts(queries.personal_data_spans, corpus):
        spans = reference_spans(row.text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, *_ in spans)
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(","))


def test_shard_sizes_and_checksums(corpus):
    rows = with_texts(queries.shard_assignment, corpus)
    assert sorted(16 * row.slot + row.shard for row in rows) == list(range(len(rows)))
    for row in rows:
        assert row[1:4] == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
            "rows",
        )


def test_baseline_scores_use_only_training_rows(corpus):
    rows = with_texts(queries.language_model_scores, corpus)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    counts = Counter(
        word
        for row in rows
        if not row.held_out
        for word in [*split_words(row.text), ""]
    )
    n_tokens = counts.total()
    for row in rows:
        smoothed_counts = [counts[word] + 0.5 for word in [*split_words(row.text), ""]]
        expected = sum(
            math.log10(n / (n_tokens + 0.5 * (len(counts) + 1)))
            for n in smoothed_counts
        )
        assert (row.train_tokens, row.base_score) == (n_tokens, pytest.approx(expected))
        assert row.score < 0
