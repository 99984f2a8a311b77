"""Tests that fingerprints give unbiased Jaccard similarity estimates for short and long texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ratinglab.llm.fingerprints import Fingerprinter, as_hex
from ratinglab.llm.queries import compare_edits, fingerprinted_neighbours
from ratinglab.sources.tables import create_small_table
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    jaccard,
    edge_case_rows,
    generate_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import physical_plan


@pytest.mark.parametrize(("n_bins", "bits"), [(128, 8), (256, 1), (96, 2)])
def test_similarity_estimates_are_unbiased_with_low_variance(spark, n_bins, bits):
    rng = random.Random(4)
    fingerprinter = Fingerprinter(n_bins, bits)
    rows = []
    for size in (8, 30, 600):
        for _ in range(80):
            left = generate_words(rng, size)
            right = left[: size * 3 // 4] + generate_words(rng, size // 4)
            exact_jaccard = jaccard(build_shingles(left, 5), build_shingles(right, 5))
            rows.append((size, " ".join(left), " ".join(right), exact_jaccard))
    pairs = create_small_table(
        spark, rows, "size int, one string, other string, truth double"
    )
    estimate = fingerprinter.similarity(
        *map(fingerprinter.fingerprint, ("one", "other"))
    )
    errors = pairs.select("size", (estimate - pairs.truth).alias("error")).toPandas()
    errors_by_size = errors.groupby("size").error
    assert (
        np.abs(errors_by_size.mean()).max() < 0.025
        and errors_by_size.std().max() < 0.085
    )


def test_fingerprints_match_only_for_equivalent_texts(spark):
    fingerprinter = Fingerprinter()
    docs = with_conflicting_columns(
        create_docs_df(spark, edge_case_rows()), "fingerprint"
    )
    result = fingerprinter.add_to(docs)
    assert_columns_preserved(result)
    hex_rows = result.select("text", as_hex("fingerprint")).collect()
    hex_by_text = {(text or "").strip(): digits for text, digits in hex_rows}
    assert (
        result.select("fingerprint").distinct().count()
        == len(hex_by_text)
        == len(set(hex_by_text.values()))
    )
    assert {len(digits) for digits in hex_by_text.values()} == {128 * 8 // 4}

    rows = [(f"word{i}", f"word{i + 1}", f"WORD{i}\n") for i in range(600)]
    words = create_small_table(spark, rows, "one string, other string, alike string")
    base, different, equivalent = map(fingerprinter.fingerprint, words.columns)
    similarities = words.select(
        *(fingerprinter.similarity(base, other) for other in (different, equivalent))
    )
    assert all(
        0 <= mismatch_score < 0.06 and match_score == 1
        for mismatch_score, match_score in similarities.collect()
    )


def chained_hash(*parts):
    """Return Spark's xxhash64 of the given byte strings as a signed integer."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - 2**64 * (value >= 2**63)


def reference_fingerprint(text, probes):
    """Return one byte for each of 128 bins. ``probes`` maps a bin to those tried first if it is empty."""
    minima = {}
    for shingle in build_shingles(text.lower().split(), 5) or [()]:
        value = chained_hash(*map(str.encode, shingle)) % (128 << 48)
        minima[value >> 48] = min(value, minima.get(value >> 48, value))
    low_bytes = []
    for bin_id in range(128):
        bin_key = bin_id.to_bytes(4, "little")
        fallbacks = sorted(
            minima, key=lambda b: chained_hash(bin_key, b.to_bytes(8, "little"))
        )
        source_bin = next(
            b for b in [bin_id, *probes[bin_id], *fallbacks] if b in minima
        )
        low_bytes.append(
            chained_hash(minima[source_bin].to_bytes(8, "little"), bin_key) % 256
        )
    return bytes(low_bytes)


def test_fingerprints_and_similarities_match_reference(spark, tmp_path):
    probe_exprs = (
        F.expr(f"pmod(hash(int(id), {attempt}), 128)") for attempt in range(12)
    )
    probes = dict(spark.range(128).select("id", F.array(*probe_exprs)).collect())
    words = generate_words(random.Random(5), 100_000)
    texts = [
        " ".join(words[:size]).title()
        for size in (0, 1, 5, 7, 40, 60, 400, 60_000, 100_000)
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    neighbours = fingerprinted_neighbours(spark, str(tmp_path))
    second_half = F.expr("right(text, length(text) DIV 2)")
    actual = sorted(
        compare_edits(neighbours.withColumn("edited", second_half)).collect()
    )

    for row, text in zip(actual, texts, strict=True):
        versions = text, text[len(text) - len(text) // 2 :], texts[row.doc_id - 1]
        original, *others = (
            reference_fingerprint(version, probes) for version in versions
        )
        assert (row.fingerprint, row.edited_fingerprint) == (
            original.hex(),
            others[0].hex(),
        )
        match_rates = [
            np.mean(np.equal(list(original), list(other))) for other in others
        ]
        expected = [max(0, (256 * rate - 1) / 255) for rate in match_rates]
        assert [row.near_edited, row.near_next] == pytest.approx(expected)
    assert 0.35 < actual[-1].near_edited < 0.65


def test_plan_has_no_python_udf_or_shuffle(corpus):
    plan = physical_plan(Fingerprinter().add_to(corpus.documents))
    assert "Exchange" not in plan and "Python" not in plan


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert Fingerprinter().add_to(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        Fingerprinter(n_bins=10, bits=3)
