"""Tests that Fenwick tree split points match a naive split and that the transform is reversible."""

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratinglab.llm.fenwick import FenwickTrees
from ratinglab.llm.fill_in_middle import FillInMiddle
from ratinglab.llm.hashing import Ragged
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, physical_plan

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_fill_in_middle(settings, doc_id, text):
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = hashlib.sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).digest()
    draws = [int.from_bytes(digest[offset : offset + 4]) for offset in (0, 4, 8, 12)]
    has_sentinel = any(sentinel in text for sentinel in settings.sentinels)
    if not text or has_sentinel or draws[2] % 100 >= settings.percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = [
        "".join(segment) for segment in (units[:start], units[end:], units[start:end])
    ]
    form = "spm" if draws[3] % 100 < settings.spm_percent else "psm"
    output = "".join(settings.sentinels[i] + parts[i] for i in map("psm".index, form))
    return len(units), form, len(parts[0]), len(parts[2]), output


@given(
    st.lists(st.lists(st.integers(0, 3), max_size=40), min_size=1), st.integers(0, 60)
)
def test_fenwick_descent_matches_prefix_sums(runs, limit):
    counts = np.array([(n, n + 1) for run in runs for n in run], int).reshape(-1, 2)
    trees = FenwickTrees.over(Ragged(counts, np.array([len(run) for run in runs])))
    assert trees.totals().tolist() == [[sum(run), sum(run) + len(run)] for run in runs]
    for run, n_blocks, sums in zip(runs, *trees.descend(np.full(len(runs), limit))):
        assert n_blocks == sum(total <= limit for total in accumulate(run))
        assert sums.tolist() == [sum(run[:n_blocks]), sum(run[:n_blocks]) + n_blocks]


@pytest.mark.parametrize(
    "settings",
    [
        FillInMiddle(),
        FillInMiddle(percent=100, block_bytes=3),
        FillInMiddle(
            7, 90, 50, "line", ("<|pre|>", "<|suf|>", "<|mid|>"), block_bytes=1
        ),
        FillInMiddle(percent=100, unit="character", block_bytes=5),
    ],
)
def test_transform_matches_reference_and_round_trips(spark, settings):
    rng = random.Random(4)
    fragments = [*"ab<P>  \t\n\r \x1cé語😀", "word", "<S", "M>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([1, 3, 30, 900])))
        for _ in range(400)
    ]
    texts += ["has <M> inside", "é😀 long\n" * 300_000, " " * 700 + "x" * 700]
    rows = [*enumerate(texts, start=-3), *edge_case_rows()]

    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "cuts", "form", "output"
    )
    transformed = settings.transform(docs)
    restored = settings.restore(transformed.withColumnRenamed("text", "original"))
    expected = [
        (*row, *reference_fill_in_middle(settings, row[0], row[1] or ""))
        for row in rows
    ]
    assert to_multiset(
        restored.select("doc_id", "original", *RESULT_COLUMNS)
    ) == to_multiset(expected)
    assert restored.where(
        "NOT restored <=> coalesce(original, '') OR cuts != 'cuts'"
    ).isEmpty()
    assert_columns_preserved(restored)
    assert "Exchange" not in physical_plan(restored)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    result = (
        FillInMiddle().transform(create_docs_df(spark, rows)).select(*RESULT_COLUMNS)
    )
    assert result.collect() == [(0, "plain", None, None, "")] * len(rows)


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("|p|", "<s>", "<m>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError):
        FillInMiddle(sentinels=sentinels)
