"""Synthetic documents and pure-Python reference implementations for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.sources.tables import create_small_table

# Synthetic edge cases: null, blank, very short, unsegmented and multi-script texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "\ufeffÉcole ÉCOLE école İstanbul ß \u00a0 \u2028 \x00 \x1c end",
    "日本語の文章。句読点、それから😀絵文字",
    "a" * 5000,
    "la " * 3000,
]

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "fields key extra row own joined number repeated replies label node row_key places bucket "
    "value kind start end pattern file directory term _source _salt"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeou"]


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_table(spark, rows, "doc_id bigint, text string")


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus duplicate rows, a duplicate ID and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=9000))
    return [
        *rows,
        rows[4],
        rows[0],
        (9003, "another text under the same id"),
        (None, "no id here"),
    ]


def with_conflicting_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal column names, each holding its own name."""
    return docs_df.withColumns(
        {name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_names]}
    )


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are present and unchanged."""
    assert result_df.select(*INTERNAL_COLUMN_NAMES).distinct().collect() == [
        tuple(INTERNAL_COLUMN_NAMES)
    ]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate pseudo-words from random syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = generate_words(rng, 1)[0] + "x"
    return edited


def split_words(text: str | None) -> list[str]:
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER))


def build_shingles(words: list[str], width: int) -> set[tuple]:
    """Return all shingles of ``width`` words, or the whole sequence as one if it is shorter."""
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets."""
    return len(left & right) / len(left | right)


def reference_splitmix64(value: int) -> int:
    """Apply the SplitMix64 finalizer to a Python integer."""
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value %= 2**64
        value = (value ^ value >> shift) * multiplier
    return value


def reference_extend_hash(sequence_hash: int, word_hash: int) -> int:
    """Combine a sequence's hash with the hash of its next element."""
    return reference_splitmix64(sequence_hash * 0x9E3779B97F4A7C15 + word_hash)
