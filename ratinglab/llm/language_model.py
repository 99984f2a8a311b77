"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every training n-gram is kept, at a little over one byte each. The filter is broadcast, and workers
look up counts in it and smooth them (Talbot and Osborne, EMNLP 2007). A filter too large to
broadcast stays partitioned and the n-grams are shuffled to it, which gives identical results.
"""

import json
import math
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.batches import list_array, map_texts
from ratinglab.llm.bloom import FilterLayout, concat_filters
from ratinglab.llm.expressions import unique_column_name, text_or_empty
from ratinglab.llm.hashing import Ragged
from ratinglab.llm.ngrams import (
    count_ngrams,
    is_token,
    compute_ngram_keys,
    lag_values,
    tokens_of,
)
from ratinglab.llm.routed_scoring import compute_routed_scores
from ratinglab.llm.vocabulary import PSEUDO_COUNT, Vocabulary
from ratinglab.operators.joins import HotKeys, lookup
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import create_small_table
from ratinglab.sources.versioned import VersionStore

ORDER = 2
MAX_BROADCAST_BYTES = 256 * 2**20

_MIN_PARTS = 256
_TEXT_BYTES_PER_PART = 16 * 2**20
_PART_SCHEMA = "part bigint, filter binary, tokens array<bigint>, counts array<bigint>"


@dataclass(frozen=True)
class Smoothing:
    """Interpolates each n-gram's relative frequency with the lower-order estimate.

    The higher order's weight approaches ``max_weight``, and is half of that for a history seen
    ``half_count`` times. Unigrams get a pseudo-count, so no token has probability 0.
    """

    max_weight: float = 0.5
    half_count: float = 100.0

    def log10_probabilities(self, counts: list[Ragged], total: float) -> np.ndarray:
        """Score each text from the counts, per order, of the n-grams ending at each token.

        An n-gram cannot be more frequent than its history or its suffix, so its count is capped at
        both. This removes many of the filter's false positives.
        """
        ngram_counts = counts[0].values
        n_training_texts = ngram_counts[-1]
        probability = np.minimum((ngram_counts + PSEUDO_COUNT) / total, 1)
        for lower_order, higher_order in pairwise(counts):
            history_counts = lag_values(lower_order, n_training_texts)
            ngram_counts = np.minimum(
                higher_order.values, np.minimum(history_counts, ngram_counts)
            )
            weight = self.max_weight / (history_counts + self.half_count)
            probability += weight * (ngram_counts - history_counts * probability)
        return Ragged(np.log10(probability), counts[0].sizes).sums()


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model. ``parts`` is a materialized table with one ``filter`` per ``part``."""

    order: int
    layout: FilterLayout
    smoothing: Smoothing
    parts: DataFrame
    n_bytes: int
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        base: float = 2.0,
        bits_per_entry: float = 10.0,
        smoothing: Smoothing = Smoothing(),
    ) -> "BloomLanguageModel":
        """Count all n-grams of up to ``order`` tokens and store the counts in Bloom filters.

        Null texts are treated as empty, and duplicate rows are each counted. A model fitted on no
        documents has only the unknown token and assigns every text probability 1.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_parts = max(_MIN_PARTS, math.ceil(order * text_bytes / _TEXT_BYTES_PER_PART))
        layout = FilterLayout(n_parts, base, bits_per_entry)

        def build_partition(
            part: int, keys: np.ndarray, counts: np.ndarray
        ) -> pa.Table:
            is_unigram = is_token(keys)
            unigram_columns = [
                list_array(x[is_unigram].view(np.int64), [is_unigram.sum()])
                for x in (keys, counts)
            ]
            columns = [[part], [layout.build(keys, counts).tobytes()], *unigram_columns]
            return pa.table(columns, ["part", "filter", "tokens", "counts"])

        parts_df = materialize(
            count_ngrams(docs, order, layout, build_partition, _PART_SCHEMA)
        )
        totals = parts_df.selectExpr(
            "sum(octet_length(filter))",
            "sum(aggregate(counts, 0L, (total, n) -> total + n))",
            "sum(size(counts))",
        )
        n_bytes, n_tokens, n_distinct = (total or 0 for total in totals.first())
        counts = parts_df.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
            "token", "n"
        )
        vocabulary = Vocabulary(counts, n_tokens, n_distinct)
        return cls(
            order,
            layout,
            smoothing,
            parts_df.select("part", "filter"),
            n_bytes,
            vocabulary,
        )

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add a ``log10_probability`` column computed from the full, untruncated text.

        Null texts are scored as empty, duplicate rows get the same score, and empty input gives
        empty output. An existing ``log10_probability`` column is overwritten; all others are
        preserved. If the filter is too large to broadcast, the scores are joined back to the rows,
        so select only the columns that you need downstream.
        """
        if self.n_bytes > max_broadcast_bytes:
            digest_col = unique_column_name(docs, "digest")
            return self._with_routed_scores(
                docs, docs.withColumn(digest_col, _text_digest()), digest_col
            )
        full_filter = concat_filters(self.parts.toLocalIterator(), self.layout.n_parts)
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(full_filter)
        score = map_texts(
            docs,
            partial(self._scorer.in_place, broadcast_filter),
            "double",
            movable=True,
        )
        return docs.withColumn("log10_probability", score)

    def score_with_baseline(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Replace ``text`` with the model and vocabulary scores. No text is stored or shuffled."""
        if self.n_bytes <= max_broadcast_bytes:
            return self.vocabulary.score(self.score(docs, max_broadcast_bytes))
        digest_col = unique_column_name(docs, "digest")
        baseline_df = materialize(
            self.vocabulary.score(docs.withColumn(digest_col, _text_digest()))
        )
        return self._with_routed_scores(docs, baseline_df, digest_col)

    def save(self, path: str) -> None:
        """Commit the model as a new version under ``path``."""
        spark = self.parts.sparkSession
        vocabulary = self.vocabulary
        sizes = self.n_bytes, vocabulary.n_tokens, vocabulary.n_distinct
        summary = json.dumps(
            [self.order, astuple(self.layout), astuple(self.smoothing), *sizes]
        )
        tables = {
            "summary": create_small_table(spark, [(summary,)], "json string"),
            "parts": self.parts,
            "counts": vocabulary.counts,
        }
        VersionStore(spark, path).commit(tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomLanguageModel":
        """Load the latest complete version of a saved model."""
        version_dir = VersionStore(spark, path).find()
        summary, parts, counts = (
            spark.read.parquet(f"{version_dir}/{name}")
            for name in ("summary", "parts", "counts")
        )
        order, layout, smoothing, n_bytes, *sizes = json.loads(summary.first().json)
        vocabulary = Vocabulary(counts, *sizes)
        return cls(
            order,
            FilterLayout(*layout),
            Smoothing(*smoothing),
            parts,
            n_bytes,
            vocabulary,
        )

    @property
    def _scorer(self) -> "_Scorer":
        return _Scorer(
            self.order, self.layout, self.smoothing, self.vocabulary.smoothed_total
        )

    def _with_routed_scores(
        self, docs: DataFrame, keyed_df: DataFrame, digest_col: str
    ) -> DataFrame:
        """Score ``docs``, join the scores to ``keyed_df`` on the text digest and drop the key."""
        texts = docs.select(_text_digest().alias("digest"), "text")
        score_fn = self._scorer.of_levels
        scores = compute_routed_scores(
            texts, self.parts, self.n_bytes, self.layout, self.order, score_fn
        )
        materialized_scores = materialize(scores.toDF(digest_col, "log10_probability"))
        keyed_df = keyed_df.drop("log10_probability")
        return lookup(
            keyed_df, materialized_scores, digest_col, hot_keys=HotKeys(keyed_df)
        ).drop(digest_col)


@dataclass(frozen=True)
class _Scorer:
    """Scoring logic that runs on the executors."""

    order: int
    layout: FilterLayout
    smoothing: Smoothing
    total: float

    def in_place(self, broadcast_filter: Broadcast, texts: pa.Array) -> pa.Array:
        filter_words, starts, sizes = broadcast_filter.value
        keys = compute_ngram_keys(tokens_of(texts), self.order)
        unique_keys, inverse = np.unique(
            [order_keys.values for order_keys in keys], return_inverse=True
        )
        parts = self.layout.part_of(unique_keys)
        levels = self.layout.levels(
            unique_keys, filter_words, starts[parts], sizes[parts]
        )
        return self.of_levels(levels[inverse], keys[0].sizes)

    def of_levels(self, levels: np.ndarray, sizes: np.ndarray) -> pa.Array:
        counts = [Ragged(row, sizes) for row in self.layout.counts(levels)]
        return pa.array(self.smoothing.log10_probabilities(counts, self.total))


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))
