"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al., EACL 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A
document is the mean of its feature embeddings, and a softmax layer maps that to probabilities.
Case and punctuation are preserved, since all-caps and noisy punctuation indicate low quality.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.batches import map_texts, chunk_texts
from ratinglab.llm.corpus import labelled_examples
from ratinglab.llm.hashing import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    word_hashes,
    build_word_table,
)
from ratinglab.sources.scratch import release_materialized
from ratinglab.sources.tables import create_small_table
from ratinglab.sources.versioned import VersionStore

MAX_EXAMPLES = 20_000
BUCKET_BITS = 18
DIMENSIONS = 8
CHARACTER_NGRAMS = range(3, 6)

_CASED_WORDS = build_word_table(string.whitespace, fold_case=False)
_CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)
_SHARD_BYTES = 4 * 2**20
_MIN_STEPS_PER_ROUND = 1_500


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings and the output weights that map a mean embedding to two logits."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        rounds: int = 3,
        learning_rate: float = 1.0,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the full texts of at most ``max_examples`` documents labelled 0 or 1.

        The examples are hash-partitioned into shards of a few megabytes. In each round, every shard
        runs stochastic gradient descent from the current model and the results are averaged. With
        no examples, the model scores every text 0.5.
        """
        examples = labelled_examples(docs, labels, label_column, max_examples)
        n_bytes = examples.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        n_shards = max(1, math.ceil(n_bytes / _SHARD_BYTES))
        output = np.random.default_rng(seed).normal(
            0, DIMENSIONS**-0.5, (2, DIMENSIONS)
        )
        model = cls(
            np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32),
            output.astype(np.float32),
        )
        for round_index in range(rounds if n_bytes else 0):
            shard = F.pmod(F.xxhash64("text", F.lit(round_index)), F.lit(n_shards))
            decayed_rate = learning_rate * (1 - round_index / rounds)
            model = model._after_round(
                examples.withColumn("shard", shard), decayed_rate, seed + round_index
            )
        release_materialized(examples)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the probability of label 1, computed on the untruncated text.

        Null texts are scored as empty, duplicate rows get the same score, and empty input gives
        empty output. Other columns are preserved unless they share the output column's name.
        """
        return docs.withColumn("quality_score", self._probability(docs))

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.where(self._probability(docs) >= min_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Commit the model as the next version at ``path``."""
        weights = [(self.embeddings.tobytes(), self.output.tobytes())]
        table = create_small_table(spark, weights, "embeddings binary, output binary")
        VersionStore(spark, path).commit({"weights": table})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the latest complete version of a saved model."""
        weights = spark.read.parquet(
            f"{VersionStore(spark, path).find()}/weights"
        ).first()
        return cls(
            *(
                np.frombuffer(blob, np.float32).reshape(-1, DIMENSIONS)
                for blob in weights
            )
        )

    def _probability(self, docs: DataFrame) -> Column:
        # The layers are linear up to the softmax, so each bucket's contribution to the margin
        # between the two logits can be precomputed.
        margins = docs.sparkSession.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            feature_groups = features(texts)
            total = sum(
                Ragged(margins.value[group.values], group.sizes).sums()
                for group in feature_groups
            )
            margin = total.astype(np.float64) / sum(
                group.sizes for group in feature_groups
            )
            return pa.array(0.5 + 0.5 * np.tanh(margin / 2))

        return map_texts(docs, predict_proba, "double")

    def _after_round(
        self, examples: DataFrame, learning_rate: float, seed: int
    ) -> "QualityModel":
        """Train one round on each shard, starting from this model, and return the averaged model."""
        weights = np.vstack([self.embeddings, self.output])
        broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
        columns = [f"d{dim}" for dim in range(DIMENSIONS)]
        schema = ", ".join(["row bigint", *(f"{column} float" for column in columns)])

        def train_shard(shard: pa.Table) -> pa.Table:
            delta = _run_sgd(
                broadcast_weights,
                shard.sort_by([("text", "ascending")]),
                learning_rate,
                seed,
            )
            rows = np.union1d(np.flatnonzero(delta.any(axis=1)), [len(delta) - 1])
            return pa.table([rows, *delta[rows].T], ["row", *columns])

        deltas = examples.groupBy("shard").applyInArrow(train_shard, schema)
        totals = deltas.groupBy("row").agg(F.count("*"), *map(F.sum, columns)).toArrow()
        broadcast_weights.destroy()
        rows, n_shards, *sums = (column.to_numpy() for column in totals.columns)
        weights[rows] += np.column_stack(sums) / n_shards.max()
        return QualityModel(weights[:-2], weights[-2:])


def features(texts: pa.Array) -> list[Ragged]:
    """Return each text's feature buckets, as one ragged array per feature type.

    Every text has an end marker, whose weight in the mean encodes the text's length. A bigram is
    hashed by the difference of its word hashes, so all immediately repeated words share one bucket,
    whether or not they were seen in training.
    """
    words = word_hashes(texts, _CASED_WORDS)
    differences = Ragged(
        mix64(words.values - np.roll(words.values, 1) + GOLDEN_RATIO_64), words.sizes
    )
    bigrams = differences.where(np.diff(words.owners, prepend=-1) == 0)
    feature_groups = [
        Ragged(np.zeros(len(texts), np.uint32), np.ones(len(texts), np.int64))
    ]
    for hashes in (words, bigrams):
        buckets = (hashes.values >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
        feature_groups.append(Ragged(buckets, hashes.sizes))
    return feature_groups + _character_ngrams(texts)


def _character_ngrams(texts: pa.Array) -> list[Ragged]:
    """Hash the n-grams starting at each character. Spaces mark word and text boundaries."""
    padding = " " * (CHARACTER_NGRAMS[-1] - 1)
    padded = [f"{padding}{text}" for text in texts.to_pylist()]
    sizes = np.array([len(text) for text in padded])
    characters = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(sizes.sum(), np.uint32)
    feature_groups = []
    for length in range(1, CHARACTER_NGRAMS[-1] + 1):
        hashes += characters[length - 1 :][: len(hashes)]
        hashes *= _CHARACTER_MULTIPLIER
        if length in CHARACTER_NGRAMS:
            feature_groups.append(Ragged(hashes >> np.uint32(32 - BUCKET_BITS), sizes))
    return feature_groups


def _feature_frequencies(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their relative frequencies."""
    frequencies = []
    for chunk in chunk_texts(texts):
        for text_features in zip(*(group.runs() for group in features(chunk))):
            buckets, counts = np.unique(
                np.concatenate(text_features), return_counts=True
            )
            frequencies.append((buckets, (counts / counts.sum()).astype(np.float32)))
    return frequencies


def _run_sgd(
    start: Broadcast, examples: pa.Table, learning_rate: float, seed: int
) -> np.ndarray:
    """Run stochastic gradient descent on the cross-entropy loss and return the weight delta.

    Each embedding update is divided by the squared norm of the document's feature frequencies, so
    it moves the mean embedding equally far whether the document has ten features or a million.
    """
    weights = start.value.copy()
    embeddings, output = weights[:-2], weights[-2:]
    documents = _feature_frequencies(examples["text"].combine_chunks())
    targets = np.eye(2, dtype=np.float32)[
        (examples["label"].to_numpy() > 0).astype(int)
    ]
    n_steps = max(_MIN_STEPS_PER_ROUND, 2 * len(documents))
    for step, index in enumerate(
        np.random.default_rng(seed).permutation(n_steps) % len(documents)
    ):
        buckets, freqs = documents[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        logits = output @ mean
        exp_logits = np.exp(logits - logits.max())
        error = (
            learning_rate
            * (1 - step / n_steps)
            * (targets[index] - exp_logits / exp_logits.sum())
        )
        embeddings[buckets] = vectors + np.outer(
            freqs / (freqs @ freqs), error @ output
        )
        output += np.outer(error, mean) / (1 + mean @ mean) / DIMENSIONS
    return weights - start.value
