"""Compute exact n-gram counts for a corpus, keyed by 64-bit hash.

Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended. Each task
pre-aggregates its counts and shuffles them as packed arrays, so a frequent n-gram costs no more
than a rare one.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratinglab.llm.batches import limit_batch_bytes, list_array, chunk_texts
from ratinglab.llm.bloom import FilterLayout
from ratinglab.llm.hashing import GOLDEN_RATIO_64, Ragged, extend_hashes, word_hashes

# The lowest bit of a key distinguishes unigrams from longer n-grams.
_TOKEN_FLAG = np.uint64(1)
_END_TOKEN = GOLDEN_RATIO_64 | _TOKEN_FLAG
_KEYS_PER_FLUSH = 2**21


def tokens_of(texts: pa.Array) -> Ragged:
    """Tokenize each text and return the hash key of each token."""
    words = word_hashes(texts)
    keys = np.insert(words.values | _TOKEN_FLAG, np.cumsum(words.sizes), _END_TOKEN)
    return Ragged(keys, words.sizes + 1)


def compute_ngram_keys(tokens: Ragged, order: int) -> list[Ragged]:
    """Return the key of the n-gram ending at each token, for every length up to ``order``.

    The start of each text is padded with end tokens.
    """
    keys = [tokens]
    for length in np.arange(1, order, dtype=np.uint64):
        extended_keys = extend_hashes(
            lag_values(keys[-1], _END_TOKEN) + length, tokens.values
        )
        keys.append(Ragged(extended_keys & ~_TOKEN_FLAG, tokens.sizes))
    return keys


def lag_values(token_values: Ragged, fill_value: np.generic) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at a text's start."""
    previous = np.roll(token_values.values, 1)
    previous[token_values.starts] = fill_value
    return previous


def is_token(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unigram keys."""
    return keys & _TOKEN_FLAG > 0


def count_ngrams(
    docs: DataFrame,
    order: int,
    layout: FilterLayout,
    summarise: Callable[[int, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Count n-grams and apply ``summarise`` to each partition's id, distinct keys and counts."""
    limit_batch_bytes(docs.sparkSession)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys in _buffered_keys(batches, order):
            keys, counts = np.unique(keys, return_counts=True)
            partition_ids, sizes = np.unique(layout.part_of(keys), return_counts=True)
            list_columns = (
                list_array(x, sizes)
                for x in (keys.view(np.int64), counts.astype(np.int32))
            )
            yield pa.record_batch(
                [partition_ids, *list_columns], ["part", "keys", "counts"]
            )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys, counts = (
            pc.list_flatten(column).to_numpy() for column in partial_counts.columns[1:]
        )
        keys, inverse = np.unique(keys.view(np.uint64), return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return summarise(partial_counts["part"][0].as_py(), keys, totals)

    partial_schema = "part bigint, keys array<bigint>, counts array<int>"
    partial_counts = docs.select("text").mapInArrow(
        compute_partial_counts, partial_schema
    )
    return partial_counts.groupBy("part").applyInArrow(merge_counts, schema)


def _buffered_keys(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        for texts in chunk_texts(batch["text"]):
            buffer += [
                keys.values for keys in compute_ngram_keys(tokens_of(texts), order)
            ]
            if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
                flushed_keys, buffer = np.concatenate(buffer), []
                yield flushed_keys
    if buffer:
        yield np.concatenate(buffer)
