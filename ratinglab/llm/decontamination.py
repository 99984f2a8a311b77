"""Benchmark decontamination using size-partitioned MinHash containment search.

Candidates come from a MinHash index of the items (``containment``) and are verified against the
shingles of the whole document. The index is broadcast, so the search needs no shuffle of documents.
"""

import math
import pickle
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.batches import list_array, map_texts, chunk_texts
from ratinglab.llm.containment import build_index, find_candidates
from ratinglab.llm.expressions import row_key, unique_column_name
from ratinglab.llm.hashing import Ragged, shingle_hashes, word_hashes, build_word_table
from ratinglab.operators.joins import HotKeys, lookup
from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_PROBABILITY = 1e-6
MAX_INDEX_BYTES = 64 * 2**20

# Scripts that are written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_NORMALISED_WORD_TABLE = build_word_table(
    string.whitespace + string.punctuation, fold_case=True
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_INDEX_BYTES_PER_ITEM = 1024
_INDEX_BYTES_PER_CHARACTER = 8
_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for the ``items`` (``item_id``, ``text``) of a benchmark.

    An item's containment is the fraction of its distinct shingles that occur in the document.
    Shingles are n-grams of ``shingle_words`` words, ignoring case and punctuation. A shorter item
    forms a single shingle of its own length, and in unspaced scripts each character is a word. An
    item matches if its containment is at least ``threshold``. There are no false positives, and a
    match whose shingles occur in one contiguous passage is missed with probability at most
    ``miss_probability``.

    Null texts and texts without words never match, and duplicate items count once. If the index
    would exceed ``max_index_bytes``, the benchmark is split into shards, each searched in its own pass.
    """

    items: DataFrame
    threshold: float = THRESHOLD
    shingle_words: int = SHINGLE_WORDS
    miss_probability: float = MISS_PROBABILITY
    max_index_bytes: int = MAX_INDEX_BYTES

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    def annotate(self, docs: DataFrame, name: str = "matches") -> DataFrame:
        """Add ``matches``: the ``item_id`` and ``containment`` of each matched item, sorted by id.

        Texts are never truncated. Duplicate rows get the same matches, ids may be null or
        non-unique, and empty input gives empty output. Existing columns are preserved, except that
        one with the same name as the result is replaced.
        """
        indexes = map(docs.sparkSession.sparkContext.broadcast, self._indexes())
        first_two = list(islice(indexes, 2))
        if len(first_two) == 1:
            return docs.withColumn(name, F.sort_array(self._matches(docs, *first_two)))

        join_key = unique_column_name(docs, "key")
        shard_matches = []
        for index in chain(first_two, indexes):
            matches = docs.select(
                row_key().alias(join_key), self._matches(docs, index).alias(name)
            )
            shard_matches.append(
                materialize(matches.where(F.size(name) > 0).distinct())
            )
            index.destroy()
        matches_by_key = (
            append_rows(*shard_matches)
            .groupBy(join_key)
            .agg(F.flatten(F.collect_list(name)).alias(name))
        )
        keyed_docs = docs.withColumn(join_key, row_key()).drop(name)
        joined = lookup(
            keyed_docs,
            materialize(matches_by_key),
            join_key,
            hot_keys=HotKeys(keyed_docs),
        )
        return joined.withColumn(name, F.sort_array(F.coalesce(name, F.array()))).drop(
            join_key
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows for which ``annotate`` finds no match, with all columns unchanged."""
        matches_col = unique_column_name(docs, "matches")
        return (
            self.annotate(docs, matches_col)
            .where(F.size(matches_col) == 0)
            .drop(matches_col)
        )

    def _matches(self, docs: DataFrame, index: Broadcast) -> Column:
        return map_texts(
            docs, partial(_search_index, index, self.threshold), _MATCHES_TYPE
        )

    def _indexes(self) -> Iterator[list[tuple]]:
        """Yield one index per shard. Shards are sized by estimate and halved if still too large."""
        items = self.items.select(F.col("item_id").cast("bigint"), "text").dropna(
            subset="text"
        )
        estimated_bytes = _INDEX_BYTES_PER_ITEM + _INDEX_BYTES_PER_CHARACTER * F.length(
            "text"
        ).cast("bigint")
        n_shards = math.ceil(
            (items.agg(F.sum(estimated_bytes)).first()[0] or 1) / self.max_index_bytes
        )
        item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        for shard_id in range(n_shards):
            shards = [items.where(item_shard == shard_id).distinct().toArrow()]
            while shards:
                shard = shards.pop()
                index = self._index(shard)
                if len(shard) > 1 and len(pickle.dumps(index)) > self.max_index_bytes:
                    shards += [shard[: len(shard) // 2], shard[len(shard) // 2 :]]
                else:
                    yield index

    def _index(self, items: pa.Table) -> list[tuple]:
        """Group items by shingle width and return a (width, item ids, index) tuple per group."""
        words = Ragged.joined(
            [_words(chunk) for chunk in chunk_texts(items["text"].combine_chunks())]
        )
        widths = np.minimum(words.sizes, self.shingle_words)
        indexes = []
        for width in np.unique(widths[widths > 0]).tolist():
            in_group = widths == width
            group_words = Ragged(
                words.values[in_group[words.owners]], words.sizes[in_group]
            )
            index = build_index(
                shingle_hashes(group_words, width),
                self.threshold,
                self.miss_probability,
            )
            indexes.append(
                (width, items["item_id"].combine_chunks().filter(in_group), index)
            )
        return indexes


def _words(texts: pa.Array) -> Ragged:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return word_hashes(
        pc.replace_substring_regex(normalised, UNSPACED_SCRIPT_PATTERN, r" \0 "),
        _NORMALISED_WORD_TABLE,
    )


def _search_index(shared: Broadcast, threshold: float, texts: pa.Array) -> pa.Array:
    words = _words(texts)
    schema = pa.schema(
        {"text": pa.int64(), "item_id": pa.int64(), "containment": pa.float64()}
    )
    match_tables = [schema.empty_table()]
    for width, item_ids, index in shared.value:
        text_indices, item_indices, containments = find_candidates(
            index, shingle_hashes(words, width)
        )
        candidates = pa.table(
            [text_indices, item_ids.take(item_indices), containments], schema=schema
        )
        match_tables.append(candidates.filter(containments >= threshold))
    text_indices, *columns = (
        column.combine_chunks()
        for column in pa.concat_tables(match_tables).sort_by("text")
    )
    matches = pa.StructArray.from_arrays(columns, schema.names[1:])
    return list_array(
        matches, np.bincount(text_indices.to_numpy(), minlength=len(texts))
    )
