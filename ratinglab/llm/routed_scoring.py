"""Score texts against a Bloom filter that is too large to broadcast, without shuffling the texts.

The filter's parts are assigned to partitions of bounded size, identified by the ``desk`` column.
Each task reads its texts in chunks of about a million tokens and sends one lookup per distinct
n-gram in a chunk. This avoids skew: the most frequent n-gram is looked up no more often than any
other that occurs in most chunks. The responses, a few bits each, are then grouped with the chunk's
metadata, which holds its dictionary-encoded tokens.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratinglab.llm.batches import limit_batch_bytes, chunk_texts
from ratinglab.llm.bloom import FilterLayout, concat_filters
from ratinglab.llm.hashing import Ragged
from ratinglab.llm.ngrams import compute_ngram_keys, tokens_of
from ratinglab.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from ratinglab.session import get_shuffle_partitions

TOKENS_PER_CHUNK = 2**20
BYTES_PER_DESK = 64 * 2**20

_OUTLINE = ("digests", "sizes", "tokens", "uses")
_MESSAGE = pa.schema(
    {"desk": pa.int64(), "chunk": pa.int64()}
    | dict.fromkeys(["content", *_OUTLINE], pa.binary())
)


def compute_routed_scores(
    texts: DataFrame,
    parts: DataFrame,
    n_bytes: int,
    layout: FilterLayout,
    order: int,
    score_fn: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Compute a ``score`` per distinct 16-byte ``digest`` from the n-gram levels of its ``text``.

    ``parts`` holds each ``part`` of the ``filter``, whose total size is ``n_bytes``.
    """
    limit_batch_bytes(texts.sparkSession)
    n_partitions = max(
        get_shuffle_partitions(texts.sparkSession), math.ceil(n_bytes / BYTES_PER_DESK)
    )
    stages = _ScoringStages(
        layout, order, math.ceil(layout.n_parts / n_partitions), score_fn
    )
    schema = from_arrow_schema(_MESSAGE)
    filters = parts.withColumn("desk", F.expr(f"part DIV {stages.parts_per_desk}"))
    # Sort so that a retried task produces the same chunks.
    requests = texts.sortWithinPartitions("digest").mapInArrow(stages.ask, schema)
    return (
        requests.unionByName(filters, allowMissingColumns=True)
        .repartitionById(n_partitions, F.col("desk").cast("int"))
        .sortWithinPartitions(F.isnull("part"))
        .mapInArrow(stages.answer, schema)
        .groupBy("chunk")
        .applyInArrow(
            lambda responses: stages.conclude(responses), "digest binary, score double"
        )
        .groupBy("digest")
        .agg(F.min("score").alias("score"))
    )


@dataclass(frozen=True)
class _ScoringStages:
    """The three executor-side stages. A chunk's metadata is attached to one of its requests."""

    layout: FilterLayout
    order: int
    parts_per_desk: int
    score: Callable[[np.ndarray, np.ndarray], pa.Array]

    def ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_index = TaskContext.get().partitionId()
        for chunk_id, (digests, tokens) in enumerate(
            _iter_chunks(batches), start=task_index << 32
        ):
            ngrams = np.concatenate(
                [
                    order_keys.values
                    for order_keys in compute_ngram_keys(tokens, self.order)
                ]
            )
            keys = Ragged(ngrams, np.array([len(ngrams)])).distinct().values
            partition_ids = self.layout.part_of(keys) // self.parts_per_desk
            partition_ids, starts = np.unique(partition_ids, return_index=True)
            messages = [
                {
                    "desk": partition_id,
                    "chunk": chunk_id,
                    "content": pack_sorted(partition_keys),
                }
                for partition_id, partition_keys in zip(
                    partition_ids, np.split(keys, starts[1:])
                )
            ]
            vocabulary, token_ids = _encode_by_frequency(tokens.values)
            metadata = (
                digests,
                tokens.sizes.tobytes(),
                vocabulary.tobytes(),
                pack(token_ids),
            )
            messages[int.from_bytes(digests[8:16]) % len(messages)] |= dict(
                zip(_OUTLINE, metadata)
            )
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE)

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace keys with their levels. Each task serves one partition and reads its parts first."""
        parts, merged_filter = [], None
        for batch in batches:
            for part, rows in groupby(batch.to_pylist(), itemgetter("part")):
                if part is not None:
                    parts += [
                        (part % self.parts_per_desk, row["filter"]) for row in rows
                    ]
                    continue
                words, starts, sizes = merged_filter = merged_filter or concat_filters(
                    parts, self.parts_per_desk
                )
                messages = list(rows)
                request_keys = [
                    unpack_sorted(message["content"]) for message in messages
                ]
                keys = np.concatenate(request_keys)
                local_parts = self.layout.part_of(keys) % self.parts_per_desk
                levels = self.layout.levels(
                    keys, words, starts[local_parts], sizes[local_parts]
                )
                for message, message_levels in zip(
                    messages, np.split(levels, np.cumsum([*map(len, request_keys)]))
                ):
                    message["content"] = pack(message_levels)
                yield pa.RecordBatch.from_pylist(messages, _MESSAGE)

    def conclude(self, responses: pa.Table) -> pa.Table:
        (metadata,) = responses.select(_OUTLINE).drop_null().to_pylist()
        digests, sizes, vocabulary, token_ids = metadata.values()
        hashes = np.frombuffer(vocabulary, np.uint64)[unpack(token_ids)]
        tokens = Ragged(hashes, np.frombuffer(sizes, np.int64))
        keys = [
            order_keys.values for order_keys in compute_ngram_keys(tokens, self.order)
        ]
        levels = np.concatenate(
            [*map(unpack, responses.sort_by("desk")["content"].to_pylist())]
        )
        scores = self.score(
            levels[np.unique(keys, return_inverse=True)[1]], tokens.sizes
        )
        digest_list = [
            digests[offset : offset + 16] for offset in range(0, len(digests), 16)
        ]
        return pa.table([digest_list, scores], ["digest", "score"])


def _encode_by_frequency(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary, most frequent first, and each token's (usually small) index in it."""
    vocabulary, token_ids, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    order = np.argsort(-counts, kind="stable")
    return vocabulary[order], np.argsort(order)[token_ids]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, Ragged]]:
    """Yield chunks of whole texts as their concatenated digests and their tokens."""
    digests, tokens = [], []
    for batch in batches:
        digests += batch["digest"].to_pylist()
        tokens += map(tokens_of, chunk_texts(batch["text"]))
        if sum(len(token_batch.values) for token_batch in tokens) >= TOKENS_PER_CHUNK:
            yield b"".join(digests), Ragged.joined(tokens)
            digests, tokens = [], []
    if digests:
        yield b"".join(digests), Ragged.joined(tokens)
