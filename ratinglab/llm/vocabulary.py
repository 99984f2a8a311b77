"""Exact corpus token counts and a unigram baseline for evaluating more complex models."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.batches import list_array, map_texts
from ratinglab.llm.expressions import unique_column_name
from ratinglab.llm.hashing import Ragged
from ratinglab.llm.ngrams import tokens_of
from ratinglab.operators.joins import HotKeys
from ratinglab.sources.scratch import materialize

PSEUDO_COUNT = 0.5
MAX_BROADCAST_TOKENS = 2**22

_METRICS_TYPE = (
    "struct<n_tokens: bigint, n_frequent: bigint, log_counts: double, "
    "rare: array<struct<token: bigint, times: int>>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Token frequencies. ``counts`` holds each hashed ``token`` and its count ``n``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> float:
        """The total count, plus a pseudo-count for each distinct token and the unknown token."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    def score(
        self, docs: DataFrame, max_broadcast: int = MAX_BROADCAST_TOKENS
    ) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and the ``unigram_log10`` probability.

        Tokens with a relative frequency of at least ``1 / max_broadcast`` are broadcast, so the
        lookup has at most ``max_broadcast`` entries. The rest are counted per text and joined to
        their training counts. Hot keys in that join are salted, because a token that was rare in
        training may still occur in most of these texts. Null or empty text has only the end token.
        """
        frequent = self.counts.where(
            F.col("n") >= self.n_tokens / max_broadcast
        ).toArrow()
        columns = [column.to_numpy() for column in frequent.sort_by("token").columns]
        compute = partial(
            _compute_token_metrics, docs.sparkSession.sparkContext.broadcast(columns)
        )

        row_id, metrics, rare = (
            unique_column_name(docs, col) for col in ("row", "own", "joined")
        )
        with_metrics = materialize(
            docs.withColumn(
                metrics, map_texts(docs, compute, _METRICS_TYPE, movable=True)
            )
            .withColumn(row_id, F.monotonically_increasing_id())
            .drop("text")
        )
        rare_tokens = with_metrics.select(row_id, F.inline(f"{metrics}.rare"))
        salting = HotKeys(rare_tokens).salting(["token"])
        gain = F.col("times") * F.log10(F.col("n") / PSEUDO_COUNT + 1)
        rare_totals = (
            salting.spread(rare_tokens)
            .join(
                salting.replicate(self.counts).hint("shuffle_hash"), salting.join_keys
            )
            .groupBy(row_id)
            .agg(
                F.struct(F.sum("times").alias("n"), F.sum(gain).alias("gain")).alias(
                    rare
                )
            )
        )
        n_tokens = F.col(f"{metrics}.n_tokens")
        log_counts = F.col(f"{metrics}.log_counts") + F.zeroifnull(f"{rare}.gain")
        return (
            with_metrics.withColumn(metrics, F.col(metrics).dropFields("rare"))
            .join(rare_totals, row_id, "left")
            .withColumn("n_tokens", n_tokens)
            .withColumn(
                "n_known", F.col(f"{metrics}.n_frequent") + F.zeroifnull(f"{rare}.n")
            )
            .withColumn(
                "unigram_log10", log_counts - n_tokens * math.log10(self.smoothed_total)
            )
            .drop(row_id, metrics, rare)
        )


def _compute_token_metrics(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's token counts, sum of log counts and list of rare tokens.

    The sum treats rare tokens as unknown. The caller corrects it after joining their counts.
    """
    known, known_counts = frequent.value
    tokens = tokens_of(texts)
    distinct, inverse = np.unique(tokens.values.view(np.int64), return_inverse=True)
    left, right = (np.searchsorted(known, distinct, side) for side in ("left", "right"))
    counts = np.zeros(len(distinct))
    counts[right > left] = known_counts[left[right > left]]

    log_counts = Ragged(np.log10(counts + PSEUDO_COUNT)[inverse], tokens.sizes).sums()
    rare = Ragged(inverse, tokens.sizes).where(counts[inverse] == 0)
    pair_keys, freqs = np.unique(
        rare.owners * len(distinct) + rare.values, return_counts=True
    )
    text_ids, codes = np.divmod(pair_keys, len(distinct))
    rows = pa.StructArray.from_arrays(
        [distinct[codes], freqs.astype(np.int32)], ["token", "times"]
    )
    rare_lists = list_array(rows, np.bincount(text_ids, minlength=len(texts)))
    columns = tokens.sizes, tokens.sizes - rare.sizes, log_counts, rare_lists
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "n_frequent", "log_counts", "rare"]
    )
