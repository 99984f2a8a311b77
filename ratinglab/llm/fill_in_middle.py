"""The fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

Each text is split at two unit boundaries (e.g. between words) without being tokenised. Its bytes
are grouped into fixed-size blocks, and a Fenwick tree stores the unit and code point counts of each
block. Descending the tree finds the block containing a split point and the number of code points
before it, so only that block is then scanned. Python returns only the split positions, and the
texts are rearranged in the JVM.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.batches import limit_batch_bytes
from ratinglab.llm.expressions import unique_column_name, text_or_empty
from ratinglab.llm.fenwick import FenwickTrees
from ratinglab.llm.hashing import Ragged, places

UNITS = ("word", "line", "character")

_SPLIT_POINTS_TYPE = "struct<n_units: bigint, first: bigint, second: bigint>"


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of documents, using suffix-first order for ``spm_percent`` of those.

    The ``unit`` is a ``character``, a ``line`` including its line feed, or a ``word`` including its
    leading ASCII whitespace; trailing whitespace in a text also counts as a word. ``sentinels`` mark
    the start of the prefix, suffix and middle. ``block_bytes`` only affects performance.

    All random choices are derived from the SHA-256 of ``seed:doc_id``. Its first two 32-bit
    integers, modulo ``n_units + 1``, give the split points. The next two, modulo 100, select the form.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    block_bytes: int = 256

    def __post_init__(self):
        if self.unit not in UNITS or self.block_bytes < 1:
            raise ValueError(
                f"the unit must be one of {UNITS}, and blocks need at least a byte"
            )
        if _has_ambiguous_sentinels(self.sentinels):
            raise ValueError("no sentinel may be part of another, or end as one begins")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

        The ``psm`` form is prefix, suffix and middle, each preceded by its sentinel; ``spm`` swaps
        the first two. For a ``plain`` document, the output is the original text and both lengths
        are null. Empty texts and texts containing a sentinel stay plain. Null texts count as empty.

        Rows of any length are processed independently and without a shuffle, so duplicate rows give
        identical results and empty input gives empty output. A null id is hashed as an empty string.
        If the split points coincide, the middle is empty. Existing columns are preserved, except
        that those with the same name as a result are replaced.
        """
        limit_batch_bytes(docs.sparkSession)
        text = text_or_empty()
        splits_col = unique_column_name(docs, "cuts")
        find_splits = F.arrow_udf(
            self._locate_cuts, _SPLIT_POINTS_TYPE
        ).asNondeterministic()
        middle_start = F.col(splits_col)["first"]
        middle_end = F.col(splits_col)["second"]

        is_plain = (self._draw(2) % 100 >= self.percent) | (text == "")
        for sentinel in self.sentinels:
            is_plain |= text.contains(sentinel)
        is_spm = self._draw(3) % 100 < self.spm_percent
        form = F.when(is_plain, "plain").when(is_spm, "spm").otherwise("psm")

        middle = F.substring(text, middle_start + 1, middle_end - middle_start)
        parts = F.left(text, middle_start), F.substr(text, middle_end + 1), middle
        prefix, suffix, middle = map(F.concat, map(F.lit, self.sentinels), parts)
        output = (
            F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
            .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
            .otherwise(text)
        )
        is_fim = F.col("form") != "plain"
        return (
            docs.withColumn(splits_col, find_splits(text, self._draw(0), self._draw(1)))
            .withColumns({"n_units": F.col(splits_col)["n_units"], "form": form})
            .withColumn("prefix_chars", F.when(is_fim, middle_start))
            .withColumn("middle_chars", F.when(is_fim, middle_end - middle_start))
            .withColumn("output", output)
            .drop(splits_col)
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Add ``restored``, the exact original text reconstructed from only ``output`` and ``form``."""
        prefix_token, suffix_token, middle_token = self.sentinels
        context, middle = (
            F.substring_index("output", middle_token, side) for side in (1, -1)
        )
        prefix = F.substring_index(
            F.substring_index(context, prefix_token, -1), suffix_token, 1
        )
        suffix = F.substring_index(
            F.substring_index(context, suffix_token, -1), prefix_token, 1
        )
        restored = F.when(F.col("form") != "plain", F.concat(prefix, middle, suffix))
        return df.withColumn("restored", restored.otherwise(F.col("output")))

    def _draw(self, draw_index: int) -> Column:
        digest = F.sha2(F.concat_ws("", F.lit(f"{self.seed}:"), "doc_id"), 256)
        return F.conv(F.substring(digest, 8 * draw_index + 1, 8), 16, 10).cast("bigint")

    def _locate_cuts(
        self, texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        index = _BlockIndex(texts, self.unit, self.block_bytes)
        n_units = index.trees.totals()[:, 0].copy()
        split_points = np.sort(
            [draws.to_numpy() % (n_units + 1) for draws in (first_draws, second_draws)],
            axis=0,
        )
        columns = [n_units, *map(index.code_points_before, split_points)]
        return pa.StructArray.from_arrays(columns, ["n_units", "first", "second"])


class _BlockIndex:
    """An index of how many units and code points start in each byte block of a batch of texts."""

    def __init__(self, texts: pa.Array, unit: str, block_bytes: int):
        binary = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        texts = Ragged(data, np.diff(offsets))

        self._begins_character = data & 0xC0 != 0x80
        self._begins_unit = (
            self._begins_character
            if unit == "character"
            else _boundary_mask(data, unit)
        )
        self._begins_unit[texts.starts[texts.sizes > 0]] = True

        n_blocks = -(-texts.sizes // block_bytes)
        self._block_starts = np.repeat(texts.starts, n_blocks) + block_bytes * places(
            n_blocks
        )
        self._block_sizes = np.diff(self._block_starts, append=len(data))
        counts = [
            np.add.reduceat(mask, self._block_starts, dtype=np.int32)
            for mask in (self._begins_unit, self._begins_character)
        ]
        self.trees = FenwickTrees.over(Ragged(np.column_stack(counts), n_blocks))

    def code_points_before(self, n_units: np.ndarray) -> np.ndarray:
        """Return the length in code points of the first ``n_units`` units of each text."""
        n_full_blocks, prefix_sums = self.trees.descend(n_units)
        texts_to_scan = np.flatnonzero(n_full_blocks < self.trees.nodes.sizes)
        blocks = self.trees.nodes.starts[texts_to_scan] + n_full_blocks[texts_to_scan]

        sizes = self._block_sizes[blocks, None]
        offsets = np.arange(sizes.max(initial=0))
        positions = self._block_starts[blocks, None] + np.minimum(offsets, sizes - 1)
        unit_counts = prefix_sums[texts_to_scan, :1] + np.cumsum(
            self._begins_unit[positions], axis=1
        )
        lengths = prefix_sums[:, 1].copy()
        lengths[texts_to_scan] += (
            self._begins_character[positions]
            & (unit_counts <= n_units[texts_to_scan, None])
        ).sum(1)
        return lengths


def _boundary_mask(data: np.ndarray, unit: str) -> np.ndarray:
    """Return a mask of the bytes that immediately follow the end of a line or word."""
    if unit == "line":
        return np.roll(data == ord("\n"), 1)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return is_space & ~np.roll(is_space, 1)


def _has_ambiguous_sentinels(sentinels: tuple[str, ...]) -> bool:
    """Check whether sentinels can overlap, so that inserting one could create a spurious match."""
    return any(left in right for left, right in permutations(sentinels, 2)) or any(
        right.startswith(left[start:])
        for left, right in product(sentinels, repeat=2)
        for start in range(1, len(left))
    )
