"""One-permutation MinHash document fingerprints, using only built-in column functions.

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in a per-bin random order
shared by all documents: optimal densification (Shrivastava, 2017). Only the lowest bits of each
bin are stored, and the estimate corrects for chance collisions (Li and König, 2010).

All operations are row-local, so fingerprinting a table needs no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName
from ratinglab.llm.expressions import let

# A binned hash is a bin index followed by this many value bits.
_VALUE_BITS = 48
_EMPTY = 2**_VALUE_BITS - 1
_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``n_bins`` bins with ``bits`` bits each.

    Shingles are ``shingle_words`` consecutive lower-case words, or all words of a shorter text.
    Null texts and texts without words have the same fingerprint.
    """

    n_bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.n_bins * self.bits % 64:
            raise ValueError(
                "bits must be a power of two up to 32, and the bins fill whole longs"
            )
        if not 0 < self.n_bins < 2**15 or self.shingle_words < 1:
            raise ValueError(
                "there must be 1 to 32,767 bins, and at least one word to a shingle"
            )

    def add_to(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from the full, untruncated ``text``.

        Duplicate rows get the same fingerprint, and empty input gives empty output. An existing
        ``fingerprint`` column is overwritten; all other columns are preserved.
        """
        return docs.withColumn("fingerprint", self.fingerprint("text"))

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of a text, bit-packed into an array of longs."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        minima = let(let(words, self._binned_hashes), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints."""
        low_bit_mask = F.lit(
            _to_signed_int64(sum(1 << shift for shift in range(0, 64, self.bits)))
        )

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), n) for n in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = F.zip_with(left, right, count_mismatches)
        match_rate = (
            1 - F.aggregate(mismatches, F.lit(0), lambda acc, n: acc + n) / self.n_bins
        )
        collision_prob = 2.0**-self.bits
        return F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )

    def _binned_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(words, start + offset) for offset in range(self.shingle_words)
            )
            return F.pmod(F.xxhash64(*shingle), F.lit(self.n_bins << _VALUE_BITS))

        last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash. An empty bin gets a sentinel that sorts last in it."""
        first = F.lit(_EMPTY)
        step = F.lit(1 << _VALUE_BITS)
        sentinels = F.sequence(first, first + step * (self.n_bins - 1), step)

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: ~_bin_index(value).eqNullSafe(
                    _bin_index(F.get(sorted_hashes, i - 1))
                ),
            )

        return let(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own random probe order.

        A few direct probes are tried first, which nearly always succeed in a dense sketch. The
        fallback ranks non-empty bins by a hash of both bin indices, which is fast in a sparse one.
        """

        def find_fill_value(bin_index: Column, filled_bins: Column) -> Column:
            def probe(attempt: int) -> Column:
                probe_index = F.pmod(
                    F.hash(bin_index, F.lit(attempt)), F.lit(self.n_bins)
                )
                return F.when(
                    _is_filled(F.get(minima, probe_index)), F.get(minima, probe_index)
                )

            def add_sort_key(value: Column) -> Column:
                return F.struct(
                    F.xxhash64(bin_index, _bin_index(value)), value.alias("value")
                )

            fallback = F.array_min(F.transform(filled_bins, add_sort_key))["value"]
            return F.coalesce(*map(probe, range(_PROBES)), fallback)

        def fill_empty_bins(filled_bins: Column) -> Column:
            return F.transform(
                minima,
                lambda value, bin_index: F.when(_is_filled(value), value).otherwise(
                    find_fill_value(bin_index, filled_bins)
                ),
            )

        return let(F.filter(minima, _is_filled), fill_empty_bins)

    def _packed(self, minima: Column) -> Column:
        """Pack the low bits of all bins into an array of longs.

        Each value is first rehashed with its bin index. Otherwise, in a sparse sketch, one chance
        collision with another sketch would repeat in every bin that holds a copy of the value.
        """
        bins_per_long = 64 // self.bits

        def append_bin(packed: Column, bin_index: Column) -> Column:
            low_bits = F.xxhash64(F.get(minima, bin_index), bin_index).bitwiseAND(
                2**self.bits - 1
            )
            return F.shiftleft(packed, self.bits).bitwiseOR(low_bits)

        def pack_long(first_bin: Column) -> Column:
            bin_indices = F.sequence(first_bin, first_bin + (bins_per_long - 1))
            return F.aggregate(bin_indices, F.lit(0).cast("bigint"), append_bin)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.n_bins - 1), F.lit(bins_per_long)),
            pack_long,
        )


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lower-case hexadecimal string."""
    hex_chunks = F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0"))
    return F.lower(F.array_join(hex_chunks, ""))


def _bin_index(binned_hash: Column) -> Column:
    return F.shiftright(binned_hash, _VALUE_BITS)


def _is_filled(binned_hash: Column) -> Column:
    return binned_hash.bitwiseAND(_EMPTY) != _EMPTY


def _to_signed_int64(unsigned: int) -> int:
    return unsigned - 2**64 if unsigned >= 2**63 else unsigned
