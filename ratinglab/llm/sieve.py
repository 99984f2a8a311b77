"""A probabilistic sketch of string keys, usable in column expressions and their lambdas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_LEVEL = 127

_N_HASHES = 3
_SLOTS_PER_KEY = 32
_SLOTS = range(2**13, 2**20)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter with a level per key, which it never underestimates and rarely overestimates.

    It uses at most one megabyte. With very many keys the false positive rate rises, but there are
    never false negatives.
    """

    slots: bytes

    @classmethod
    def of(cls, df: DataFrame, key: Column, level: Column | int = 1) -> "Sieve":
        """Build a sketch of the keys in ``df``, each with a level from 1 to ``TOP_LEVEL``."""
        size = min(_SLOTS.start + _SLOTS_PER_KEY * df.count(), _SLOTS.stop)
        slot_levels = df.select(
            F.explode(F.array(*_slots(key, size))), F.lit(level)
        ).toDF("at", "n")
        slots = bytearray(size)
        for index, max_level in slot_levels.groupBy("at").max("n").collect():
            slots[index] = max_level
        return cls(bytes(slots))

    def level(self, key: Column) -> Column:
        """Return an upper bound on the key's level, which is 0 for almost all absent keys."""
        table = F.lit(self.slots)
        slot_levels = [
            F.substring(table, index + 1, 1) for index in _slots(key, len(self.slots))
        ]
        return F.when(slot_levels[0] == b"\0", 0).otherwise(
            F.ascii(F.least(*slot_levels).cast("string"))
        )

    def may_hold(self, key: Column) -> Column:
        """Test whether the key might be present. False means it is definitely absent."""
        return self.level(key) > 0


def _slots(key: Column, size: int) -> list[Column]:
    return [F.pmod(F.hash(key, F.lit(seed)), F.lit(size)) for seed in range(_N_HASHES)]
