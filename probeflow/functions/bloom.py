"""Sizing and bit positions of a Bloom filter over (sensor, device) pairs.

The filter is ``m`` bits in 64-bit words; a pair sets ``k`` bits, one per seeded
hash.  The two ids are hashed as separate values, so no concatenation of
variable-length ids can collide.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from probeflow.functions.arith import int_div

WORD_BITS = 64


@dataclass(frozen=True)
class BloomSpec:
    """A filter sized for ``capacity`` members at ``error_rate`` false positives."""

    capacity: int = 1_000_000
    error_rate: float = 0.1

    @property
    def num_bits(self) -> int:
        # m = ceil(-n ln p / (ln 2)^2)
        return int(math.ceil(-self.capacity * math.log(self.error_rate) / (math.log(2) ** 2)))

    @property
    def num_hashes(self) -> int:
        # k = round(m / n * ln 2), at least one
        return max(1, int(round(self.num_bits / self.capacity * math.log(2))))

    @property
    def num_words(self) -> int:
        return (self.num_bits + WORD_BITS - 1) // WORD_BITS

    def expected_false_hit_rate(self, members: int) -> float:
        """Textbook false-positive rate with ``members`` pairs inserted."""
        k, m = self.num_hashes, self.num_bits
        return (1.0 - math.exp(-k * members / m)) ** k


def bit_position(spec: BloomSpec, i: int, *key_cols) -> Column:
    """Position in ``[0, m)`` of hash number ``i`` of the key columns."""
    return F.pmod(F.xxhash64(F.lit(i), *[F.col(c) if isinstance(c, str) else c for c in key_cols]), F.lit(spec.num_bits))


def word_of(position: Column) -> Column:
    return int_div(position, WORD_BITS)


def mask_of(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(position, F.lit(WORD_BITS)).cast("int"))
