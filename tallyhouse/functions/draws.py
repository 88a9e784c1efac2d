"""Deterministic pseudorandom values. Unlike `rand`, they depend on the row id rather than on partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import element_at, floor, lit, shiftrightunsigned, xxhash64

from tallyhouse.functions.numbers import from_cents

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class UniformSampler:
    """Generates uniformly distributed values for a table's rows. Samples with different names are independent."""

    table: str
    seed: int
    id_column: str = "id"

    def fraction(self, name: str) -> Column:
        """Sample a double in the range [0, 1)."""
        row_hash = xxhash64(lit(f"{self.seed}/{self.table}/{name}"), self.id_column)
        return shiftrightunsigned(row_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample a bigint between `low` and `high`, inclusive."""
        return floor(self.fraction(name) * (high - low + 1)) + low

    def amount(self, name: str, low: int, high: int) -> Column:
        """Sample a decimal(10,2) between `low` and `high`, inclusive."""
        return from_cents(self.integer(name, low * 100, high * 100)).cast(
            "decimal(10,2)"
        )

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one element of `values`."""
        return element_at(
            lit(list(values)), self.integer(name, 1, len(values)).cast("int")
        )
