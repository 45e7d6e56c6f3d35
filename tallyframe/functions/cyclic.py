"""Cyclic group arithmetic for checksums that are independent of row order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_BITS = 16


@dataclass(frozen=True)
class CyclicGroup:
    """The integers 1 to ``order`` under modular addition, with a configurable identity element."""

    order: int
    identity: int

    def __post_init__(self) -> None:
        if not 1 <= self.identity <= self.order < 2**31:
            raise ValueError(f"not a cyclic group of ints: {self}")

    def element(self, number: Column) -> Column:
        """Map any bigint to its group element."""
        remainder = F.pmod(number, F.lit(self.order))
        return F.when(remainder == 0, self.order).otherwise(remainder).cast("int")

    def plus(self, left: Column, right: Column) -> Column:
        """Add two group elements."""
        return self.element(left.cast("bigint") + right - self.identity)

    def inverse(self, element: Column) -> Column:
        """Return the additive inverse of a group element."""
        return self.element(2 * self.identity - element.cast("bigint"))

    def sum(self, elements: Column) -> Column:
        """Sum the non-null elements, returning the identity if there are none.

        The high and low bits are summed separately to avoid bigint overflow on trillions of rows.
        """
        offsets = elements.cast("bigint") - self.identity
        high = F.sum(F.shiftright(offsets, HALF_BITS)) % self.order
        low = F.sum(offsets.bitwiseAND((1 << HALF_BITS) - 1)) % self.order
        return self.element(
            F.zeroifnull(F.shiftleft(high, HALF_BITS) + low) + self.identity
        )
