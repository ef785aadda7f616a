"""Bitsets of small integers, packed into 64-bit words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``value``."""
    bit_index = F.pmod(value, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
