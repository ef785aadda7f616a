"""Bounded samples for model fitting that are independent of input partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key_column: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, assuming unique keys.

    A hash prefilter limits the sort to about twice that many rows.
    """
    key_hash = F.xxhash64(key_column)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )
