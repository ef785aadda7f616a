"""Repartitioning by row count, to keep task sizes stable as tables grow.

Adaptive query execution (AQE) sizes partitions by compressed bytes. Fee rows are narrow, so one task
gets millions of them, and each sort or aggregate holds them all at many times their compressed size.
These helpers derive the partition count from the row count instead, and AQE does not coalesce it.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000

_SAMPLES_PER_HOT_KEY = 100


def repartition_by_key(rows: DataFrame, count: float, *keys: str) -> DataFrame:
    """Repartition roughly ``count`` rows by key, keeping tasks small and using every core."""
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(count / ROWS_PER_TASK), parallelism), *keys)


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    *,
    group: str | None = None,
) -> DataFrame:
    """Apply ``transform`` in small tasks. It must process each key independently, as a join does.

    Hot keys that would fill a task on their own are not repartitioned, so Spark can still use
    map-side aggregation or split a skewed join. Key sizes are estimated from a sample, which
    affects the partitioning but never the result.

    ``group`` names a coarser column whose values are also processed independently. Rows are then
    partitioned by it, so a later aggregation on it shuffles one row per group. Partitions target
    half capacity to leave headroom for large groups; oversized groups are partitioned by ``key``.
    """
    partition_col, headroom_factor = (group, 2) if group else (key, 1)
    # A hash is never null, so null identifies the rollup's grand total row.
    key_hash = F.xxhash64(partition_col)
    sampled_hashes = weighted_sample(
        rows.select(key_hash.alias("mark")), ROWS_PER_TASK // headroom_factor
    )
    key_sizes = sampled_hashes.rollup("mark").agg(
        (F.sum("weight") * headroom_factor).alias("size")
    )
    hot_key_sizes = dict(key_sizes.filter(F.col("size") > ROWS_PER_TASK).collect())
    if not hot_key_sizes:
        return transform(rows)
    count = hot_key_sizes.pop(None)
    if not hot_key_sizes:
        return transform(repartition_by_key(rows, count, partition_col))
    is_hot_key = key_hash.isin(list(hot_key_sizes))
    hot_key_result = (
        apply_with_skew_handling(rows.filter(is_hot_key), key, transform)
        if group
        else transform(rows.filter(is_hot_key))
    )
    return transform(
        repartition_by_key(rows.filter(~is_hot_key), count, partition_col)
    ).unionByName(hot_key_result)


def weighted_sample(rows: DataFrame, crowd_size: int) -> DataFrame:
    """Sample enough to detect keys with ``crowd_size`` rows. ``weight`` is the inverse sampling rate."""
    fraction = _SAMPLES_PER_HOT_KEY / max(crowd_size, _SAMPLES_PER_HOT_KEY)
    return rows.sample(fraction, seed=0).withColumn("weight", F.lit(1 / fraction))
