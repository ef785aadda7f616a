"""Salted joins that spread each hot key across tasks in proportion to its row count.

Unlike ``joins.lookup``, this depends neither on adaptive query execution nor on how well the
skewed rows compress. The tradeoff is an upfront count per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck.scratch import materialize
from ledgercheck.session import fits_broadcast, get_shuffle_partitions

_LANES = "_lanes"
_LANE = "_lane"
_SPLIT = "_split"


def find_hot_keys(
    key_counts: DataFrame, key_col: str, count_col: str = "count"
) -> DataFrame:
    """Return keys with more rows than an average partition, and their salt bucket counts.

    ``key_counts`` has one row per key. By construction, the result has fewer rows than there are
    shuffle partitions, regardless of data size.
    """
    total_rows = key_counts.agg(F.sum(count_col)).first()[0] or 0
    rows_per_partition = (
        total_rows // get_shuffle_partitions(key_counts.sparkSession) + 1
    )
    num_buckets = F.ceil(F.col(count_col) / rows_per_partition).alias(_LANES)
    return materialize(
        key_counts.filter(F.col(count_col) > rows_per_partition)
        .select(key_col, num_buckets)
        .repartition(1)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    hot_keys: DataFrame,
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, replicating only its hot-key rows.

    ``hot_keys`` comes from ``find_hot_keys``. ``salt`` must vary within a key and be deterministic
    across task retries. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    hot_keys = F.broadcast(hot_keys.toDF(on, _LANES))
    num_buckets = F.coalesce(_LANES, F.lit(1))

    def add_salt_bucket(side: DataFrame, bucket: Column) -> DataFrame:
        return side.join(hot_keys, on, "left").withColumn(_LANE, bucket).drop(_LANES)

    salted = add_salt_bucket(df, F.pmod(F.xxhash64(salt), num_buckets))
    replicated = add_salt_bucket(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [on, _LANE], how).drop(_LANE)


def salted_join_by_position(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str,
    *,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Run a salted join on rows read directly from a source that may contain many duplicates.

    Exact duplicates differ only by source position, so the input partition ID is the salt. Hot
    keys are detected on a sample, which affects work distribution but never the result. Salting
    is skipped if the lookup table is small enough to broadcast, since no shuffle is needed.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, on, how)
    hot_keys = find_hot_keys(
        df.select(on).sample(sample_fraction, seed=0).groupBy(on).count(), on
    )
    with_partition_id = df.withColumn(_SPLIT, F.spark_partition_id())
    return salted_join(
        with_partition_id, lookup_df, on, hot_keys, F.col(_SPLIT), how
    ).drop(_SPLIT)
