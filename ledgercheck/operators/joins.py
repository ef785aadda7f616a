"""Equi-joins that tolerate skewed join keys.

Adaptive query execution (AQE) splits a hot join key across tasks, with two limitations. Both
inputs must come directly from the join's own shuffles, which is not the case for an input that
was just aggregated on the join key. AQE also never splits the right side of a left, semi or
anti join. These helpers structure joins to avoid both limitations.

AQE detects skew by compressed size, so it can miss large runs of identical rows: combine
duplicates first.

No broadcast hints are used: Spark broadcasts a side when its measured size allows it.
When both sides have one row per key, a plain ``join`` is cheaper and just as safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JoinKeys = str | Sequence[str]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with few rows per key.

    In an inner join, ``table`` may also be skewed. With ``null_safe``, null keys match each other.
    """
    keys = _normalize_join_keys(on)
    right_keys = [f"_partner_{key}" for key in keys]
    table = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    # Add a hash as an extra join key. Neither input is partitioned by it, which forces a shuffle on
    # both sides. The seed distinguishes it from the hash key of an earlier join on the same columns.
    seed = F.lit(crc32(" ".join(rows.columns).encode()))
    left_schema = rows.select(keys).schema
    right_schema = table.select(right_keys).schema
    condition = F.xxhash64(
        seed, *_widen_key_types(left_schema, right_schema)
    ) == F.xxhash64(seed, *_widen_key_types(right_schema, left_schema))
    for key, right_key in zip(map(F.col, keys), map(F.col, right_keys)):
        condition &= key.eqNullSafe(right_key) if null_safe else key == right_key
    return rows.join(table, condition, how).drop(*right_keys)


def semi_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, *, null_safe: bool = False
) -> DataFrame:
    """Return rows whose join key exists in ``other``. Duplicate keys in ``other`` add no rows."""
    return lookup(
        rows,
        other.select(*_normalize_join_keys(on)).distinct(),
        on,
        "semi",
        null_safe=null_safe,
    )


def semi_join_with_pushdown(
    rows: DataFrame, other: DataFrame, key: str, max_pushdown_keys: int = 256
) -> DataFrame:
    """Like ``semi_join``, but push a small key set down to the scan to enable file skipping.

    The first rows of ``other`` usually show whether its key cardinality is low. The rest is only
    scanned if that sample is full and contains few distinct keys.
    """
    sample_size = 16 * (max_pushdown_keys + 1)
    sample = other.select(key).take(sample_size)
    distinct_keys = set(sample)
    if len(sample) == sample_size and len(distinct_keys) <= max_pushdown_keys:
        distinct_keys = other.select(key).distinct().take(max_pushdown_keys + 1)
    if len(distinct_keys) > max_pushdown_keys:
        return semi_join(rows, other, key)
    return rows.filter(F.col(key).isin([value for (value,) in distinct_keys]))


def anti_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, *, null_safe: bool = False
) -> DataFrame:
    """Return rows whose join key does not exist in ``other``."""
    return lookup(
        rows,
        other.select(*_normalize_join_keys(on)).distinct(),
        on,
        "anti",
        null_safe=null_safe,
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's join key exists in ``other``."""
    flagged_keys = (
        other.select(*_normalize_join_keys(on))
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return lookup(rows, flagged_keys, on).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def fan_out(
    rows: DataFrame, details: DataFrame, on: JoinKeys, *, null_safe: bool = False
) -> DataFrame:
    """Left join to a possibly skewed right side by unioning the inner join with the unmatched rows."""
    matched = lookup(rows, details, on, "inner", null_safe=null_safe)
    unmatched = anti_join(rows, details, on, null_safe=null_safe)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unlike a chain of full outer joins, aggregating a union compares several systems in a single
    shuffle and partially aggregates hot keys before it.
    """
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _widen_key_types(key_schema: StructType, other_schema: StructType) -> list[Column]:
    """Widen join keys to the type common to both sides, since hash values depend on the data type."""
    return [
        F.coalesce(field.name, F.lit(None).cast(other_field.dataType))
        for field, other_field in zip(key_schema, other_schema)
    ]


def _normalize_join_keys(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
