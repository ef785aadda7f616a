"""Approximations from small, mergeable sketches, for queries too expensive to run exactly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck.functions.bits import WORD_SHIFT, bit_mask
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.operators.joins import lookup
from ledgercheck.operators.running import sum_before
from ledgercheck.scratch import materialize

# 2**14 buckets give a standard error of 0.8% in 8 KB.
_LOG_BUCKETS = 14
_DISTINCT_COUNT_COLUMNS = {"orders": "order_number", "accounts": "account_code"}

# Five bits per code and three codes per 64-bit word give a false positive rate of about 0.2%.
_BITS_PER_CODE = 5
_CODES_PER_WORD = 3


def build_activity_sketches(flows: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the orders and accounts in each ledger month."""

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), _LOG_BUCKETS
        )

    return flows.groupBy("shard").agg(
        *(
            build_sketch(_DISTINCT_COUNT_COLUMNS[name]).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        )
    )


def estimate_activity_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct orders and accounts. Expects one row per month."""
    cumulative_window = Window.orderBy("shard")
    return sketches.select(
        "shard",
        *(
            F.hll_sketch_estimate(name).alias(f"month_{name}")
            for name in _DISTINCT_COUNT_COLUMNS
        ),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def estimate_activity_between(
    sketches: DataFrame, first_shard: str, last_shard: str
) -> DataFrame:
    """Estimate distinct orders and accounts over a range of months by merging their sketches."""
    return sketches.filter(F.col("shard").between(first_shard, last_shard)).agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        )
    )


def estimate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return each group's row count and an approximate ``p<percentile>`` column per percentile.

    Each estimate is a value from the group (to 15 digits), with a relative rank error of at most
    ``rank_error``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(value_col, fractions, ceil(1 / rank_error))
    percentile_cols = [
        F.col("estimates")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias(count_col), estimates.alias("estimates"))
        .select(*by, count_col, *percentile_cols)
    )


def compute_money_quantiles(
    df: DataFrame,
    by: Sequence[str],
    amount_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Compute exact quantiles from a histogram of amounts, in the format of ``estimate_quantiles``.

    A sketch of doubles would lose cent precision. Prices repeat, so the histogram is far smaller
    than the input and benefits from map-side aggregation.
    """
    histogram = materialize(df.groupBy(*by, amount_col).count())
    group_sizes = histogram.groupBy(*by).agg(F.sum("count").alias(count_col))
    cumulative_counts = sum_before(histogram, by, [amount_col], before=F.col("count"))

    def compute_percentile(percentile: int) -> Column:
        is_within_percentile = F.col("before") * 100 < F.col(count_col) * percentile
        return F.max(F.when(is_within_percentile, F.col(amount_col))).alias(
            f"p{percentile}"
        )

    with_group_sizes = lookup(
        cumulative_counts, group_sizes, by, "inner", null_safe=True
    )
    return with_group_sizes.groupBy(*by, count_col).agg(
        *map(compute_percentile, percentiles)
    )


def find_heavy_hitter_accounts(
    flows: DataFrame, min_share: float = 0.02, error: float = 0.005
) -> DataFrame:
    """Find accounts with at least ``min_share`` of a ledger month's rows.

    Uses a frequent-items sketch. Counts are off by at most ``error`` of the month's rows, so
    accounts up to twice that margin below the threshold may also be returned.
    """
    share_threshold = min_share - error
    # A sketch tracking m items has a count error of at most 3.5 / m of the total rows.
    max_items_tracked = ceil(3.5 / error) * 2
    top_accounts = F.call_function(
        "approx_top_k",
        F.col("account_code"),
        F.lit(ceil(2 / share_threshold)),
        F.lit(max_items_tracked),
    )
    return (
        flows.filter(all_not_null("account_code"))
        .groupBy("shard")
        .agg(top_accounts.alias("top"), F.count("*").alias("shard_rows"))
        .select(
            "shard",
            F.inline("top").alias("account_code", "estimated_rows"),
            "shard_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("shard_rows") * share_threshold)
    )


@dataclass(frozen=True)
class CodeBloomFilter:
    """A blocked Bloom filter of codes, stored as a table of 64-bit words.

    The bit array takes under 3 bytes per code. All bits for a code fall in one word, so a
    membership test is a single equi-join and the filter need not fit on one machine.
    """

    words: DataFrame
    size: int

    @classmethod
    def build(cls, df: DataFrame, code_col: str) -> CodeBloomFilter:
        codes = df.filter(all_not_null(code_col))
        num_words = (
            codes.agg(F.approx_count_distinct(code_col)).first()[0] // _CODES_PER_WORD
            + 1
        )
        words = codes.groupBy(_word_index(code_col, num_words).alias("word")).agg(
            F.bit_or(_bit_mask(code_col)).alias("bits")
        )
        return cls(words, num_words)

    def surely_absent(self, df: DataFrame, code_col: str) -> DataFrame:
        """Return rows whose code is definitely absent. False positives hide a few absent codes."""
        indexed = df.filter(all_not_null(code_col)).withColumn(
            "word", _word_index(code_col, self.size)
        )
        mask = _bit_mask(code_col)
        return (
            lookup(indexed, self.words, "word")
            .filter(~F.col("bits").bitwiseAND(mask).eqNullSafe(mask))
            .drop("word", "bits")
        )


def _word_index(code_col: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(code_col), F.lit(num_words))


def _bit_mask(code_col: str) -> Column:
    code_hash = F.xxhash64(F.lit("bits"), code_col)
    bits = (
        bit_mask(F.shiftright(code_hash, WORD_SHIFT * i)) for i in range(_BITS_PER_CODE)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
