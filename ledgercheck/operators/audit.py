"""Audit checks that select fees and debits for review."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import AMOUNT, TOTAL
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.operators.entries import deduplicate_flows
from ledgercheck.operators.joins import lookup
from ledgercheck.operators.running import sum_before
from ledgercheck.scratch import materialize

FEE_TYPE_KEY = ("ft_code", "create_currency_code")


def filter_positive_fees(lines: DataFrame) -> DataFrame:
    """Keep billing lines with a positive amount and a non-null fee type and currency."""
    return lines.filter((F.col("bi_amount") > 0) & all_not_null(*FEE_TYPE_KEY))


def monetary_unit_sample(
    flows: DataFrame,
    interval: Decimal = Decimal(1000),
    first_point: Decimal = Decimal(500),
) -> DataFrame:
    """Select the debits at which each currency's running total reaches a sampling point.

    The points are ``interval`` apart, so a debit of at least that amount is always selected.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first sampling point must lie within the first interval")

    def count_points_up_to(running_total: Column) -> Column:
        return F.call_function(
            "div", running_total + F.lit(interval - first_point), F.lit(interval)
        )

    amount = F.col("amount")
    is_eligible = (
        (F.col("flow_type") == codes.DEBIT)
        & (amount > 0)
        & all_not_null("currency_code")
    )
    debits = deduplicate_flows(
        flows.filter(is_eligible), "currency_code", "order_number", "amount"
    )
    return (
        sum_before(debits, ["currency_code"], ["flow_id"], before=amount)
        .withColumn("cumulative", (F.col("before") + amount).cast(TOTAL))
        .withColumn(
            "hits",
            count_points_up_to(F.col("cumulative"))
            - count_points_up_to(F.col("before")),
        )
        .filter(F.col("hits") > 0)
        .select(*debits.columns, "cumulative", "hits")
    )


def find_fee_outliers(
    lines: DataFrame, max_deviations: int = 15, min_lines: int = 20
) -> DataFrame:
    """Find fees more than ``max_deviations`` median absolute deviations from their type's median."""
    fees = filter_positive_fees(lines)
    abs_deviation = F.abs(F.col("bi_amount") - F.col("median_amount")).cast(AMOUNT)
    histogram = materialize(fees.groupBy(*FEE_TYPE_KEY, "bi_amount").count())
    group_sizes = histogram.groupBy(*FEE_TYPE_KEY).agg(F.sum("count").alias("size"))
    eligible_histogram = lookup(
        histogram, group_sizes.filter(F.col("size") >= min_lines), FEE_TYPE_KEY, "inner"
    )
    medians = _select_median_rows(eligible_histogram, "bi_amount").select(
        *FEE_TYPE_KEY, "size", F.col("bi_amount").alias("median_amount")
    )
    deviations = lookup(histogram, medians, FEE_TYPE_KEY, "inner").withColumn(
        "median_deviation", abs_deviation
    )
    fee_stats = materialize(
        _select_median_rows(deviations, "median_deviation", "bi_amount")
        .filter(F.col("median_deviation") > 0)
        .select(*FEE_TYPE_KEY, "median_amount", "median_deviation")
    )
    fees_with_stats = lookup(
        fees.select("bi_id", *FEE_TYPE_KEY, "bi_amount"),
        fee_stats,
        FEE_TYPE_KEY,
        "inner",
    )
    return fees_with_stats.filter(
        abs_deviation > F.col("median_deviation") * max_deviations
    )


def _select_median_rows(histogram: DataFrame, *order_by: str) -> DataFrame:
    """Return the histogram row containing the exact lower median for each fee type."""
    count_before = F.col("before")
    group_size = F.col("size")
    return sum_before(histogram, FEE_TYPE_KEY, order_by, before=F.col("count")).filter(
        (count_before * 2 < group_size)
        & ((count_before + F.col("count")) * 2 >= group_size)
    )


def find_missing_fees(
    lines: DataFrame,
    min_support: Decimal = Decimal("0.005"),
    min_confidence: Decimal = Decimal("0.8"),
) -> DataFrame:
    """Find documents that have one fee but lack another that usually co-occurs with it.

    An association rule requires both fees on at least ``min_support`` of all documents, and the
    second fee on at least ``min_confidence`` of those with the first.
    """
    keys = ["bb_id", "ft_code"]
    items = materialize(lines.filter(all_not_null(*keys)).select(*keys).distinct())
    min_count = items.select("bb_id").distinct().count() * min_support
    frequent_fees = materialize(
        items.groupBy("ft_code").count().filter(F.col("count") >= min_count)
    )
    # Infrequent fees cannot appear in a rule. Pruning them bounds basket size regardless of a
    # document's line count: there are at most (mean fees per document / min_support) frequent fees.
    baskets = materialize(
        lookup(items, frequent_fees, "ft_code", "semi")
        .groupBy("bb_id")
        .agg(F.sort_array(F.collect_set("ft_code")).alias("fees"))
    )
    present_fee = F.explode("fees").alias("present_fee")
    # Generate fee pairs once per distinct basket rather than once per document.
    cooccurrences = (
        baskets.groupBy("fees")
        .count()
        .select("*", present_fee)
        .select("count", "present_fee", F.explode("fees").alias("missing_fee"))
        .filter(F.col("present_fee") != F.col("missing_fee"))
        .groupBy("present_fee", "missing_fee")
        .agg(F.sum("count").alias("both"))
    )
    pair_count = F.col("both")
    rules = (
        cooccurrences.join(
            frequent_fees.withColumnRenamed("ft_code", "present_fee"), "present_fee"
        )
        .filter(
            (pair_count >= min_count) & (pair_count >= F.col("count") * min_confidence)
        )
        .select(
            "present_fee",
            "missing_fee",
            (pair_count / F.col("count")).alias("confidence"),
        )
    )
    return (
        lookup(baskets.select("*", present_fee), rules, "present_fee", "inner")
        .filter(~F.array_contains("fees", F.col("missing_fee")))
        .select("bb_id", "present_fee", "missing_fee", "confidence")
    )
