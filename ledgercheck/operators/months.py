"""Checks for postings that cross the ledger's monthly shard boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck.functions.money import net_charge, total
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import format_year_month
from ledgercheck.operators.entries import deduplicate_flows, filter_valid_documents
from ledgercheck.operators.joins import lookup


def find_flows_without_header(flows: DataFrame, headers: DataFrame) -> DataFrame:
    """Summarize flows with no order header in their month, with the nearest month that has one.

    An earlier month is preferred, since flows arrive late far more often than headers.
    """
    keys = ["order_number", "shard", "currency_code"]
    shard = F.col("shard")
    order_flows = deduplicate_flows(
        flows.filter(all_not_null("order_number")), *keys, net_charge().alias("net")
    )
    return (
        lookup(order_flows, _collect_header_months(headers), "order_number")
        .filter(F.col("months").isNull() | ~F.array_contains("months", shard))
        .withColumn(
            "header_shard",
            F.coalesce(_last_month_before(shard), _first_month_on_or_after(shard)),
        )
        .groupBy(*keys, "header_shard")
        .agg(F.count("*").alias("flow_count"), total("net").alias("net_amount"))
        .select(*keys, "flow_count", "net_amount", "header_shard")
    )


def compute_month_end_cutoff(
    documents: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Aggregate billed fees by charge month, currency and ledger month (null if never posted).

    The ledger month is the order's first header month >= the charge month, else the latest prior.
    """
    charges = (
        filter_valid_documents(documents)
        .filter(all_not_null("bb_charge_time"))
        .select(
            "bb_id",
            F.col("bb_refer_code").alias("order_number"),
            format_year_month("bb_charge_time").alias("charge_month"),
        )
    )
    charge_month = F.col("charge_month")
    with_ledger_month = lookup(
        charges, _collect_header_months(headers), "order_number"
    ).withColumn(
        "ledger_month",
        F.coalesce(
            _first_month_on_or_after(charge_month), _last_month_before(charge_month)
        ),
    )
    amounts = lines.groupBy(
        "bb_id", F.col("create_currency_code").alias("currency")
    ).agg(total("bi_amount").alias("amount"))
    return (
        with_ledger_month.join(amounts, "bb_id")
        .groupBy("charge_month", "ledger_month", "currency")
        .agg(F.count("*").alias("document_count"), total("amount").alias("amount"))
    )


def summarize_late_postings(flows: DataFrame) -> DataFrame:
    """Aggregate flows posted after their ``add_time`` month by flow month, shard and currency."""
    keys = ["flow_month", "shard", "currency_code"]
    late_flows = flows.withColumn("flow_month", format_year_month("add_time")).filter(
        "flow_month < shard"
    )
    return (
        deduplicate_flows(late_flows, *keys, net_charge().alias("net"))
        .groupBy(*keys)
        .agg(F.count("*").alias("flow_count"), total("net").alias("net_amount"))
    )


def _collect_header_months(headers: DataFrame) -> DataFrame:
    """Collect each order's header months. The set size is bounded by the number of ledger months."""
    return headers.groupBy("order_number").agg(F.collect_set("shard").alias("months"))


def _last_month_before(month: Column) -> Column:
    return F.array_max(F.filter("months", lambda header_month: header_month < month))


def _first_month_on_or_after(month: Column) -> Column:
    return F.array_min(F.filter("months", lambda header_month: header_month >= month))
