"""Find orders whose fees in the warehouse system differ from the amounts posted to the ledger.

A duplicate order or header double-counts its fees or flows, and so is reported as a mismatch.
Totals are computed as row count times sum: both sides are aggregated before the join, so order
rows are never joined to individual fees or flows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import (
    credit_amount,
    debit_amount,
    zero_if_null,
    multiply_amount,
    total,
)
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import (
    Period,
    timestamp_ntz_literal,
    format_year_month,
    shard_of,
    shards_between,
)
from ledgercheck.operators.entries import prune_lines_by_id_range
from ledgercheck.operators.joins import lookup, semi_join
from ledgercheck.scratch import materialize

LOOK_BACK_DAYS = 5

_ORDER_KEYS = ("order_code", "warehouse_id", "customer_code")
_AMOUNT_COLUMNS = ("wms_money", "in_money", "out_money")


def find_shipped_order_mismatches(
    orders: DataFrame,
    documents: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    flows: DataFrame,
    ship_day: date,
    *,
    look_back_days: int = LOOK_BACK_DAYS,
    merge_shards: bool = False,
) -> DataFrame:
    """Return orders shipped on ``ship_day`` whose fees differ from their net ledger flows.

    The ledger side consists of headers added since ``look_back_days`` before that day, joined to
    flows on order and month. Each monthly shard is compared separately, so an order posted
    across a month boundary is reported unless ``merge_shards`` is set. Orders missing from the
    ledger entirely are handled by ``orders_not_in_ledger``.
    """
    look_back_start = ship_day - timedelta(days=look_back_days)
    shard_filter = F.col("shard").isin(shards_between(look_back_start, ship_day))
    shipped = orders.filter(Period.day(ship_day).contains("operation.ship_time"))
    charges = materialize(
        semi_join(_key_by_order_code(documents), shipped, "order_code")
    )
    fees = _sum_fees(charges, prune_lines_by_id_range(charges, lines))
    ledger_amounts = _sum_ledger_amounts(
        _count_headers(
            headers.filter(
                shard_filter
                & (F.col("add_time") >= timestamp_ntz_literal(look_back_start))
            )
        ),
        flows.filter(shard_filter),
    )
    if merge_shards:
        ledger_amounts = ledger_amounts.groupBy("order_code").agg(
            total("in_money").alias("in_money"), total("out_money").alias("out_money")
        )
    mismatches = _find_amount_mismatches(
        _count_shipments(shipped), fees.join(ledger_amounts, "order_code")
    )
    return _format_daily_report(mismatches, ship_day, "ship_time")


def find_charged_order_mismatches(
    orders: DataFrame,
    documents: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    flows: DataFrame,
    charge_day: date,
) -> DataFrame:
    """Return a day's charges that differ from the ledger net for that day's same-currency header."""
    period = Period.day(charge_day)
    shard_filter = F.col("shard") == shard_of(charge_day)
    charges = materialize(
        _key_by_order_code(documents.filter(period.contains("bb_charge_time")))
    )
    order_counts = (
        semi_join(orders.filter(all_not_null("operation")), charges, "order_code")
        .groupBy(*_ORDER_KEYS)
        .agg(F.count("*").alias("order_count"))
    )
    ledger_amounts = _sum_ledger_amounts(
        _count_headers(
            headers.filter(shard_filter & period.contains("add_time")),
            ["currency_code"],
        ),
        flows.filter(shard_filter),
    ).withColumnRenamed("currency_code", "create_currency_code")
    fees = _sum_fees(
        charges, prune_lines_by_id_range(charges, lines), ["bb_charge_time"]
    )
    amounts = lookup(
        fees, ledger_amounts, ["order_code", "create_currency_code"], "inner"
    )
    return _format_daily_report(
        _find_amount_mismatches(order_counts, amounts), charge_day, "bb_charge_time"
    )


def find_all_shipped_order_mismatches(
    orders: DataFrame,
    documents: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    flows: DataFrame,
    *,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Run the ``find_shipped_order_mismatches`` check for every shipping day in a single pass."""
    ship_day = F.to_date("ship_time")
    look_back_start = F.date_sub(ship_day, look_back_days)
    months = F.sequence(
        F.trunc(look_back_start, "month"), ship_day, F.expr("INTERVAL 1 MONTH")
    )
    shipped = (
        _count_shipments(orders.filter(all_not_null("operation.ship_time")))
        .withColumn("month", F.explode(months))
        .withColumn("shard", format_year_month("month"))
    )
    # One row per order, shard and header date, counting the headers from that date onward.
    # Each row applies to look-back windows that start in (previous_day, day].
    day_window = Window.partitionBy("order_code", "shard").orderBy("day")
    remaining_count = F.sum("header_count").over(
        day_window.rowsBetween(0, Window.unboundedFollowing)
    )
    dated_headers = headers.filter(all_not_null("add_time")).withColumn(
        "day", F.to_date("add_time")
    )
    header_counts = _count_headers(dated_headers, ["day"]).withColumns(
        {"header_count": remaining_count, "previous_day": F.lag("day").over(day_window)}
    )
    start_in_range = (look_back_start <= F.col("day")) & F.coalesce(
        look_back_start > F.col("previous_day"), F.lit(True)
    )
    posted_orders = lookup(
        shipped,
        _sum_ledger_amounts(header_counts, flows),
        ["order_code", "shard"],
        "inner",
    )
    return _find_amount_mismatches(
        posted_orders.filter(start_in_range),
        _sum_fees(_key_by_order_code(documents), lines),
    ).select(
        ship_day.alias("dtdate"),
        "shard",
        "customer_code",
        "order_code",
        "create_currency_code",
        "ship_time",
        *_AMOUNT_COLUMNS,
    )


def _count_shipments(orders: DataFrame) -> DataFrame:
    ship_time = F.col("operation.ship_time").alias("ship_time")
    return orders.groupBy(*_ORDER_KEYS, ship_time).agg(
        F.count("*").alias("order_count")
    )


def _key_by_order_code(documents: DataFrame) -> DataFrame:
    return documents.select(
        "bb_id", F.col("bb_refer_code").alias("order_code"), "bb_charge_time"
    )


def _sum_fees(
    documents: DataFrame, lines: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return (
        lines.filter(all_not_null("bi_amount"))
        .join(documents, "bb_id")
        .groupBy("order_code", "create_currency_code", *extra_keys)
        .agg(total("bi_amount").alias("fees"))
    )


def _count_headers(headers: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return headers.groupBy(
        F.col("order_number").alias("order_code"), "shard", *extra_keys
    ).agg(F.count("*").alias("header_count"))


def _sum_ledger_amounts(header_counts: DataFrame, flows: DataFrame) -> DataFrame:
    flow_totals = flows.groupBy(F.col("order_number").alias("order_code"), "shard").agg(
        total(credit_amount()).alias("in_money"),
        total(debit_amount()).alias("out_money"),
    )
    return header_counts.join(flow_totals, ["order_code", "shard"], "left").withColumns(
        {
            name: multiply_amount(zero_if_null(name), F.col("header_count"))
            for name in ("in_money", "out_money")
        }
    )


def _find_amount_mismatches(orders: DataFrame, amounts: DataFrame) -> DataFrame:
    return (
        lookup(orders, amounts, "order_code", "inner")
        .withColumn("wms_money", multiply_amount(F.col("fees"), F.col("order_count")))
        .filter(F.col("wms_money") != F.col("out_money") - F.col("in_money"))
    )


def _format_daily_report(mismatches: DataFrame, day: date, time_col: str) -> DataFrame:
    return mismatches.select(
        F.lit(day).alias("dtdate"),
        "customer_code",
        F.lit(codes.ORDER_LABEL).alias("ds_code"),
        "order_code",
        "create_currency_code",
        time_col,
        *_AMOUNT_COLUMNS,
    )
