"""Fees for returned parcels, and reconciliation against the checklists that staff upload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import Period, format_year_month
from ledgercheck.functions.text import (
    ascii_upper,
    parse_amount,
    parse_time,
    trim_spaces,
)
from ledgercheck.operators.entries import (
    select_order_numbers,
    prune_lines_by_id_range,
    filter_valid_documents,
)
from ledgercheck.operators.joins import fan_out, lookup
from ledgercheck.operators.labels import with_return_status

_RETURN_COLUMNS = (
    "asro_code",
    "order_code",
    "customer_code",
    "tracking_no",
    "sm_code",
    "asro_status",
    "asro_add_time",
)
_CHARGE_LIST_AMOUNT_COLUMNS = ("customer_amount", "total_amount", "charged_amount")


def get_unsettled_return_fees(
    returns: DataFrame,
    headers: DataFrame,
    documents: DataFrame,
    lines: DataFrame,
    labels: DataFrame,
    period: Period,
    shards: Sequence[str],
) -> DataFrame:
    """List fees billed in ``period`` for that period's returns that are unsettled in the ledger."""
    unsettled_headers = headers.filter(
        F.col("shard").isin(list(shards))
        & period.contains("add_time")
        & (F.col("business_type") == codes.RETURN)
        & F.col("charge_type").isin(*codes.UNSETTLED)
    )
    unsettled_returns = returns.filter(period.contains("asro_add_time")).join(
        select_order_numbers(unsettled_headers, "asro_code").distinct(),
        "asro_code",
        "semi",
    )
    charges = documents.filter(
        (F.col("ds_code") == codes.RETURN) & period.contains("bb_charge_time")
    ).select("bb_id", F.col("bb_refer_code").alias("asro_code"))
    labelled = with_return_status(unsettled_returns, labels, "asro_status")
    fee_cols = ["ft_code", "currency_code", "bi_amount"]
    return (
        lookup(charges, labelled, "asro_code", "inner")
        .join(
            prune_lines_by_id_range(charges, lines).select("bb_id", *fee_cols), "bb_id"
        )
        .select(*_RETURN_COLUMNS, *fee_cols)
    )


def sum_return_fees(fees: DataFrame, *, by_currency: bool = False) -> DataFrame:
    """Sum the output of ``get_unsettled_return_fees`` per return.

    Unless ``by_currency`` is set, all currencies are summed under the alphabetically first code.
    """
    amount = F.sum("bi_amount").alias("bi_amount")
    if by_currency:
        return fees.groupBy(*_RETURN_COLUMNS, "currency_code").agg(amount)
    return fees.groupBy(*_RETURN_COLUMNS).agg(
        F.min("currency_code").alias("currency_code"), amount
    )


def summarize_billing_gaps(
    returns: DataFrame, documents: DataFrame, headers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count returns per month and status that were billed, posted to the ledger, both or neither."""
    billed_codes = (
        filter_valid_documents(documents)
        .filter(F.col("ds_code") == codes.RETURN)
        .groupBy(F.col("bb_refer_code").alias("asro_code"))
        .agg(F.lit(True).alias("billed"))
    )
    posted_codes = (
        select_order_numbers(
            headers.filter(F.col("business_type") == codes.RETURN), "asro_code"
        )
        .groupBy("asro_code")
        .agg(F.lit(True).alias("posted"))
    )
    is_billed = all_not_null("billed")
    is_posted = all_not_null("posted")
    return (
        with_return_status(returns, labels, "return_status")
        .join(billed_codes, "asro_code", "left")
        .join(posted_codes, "asro_code", "left")
        .groupBy(format_year_month("asro_add_time").alias("month"), "return_status")
        .agg(
            F.count("*").alias("return_count"),
            F.count_if(is_billed & is_posted).alias("billed_and_posted"),
            F.count_if(is_billed & ~is_posted).alias("billed_only"),
            F.count_if(~is_billed & is_posted).alias("posted_only"),
            F.count_if(~is_billed & ~is_posted).alias("neither"),
        )
    )


def check_statuses(
    checks: DataFrame, returns: DataFrame, labels: DataFrame, period: Period
) -> DataFrame:
    """Join the ``orders`` list to each return's warehouse status and its ``statuses`` entries.

    Returns are matched on return, order and tracking number. Joins are null-safe, so blanks match.
    Columns in both lists are suffixed with ``_x`` for ``orders`` and ``_y`` for ``statuses``.
    """
    keys = ["return_number", "order_number", "tracking_number"]
    warehouse_returns = (
        returns.filter(period.contains("asro_add_time"))
        .select("asro_code", "order_code", "tracking_no", "asro_status")
        .toDF(*keys, "asro_status")
    )
    joined = lookup(
        _get_check_list(checks, "orders").select(*keys),
        warehouse_returns,
        keys,
        null_safe=True,
    )
    order_list = with_return_status(joined, labels, "return_status").select(
        "return_number",
        F.col("order_number").alias("order_number_x"),
        F.col("tracking_number").alias("tracking_number_x"),
        "return_status",
    )
    status_list = _get_check_list(checks, "statuses").select(
        "return_number",
        F.col("order_number").alias("order_number_y"),
        F.col("tracking_number").alias("tracking_number_y"),
        "wms_status",
        "ledger_status",
    )
    return fan_out(order_list, status_list, "return_number", null_safe=True)


def check_charge_list(
    checks: DataFrame,
    returns: DataFrame,
    labels: DataFrame,
    period: Period,
    shipping_method: str,
) -> DataFrame:
    """Join the raw ``charges`` list to the status of returns sent by ``shipping_method``."""
    warehouse_returns = returns.filter(
        (F.col("sm_code") == shipping_method) & period.contains("asro_add_time")
    ).select(F.col("asro_code").alias("return_number"), "asro_status")
    joined = _get_check_list(checks, "charges").join(
        warehouse_returns, "return_number", "left"
    )
    return with_return_status(joined, labels, "return_status").select(
        "return_number",
        "order_number",
        F.col("tracking_number").alias("track_number"),
        "warehouse_code",
        "order_add_time",
        *_CHARGE_LIST_AMOUNT_COLUMNS,
        "return_status",
    )


def parse_charge_list(checks: DataFrame) -> DataFrame:
    """Parse the ``charges`` list into typed columns, keeping the raw text in ``original``.

    Unparseable values become null. A row is ``accepted`` only if all parsed values are non-null.
    """
    parsed_cols = {
        "return_number": F.nullif(ascii_upper(trim_spaces("return_number")), F.lit("")),
        "order_add_time": parse_time(trim_spaces("order_add_time")),
        **{
            name: parse_amount(trim_spaces(name))
            for name in _CHARGE_LIST_AMOUNT_COLUMNS
        },
    }
    original = F.struct(
        "return_number",
        "order_number",
        "tracking_number",
        "warehouse_code",
        "order_add_time",
        *_CHARGE_LIST_AMOUNT_COLUMNS,
    )
    return (
        _get_check_list(checks, "charges")
        .select(
            *(expr.alias(name) for name, expr in parsed_cols.items()),
            original.alias("original"),
        )
        .select(*parsed_cols, all_not_null(*parsed_cols).alias("accepted"), "original")
    )


def _get_check_list(checks: DataFrame, list_name: str) -> DataFrame:
    return checks.filter(F.col("list_name") == list_name)
