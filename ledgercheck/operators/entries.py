"""Base views of the ledger and billing tables, shared across checks."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import net_charge
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.operators.portions import apply_with_skew_handling

ACCOUNT_KEY = ("account_code", "currency_code")

_MAX_ID_RANGES = 64


def deduplicate_flows(flows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``flow_id`` and the given columns, dropping redelivered rows.

    Rows with the same id are identical, so a distinct over only the required columns is enough,
    and duplicates are combined map-side before the shuffle.
    """
    return flows.select("flow_id", *columns).distinct()


def deduplicate_flow_history(
    flows: DataFrame, *columns: Column | str, group: str | None = None
) -> DataFrame:
    """Run ``deduplicate_flows`` in small partitions, for checks that aggregate all history by code.

    ``group`` names one of the columns. Flows sharing its value are colocated if they fit in one
    partition.
    """
    return apply_with_skew_handling(
        flows, "flow_id", lambda df: deduplicate_flows(df, *columns), group=group
    )


def is_money_movement() -> Column:
    """Return a predicate for credits and debits with a non-null amount."""
    return F.col("flow_type").isin(codes.CREDIT, codes.DEBIT) & all_not_null("amount")


def get_account_movements(flows: DataFrame) -> DataFrame:
    """Return deduplicated credits and debits with a non-null account key and timestamp."""
    movements = flows.filter(
        is_money_movement() & all_not_null(*ACCOUNT_KEY, "add_time")
    )
    return deduplicate_flows(movements, *ACCOUNT_KEY, "add_time", "flow_type", "amount")


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("bb_status") == codes.VALID_DOCUMENT)


def prune_lines_by_id_range(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter lines to the documents' id ranges, returning a superset of those documents' lines."""
    return lines.filter(build_id_range_predicate(documents, "bb_id"))


def build_id_range_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate from a few ranges that cover every id in ``df`` with few false positives.

    Ids increase over time, so a scan can use file statistics to skip nearly all historical data.
    An outlying old id gets its own range instead of widening the others.
    """
    for block_bits in range(16, 64, 4):
        block = F.shiftright(column, block_bits)
        ranges = (
            df.groupBy(block).agg(F.min(column), F.max(column)).take(_MAX_ID_RANGES + 1)
        )
        if len(ranges) <= _MAX_ID_RANGES:
            break
    return reduce(
        or_,
        (F.col(column).between(min_id, max_id) for _, min_id, max_id in ranges),
        F.lit(False),
    )


def billed_fees(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of valid documents, with column names aligned to ``get_posted_fees``."""
    valid_documents = filter_valid_documents(documents).filter(
        all_not_null("bb_refer_code")
    )
    return (
        lines.filter(all_not_null("bi_amount"))
        .join(valid_documents, "bb_id")
        .select(
            "bi_id",
            "customer_code",
            F.col("bb_refer_code").alias("code"),
            F.col("ft_code").alias("fee"),
            F.col("create_currency_code").alias("currency"),
            F.col("bi_amount").alias("billed"),
            F.col("bb_charge_time").alias("charge_time"),
        )
    )


def get_billing_history(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Run ``billed_fees`` in small partitions, for checks that aggregate all history by code."""
    return apply_with_skew_handling(lines, "bb_id", partial(billed_fees, documents))


def get_posted_fees(flows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ledger rows that charge or refund a fee. Duplicates are kept; top-ups are excluded."""
    is_fee = ~F.col("types_of_fee").eqNullSafe(codes.TOP_UP_FEE)
    return flows.filter(
        is_money_movement() & all_not_null("order_number") & is_fee
    ).select(
        "flow_id",
        "customer_code",
        F.col("order_number").alias("code"),
        F.col("types_of_fee").alias("fee"),
        F.col("currency_code").alias("currency"),
        net_charge().alias("posted"),
        *extra_columns,
    )


def select_order_numbers(headers: DataFrame, join_key: str) -> DataFrame:
    """Select non-null order numbers from ledger headers, aliased to the given join key."""
    return headers.filter(all_not_null("order_number")).select(
        F.col("order_number").alias(join_key)
    )
