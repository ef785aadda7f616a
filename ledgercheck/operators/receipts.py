"""Inbound receipts and their storage charges.

A charge references either a receipt or an unloading reservation that several receipts may share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import allocate_evenly, total
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import format_year_month
from ledgercheck.operators.components import group_linked_members
from ledgercheck.operators.entries import filter_valid_documents
from ledgercheck.operators.joins import anti_join, lookup
from ledgercheck.operators.running import add_row_number
from ledgercheck.scratch import materialize

# Storage charges join on a code and a flag for whether it identifies a reservation or a receipt.
_CHARGE_JOIN_KEYS = ("reference_code", "by_reservation")
_DETAIL_COLUMNS = (
    "receiving_status",
    "receiving_type",
    "wp_code",
    "warehouse_code",
    "customer_code",
    "receiving_shipping_type",
    "container_number",
    "tracking_number",
    "first_sign_time",
    "deliveried_time",
    "shelved_time",
    "actual_ship_mode",
)


def explode_reservations(receipts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per receipt and reservation; a receipt without reservations keeps one row."""
    return receipts.select(
        "receiving_code",
        F.inline_outer("reservations"),
        *_DETAIL_COLUMNS,
        *passthrough_cols,
    )


def charged_receipts(receipts: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each receipt line to every storage charge for its receipt, including voided charges."""
    matched_charges = lookup(
        _explode_charge_keys(receipts),
        _get_storage_charges(documents),
        _CHARGE_JOIN_KEYS,
        "inner",
    )
    return explode_reservations(
        receipts.join(matched_charges, "receiving_code"), "wsc_code"
    )


def uncharged_receipts(
    receipts: DataFrame, charged: DataFrame, *, keep_repeats: bool = False
) -> DataFrame:
    """Return the lines of receipts that are absent from the ``charged_receipts`` output.

    All copies of a duplicated line are dropped unless ``keep_repeats`` is set.
    """
    charged_codes = charged.select("receiving_code").distinct()
    lines = explode_reservations(receipts.join(charged_codes, "receiving_code", "anti"))
    if keep_repeats:
        return lines
    return (
        lines.groupBy(*lines.columns).count().filter(F.col("count") == 1).drop("count")
    )


def find_unresolved_charges(receipts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return storage charges that match no receipt, with the reason for each."""
    reason = (
        F.when(F.col("by_reservation").isNull(), "unknown_type")
        .when(F.col("reference_code").isNull(), "no_reference")
        .when(F.col("by_reservation"), "unknown_reservation")
        .otherwise("unknown_receipt")
    )
    return anti_join(
        _get_storage_charges(documents),
        _explode_charge_keys(receipts),
        _CHARGE_JOIN_KEYS,
    ).select("bb_id", "wsc_code", "wsc_type", "reference_code", reason.alias("reason"))


def compute_charge_coverage(receipts: DataFrame, documents: DataFrame) -> DataFrame:
    """Count receipts with zero, one or multiple charges per warehouse and signing month."""
    receipts_with_month = receipts.withColumn(
        "month", format_year_month("first_sign_time")
    )
    charge_count = F.col("type1_count") + F.col("type2_count") + F.col("type3_count")
    return (
        _count_charges_per_receipt(
            receipts_with_month, documents, "warehouse_code", "month"
        )
        .groupBy("warehouse_code", "month")
        .agg(
            F.count("*").alias("receipt_count"),
            F.count_if(charge_count == 0).alias("uncharged"),
            F.count_if(charge_count == 1).alias("charged_once"),
            F.count_if(charge_count > 1).alias("charged_more"),
        )
    )


def find_double_charged_receipts(
    receipts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return receipts with a duplicate direct charge, or both a type 1 and a reservation charge."""
    type1_count, reservation_charge_count, type3_count = (
        F.col(f"type{code}_count") for code in (1, 2, 3)
    )
    return _count_charges_per_receipt(receipts, documents, "customer_code").filter(
        (type1_count > 1)
        | (type3_count > 1)
        | ((type1_count > 0) & (reservation_charge_count > 0))
    )


def allocate_shared_fees(
    receipts: DataFrame, documents: DataFrame, lines: DataFrame
) -> DataFrame:
    """Allocate each reservation's charge evenly across its receipts, exact to the cent.

    The remainder is distributed one cent each to the receipts with the lowest codes.
    """
    charges = _get_storage_charges(filter_valid_documents(documents)).filter(
        "by_reservation"
    )
    totals = (
        lookup(
            lines.filter(all_not_null("bi_amount", "create_currency_code")),
            charges,
            "bb_id",
            "inner",
        )
        .groupBy("bb_id", "reference_code", "create_currency_code")
        .agg(total("bi_amount").alias("total"))
    )
    reservation_receipts = _explode_charge_keys(
        receipts, "customer_code", repeats=False
    ).filter("by_reservation")
    receipt_counts = reservation_receipts.groupBy("reference_code").agg(
        F.count("*").alias("receipt_count")
    )
    ranked_receipts = add_row_number(
        reservation_receipts, ["reference_code"], ["receiving_code"], "position"
    )
    share = allocate_evenly(F.col("total"), F.col("receipt_count"), F.col("position"))
    return (
        lookup(totals, receipt_counts, "reference_code", "inner")
        .join(ranked_receipts, "reference_code")
        .select(
            "bb_id",
            "create_currency_code",
            "receiving_code",
            "customer_code",
            "receipt_count",
            "total",
            share.alias("share"),
        )
    )


def group_consolidated_receipts(receipts: DataFrame, documents: DataFrame) -> DataFrame:
    """Group receipts into connected components by reservation, and count valid charges per group."""
    charge_keys = _explode_charge_keys(receipts, repeats=False)
    components = group_linked_members(
        charge_keys.filter("by_reservation"), "receiving_code", "reference_code"
    )
    grouped_receipts = materialize(
        receipts.select("receiving_code", "reservations")
        .join(components, "receiving_code", "left")
        .withColumn("group_code", F.coalesce("group_code", "receiving_code"))
    )
    charge_counts = (
        _get_storage_charges(filter_valid_documents(documents))
        .groupBy(*_CHARGE_JOIN_KEYS)
        .count()
    )
    group_counts = (
        _explode_charge_keys(grouped_receipts, "group_code")
        .select("group_code", *_CHARGE_JOIN_KEYS)
        .distinct()
        .join(charge_counts, list(_CHARGE_JOIN_KEYS), "left")
        .groupBy("group_code")
        .agg(
            F.count_if(~F.col("by_reservation")).alias("receipt_count"),
            _sum_or_zero("count").alias("charge_count"),
        )
    )
    return lookup(
        grouped_receipts.select("receiving_code", "group_code"),
        group_counts,
        "group_code",
    )


def _get_storage_charges(documents: DataFrame) -> DataFrame:
    """Return the storage charges; ``by_reservation`` is null for unknown charge types."""
    charge_type = F.col("wsc_type")
    is_known_type = charge_type.isin(*codes.RECEIPT_CHARGES, codes.RESERVATION_CHARGE)
    return (
        documents.filter(all_not_null("storage_charge"))
        .select("bb_id", "storage_charge.*")
        .withColumn(
            "by_reservation",
            F.when(is_known_type, charge_type == codes.RESERVATION_CHARGE),
        )
    )


def _explode_charge_keys(
    receipts: DataFrame, *passthrough_cols: str, repeats: bool = True
) -> DataFrame:
    """Explode each receipt into its charge join keys: its own code, then its reservation numbers."""
    reservation_numbers = F.coalesce(
        F.col("reservations.reservation_number"), F.array()
    )
    reservation_numbers = (
        reservation_numbers if repeats else F.array_distinct(reservation_numbers)
    )
    references = F.posexplode(
        F.array_prepend(reservation_numbers, F.col("receiving_code"))
    )
    return (
        receipts.select(
            "receiving_code",
            *passthrough_cols,
            references.alias("place", "reference_code"),
        )
        .filter(all_not_null("reference_code"))
        .withColumn("by_reservation", F.col("place") > 0)
        .drop("place")
    )


def _count_charges_per_receipt(
    receipts: DataFrame, documents: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Count the valid charges of each type for every receipt."""
    type_by_col = {f"type{code}_count": code for code in (1, 2, 3)}
    charge_counts = (
        _get_storage_charges(filter_valid_documents(documents))
        .groupBy(*_CHARGE_JOIN_KEYS)
        .agg(
            *(
                F.count_if(F.col("wsc_type") == code).alias(name)
                for name, code in type_by_col.items()
            )
        )
    )
    return (
        lookup(
            _explode_charge_keys(receipts, *passthrough_cols, repeats=False),
            charge_counts,
            _CHARGE_JOIN_KEYS,
        )
        .groupBy("receiving_code", *passthrough_cols)
        .agg(*(_sum_or_zero(name).alias(name) for name in type_by_col))
    )


def _sum_or_zero(count_col: str) -> Column:
    return F.coalesce(F.sum(count_col), F.lit(0))
