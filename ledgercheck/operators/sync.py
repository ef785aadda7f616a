"""Reliability and latency of the charge sync from the warehouse system to the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import (
    timestamp_ntz_literal,
    format_year_month,
    seconds_between,
)
from ledgercheck.operators.entries import select_order_numbers, filter_valid_documents
from ledgercheck.operators.joins import flag_matches, lookup, union_by_name
from ledgercheck.scratch import materialize

DIMENSION_COLUMNS = ("warehouse_id", "ds_code", "hour")


def filter_expected_documents(documents: DataFrame) -> DataFrame:
    """Keep documents that should have a ledger header: valid, with a code and a charge time."""
    return filter_valid_documents(documents).filter(
        all_not_null("bb_refer_code", "bb_charge_time")
    )


def get_sync_outcomes(documents: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each expected document's dimensions, flagging codes ``missing`` from the ledger."""
    ledger_codes = select_order_numbers(headers, "bb_refer_code")
    return flag_matches(
        filter_expected_documents(documents), ledger_codes, "bb_refer_code", "arrived"
    ).select(
        "bb_id",
        "bb_charge_time",
        "warehouse_id",
        "ds_code",
        F.hour("bb_charge_time").alias("hour"),
        (~F.col("arrived")).alias("missing"),
    )


def find_failure_hotspots(
    outcomes: DataFrame, min_documents: int = 20, min_lift: int = 2
) -> DataFrame:
    """Find dimension combinations with at least ``min_lift`` times the overall failure rate."""
    # Pre-aggregate by dimension so that the cube runs on counts rather than individual documents.
    slices = materialize(
        outcomes.filter(all_not_null(*DIMENSION_COLUMNS))
        .groupBy(*DIMENSION_COLUMNS)
        .agg(F.count("*").alias("documents"), F.count_if("missing").alias("missing"))
        .cube(*DIMENSION_COLUMNS)
        .agg(
            F.sum("documents").alias("document_count"),
            F.sum("missing").alias("missing_count"),
        )
    )
    document_count = F.col("document_count")
    missing_count = F.col("missing_count")
    grand_totals = slices.agg(F.max(F.struct(document_count, missing_count))).scalar()

    def multiply_as_decimal(left: Column, right: Column) -> Column:
        return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")

    observed = multiply_as_decimal(missing_count, grand_totals["document_count"])
    expected = multiply_as_decimal(document_count, grand_totals["missing_count"])
    return slices.filter(
        (document_count >= min_documents)
        & (missing_count > 0)
        & (observed >= expected * min_lift)
    ).withColumn("lift", observed.cast("double") / expected.cast("double"))


def compute_sync_lags(documents: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each synced document's lag in seconds from its charge to its code's first header."""
    lag = seconds_between(F.col("bb_charge_time"), F.col("arrival_time"))
    synced = lookup(
        filter_expected_documents(documents),
        _get_first_arrival_times(headers),
        "bb_refer_code",
        "inner",
    )
    return synced.select(
        "warehouse_id",
        format_year_month("bb_charge_time").alias("month"),
        F.greatest(lag, F.lit(0)).alias("lag"),
    )


def get_cases_as_of(
    documents: DataFrame, headers: DataFrame, run_date: date, deadline_days: int = 3
) -> DataFrame:
    """Return codes that still had no header ``deadline_days`` after their first charge date."""
    resolved_time = F.col("resolved_time")
    due_date = F.col("due_date")
    arrivals = _get_first_arrival_times(
        headers.filter(F.col("add_time") < timestamp_ntz_literal(run_date))
    )
    due_codes = (
        filter_expected_documents(
            documents.filter(F.col("bb_charge_time") < timestamp_ntz_literal(run_date))
        )
        .groupBy("bb_refer_code")
        .agg(F.min("bb_charge_time").alias("first_charge_time"))
        .withColumn(
            "due_date", F.date_add(F.to_date("first_charge_time"), deadline_days)
        )
        .filter(due_date <= run_date)
        .join(
            arrivals.withColumnRenamed("arrival_time", "resolved_time"),
            "bb_refer_code",
            "left",
        )
        .withColumn(
            "status", F.when(resolved_time.isNull(), "open").otherwise("resolved")
        )
    )
    is_late = resolved_time.isNull() | (F.to_date(resolved_time) >= due_date)
    return due_codes.filter(is_late)


def diff_cases(stored_cases: DataFrame, current_cases: DataFrame) -> DataFrame:
    """Return new and changed cases, plus stored cases that no longer exist as ``withdrawn``."""
    withdrawn = stored_cases.join(current_cases, "bb_refer_code", "anti").withColumn(
        "withdrawn", F.lit(True)
    )
    return union_by_name(current_cases.subtract(stored_cases), withdrawn)


def _get_first_arrival_times(headers: DataFrame) -> DataFrame:
    return (
        headers.filter(all_not_null("order_number", "add_time"))
        .groupBy(F.col("order_number").alias("bb_refer_code"))
        .agg(F.min("add_time").alias("arrival_time"))
    )
