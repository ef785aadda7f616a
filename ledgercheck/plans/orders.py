"""Jobs that reconcile missing or mismatched orders between the warehouse system and the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgercheck.operators import comparison, months, pairing, presence
from ledgercheck.plans.defaults import RUN_DATE, STAGED_SHARDS, STAGED_SINCE
from ledgercheck.sinks import open_store
from ledgercheck.sources import Source, open_tables

ADJUSTMENTS = "settlement_adjustment_journal"

_STAGING_TABLE = "ledger_first_order_times"
_STAGED_UNCHECKED_KEY = "ledger_first_order_times/unchecked"
_LAST_ADJUSTMENT_RUN_KEY = "settlement_adjustment_journal/last_run"
_BILLING_TABLES = ("billing_documents", "billing_lines")
_FEE_TABLES = (*_BILLING_TABLES, "ledger_flows")


def ledger_first_order_times(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    shards: Sequence[str] = STAGED_SHARDS,
    since: date = STAGED_SINCE,
) -> DataFrame:
    """Stage, per ledger month, the earliest order time of outbound orders with recent flows."""
    sources = open_tables(spark, source).several("ledger_flows", "ledger_orders")
    store = open_store(spark, output)
    with store.transaction():
        store.set_note(_STAGED_UNCHECKED_KEY, True)
        return store.append(
            _STAGING_TABLE, presence.first_order_times(*sources, shards, since)
        )


def ledger_orders_missing_in_wms(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    shards: Sequence[str] = STAGED_SHARDS,
    since: date = STAGED_SINCE,
) -> DataFrame:
    """Find outbound orders charged in the ledger but missing from the warehouse system.

    If ``ledger_first_order_times`` has run since the last check, its staging table is reused.
    Otherwise this run stages its own rows first.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, output)
    with store.transaction():
        if store.note(_STAGED_UNCHECKED_KEY):
            staged = store.read(_STAGING_TABLE)
            store.set_note(_STAGED_UNCHECKED_KEY, None)
        else:
            sources = tables.several("ledger_flows", "ledger_orders")
            staged = store.append(
                _STAGING_TABLE, presence.first_order_times(*sources, shards, since)
            )
        missing = presence.orders_missing_in_wms(staged, tables["wms_orders"])
        return store.append("ledger_orders_missing_in_wms", missing)


def unbilled_shipped_orders(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    grace_days: int = 2,
) -> DataFrame:
    """Find revenue leakage: orders shipped more than ``grace_days`` days ago but never billed."""
    sources = open_tables(spark, source).several("wms_orders", *_BILLING_TABLES)
    return presence.unbilled_shipped_orders(
        *sources, run_date - timedelta(days=grace_days)
    )


def cancelled_orders_still_charged(spark: SparkSession, source: Source) -> DataFrame:
    """Find deleted orders that still have unrefunded charges in the ledger."""
    sources = open_tables(spark, source).several("wms_orders", "ledger_flows")
    return presence.cancelled_orders_still_charged(*sources)


def order_code_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find ledger orders unmatched only because the two systems spell their code differently."""
    sources = open_tables(spark, source).several("ledger_orders", "billing_documents")
    return presence.spelling_variants(*sources)


def flows_without_shard_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find flows that a per-shard join drops because their header is in another shard or absent."""
    sources = open_tables(spark, source).several("ledger_flows", "ledger_orders")
    return months.find_flows_without_header(*sources)


def month_end_cutoff(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's billed fees by ledger posting month for the month-end close."""
    sources = open_tables(spark, source).several(*_BILLING_TABLES, "ledger_orders")
    return months.compute_month_end_cutoff(*sources)


def three_way_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes where billing, the balance log and the ledger disagree, and which one differs."""
    sources = open_tables(spark, source).several(
        *_BILLING_TABLES, "balance_log", "ledger_flows"
    )
    return comparison.find_three_way_differences(*sources)


def fee_line_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Find fee lines whose counts differ between the two systems, net of reversals."""
    return comparison.find_fee_line_differences(
        *open_tables(spark, source).several(*_FEE_TABLES)
    )


def tiered_fee_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match billed fees 1:1 to ledger debits, strictest rule first, and keep unmatched rows."""
    return pairing.pair_fees(*open_tables(spark, source).several(*_FEE_TABLES))


def customer_discrepancy_ranking(
    spark: SparkSession, source: Source, *, top: int = 20
) -> DataFrame:
    """Rank the top customers per currency by discrepancy amount between the two systems."""
    return comparison.rank_disputed_customers(
        *open_tables(spark, source).several(*_FEE_TABLES), top
    )


def unreversed_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Find estimates that were not reversed when the actual fee was debited."""
    sources = open_tables(spark, source).several("billing_documents", "ledger_flows")
    return comparison.find_unreversed_estimates(*sources)


def estimate_reversal_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find estimates with missing, duplicate or incorrect reversals, based on ledger flow marks."""
    sources = open_tables(spark, source).several("ledger_flow_marks", "ledger_flows")
    return comparison.find_reversal_mismatches(*sources)


def settlement_adjustment_journal(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append adjustments that reconcile the ledger to the billed amounts and return the journal.

    Once the ledger catches up, a later entry reverses the adjustment. The journal is append-only,
    and a run dated on or before the last processed date adds nothing.
    """
    store = open_store(spark, output)
    day = run_date.isoformat()
    if day > store.note(_LAST_ADJUSTMENT_RUN_KEY, ""):
        sources = open_tables(spark, source).several(*_FEE_TABLES)
        journal = store.read(ADJUSTMENTS) if store.has(ADJUSTMENTS) else None
        entries = comparison.compute_adjustments(*sources, run_date, journal)
        with store.transaction():
            store.append(ADJUSTMENTS, entries, by="run_date")
            store.set_note(_LAST_ADJUSTMENT_RUN_KEY, day)
    return store.read(ADJUSTMENTS)
