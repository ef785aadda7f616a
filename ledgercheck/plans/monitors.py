"""Daily monitors. Each run overwrites a single date partition of the monitor's result table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.functions.periods import settlement_period, shard_of
from ledgercheck.operators import balances, duplicates, mismatch, presence
from ledgercheck.plans.defaults import RUN_DATE
from ledgercheck.scratch import WorkingSpace
from ledgercheck.sinks import ResultStore, open_store
from ledgercheck.sources import Source, Tables, open_tables

_ORDER_TABLES = ("wms_orders", "billing_documents", "billing_lines", "ledger_orders")


@dataclass(frozen=True)
class Monitor:
    """A check for the date ``lag_days`` before the run, written to that ``dtdate`` partition."""

    table: str
    lag_days: int
    check: Callable[..., DataFrame]

    def dtdate(self, run_date: date) -> date:
        return run_date - timedelta(days=self.lag_days)

    def run(
        self, tables: Tables, store: ResultStore, run_date: date, **options: bool
    ) -> DataFrame:
        day = self.dtdate(run_date)
        with WorkingSpace():
            findings = self.check(tables, day, **options)
            dated_findings = findings.withColumn("dtdate", F.lit(day))
            published = store.replace_partitions(
                self.table, dated_findings, "dtdate", [day]
            )
        return published.select(findings.columns)


def _find_balance_differences(tables: Tables, day: date) -> DataFrame:
    sources = tables.several("ledger_flows", "ledger_orders", "ledger_balances")
    return balances.reconcile_balances(*sources, settlement_period(day))


def _find_shipped_mismatches(
    tables: Tables, day: date, merge_shards: bool = False
) -> DataFrame:
    sources = tables.several(*_ORDER_TABLES, "ledger_flows")
    return mismatch.find_shipped_order_mismatches(
        *sources, day, merge_shards=merge_shards
    )


def _find_charged_mismatches(tables: Tables, day: date) -> DataFrame:
    return mismatch.find_charged_order_mismatches(
        *tables.several(*_ORDER_TABLES, "ledger_flows"), day
    )


def _find_unsynced_orders(tables: Tables, day: date) -> DataFrame:
    return presence.orders_not_in_ledger(*tables.several(*_ORDER_TABLES), day)


def _find_duplicate_postings(
    tables: Tables, day: date, current_month_only: bool = False
) -> DataFrame:
    flows = tables["ledger_flows"]
    if current_month_only:
        flows = flows.filter(F.col("shard") == shard_of(day))
    return duplicates.find_duplicate_postings(flows, [day])


BALANCES = Monitor("balance_reconciliation", 0, _find_balance_differences)
SHIPPED_AMOUNTS = Monitor("order_amount_mismatch", 2, _find_shipped_mismatches)
CHARGED_AMOUNTS = Monitor(
    "order_amount_mismatch_by_currency", 1, _find_charged_mismatches
)
UNSYNCED_ORDERS = Monitor("orders_not_in_ledger", 3, _find_unsynced_orders)
DUPLICATES = Monitor("duplicate_charges", 0, _find_duplicate_postings)


def balance_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find accounts whose balance differs from their last approved bill plus the period's flows."""
    return BALANCES.run(open_tables(spark, source), open_store(spark, output), run_date)


def order_amount_mismatch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    merge_shards: bool = False,
) -> DataFrame:
    """Find orders shipped two days ago whose warehouse fees differ from the ledger's net amount.

    Each monthly shard is compared separately. Set ``merge_shards`` to sum each order across shards.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, output)
    return SHIPPED_AMOUNTS.run(tables, store, run_date, merge_shards=merge_shards)


def order_amount_mismatch_by_currency(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find orders charged yesterday whose fees differ from the ledger's net amount per currency."""
    return CHARGED_AMOUNTS.run(
        open_tables(spark, source), open_store(spark, output), run_date
    )


def orders_not_in_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find orders charged three days ago that are still missing from the ledger."""
    return UNSYNCED_ORDERS.run(
        open_tables(spark, source), open_store(spark, output), run_date
    )


def duplicate_charges(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    current_month_only: bool = False,
) -> DataFrame:
    """Find duplicate ledger postings within a six-day lookback window.

    With ``current_month_only``, the window is restricted to the run date's monthly shard.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, output)
    return DUPLICATES.run(
        tables, store, run_date, current_month_only=current_month_only
    )


def duplicate_charge_alert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    catch_up_days: int = 3,
) -> DataFrame:
    """Build one alert message if the duplicate monitor published findings yesterday or today.

    Missing partitions in the last ``catch_up_days`` days are backfilled first, so a missed
    monitor run does not suppress the alert. The caller is responsible for sending the message.
    """
    store = open_store(spark, output)
    table = DUPLICATES.table
    partitions = store.locations(table)
    recent_dates = (
        run_date - timedelta(days=offset) for offset in range(catch_up_days)
    )
    if missing_dates := [day for day in recent_dates if str(day) not in partitions]:
        findings = duplicates.find_duplicate_postings(
            open_tables(spark, source)["ledger_flows"], missing_dates
        )
        store.replace_partitions(table, findings, "dtdate", missing_dates)
    return duplicates.build_duplicate_alert(
        store.read(table), run_date - timedelta(days=1)
    )


def order_amount_mismatch_backfill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill amount mismatches for all shipping dates, clearing partitions that have none."""
    sources = open_tables(spark, source).several(*_ORDER_TABLES, "ledger_flows")
    history = mismatch.find_all_shipped_order_mismatches(*sources)
    return open_store(spark, output).replace(
        "order_amount_mismatch_history", history, by="dtdate"
    )
