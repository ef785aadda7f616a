"""Jobs for account balances and balance history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgercheck.functions.periods import settlement_period
from ledgercheck.operators import accounts, balances, explanation
from ledgercheck.operators.subsets import MAX_HALF_SETS
from ledgercheck.plans.defaults import RUN_DATE
from ledgercheck.sources import Source, open_tables


def latest_approved_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's latest approved closing balances, the baseline for reconciliation."""
    return balances.get_latest_bill_balances(
        open_tables(spark, source)["ledger_balances"]
    )


def conflicting_balance_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with conflicting records of their current or a period's approved balance."""
    return balances.find_conflicting_balances(
        open_tables(spark, source)["ledger_balances"]
    )


def idle_account_balance_check(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find accounts whose balance changed despite no activity in the settlement period."""
    sources = open_tables(spark, source).several("ledger_flows", "ledger_balances")
    return balances.find_idle_account_differences(*sources, settlement_period(run_date))


def bill_rollforward_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit all history for approved bills that do not equal the previous bill plus flows."""
    sources = open_tables(spark, source).several("ledger_flows", "ledger_balances")
    return balances.find_bill_rollforward_differences(*sources)


def balance_difference_explanation(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    max_half_sets: int = MAX_HALF_SETS,
) -> DataFrame:
    """Find the duplicate, missing and misdated flows that explain each unreconciled account.

    ``max_half_sets`` limits the memory used by each account's search; see ``operators.subsets``.
    """
    sources = open_tables(spark, source).several(
        "ledger_flows",
        "ledger_orders",
        "ledger_balances",
        "billing_documents",
        "billing_lines",
    )
    return explanation.explain_differences(
        *sources, settlement_period(run_date), max_half_sets
    )


def settlement_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's opening balance, movements and closing balance per half month."""
    return accounts.build_settlement_statements(
        open_tables(spark, source)["ledger_flows"]
    )


def account_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's balance after every flow, to trace where a discrepancy began."""
    return accounts.compute_running_balances(open_tables(spark, source)["ledger_flows"])


def overdraft_spells(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find periods of consecutive days in which an account had a negative balance."""
    return accounts.find_overdraft_periods(
        open_tables(spark, source)["ledger_flows"], run_date
    )


def open_charge_aging(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Group each customer's unsettled charges into 30-day aging buckets."""
    return accounts.age_open_charges(
        open_tables(spark, source)["ledger_flows"], run_date
    )


def credit_fifo_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate credits to debits in FIFO order and report outstanding amounts."""
    return accounts.allocate_credits_fifo(open_tables(spark, source)["ledger_flows"])


def linked_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked by shared customers so they can be reconciled together."""
    return accounts.group_linked_accounts(open_tables(spark, source)["ledger_flows"])
