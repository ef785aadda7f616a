"""Exact money arithmetic. Amounts are kept as decimals to avoid rounding discrepancies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercheck import codes

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0).cast(AMOUNT))


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply an amount by ``count`` to get the sum over a join without the row fan-out."""
    return (amount * count).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(30,0)")


def allocate_evenly(amount: Column, n_shares: Column, position: Column) -> Column:
    """Return one of ``n_shares`` equal shares. Extra cents go to the first positions (1-based)."""
    abs_cents = to_cents(F.abs(amount))
    remainder = abs_cents % n_shares
    share = ((abs_cents - remainder) / n_shares).cast("decimal(30,0)") + (
        position <= remainder
    ).cast("int")
    return (F.when(amount < 0, -share).otherwise(share) / 100).cast(TOTAL)


def credit_amount() -> Column:
    """Return a ledger flow's amount if it is a credit, otherwise null."""
    return F.when(F.col("flow_type") == codes.CREDIT, F.col("amount"))


def debit_amount() -> Column:
    """Return a ledger flow's amount if it is a debit, otherwise null."""
    return F.when(F.col("flow_type") == codes.DEBIT, F.col("amount"))


def balance_change() -> Column:
    """Return a ledger flow's signed effect on the balance; null unless it is a credit or debit."""
    return F.coalesce(credit_amount(), -debit_amount())


def net_charge() -> Column:
    """Return a ledger flow's signed charge to the customer; null unless it is a credit or debit."""
    return F.coalesce(debit_amount(), -credit_amount())
