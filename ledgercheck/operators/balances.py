"""Reconcile stored balances against approved bills and ledger flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import (
    TOTAL,
    balance_change,
    zero_if_null,
    multiply_amount,
    total,
)
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import (
    Period,
    timestamp_ntz_literal,
    shard_of,
    shards_between,
)
from ledgercheck.operators.entries import ACCOUNT_KEY, get_account_movements
from ledgercheck.operators.joins import fan_out, flag_matches, lookup, union_by_name
from ledgercheck.operators.running import sum_before
from ledgercheck.scratch import materialize


def union_balances(
    live_balances: DataFrame, funds: DataFrame, bills: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Union live balances and bill funds into the table used by the balance checks.

    If funds cannot be joined to an account, ``missing`` names the absent record: ``bill`` or ``task``.
    """
    present = F.lit(True)
    bills_with_tasks = lookup(bills, tasks.withColumn("has_task", present), "task_id")
    missing_reference = F.when(F.isnull("has_bill"), "bill").when(
        F.isnull("has_task"), "task"
    )
    bill_balances = lookup(
        funds, bills_with_tasks.withColumn("has_bill", present), "bill_id"
    ).withColumns({"kind": F.lit(codes.BILL_BALANCE), "missing": missing_reference})
    current_balances = live_balances.withColumn("kind", F.lit(codes.CURRENT_BALANCE))
    return union_by_name(
        current_balances, bill_balances.drop("has_bill", "has_task", "task_id")
    )


def get_current_balances(balances: DataFrame) -> DataFrame:
    return balances.filter(F.col("kind") == codes.CURRENT_BALANCE)


def get_latest_bill_balances(balances: DataFrame) -> DataFrame:
    """Return the end balance per currency from each account's latest approved bill.

    Currencies found only on older bills are excluded. A repeated currency takes the largest value.
    """
    latest_per_currency = (
        _filter_approved_bills(balances)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max(F.struct("bill_id", F.col("balance").alias("end_balance"))).alias(
                "bill"
            )
        )
        .select(*ACCOUNT_KEY, "bill.*")
    )
    # Each window partition has one row per currency, regardless of the account's bill count.
    latest_bill_id = F.max("bill_id").over(Window.partitionBy("account_code"))
    return (
        latest_per_currency.withColumn("newest", latest_bill_id)
        .filter(F.col("bill_id") == F.col("newest"))
        .drop("newest")
    )


def get_latest_closing_times(balances: DataFrame) -> DataFrame:
    """Return the period end of each account's latest approved bill as ``closed_at``."""
    closed_at = F.max(F.struct("bill_id", "period_end")).period_end
    return (
        _filter_approved_bills(balances)
        .groupBy("account_code")
        .agg(closed_at.alias("closed_at"))
    )


def find_conflicting_balances(balances: DataFrame) -> DataFrame:
    """Find accounts whose current balances, or approved balances for the same period, conflict."""
    reported_balances = union_by_name(
        get_current_balances(balances).drop("period_end"),
        _filter_approved_bills(balances).filter(all_not_null("period_end")),
    )
    return (
        reported_balances.filter(all_not_null(*ACCOUNT_KEY, "balance"))
        .groupBy(*ACCOUNT_KEY, "kind", "period_end")
        .agg(
            F.count("*").alias("record_count"),
            F.min("balance").alias("lowest_balance"),
            F.max("balance").alias("highest_balance"),
        )
        .filter(F.col("lowest_balance") < F.col("highest_balance"))
    )


def is_booked_in(period: Period) -> Column:
    """Return a predicate for the flows booked in a settlement period's monthly shards.

    Only the first shard is filtered by the period start, and only the last by the period end.
    """
    shard, time = F.col("shard"), F.col("add_time")
    return (
        shard.isin(shards_between(period.start, period.end))
        & (
            (shard > shard_of(period.start))
            | (time >= timestamp_ntz_literal(period.start))
        )
        & ((shard < shard_of(period.end)) | (time < timestamp_ntz_literal(period.end)))
    )


def count_open_headers(headers: DataFrame, period: Period) -> DataFrame:
    """Count open headers per order in each of the period's monthly shards."""
    return (
        headers.filter(F.col("shard").isin(shards_between(period.start, period.end)))
        .filter(F.col("charge_type") == codes.OPEN)
        .groupBy("order_number", "shard")
        .agg(F.count("*").alias("header_count"))
    )


def reconcile_balances(
    flows: DataFrame, headers: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Find accounts with activity where latest bill + period flows differs from the current balance.

    A flow is counted once per open header of its order in the same monthly shard. A missing bill
    or current balance defaults to 0. Multiple current balances are checked separately.
    """
    order_keys = ["order_number", "shard"]
    changes = (
        flows.filter(is_booked_in(period))
        .groupBy(*order_keys, *ACCOUNT_KEY, "customer_code")
        .agg(total(balance_change()).alias("change"))
    )
    movements = (
        lookup(changes, count_open_headers(headers, period), order_keys, "inner")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min("customer_code").alias("customer_code"),
            total(multiply_amount(F.col("change"), F.col("header_count"))).alias(
                "flow_amount"
            ),
        )
    )
    movements_with_bills = lookup(
        movements, get_latest_bill_balances(balances), ACCOUNT_KEY, null_safe=True
    )
    current_balances = get_current_balances(balances).select(*ACCOUNT_KEY, "balance")
    balance = zero_if_null("balance")
    end_balance = zero_if_null("end_balance")
    return (
        fan_out(movements_with_bills, current_balances, ACCOUNT_KEY, null_safe=True)
        .select(
            "account_code",
            "customer_code",
            "currency_code",
            "flow_amount",
            balance.alias("balance"),
            end_balance.alias("end_balance"),
            (end_balance + F.col("flow_amount") - balance)
            .cast(TOTAL)
            .alias("dif_amount"),
        )
        .filter(F.col("dif_amount") != 0)
    )


def find_idle_account_differences(
    flows: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Find accounts with no flows in the period whose balance differs from their latest bill."""
    balances = balances.filter(all_not_null("account_code"))
    accounts = (
        union_by_name(
            get_latest_bill_balances(balances),
            get_current_balances(balances).select(*ACCOUNT_KEY, "balance"),
            flows.filter(period.contains("add_time")).select(
                *ACCOUNT_KEY, F.lit(True).alias("moved")
            ),
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max("bill_id").alias("bill_id"),
            zero_if_null(F.max("end_balance")).alias("end_balance"),
            zero_if_null(F.max("balance")).alias("balance"),
            F.max("moved").alias("moved"),
        )
    )
    return (
        accounts.withColumn(
            "bill_id", F.max("bill_id").over(Window.partitionBy("account_code"))
        )
        .withColumn("dif_amount", (F.col("end_balance") - F.col("balance")).cast(TOTAL))
        .filter(
            all_not_null(*ACCOUNT_KEY)
            & F.col("moved").isNull()
            & (F.col("dif_amount") != 0)
        )
        .drop("moved")
    )


def find_bill_rollforward_differences(
    flows: DataFrame, balances: DataFrame
) -> DataFrame:
    """Find approved bills whose end balance is not the previous bill's plus the flows in between."""
    bills = (
        _filter_approved_bills(balances)
        .filter(all_not_null(*ACCOUNT_KEY, "period_end", "balance"))
        .groupBy(*ACCOUNT_KEY, F.col("period_end").alias("time"))
        .agg(
            F.max(F.struct("bill_id", F.col("balance").alias("end_balance"))).alias(
                "bill"
            )
        )
        .select(*ACCOUNT_KEY, "time", "bill.*", F.lit(False).alias("is_flow"))
    )
    # A bill sorts before the flows at its closing timestamp, which belong to the next period.
    timeline = union_by_name(bills, _aggregate_balance_changes(flows, balances))
    running_totals = sum_before(
        timeline, ACCOUNT_KEY, ["time", "is_flow"], moved=F.col("change")
    )

    def lag_or_zero(column: str) -> Column:
        # Flow rows are already filtered out, so each window partition has one row per billing period.
        return zero_if_null(
            F.lag(column).over(Window.partitionBy(*ACCOUNT_KEY).orderBy("time"))
        )

    difference = F.col("previous_balance") + F.col("flow_amount") - F.col("end_balance")
    return (
        running_totals.filter(~F.col("is_flow"))
        .withColumn("moved", F.col("moved").cast(TOTAL))
        .select(
            *ACCOUNT_KEY,
            F.col("time").alias("period_end"),
            "bill_id",
            lag_or_zero("end_balance").alias("previous_balance"),
            (F.col("moved") - lag_or_zero("moved")).cast(TOTAL).alias("flow_amount"),
            "end_balance",
        )
        .withColumn("dif_amount", difference.cast(TOTAL))
        .filter(F.col("dif_amount") != 0)
    )


def _aggregate_balance_changes(flows: DataFrame, balances: DataFrame) -> DataFrame:
    """Sum each account's net change per day, or per timestamp on days when any bill closes intraday."""
    closing_day = F.to_date("period_end")
    intraday_closings = balances.filter(
        F.col("period_end") > closing_day.cast("timestamp_ntz")
    )
    cutoff_days = materialize(
        intraday_closings.select(closing_day.alias("day")).distinct()
    )
    movements = get_account_movements(flows).withColumn("day", F.to_date("add_time"))
    time = F.when(F.col("is_cut"), F.col("add_time")).otherwise(
        F.col("day").cast("timestamp_ntz")
    )
    return (
        flag_matches(movements, cutoff_days, "day", "is_cut")
        .groupBy(*ACCOUNT_KEY, time.alias("time"))
        .agg(total(balance_change()).alias("change"))
        .withColumn("is_flow", F.lit(True))
    )


def _filter_approved_bills(balances: DataFrame) -> DataFrame:
    return balances.filter(
        (F.col("kind") == codes.BILL_BALANCE)
        & (F.col("examine_status") == codes.APPROVED)
        & all_not_null("bill_id")
    )
