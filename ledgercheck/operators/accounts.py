"""Account histories rebuilt from the ledger's flows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import (
    AMOUNT,
    TOTAL,
    balance_change,
    credit_amount,
    debit_amount,
    net_charge,
    total,
)
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import (
    timestamp_ntz_literal,
    settlement_end,
    settlement_start,
)
from ledgercheck.operators.components import group_linked_members
from ledgercheck.operators.entries import (
    ACCOUNT_KEY,
    get_account_movements,
    deduplicate_flows,
    is_money_movement,
)
from ledgercheck.operators.joins import lookup, union_by_name
from ledgercheck.operators.running import max_before, sum_before
from ledgercheck.scratch import materialize

_TIME_ORDER_COLUMNS = ("add_time", "flow_id")


def compute_running_balances(flows: DataFrame) -> DataFrame:
    """Compute the account balance after each flow, ordering late arrivals by event time."""
    changes = get_account_movements(flows).select(
        "flow_id", *ACCOUNT_KEY, "add_time", balance_change().alias("signed_amount")
    )
    signed_amount = F.col("signed_amount")
    return sum_before(
        changes, ACCOUNT_KEY, _TIME_ORDER_COLUMNS, before=signed_amount
    ).select(
        *changes.columns,
        (F.col("before") + signed_amount).cast(TOTAL).alias("running_balance"),
    )


def build_settlement_statements(flows: DataFrame) -> DataFrame:
    """Compute opening balance, movements and closing balance per account and half-month period."""
    period_totals = (
        get_account_movements(flows)
        .groupBy(*ACCOUNT_KEY, settlement_start("add_time").alias("period_start"))
        .agg(
            total(credit_amount()).alias("credit_amount"),
            total(debit_amount()).alias("debit_amount"),
        )
    )
    # Each window partition has at most two rows per month, regardless of flow volume.
    net_change = (F.col("credit_amount") - F.col("debit_amount")).cast(TOTAL)
    closing_balance = F.sum(net_change).over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("period_start")
    )
    return period_totals.withColumn(
        "closing_balance", closing_balance.cast(TOTAL)
    ).select(
        *ACCOUNT_KEY,
        "period_start",
        settlement_end("period_start").alias("period_end"),
        (F.col("closing_balance") - net_change).cast(TOTAL).alias("opening_balance"),
        "credit_amount",
        "debit_amount",
        "closing_balance",
    )


def find_overdraft_periods(flows: DataFrame, as_of: date) -> DataFrame:
    """Find each account's runs of days with a negative closing balance before ``as_of``."""
    # Each window partition has at most one row per day, regardless of flow volume.
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("day")
    daily_balances = (
        get_account_movements(
            flows.filter(F.col("add_time") < timestamp_ntz_literal(as_of))
        )
        .groupBy(*ACCOUNT_KEY, F.to_date("add_time").alias("day"))
        .agg(total(balance_change()).alias("change"))
        .select(
            *ACCOUNT_KEY,
            "day",
            F.sum("change").over(account_window).cast(TOTAL).alias("balance"),
            F.coalesce(F.lead("day").over(account_window), F.lit(as_of)).alias(
                "next_day"
            ),
        )
    )
    # Gaps and islands: the running count of non-negative days is constant within an overdraft.
    return (
        daily_balances.withColumn(
            "spell", F.count_if(F.col("balance") >= 0).over(account_window)
        )
        .filter(F.col("balance") < 0)
        .groupBy(*ACCOUNT_KEY, "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.date_sub(F.max("next_day"), 1).alias("last_day"),
            F.datediff(F.max("next_day"), F.min("day")).alias("days"),
            F.min("balance").alias("lowest_balance"),
        )
        .withColumn("ongoing", F.col("last_day") == as_of - timedelta(days=1))
        .drop("spell")
    )


def age_open_charges(flows: DataFrame, as_of: date) -> DataFrame:
    """Sum open net charges per customer and currency into 30-day aging buckets."""
    open_flows = flows.filter(
        (F.col("charge_type") == codes.OPEN)
        & is_money_movement()
        & (F.col("add_time") < timestamp_ntz_literal(as_of))
    )
    keys = ["customer_code", "currency_code"]
    age_days = F.datediff(F.lit(as_of), F.to_date("add_time"))
    buckets = {
        "days_1_30": age_days <= 30,
        "days_31_60": age_days.between(31, 60),
        "days_61_90": age_days.between(61, 90),
        "days_over_90": age_days > 90,
    }
    return (
        deduplicate_flows(open_flows, *keys, "add_time", net_charge().alias("value"))
        .groupBy(*keys)
        .agg(
            *(
                total(F.when(in_bucket, F.col("value"))).alias(name)
                for name, in_bucket in buckets.items()
            ),
            total("value").alias("total"),
            F.min("add_time").alias("oldest_time"),
        )
    )


def allocate_credits_fifo(flows: DataFrame) -> DataFrame:
    """Allocate credits to debits in FIFO order. Unpaid remainders have a null ``credit_id``.

    Each debit covers an interval of the account's cumulative debit amount, and likewise for
    credits. The allocated amount is the overlap of a credit and a debit interval. Every overlap
    begins at the start of one of the two, so a single sweep over the interval starts finds them
    all without a range join.
    """
    movements = get_account_movements(flows.filter(F.col("amount") > 0))
    with_offsets = sum_before(
        movements,
        [*ACCOUNT_KEY, "flow_type"],
        _TIME_ORDER_COLUMNS,
        start=F.col("amount"),
    )
    intervals = with_offsets.select(
        *ACCOUNT_KEY,
        "flow_type",
        "flow_id",
        F.col("start").cast(TOTAL),
        (F.col("start") + F.col("amount")).cast(TOTAL).alias("end"),
    )
    # Represent the unpaid remainder as a final credit interval with a null ID.
    unpaid = (
        movements.groupBy(*ACCOUNT_KEY)
        .agg(total(credit_amount()).alias("start"), total(debit_amount()).alias("end"))
        .filter(F.col("end") > F.col("start"))
        .withColumn("flow_type", F.lit(codes.CREDIT))
    )

    def get_interval(flow_type: int) -> Column:
        return F.when(F.col("flow_type") == flow_type, F.struct("end", "flow_id"))

    with_previous = max_before(
        union_by_name(intervals, unpaid),
        ACCOUNT_KEY,
        ["start", "flow_type"],
        last_debit=get_interval(codes.DEBIT),
        last_credit=get_interval(codes.CREDIT),
    )
    debit = F.coalesce(get_interval(codes.DEBIT), "last_debit")
    credit = F.coalesce(get_interval(codes.CREDIT), "last_credit")
    return with_previous.filter(
        (debit.end > F.col("start")) & (credit.end > F.col("start"))
    ).select(
        debit.flow_id.alias("debit_id"),
        credit.flow_id.alias("credit_id"),
        *ACCOUNT_KEY,
        (F.least(debit.end, credit.end) - F.col("start"))
        .cast(AMOUNT)
        .alias("allocated"),
    )


def group_linked_accounts(flows: DataFrame) -> DataFrame:
    """Group accounts into connected components, linked by shared customers."""
    keys = ["account_code", "customer_code"]
    edges = materialize(flows.filter(all_not_null(*keys)).select(*keys).distinct())
    grouped = lookup(
        edges, group_linked_members(edges, *keys), "account_code"
    ).withColumn("group_code", F.coalesce("group_code", "account_code"))
    group_sizes = grouped.groupBy("group_code").agg(
        F.count_distinct("account_code").alias("account_count"),
        F.count_distinct("customer_code").alias("customer_count"),
    )
    return lookup(
        grouped.select("account_code", "group_code").distinct(),
        group_sizes,
        "group_code",
    )
