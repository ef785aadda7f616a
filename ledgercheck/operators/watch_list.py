"""The watch list: ledger flows that are still unsettled after 90 days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.periods import (
    Period,
    timestamp_ntz_literal,
    format_year_month,
)
from ledgercheck.operators.joins import semi_join

WATCH_COLUMNS = (
    "customer_code",
    "order_number",
    "serial_number",
    "charge_type",
    "flow_type",
    "add_time",
)
WATCH_AFTER_DAYS = 90


def newly_old_day(run_date: date, watch_after_days: int = WATCH_AFTER_DAYS) -> date:
    """Return the latest day whose flows all meet the age threshold at the start of ``run_date``."""
    return run_date - timedelta(days=watch_after_days + 1)


def get_flows_in_range(
    flows: DataFrame, shard: str, period: Period, charge_type: int = codes.OPEN
) -> DataFrame:
    """Filter flows by ledger month, period and charge type, and select the watch list columns."""
    return flows.filter(
        (F.col("shard") == shard)
        & (F.col("charge_type") == charge_type)
        & period.contains("add_time")
    ).select(*WATCH_COLUMNS)


def seed_watch_list(
    flows: DataFrame,
    orders: DataFrame,
    period: Period,
    *,
    charge_types: Sequence[int] = codes.UNSETTLED,
    live_orders_only: bool = True,
) -> DataFrame:
    """Return a period's unsettled flows, by default only for non-deleted orders."""
    unsettled = flows.filter(
        F.col("charge_type").isin(*charge_types) & period.contains("add_time")
    )
    watched = unsettled.select(*WATCH_COLUMNS).distinct()
    if not live_orders_only:
        return watched
    live_orders = orders.filter(F.col("order_status") != codes.DELETED_ORDER)
    return semi_join(
        watched,
        live_orders.withColumnRenamed("order_code", "order_number"),
        "order_number",
    )


def roll_watch_list(
    watched: DataFrame, flows: DataFrame, new_day: date, *, match_shard: bool = True
) -> DataFrame:
    """Return the open flows from ``new_day``, plus older open flows for watched orders.

    Orders are matched within the ledger months of their watch list timestamps, or across all
    months if ``match_shard`` is false.
    """
    open_flows = _get_open_flows(flows)
    retained_flows = semi_join(
        open_flows.filter(F.col("add_time") < timestamp_ntz_literal(new_day)),
        watched.withColumn("shard", format_year_month("add_time")),
        ["order_number", "shard"] if match_shard else ["order_number"],
    )
    new_flows = open_flows.filter(Period.day(new_day).contains("add_time"))
    return retained_flows.unionByName(new_flows).select(*WATCH_COLUMNS).distinct()


def get_candidate_flows(
    watched: DataFrame, flows: DataFrame, new_days: Period
) -> DataFrame:
    """Prefilter to the flows that can appear when rolling the watch list through ``new_days``.

    These flows produce the same watch lists as the full ledger, so a multi-day backfill avoids
    scanning the ledger once per day.
    """
    open_flows = _get_open_flows(flows)
    new_flows = open_flows.filter(new_days.contains("add_time"))
    older_flows = open_flows.filter(
        F.col("add_time") < timestamp_ntz_literal(new_days.start)
    )
    orders = watched.select("order_number").union(new_flows.select("order_number"))
    return semi_join(older_flows, orders, "order_number").unionByName(new_flows)


def _get_open_flows(flows: DataFrame) -> DataFrame:
    is_open = F.col("charge_type") == codes.OPEN
    return flows.filter(is_open).select(*WATCH_COLUMNS, "shard").distinct()
