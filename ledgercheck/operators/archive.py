"""Ledger archive operations: control totals, change detection and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercheck.functions.money import credit_amount, debit_amount, total
from ledgercheck.operators.joins import union_by_name

# An order's latest header is the one that sorts highest by these columns.
_HEADER_STATE_COLUMNS = (
    "shard",
    "add_time",
    "charge_type",
    "business_type",
    "currency_code",
)


def compute_control_totals(flows: DataFrame) -> DataFrame:
    """Compute control totals per month and currency to reconcile a copy with its source."""
    return flows.groupBy("shard", "currency_code").agg(
        F.count("*").alias("flow_count"),
        total(credit_amount()).alias("credit_amount"),
        total(debit_amount()).alias("debit_amount"),
        F.min("add_time").alias("first_time"),
        F.max("add_time").alias("last_time"),
    )


def compute_landing_totals(flows: DataFrame) -> DataFrame:
    """Compute the count, total amount and ID range of landed flows per month and flow type."""
    return flows.groupBy("shard", "flow_type").agg(
        F.count("*").alias("flow_count"),
        total("amount").alias("amount"),
        F.min("flow_id").alias("first_id"),
        F.max("flow_id").alias("last_id"),
    )


def diff_flows(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Return one row per changed flow, with its ``action`` and its ``old`` and ``new`` values.

    Grouping by all columns eliminates unchanged flows and their duplicates in a single shuffle.
    """
    row = F.struct(*archive.columns)
    is_live = F.col("is_live")
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        union_by_name(
            archive.withColumn("is_live", F.lit(False)),
            live.withColumn("is_live", F.lit(True)),
        )
        .groupBy(*archive.columns)
        .agg(
            F.max(is_live).alias("is_live"),
            (F.min(is_live) == F.max(is_live)).alias("one_sided"),
        )
        .filter("one_sided")
        .groupBy("flow_id")
        .agg(
            F.max(F.when(~is_live, row)).alias("old"),
            F.max(F.when(is_live, row)).alias("new"),
        )
        .select("flow_id", action.alias("action"), old, new)
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Select each flow's old and new settlement state from the output of ``diff_flows``."""
    return changes.select(
        "flow_id",
        F.coalesce("new.shard", "old.shard").alias("shard"),
        "action",
        F.col("old.charge_type").alias("old_charge_type"),
        F.col("new.charge_type").alias("new_charge_type"),
    )


def get_latest_orders(headers: DataFrame) -> DataFrame:
    """Return one row per order, with its latest header state and earliest month."""
    return (
        headers.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.max(F.struct(*_HEADER_STATE_COLUMNS)).alias("state"),
            F.min("shard").alias("first_shard"),
        )
        .select("order_number", "state.*", "first_shard")
    )


def compute_order_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new and changed rows from merging ``incoming`` into ``existing``.

    Both inputs come from ``get_latest_orders``. The merge keeps the latest state and the earliest
    first month, so it is idempotent and independent of batch order.
    """
    row = F.struct(F.struct(*_HEADER_STATE_COLUMNS).alias("state"), "first_shard")
    merged = F.struct(
        F.greatest("old.state", "new.state").alias("state"),
        F.least("old.first_shard", "new.first_shard").alias("first_shard"),
    )
    return (
        incoming.select("order_number", row.alias("new"))
        .join(existing.select("order_number", row.alias("old")), "order_number", "left")
        .withColumn("merged", merged)
        .filter(~F.col("merged").eqNullSafe(F.col("old")))
        .select("order_number", "merged.state.*", "merged.first_shard")
    )
