"""Detect charges posted to the ledger more than once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import multiply_amount
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import timestamp_ntz_literal, time_bucket
from ledgercheck.operators.entries import deduplicate_flows
from ledgercheck.operators.salting import salted_join_by_position
from ledgercheck.scratch import materialize

# FEE_DEDUP_KEY identifies a charge; POSTING_DEDUP_KEY identifies a single posting of that charge.
FEE_DEDUP_KEY = (
    "customer_code",
    "order_number",
    "types_of_fee",
    "currency_code",
    "amount",
)
POSTING_DEDUP_KEY = (
    "customer_code",
    "order_number",
    "types_of_fee",
    "flow_type",
    "currency_code",
    "amount",
    "add_time",
)


def find_duplicate_postings(
    flows: DataFrame, run_dates: Sequence[date], lookback_days: int = 6
) -> DataFrame:
    """For each run date, find postings with multiple rows from ``lookback_days`` before it onward.

    All monthly shards are scanned because late-arriving rows land in a later month than their
    timestamp. All run dates share a single scan of the ledger.
    """
    start_date = min(run_dates) - timedelta(days=lookback_days)
    return (
        flows.filter(F.col("add_time") >= timestamp_ntz_literal(start_date))
        .groupBy(*POSTING_DEDUP_KEY)
        .agg(F.count("*").alias("repeat_cnt"))
        .filter(F.col("repeat_cnt") > 1)
        .select(F.explode(F.lit(sorted(set(run_dates)))).alias("dtdate"), "*")
        .filter(F.to_date("add_time") >= F.date_sub("dtdate", lookback_days))
    )


def build_duplicate_alert(findings: DataFrame, since: date) -> DataFrame:
    """Build one alert row for duplicate postings published since a date, or no rows if there are none."""
    return (
        findings.filter(F.col("dtdate") >= since)
        .agg(F.count("*").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 0)
        .select(
            "duplicate_count",
            F.concat(
                F.lit("Duplicate ledger postings found: "), "duplicate_count"
            ).alias("title"),
            F.lit(f"See the duplicate monitor's results from {since} on.").alias(
                "text"
            ),
        )
    )


def serialize_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize each alert to JSON in the ``value`` column expected by message sinks."""
    return alerts.select(F.to_json(F.struct("*")).alias("value"))


def find_retried_charges(
    flows: DataFrame, max_interval: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find debits that repeat a charge within ``max_interval``, with the previous attempt's time."""
    attempt_columns = [*FEE_DEDUP_KEY, "add_time"]
    debits = flows.filter(
        (F.col("flow_type") == codes.DEBIT) & all_not_null(*attempt_columns)
    )
    time = F.col("add_time")
    # Partition by short time buckets so a heavily retried charge does not cause skew. Rows near
    # the end of a bucket are replicated into the next to catch retries across the boundary.
    bucket_width = max_interval * 6
    primary_bucket = time_bucket(time, bucket_width)
    buckets = F.sequence(
        primary_bucket, time_bucket(time + F.lit(max_interval), bucket_width)
    )
    bucket_window = Window.partitionBy(*FEE_DEDUP_KEY, "slice").orderBy("add_time")
    join_key = F.struct(*attempt_columns).alias("attempt")
    retries = materialize(
        debits.select(*attempt_columns)
        .distinct()
        .withColumn("slice", F.explode(buckets))
        .withColumn("previous_time", F.lag(time).over(bucket_window))
        .filter(
            (F.col("slice") == primary_bucket)
            & (time - F.col("previous_time") <= F.lit(max_interval))
        )
        .select(join_key, "previous_time")
    )
    # Few debits are retries, so filter down to those before deduplicating.
    retried_debits = salted_join_by_position(
        debits.select("flow_id", join_key), retries, "attempt", "inner"
    )
    return deduplicate_flows(retried_debits, "attempt.*", "previous_time").drop(
        "customer_code"
    )


def compute_refunds_due(flows: DataFrame) -> DataFrame:
    """Compute refunds due for charges debited more than once at the same timestamp, net of credits."""
    is_debit = F.col("flow_type") == codes.DEBIT
    is_credit = F.col("flow_type") == codes.CREDIT
    charges = flows.filter((is_debit | is_credit) & (F.col("amount") > 0))
    charges = charges.filter(all_not_null(*FEE_DEDUP_KEY, "add_time"))
    unreversed_count = F.col("excess_count") - F.col("credit_count")
    return (
        deduplicate_flows(charges, *POSTING_DEDUP_KEY)
        .groupBy(*FEE_DEDUP_KEY, "add_time")
        .agg(
            F.greatest(F.count_if(is_debit) - 1, F.lit(0)).alias("excess"),
            F.count_if(is_credit).alias("credits"),
        )
        .filter((F.col("excess") > 0) | (F.col("credits") > 0))
        .groupBy(*FEE_DEDUP_KEY)
        .agg(
            F.sum("excess").alias("excess_count"),
            F.sum("credits").alias("credit_count"),
        )
        .filter(unreversed_count > 0)
        .withColumn("refund_due", multiply_amount(F.col("amount"), unreversed_count))
    )
