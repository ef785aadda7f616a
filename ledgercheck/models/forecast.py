"""Forecasts of daily ledger debit counts per currency."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.operators.entries import deduplicate_flows

# Pseudocount added to every weekday, so that sparse history gives a flat weekly profile.
_WEEKDAY_PRIOR = 200


def count_daily_debits(flows: DataFrame) -> DataFrame:
    """Count debits per currency and day as ``actual``. Days without debits are omitted."""
    debits = flows.filter(
        (F.col("flow_type") == codes.DEBIT) & all_not_null("currency_code", "add_time")
    )
    return (
        deduplicate_flows(debits, "currency_code", F.to_date("add_time").alias("day"))
        .groupBy("currency_code", "day")
        .agg(F.count("*").alias("actual"))
    )


def forecast_counts(
    counts: DataFrame,
    start_date: date,
    days: int,
    level_weeks: int = 4,
    profile_weeks: int = 26,
) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` using earlier counts, and join the actuals.

    Each forecast is the currency's recent weekly volume times the weekday's share of a week. The
    shares are estimated over a longer window and across all currencies to keep them stable.
    """
    day, actual = F.col("day"), F.col("actual")
    history = counts.filter(day < start_date)
    in_level_window = day >= start_date - timedelta(weeks=level_weeks)
    weekly_levels = history.groupBy("currency_code").agg(
        (F.sum(F.when(in_level_window, actual).otherwise(0)) / level_weeks).alias(
            "weekly"
        )
    )
    weekday_counts = [
        F.coalesce(F.sum(F.when(F.weekday(day) == weekday, actual)), F.lit(0))
        + _WEEKDAY_PRIOR
        for weekday in range(7)
    ]
    total_count = sum(weekday_counts)
    weekday_shares = (
        history.filter(day >= start_date - timedelta(weeks=profile_weeks))
        .agg(F.array(*(count / total_count for count in weekday_counts)))
        .scalar()
    )
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=days - 1))
    )
    return (
        weekly_levels.withColumn("day", F.explode(horizon))
        .join(counts, ["currency_code", "day"], "left")
        .select(
            "currency_code",
            "day",
            F.coalesce(actual, F.lit(0)).alias("actual"),
            (F.col("weekly") * weekday_shares[F.weekday(day)]).alias("forecast"),
        )
    )
