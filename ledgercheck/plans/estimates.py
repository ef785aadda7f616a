"""Estimation, forecasting and scoring jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgercheck.models import anomalies, forecast, weights
from ledgercheck.operators import audit, sketches
from ledgercheck.plans.defaults import TRAINING_END
from ledgercheck.scratch import materialize
from ledgercheck.sinks import open_store
from ledgercheck.sources import Source, open_tables

ACTIVITY_SKETCHES = "activity_sketches"


def approx_active_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct orders and accounts from stored sketches."""
    monthly_sketches = sketches.build_activity_sketches(
        open_tables(spark, source)["ledger_flows"]
    )
    return sketches.estimate_activity_by_month(
        open_store(spark, output).replace(ACTIVITY_SKETCHES, monthly_sketches)
    )


def approx_fee_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p50, p90 and p99 amounts per fee type, as a basis for review thresholds."""
    fees = audit.filter_positive_fees(open_tables(spark, source)["billing_lines"])
    return sketches.compute_money_quantiles(
        fees, audit.FEE_TYPE_KEY, "bi_amount", [50, 90, 99], "line_count"
    )


def approx_heavy_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find each ledger month's heavy-hitter accounts without exact per-account counts."""
    return sketches.find_heavy_hitter_accounts(
        open_tables(spark, source)["ledger_flows"]
    )


def daily_charge_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = TRAINING_END,
    days: int = 14,
) -> DataFrame:
    """Compare forecast and actual daily debits by currency to spot partial or duplicated feeds."""
    daily_counts = materialize(
        forecast.count_daily_debits(open_tables(spark, source)["ledger_flows"])
    )
    return forecast.forecast_counts(daily_counts, first_day, days)


def product_weight_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate missing product weights from dimensions and battery type."""
    products = weights.assign_train_test_split(
        open_tables(spark, source)["wms_products"]
    )
    return weights.estimate_weights(products).select(
        "product_barcode",
        "customer_code",
        "product_real_weight",
        "role",
        "estimated_weight",
    )


def account_anomaly_scores(
    spark: SparkSession, source: Source, *, min_score: float = 5.0
) -> DataFrame:
    """Rank account-days with anomalous flow volume, amounts, mix or timing, highest score first."""
    scored = anomalies.score_account_days(open_tables(spark, source)["ledger_flows"])
    return anomalies.rank_anomalies(scored, min_score)
