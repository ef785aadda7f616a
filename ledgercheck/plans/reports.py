"""Reporting and audit jobs for fees, products and orders."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.functions.periods import timestamp_ntz_literal
from ledgercheck.operators import audit, duplicates, reports
from ledgercheck.plans.defaults import RECEIVABLES_MONTH, RUN_DATE
from ledgercheck.sinks import open_store
from ledgercheck.sources import Source, open_tables


def manual_receivables_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    month: date = RECEIVABLES_MONTH,
) -> DataFrame:
    """Report a month's verified manual fees with their clerks and ledger status, newest first."""
    sources = open_tables(spark, source).several(
        "billing_lines", "billing_documents", "wms_labels", "ledger_flows"
    )
    report = reports.get_manual_receivables(*sources, month)
    published = open_store(spark, output).replace("manual_receivables_report", report)
    return published.orderBy(F.desc("bi_add_time"))


def transfer_order_fee_split(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split transfer order handling fees from the balance log into debits and credits."""
    fees = reports.split_fee_debits_and_credits(
        *open_tables(spark, source).several("balance_log", "wms_orders")
    )
    return open_store(spark, output).replace("transfer_order_fee_split", fees)


def battery_product_stock(
    spark: SparkSession, source: Source, *, own_stock_only: bool = True
) -> DataFrame:
    """Report the size, weight and total stock of each customer's pure battery products."""
    products = open_tables(spark, source)["wms_products"]
    return reports.summarize_battery_stock(products, own_stock_only=own_stock_only)


def recent_orders_sample(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    days: int = 14,
    size: int = 10,
) -> DataFrame:
    """Return a small, deterministic sample of recent warehouse orders."""
    orders = open_tables(spark, source)["wms_orders"]
    recent = orders.filter(
        F.col("add_time") >= timestamp_ntz_literal(run_date - timedelta(days=days))
    )
    columns = ["order_code", "customer_code"]
    return reports.preview(recent, ["order_code", "order_id"], columns, size)


def monthly_fee_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up billed fees by currency, month, warehouse and fee type, with subtotals."""
    sources = open_tables(spark, source).several("billing_documents", "billing_lines")
    return reports.roll_up_fees(*sources)


def manual_fee_approval_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report self-approved, unapproved and late-approved manual fees per clerk and month."""
    sources = open_tables(spark, source).several("billing_lines", "wms_labels")
    return reports.audit_approvals(*sources)


def retried_charges(
    spark: SparkSession, source: Source, *, within_seconds: int = 300
) -> DataFrame:
    """Find duplicate charges that the duplicate monitor misses because the retry posted later."""
    flows = open_tables(spark, source)["ledger_flows"]
    return duplicates.find_retried_charges(flows, timedelta(seconds=within_seconds))


def duplicate_charge_refunds_due(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the refunds owed to customers for duplicate charges, net of reversals."""
    return duplicates.compute_refunds_due(open_tables(spark, source)["ledger_flows"])


def monetary_unit_audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    interval: Decimal = Decimal(1000),
    first_point: Decimal = Decimal(500),
) -> DataFrame:
    """Return a deterministic monetary unit sample of debits, one per sampling interval."""
    flows = open_tables(spark, source)["ledger_flows"]
    return audit.monetary_unit_sample(flows, interval, first_point)


def fee_amount_outliers(
    spark: SparkSession, source: Source, *, max_deviations: int = 15
) -> DataFrame:
    """Find billed amounts that are outliers for their fee type, such as 100x data entry errors."""
    return audit.find_fee_outliers(
        open_tables(spark, source)["billing_lines"], max_deviations
    )


def missing_fee_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find documents missing a fee that almost always co-occurs with one of their other fees."""
    return audit.find_missing_fees(open_tables(spark, source)["billing_lines"])
