"""Jobs that reconcile return orders and their manually maintained checklists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.functions.periods import Period
from ledgercheck.operators import returns, typos
from ledgercheck.plans import defaults
from ledgercheck.sinks import open_store
from ledgercheck.sources import Source, open_tables

_FEE_TABLES = (
    "return_orders",
    "ledger_orders",
    "billing_documents",
    "billing_lines",
    "wms_labels",
)
_LIST_TABLES = ("return_checks", "return_orders", "wms_labels")


def return_fees_by_type(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    period: Period = defaults.RETURN_FEE_PERIOD,
    shards: Sequence[str] = defaults.RETURN_FEE_SHARDS,
) -> DataFrame:
    """List the fees billed for a period's returns that are still unsettled in the ledger."""
    fees = returns.get_unsettled_return_fees(
        *open_tables(spark, source).several(*_FEE_TABLES), period, shards
    )
    return open_store(spark, output).replace("return_fees_by_type", fees)


def return_fee_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    period: Period = defaults.RETURN_FEE_PERIOD,
    shards: Sequence[str] = defaults.RETURN_FEE_SHARDS,
    by_currency: bool = False,
) -> DataFrame:
    """Sum the fees for a period's unsettled returns and publish totals and details atomically."""
    fees = returns.get_unsettled_return_fees(
        *open_tables(spark, source).several(*_FEE_TABLES), period, shards
    )
    store = open_store(spark, output)
    with store.transaction():
        fees = store.replace("return_fees_by_type", fees)
        totals = returns.sum_return_fees(fees, by_currency=by_currency)
        return store.replace("return_fee_totals", totals)


def return_status_check(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    period: Period = defaults.STATUS_CHECK_PERIOD,
) -> DataFrame:
    """Enrich a manual list of returns with statuses from the warehouse and a second list."""
    enriched = returns.check_statuses(
        *open_tables(spark, source).several(*_LIST_TABLES), period
    )
    return open_store(spark, output).append("return_status_check", enriched)


def return_charge_list_check(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    period: Period = defaults.CHARGE_CHECK_PERIOD,
    shipping_method: str = defaults.CHARGE_CHECK_SHIPPING_METHOD,
) -> DataFrame:
    """Enrich a manual list of return charges with the warehouse status, for one shipping method."""
    sources = open_tables(spark, source).several(*_LIST_TABLES)
    enriched = returns.check_charge_list(*sources, period, shipping_method)
    return open_store(spark, output).append("return_charge_list_check", enriched)


def return_charge_list_import(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the pasted list of return charges into typed rows and quarantine malformed ones."""
    parsed = returns.parse_charge_list(open_tables(spark, source)["return_checks"])
    store = open_store(spark, output)
    with store.transaction():
        accepted = store.replace(
            "return_charges", parsed.filter("accepted").drop("original")
        )
        rejected = store.replace(
            "return_charges_quarantine", parsed.filter(~F.col("accepted"))
        )
    return accepted.unionByName(rejected.drop("original"))


def return_billing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count returns that were billed, posted to the ledger, both or neither by month and status."""
    sources = open_tables(spark, source).several(
        "return_orders", "billing_documents", "ledger_orders", "wms_labels"
    )
    return returns.summarize_billing_gaps(*sources)


def return_tracking_fuzzy_match(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match mistyped tracking numbers in the checklists to likely return orders."""
    sources = open_tables(spark, source).several("return_checks", "return_orders")
    return typos.suggest_tracking_numbers(*sources)
