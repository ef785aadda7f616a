"""Jobs that reconcile inbound receipts with their storage charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercheck.operators import receipts
from ledgercheck.sinks import open_store
from ledgercheck.sources import Source, open_tables

_TABLES = ("inbound_receipts", "billing_documents")


def charged_receipts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join inbound receipts to their storage charges, either directly or via a reservation."""
    charged = receipts.charged_receipts(*open_tables(spark, source).several(*_TABLES))
    return open_store(spark, output).replace("charged_receipts", charged)


def uncharged_receipts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    keep_repeats: bool = False,
) -> DataFrame:
    """Find inbound receipts with no storage charge and publish them with the charged receipts.

    Lines that occur more than once on a receipt are excluded unless ``keep_repeats`` is set.
    """
    inbound, documents = open_tables(spark, source).several(*_TABLES)
    store = open_store(spark, output)
    with store.transaction():
        charged = store.replace(
            "charged_receipts", receipts.charged_receipts(inbound, documents)
        )
        uncharged = receipts.uncharged_receipts(
            inbound, charged, keep_repeats=keep_repeats
        )
        return store.replace("uncharged_receipts", uncharged)


def unresolved_storage_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find storage charges with no matching receipt and report the reason for each."""
    return receipts.find_unresolved_charges(
        *open_tables(spark, source).several(*_TABLES)
    )


def receipt_charge_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count receipts with zero, one or multiple charges per warehouse and month."""
    return receipts.compute_charge_coverage(
        *open_tables(spark, source).several(*_TABLES)
    )


def receipts_charged_twice(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipts with duplicate charges, or charged both directly and via a reservation."""
    return receipts.find_double_charged_receipts(
        *open_tables(spark, source).several(*_TABLES)
    )


def shared_container_fee_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each reservation's storage charge across its receipts, exact to the cent."""
    sources = open_tables(spark, source).several(*_TABLES, "billing_lines")
    return receipts.allocate_shared_fees(*sources)


def consolidated_receipt_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group receipts that share reservations and count the charges for each group."""
    return receipts.group_consolidated_receipts(
        *open_tables(spark, source).several(*_TABLES)
    )
