"""Data quality jobs that validate the source extracts before reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.operators import months, quality
from ledgercheck.sinks import open_store
from ledgercheck.sources import Source, Tables, open_tables

CLEAN_FLOWS = "clean_flows"
QUARANTINED_FLOWS = "quarantined_flows"

# Each entry is (foreign key column, referenced column, label kind or None).
FOREIGN_KEYS = (
    ("ledger_flows.order_number", "ledger_orders.order_number", None),
    ("ledger_flows.account_code", "ledger_balances.account_code", None),
    ("billing_lines.bb_id", "billing_documents.bb_id", None),
    ("billing_lines.ft_code", "wms_labels.code", "fee_type"),
    ("billing_documents.warehouse_id", "wms_labels.entry_id", "warehouse"),
    ("balance_log.cbl_refer_code", "billing_documents.bb_refer_code", None),
    ("return_orders.order_code", "wms_orders.order_code", None),
)


def ledger_flow_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split raw flows into clean and quarantine tables and return the quarantined flows."""
    valid, invalid = quality.validate_flows(open_tables(spark, source)["ledger_flows"])
    store = open_store(spark, output)
    with store.transaction():
        store.replace(CLEAN_FLOWS, valid, by="shard", sort_by="flow_id")
        quarantine = store.replace(QUARANTINED_FLOWS, invalid)
    return quarantine.select("flow_id", "shard", "reasons", "copies")


def ledger_id_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in the ledger's flow ID sequence, which indicate rows missing from the extract."""
    return quality.find_id_gaps(open_tables(spark, source)["ledger_flows"])


def partly_settled_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose flows have mixed settlement statuses, with the net amount per status."""
    return quality.find_partly_settled_orders(
        open_tables(spark, source)["ledger_flows"]
    )


def flows_in_other_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Find flows posted to the wrong balance because their currency differs from the header's."""
    sources = open_tables(spark, source).several("ledger_flows", "ledger_orders")
    return quality.find_currency_mismatches(*sources)


def late_ledger_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize, for each month, the amount posted to the ledger in a later month."""
    return months.summarize_late_postings(open_tables(spark, source)["ledger_flows"])


def source_reference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphaned values of each foreign key between the source tables."""
    tables = open_tables(spark, source)
    foreign_keys = [
        quality.ForeignKey(
            child_key,
            _select_key_column(tables, child_key),
            _select_key_column(tables, parent_key, kind),
        )
        for child_key, parent_key, kind in FOREIGN_KEYS
    ]
    return quality.check_referential_integrity(foreign_keys)


def _select_key_column(tables: Tables, name: str, kind: str | None = None) -> DataFrame:
    table, column = name.split(".")
    df = tables[table].filter(F.col("kind") == kind) if kind else tables[table]
    return df.select(column)
