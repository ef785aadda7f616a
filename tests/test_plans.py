"""Verify that the daily checks scan only the rows and columns they need."""

import re
from datetime import date

import pytest

from ledgercheck.functions.periods import settlement_period
from ledgercheck.operators import duplicates, entries, mismatch, quality
from ledgercheck.scratch import materialize
from ledgercheck.sources import FileTables
from tests.compare import explain_plan

ORDER_TABLES = ("wms_orders", "billing_documents", "billing_lines", "ledger_orders")


@pytest.fixture
def tables(spark, extract):
    return FileTables(spark, extract)


def get_scan_filters_and_columns(df, table):
    """Return the pushed filters and columns read for a table that is scanned exactly once."""
    nodes = explain_plan(df, "formatted").split("\n\n")
    (node,) = (node for node in nodes if f"{table}.parquet" in node)
    columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", node)[1])
    return "".join(re.findall("PushedFilters: (.*)", node)), columns


def test_mismatch_monitor_pushes_down_filters_and_prunes_columns(tables):
    source_dfs = tables.several(*ORDER_TABLES, "ledger_flows")
    df = mismatch.find_shipped_order_mismatches(*source_dfs, date(2020, 11, 2))
    assert (
        "GreaterThanOrEqual(operation.ship_time,2020-11-02"
        in get_scan_filters_and_columns(df, "wms_orders")[0]
    )
    assert (
        "In(shard, [202010,202011])"
        in get_scan_filters_and_columns(df, "ledger_flows")[0]
    )
    filters, columns = get_scan_filters_and_columns(df, "billing_lines")
    assert "GreaterThanOrEqual(bb_id" in filters
    assert columns == ["bb_id", "bi_amount", "create_currency_code"]


def get_first_scan_consumers(df, table):
    """Return the node type of the nearest Join or Aggregate above each scan of a table, as a set."""

    def walk(node, consumer):
        if node.nodeName() == "LogicalRelation":
            if f"{table}.parquet" in node.relation().location().toString():
                yield consumer
        for child_index in range(node.children().size()):
            child_consumer = (
                node.nodeName()
                if node.nodeName() in ("Join", "Aggregate")
                else consumer
            )
            yield from walk(node.children().apply(child_index), child_consumer)

    return set(walk(df._jdf.queryExecution().optimizedPlan(), None))


def test_id_range_predicate_stays_selective_with_outlier_id(spark):
    ids_df = spark.range(1_000_000)
    predicate = entries.build_id_range_predicate(
        ids_df.filter("id = 5 OR id >= 999990"), "id"
    )
    assert ids_df.filter(predicate).count() == 11


def test_multiple_run_dates_share_one_scan_and_one_shuffle(tables):
    run_dates = [date(2020, 11, 3), date(2020, 11, 4)]
    df = duplicates.find_duplicate_postings(tables["ledger_flows"], run_dates)
    assert (
        "GreaterThanOrEqual(add_time,2020-10-28"
        in get_scan_filters_and_columns(df, "ledger_flows")[0]
    )
    assert explain_plan(df).count("Exchange") == 1


def test_invalid_flows_are_filtered_before_shuffle(tables):
    _, invalid_df = quality.validate_flows(tables["ledger_flows"])
    assert "Filter NOT" in explain_plan(invalid_df).split("Exchange")[1]
