from decimal import Decimal

import pytest

from ledgercheck.jobs import JOBS
from ledgercheck.operators import accounts, audit, pairing
from ledgercheck.plans import reports, sql
from ledgercheck.sources import FileTables
from tests.compare import assert_matches_sql, to_multiset, sorted_column_values
from tests.samples import make_flow, make_dataframe, money


@pytest.mark.parametrize(
    "job",
    [
        "account_running_balance",
        "bill_rollforward_audit",
        "credit_fifo_allocation",
        "fee_amount_outliers",
        "ledger_id_gaps",
        "monetary_unit_audit_sample",
    ],
)
def test_job_matches_sql_when_groups_span_partitions(
    spark, messy, many_partitions, job
):
    assert_matches_sql(JOBS[job](spark, messy), sql.get_sql_statements()[job], messy)


def test_fee_pairing_matches_sql_with_skewed_keys(spark, messy, many_partitions):
    source_dfs = FileTables(spark, messy).several(
        "billing_documents", "billing_lines", "ledger_flows"
    )
    paired_df = pairing.pair_fees(*source_dfs, crowd_size=10)
    assert_matches_sql(
        paired_df, sql.get_sql_statements()["tiered_fee_matching"], messy
    )


def test_allocates_credits_to_oldest_debits_first(spark):
    debits = [
        make_flow(1, 5, "2020-10-02"),
        make_flow(2, 3, "2020-10-01"),
        make_flow(3, 4, "2020-10-03"),
    ]
    credits = [
        make_flow(8, 3, "2020-10-09", flow_type=0),
        make_flow(9, 6, "2020-10-09", flow_type=0),
    ]
    allocations_df = accounts.allocate_credits_fifo(
        make_dataframe(spark, "ledger_flows", debits * 2 + credits)
    )
    assert to_multiset(
        allocations_df.select("debit_id", "credit_id", "allocated")
    ) == to_multiset(
        [(2, 8, money(3)), (1, 9, money(5)), (3, 9, money(1)), (3, None, money(3))]
    )


def test_monetary_unit_sample_includes_debit_upper_bound(spark):
    flows_df = make_dataframe(
        spark,
        "ledger_flows",
        [make_flow(1, "2.50"), make_flow(2, "9.99"), make_flow(3, "20.01")],
    )
    sample_df = audit.monetary_unit_sample(flows_df, Decimal(10), Decimal("2.50"))
    assert dict(sample_df.select("flow_id", "hits").collect()) == {1: 1, 3: 3}


@pytest.mark.parametrize(("own_stock_only", "quantity"), [(True, 4), (False, 8)])
def test_stock_quantity_with_shared_barcode(spark, source, own_stock_only, quantity):
    quantities = dict.fromkeys(
        ["pi_sellable", "pi_reserved", "pi_unsellable", "pi_stocking"], 1
    )
    product = {
        "customer_code": "C1",
        "contain_battery": 2,
        "product_real_weight": money(1),
        "inventory": [quantities | {"customer_code": owner} for owner in ("C1", "C2")],
    }
    source_dir = source(wms_products=[product])
    stock_df = reports.battery_product_stock(
        spark, source_dir, own_stock_only=own_stock_only
    )
    assert sorted_column_values(stock_df, "quantity") == [quantity]


def test_receivables_report_is_sorted_by_add_time_descending(spark, messy):
    timestamps = [
        row.bi_add_time
        for row in reports.manual_receivables_report(spark, messy).collect()
    ]
    non_null_timestamps = list(filter(None, timestamps))
    assert len(set(non_null_timestamps)) > 1
    assert timestamps[: len(non_null_timestamps)] == sorted(
        non_null_timestamps, reverse=True
    )
