import json
from datetime import date

import pytest

from ledgercheck.operators.duplicates import serialize_alerts
from ledgercheck.plans import monitors
from tests.compare import to_multiset, sorted_column_values
from tests.samples import (
    make_bill,
    make_current_balance,
    document,
    make_flow,
    make_header,
    make_billing_line,
    money,
    make_order,
)

NOV_3 = date(2020, 11, 3)
NOV_4 = date(2020, 11, 4)
NOV_18 = date(2020, 11, 18)


class TestBalanceReconciliation:
    @pytest.fixture
    def differences(self, spark, source):
        def run_reconciliation(flows, headers, balances, **options):
            source_dir = source(
                ledger_flows=flows, ledger_orders=headers, ledger_balances=balances
            )
            return sorted_column_values(
                monitors.balance_reconciliation(spark, source_dir, **options),
                "dif_amount",
            )

        return run_reconciliation

    def test_reconciles_without_floating_point_error(self, differences):
        flows = [
            make_flow(1, "0.10", flow_type=0),
            make_flow(2, "0.20", "2020-11-03", flow_type=0),
        ]
        headers = [make_header(), make_header(time="2020-11-03")]
        assert differences(flows, headers, [make_current_balance("0.30")]) == []

    def test_uses_only_latest_approved_bill(self, differences):
        bills = [
            make_bill(1, 70),
            make_bill(2, 50, currency_code="EUR"),
            make_bill(3, 90, examine_status=0),
        ]
        assert differences([make_flow(1, 4)], [make_header()], bills) == [money(-4)]

    def test_counts_flow_once_per_open_header_in_same_month(self, differences):
        flows = [make_flow(1, 4), make_flow(2, 100, "2020-11-01")]
        headers = [make_header(), make_header(), make_header(charge_type=1)]
        assert differences(
            flows,
            headers,
            [make_bill(1, 10), make_current_balance(2), make_current_balance(6)],
        ) == [money(-4)]

    def test_run_on_18th_covers_current_month_from_4th(self, differences):
        timestamps = {
            1: "2020-11-03 23:59:59",
            10: "2020-11-04",
            100: "2020-11-17",
            1000: "2020-11-18",
        }
        flows = [
            make_flow(amount, amount, timestamp)
            for amount, timestamp in timestamps.items()
        ]
        actual = differences(
            flows, [make_header(time="2020-11-01")], [], run_date=NOV_18
        )
        assert actual == [money(-110)]


def test_cross_month_order_reconciles_only_with_merged_shards(spark, source):
    source_dir = source(
        wms_orders=[make_order(1)],
        billing_documents=[document(1)],
        billing_lines=[make_billing_line(1, 1, 10)],
        ledger_orders=[make_header(time="2020-10-31"), make_header(time="2020-11-01")],
        ledger_flows=[make_flow(1, 4, "2020-10-31"), make_flow(2, 6, "2020-11-01")],
    )
    assert sorted_column_values(
        monitors.order_amount_mismatch(spark, source_dir), "out_money"
    ) == [4, 6]
    assert monitors.order_amount_mismatch(
        spark, source_dir, merge_shards=True
    ).isEmpty()


@pytest.mark.parametrize("run_date", [NOV_3, date(2020, 10, 6)])
def test_backfill_matches_daily_monitor(spark, messy, run_date):
    daily_df = monitors.order_amount_mismatch(spark, messy, run_date=run_date).drop(
        "ds_code"
    )
    backfill_df = monitors.order_amount_mismatch_backfill(spark, messy).drop("shard")
    backfill_day_df = backfill_df.filter(
        backfill_df.dtdate == monitors.SHIPPED_AMOUNTS.dtdate(run_date)
    )
    assert to_multiset(backfill_day_df) == to_multiset(daily_df) != {}


def test_backfill_clears_stale_date_partitions(spark, messy, empty, output, published):
    assert not monitors.order_amount_mismatch_backfill(spark, messy, output).isEmpty()
    monitors.order_amount_mismatch_backfill(spark, empty, output)
    assert published("order_amount_mismatch_history").isEmpty()


def test_run_overwrites_only_its_date_partition(
    spark, source, empty, output, published
):
    duplicates_dir = source(
        ledger_flows=[make_flow(1, time="2020-11-01"), make_flow(2, time="2020-11-01")]
    )
    for run_date in (NOV_3, NOV_4, NOV_4):
        monitors.duplicate_charges(spark, duplicates_dir, output, run_date=run_date)
    assert sorted_column_values(published("duplicate_charges"), "dtdate") == [
        NOV_3,
        NOV_4,
    ]
    monitors.duplicate_charges(spark, empty, output, run_date=NOV_4)
    assert sorted_column_values(published("duplicate_charges"), "dtdate") == [NOV_3]


def test_duplicate_lookback_includes_previous_month_unless_disabled(spark, source):
    duplicates_dir = source(
        ledger_flows=[make_flow(1, time="2020-10-29"), make_flow(2, time="2020-10-29")]
    )
    assert sorted_column_values(
        monitors.duplicate_charges(spark, duplicates_dir), "repeat_cnt"
    ) == [2]
    assert monitors.duplicate_charges(
        spark, duplicates_dir, current_month_only=True
    ).isEmpty()


def test_alert_counts_published_duplicates_over_two_days(spark, source, empty, output):
    duplicates_dir = source(
        ledger_flows=[make_flow(1, time="2020-11-01"), make_flow(2, time="2020-11-01")]
    )
    for day in (2, 3, 4):
        monitors.duplicate_charges(
            spark, duplicates_dir, output, run_date=date(2020, 11, day)
        )
    alerts_df = monitors.duplicate_charge_alert(spark, empty, output)
    (alert,) = alerts_df.collect()
    assert alert.duplicate_count == 2 and "2" in alert.title
    assert json.loads(serialize_alerts(alerts_df).first().value) == alert.asDict()
