from datetime import date

import pytest

from ledgercheck.operators import watch_list as operators
from ledgercheck.plans import watch_list
from ledgercheck.sinks import ResultStore
from tests.compare import sorted_column_values
from tests.samples import make_flow, make_dataframe, make_order


def test_seed_excludes_deleted_orders_by_default(spark, source):
    source_dir = source(
        ledger_flows=[
            make_flow(1, time="2020-07-10"),
            make_flow(2, time="2020-05-01", order_number="K2"),
        ],
        wms_orders=[make_order(1, "K1"), make_order(2, "K2", order_status=0)],
    )
    assert sorted_column_values(
        watch_list.watch_list_seed(spark, source_dir), "serial_number"
    ) == ["S1"]
    unfiltered_df = watch_list.watch_list_seed(
        spark, source_dir, live_orders_only=False
    )
    assert sorted_column_values(unfiltered_df, "serial_number") == ["S1", "S2"]


@pytest.mark.parametrize(
    ("match_shard", "kept"), [(True, ["S1"]), (False, ["S1", "S3"])]
)
def test_roll_removes_settled_flows(spark, match_shard, kept):
    watch_list_rows = [
        make_flow(1, time="2020-03-05"),
        make_flow(2, time="2020-03-05", order_number="K2"),
    ]
    ledger_rows = [
        watch_list_rows[0],
        watch_list_rows[1] | {"charge_type": 1},
        make_flow(3, time="2020-04-01"),
    ]
    rolled_df = operators.roll_watch_list(
        make_dataframe(spark, "ledger_flows", watch_list_rows).select(
            *operators.WATCH_COLUMNS
        ),
        make_dataframe(spark, "ledger_flows", ledger_rows),
        date(2020, 7, 10),
        match_shard=match_shard,
    )
    assert sorted_column_values(rolled_df, "serial_number") == kept


def test_roll_adds_month_end_flows_to_empty_watch_list(spark, source):
    source_dir = source(
        ledger_flows=[
            make_flow(1, time="2020-07-31 23:59:59"),
            make_flow(2, time="2020-08-01"),
        ]
    )
    rolled_df = watch_list.watch_list_roll(
        spark, source_dir, run_date=date(2020, 10, 30)
    )
    assert sorted_column_values(rolled_df, "serial_number") == ["S1"]


def test_catch_up_processes_only_missing_dates_after_restart(
    spark, source, output, published, monkeypatch
):
    source_dir = source(
        ledger_flows=[
            make_flow(n, time=f"2020-07-1{n}", order_number=f"K{n}") for n in range(4)
        ]
    )
    original_roll = operators.roll_watch_list
    attempted_days = []

    def roll_with_interrupt(watch_list_df, flows_df, new_day, **kwargs):
        attempted_days.append(new_day.day)
        if len(attempted_days) == 3:
            raise KeyboardInterrupt
        return original_roll(watch_list_df, flows_df, new_day, **kwargs)

    def run_catch_up():
        return watch_list.watch_list_catch_up(
            spark, source_dir, output, run_date=date(2020, 10, 12)
        )

    monkeypatch.setattr(operators, "roll_watch_list", roll_with_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_catch_up()
    assert watch_list.last_run(ResultStore(spark, output)) == date(2020, 10, 10)
    assert sorted_column_values(published("watch_list"), "serial_number") == [
        "S0",
        "S1",
    ]

    for _ in range(2):
        assert sorted_column_values(run_catch_up(), "serial_number") == [
            "S0",
            "S1",
            "S2",
            "S3",
        ]
    assert attempted_days == [10, 11, 12, 12, 13]


@pytest.mark.parametrize("seeded_before", [False, True])
def test_first_roll_backfills_all_days_since_seed(spark, source, output, seeded_before):
    source_dir = source(
        ledger_flows=[make_flow(1, time="2020-07-11 12:00")], wms_orders=[make_order(1)]
    )
    if seeded_before:
        watch_list.watch_list_seed(spark, source_dir, output)
    rolled_df = watch_list.watch_list_roll(
        spark, source_dir, output, run_date=date(2020, 10, 11)
    )
    assert sorted_column_values(rolled_df, "serial_number") == ["S1"]
