"""Tests for jobs that incrementally update a stored table across runs."""

from datetime import date

import pytest

from ledgercheck.plans import ledger, orders, quality, sql, sync
from ledgercheck.sinks import ResultStore
from ledgercheck.sources import FileTables
from tests.compare import assert_matches_sql, to_multiset, sorted_column_values
from tests.samples import (
    at,
    document,
    make_flow,
    make_dataframe,
    make_header,
    make_billing_line,
)


def test_archive_is_deduplicated_and_registered_in_catalog(spark, messy, output):
    ledger.ledger_month_archive(spark, messy, output, name="named_archive")
    flows_df = FileTables(spark, messy)["ledger_flows"]
    assert to_multiset(
        spark.table("named_archive").select(flows_df.columns)
    ) == to_multiset(flows_df.distinct())

    store = ResultStore(spark, output)
    before = store.locations(ledger.ARCHIVE)
    ledger.reload_month(store, flows_df, "202007")
    after = store.locations(ledger.ARCHIVE)
    assert [shard for shard in after if after[shard] != before[shard]] == ["202007"]


def test_archive_refresh_updates_catalog_table(spark, source, output):
    ledger.ledger_month_archive(
        spark, source(ledger_flows=[make_flow(1)]), output, name="refreshed"
    )
    changes_df = ledger.ledger_archive_refresh(
        spark, source(ledger_flows=[make_flow(2)]), output
    )
    assert dict(changes_df.select("flow_id", "action").collect()) == {
        1: "delete",
        2: "insert",
    }
    assert sorted_column_values(spark.table("refreshed"), "flow_id") == [2]


def test_interrupted_refresh_commits_whole_months_and_resumes(
    spark, store, monkeypatch
):
    archived_flows = [make_flow(n, time=f"2020-0{n}-01") for n in (1, 2, 3, 4)]
    moved_flow = archived_flows[3] | {"shard": "202005"}
    live_df = make_dataframe(
        spark,
        "ledger_flows",
        [
            archived_flows[0],
            archived_flows[2] | {"amount": None},
            moved_flow,
            moved_flow,
            make_flow(5),
        ],
    )
    store.replace(
        ledger.ARCHIVE,
        make_dataframe(spark, "ledger_flows", archived_flows),
        by="shard",
    )
    unchanged_paths = store.locations(ledger.ARCHIVE)["202001"]

    def fail_second_append(table, df):
        if store.has(table):
            raise KeyboardInterrupt
        ResultStore.append(store, table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "append", fail_second_append)
        ledger.refresh_archive(store, live_df, months_per_step=2)
    assert sorted_column_values(store.read(ledger.ARCHIVE), "shard") == [
        "202001",
        "202003",
        "202004",
    ]

    assert sorted_column_values(ledger.refresh_archive(store, live_df), "flow_id") == [
        4,
        5,
    ]
    assert to_multiset(store.read(ledger.ARCHIVE)) == to_multiset(live_df.distinct())
    assert sorted_column_values(store.read(ledger.ARCHIVE_CHANGES), "flow_id") == [
        2,
        3,
        4,
        5,
    ]
    assert store.locations(ledger.ARCHIVE)["202001"] == unchanged_paths
    assert ledger.refresh_archive(store, live_df).isEmpty()


def test_import_overwrites_only_months_present_in_source(
    spark, tmp_path, output, published
):
    for run_id, months in enumerate([["202001", "202002"], ["202002"]]):
        for month in months:
            (tmp_path / f"{run_id}/{month}").mkdir(parents=True)
            (tmp_path / f"{run_id}/{month}/flows.csv").write_text(
                f"flow_id\n{run_id}\n"
            )
        ledger.ledger_shard_file_import(spark, f"{tmp_path}/{run_id}", output)
    imported_df = published(ledger.IMPORTED_FLOWS).select("shard", "flow_id")
    assert dict(imported_df.collect()) == {"202001": 0, "202002": 1}


def test_merge_headers_handles_out_of_order_and_replayed_batches(spark, messy, store):
    headers_df = FileTables(spark, messy)["ledger_orders"]
    for month_filter in (
        "> '202009'",
        "< '202007'",
        "BETWEEN '202007' AND '202010'",
        "< '202007'",
    ):
        ledger.merge_headers(store, headers_df.filter(f"shard {month_filter}"))
    reference_sql = sql.get_sql_statements()["ledger_order_upsert"]
    assert_matches_sql(store.read(ledger.CURRENT_ORDERS), reference_sql, messy)


def test_upsert_picks_up_late_and_settled_orders_from_past_months(
    spark, source, output
):
    ledger.ledger_order_upsert(spark, source(ledger_orders=[make_header("K1")]), output)
    updated_source_dir = source(
        ledger_orders=[
            make_header("K1", charge_type=1),
            make_header("K2", "2020-01-01"),
        ]
    )
    current_df = ledger.ledger_order_upsert(spark, updated_source_dir, output)
    assert dict(current_df.select("order_number", "charge_type").collect()) == {
        "K1": 1,
        "K2": 0,
    }


def test_restarted_upsert_skips_completed_batches(spark, source, output, monkeypatch):
    source_dir = source(
        ledger_orders=[make_header(f"K{n}", f"2020-{n:02}-01") for n in (9, 10, 11)]
    )
    original_merge = ledger.merge_headers
    attempts = []

    def fail_second_merge(store, headers_df):
        attempts.extend(sorted_column_values(headers_df, "order_number"))
        if len(attempts) == 2:
            raise KeyboardInterrupt
        original_merge(store, headers_df)

    monkeypatch.setattr(ledger, "merge_headers", fail_second_merge)
    with pytest.raises(KeyboardInterrupt):
        ledger.ledger_order_upsert(spark, source_dir, output)
    assert ledger.ledger_order_upsert(spark, source_dir, output).count() == 3
    assert attempts == ["K9", "K10", "K10", "K11"]


def get_case_statuses(spark, source_dir, output, day):
    cases_df = sync.unsynced_code_cases(
        spark, source_dir, output, run_date=date(2020, 10, day)
    )
    return dict(cases_df.select("bb_refer_code", "status").collect())


def test_case_is_opened_then_resolved_and_never_reopened(spark, source, output):
    source_dir = source(
        billing_documents=[
            document(1, "K1", "2020-10-10 23:00"),
            document(2, "K2", "2020-10-10"),
        ],
        ledger_orders=[
            make_header("K1", "2020-10-13"),
            make_header("K2", "2020-10-12 23:59:59"),
        ],
    )
    actual = [
        get_case_statuses(spark, source_dir, output, day) for day in (12, 13, 14, 13)
    ]
    assert actual == [{}, {"K1": "open"}, {"K1": "resolved"}, {"K1": "resolved"}]


def test_case_is_removed_when_late_arriving_header_predates_deadline(
    spark, source, output
):
    charges = [document(1, "K1", "2020-10-10")]
    assert get_case_statuses(spark, source(billing_documents=charges), output, 18) == {
        "K1": "open"
    }
    updated_source_dir = source(
        billing_documents=charges, ledger_orders=[make_header("K1", "2020-10-11")]
    )
    assert get_case_statuses(spark, updated_source_dir, output, 19) == {}


def test_adjustment_is_booked_once_and_reversed_when_ledger_catches_up(
    spark, source, output
):
    source_dir = source(
        billing_documents=[document(1)],
        billing_lines=[make_billing_line(1, 1, 5, bi_add_time=at("2020-10-17"))],
        ledger_flows=[make_flow(1, 5, "2020-10-18")] * 2,
    )
    for day in (18, 18, 19, 18, 20):
        run_date = date(2020, 10, day)
        journal_df = orders.settlement_adjustment_journal(
            spark, source_dir, output, run_date=run_date
        )
    assert sorted(journal_df.collect()) == [
        (date(2020, 10, 18), "K1", "USD", 5, 0, 0, 5),
        (date(2020, 10, 19), "K1", "USD", 5, 5, 5, -5),
    ]


def test_validation_routes_each_flow_once_to_clean_or_quarantine_table(
    spark, messy, output, published
):
    for _ in range(2):
        quality.ledger_flow_validation(spark, messy, output)
    quarantined_df = published(quality.QUARANTINED_FLOWS).drop("reasons", "copies")
    flows_df = FileTables(spark, messy)["ledger_flows"]
    assert to_multiset(published(quality.CLEAN_FLOWS)) + to_multiset(
        quarantined_df
    ) == to_multiset(flows_df.distinct())


def test_rerun_appends_and_checks_only_newly_staged_rows(
    spark, source, output, published
):
    source_dir = source(ledger_flows=[make_flow(1)], ledger_orders=[make_header()])
    for _ in range(2):
        assert orders.ledger_orders_missing_in_wms(
            spark, source_dir, output
        ).collect() == [("K1",)]
    assert published("ledger_first_order_times").count() == 2
    assert published("ledger_orders_missing_in_wms").count() == 2


def test_checks_previously_staged_rows_without_restaging(
    spark, source, output, published
):
    source_dir = source(ledger_flows=[make_flow(1)], ledger_orders=[make_header()])
    orders.ledger_first_order_times(spark, source_dir, output)
    assert orders.ledger_orders_missing_in_wms(spark, source_dir, output).collect() == [
        ("K1",)
    ]
    assert published("ledger_first_order_times").count() == 1
