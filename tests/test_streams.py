import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgercheck.plans import streams
from ledgercheck.sinks import ResultStore
from ledgercheck.sinks.manifest import Manifest
from ledgercheck.sources import FileTables
from ledgercheck.streaming import flows, unsynced
from ledgercheck.streaming.history import append_and_get_related
from ledgercheck.streaming.runner import read_landing_stream
from tests.compare import sorted_column_values
from tests.samples import (
    make_arrow_table,
    at,
    document,
    make_flow,
    make_dataframe,
    make_header,
    make_billing_line,
    money,
)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes one landing file per table and runs a new query to completion."""
    file_ids = count()

    def run(start_query, options=None, **tables):
        for table, rows in tables.items():
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                tmp_path / table / f"{next(file_ids)}.parquet",
            )
        input_streams = [
            read_landing_stream(spark, str(tmp_path), table) for table in tables
        ]
        query = start_query(
            *input_streams, store=ResultStore(spark, output), **(options or {})
        )
        query.awaitTermination()
        return query

    return run


def test_ingest_deduplicates_late_arriving_flows(deliver, published):
    undated_flow = make_flow(5, None, None, flow_type=None)
    deliver(
        flows.ingest,
        ledger_flows=[undated_flow, undated_flow, make_flow(1, time="2020-01-01")],
    )
    deliver(flows.ingest, ledger_flows=[])
    deliver(flows.ingest, ledger_flows=[make_flow(9), undated_flow, make_flow(2)])
    assert sorted_column_values(published(flows.LANDED_FLOWS), "flow_id") == [
        1,
        2,
        5,
        9,
    ]
    assert sorted_column_values(published(flows.LANDED_FLOWS, "202001"), "flow_id") == [
        1
    ]


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request):
    original_publish = Manifest._publish

    def fail_publish(manifest, changes):
        if request.param == "after publishing":
            original_publish(manifest, changes)
        raise ConnectionError

    return fail_publish


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_batch_is_applied_exactly_once_after_crash(
    deliver, published, monkeypatch, crash
):
    deliver(flows.track_balances, ledger_flows=[make_flow(1, 1)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Manifest, "_publish", crash)
        deliver(flows.track_balances, ledger_flows=[make_flow(2, 10)])
    deliver(
        flows.track_balances,
        ledger_flows=[make_flow(2, 10), make_flow(3, 100, "2019-01-01")],
    )
    assert published(flows.LIVE_BALANCES).collect() == [
        ("A1", "USD", money(-111), 3, at("2020-10-20"))
    ]


def test_flags_duplicate_posting_when_second_flow_id_arrives(deliver, published):
    deliver(flows.flag_duplicates, ledger_flows=[make_flow(7, None)] * 2)
    assert published(flows.LIVE_DUPLICATES).isEmpty()
    deliver(flows.flag_duplicates, ledger_flows=[make_flow(3, None)])
    assert [row[-3:] for row in published(flows.LIVE_DUPLICATES).collect()] == [
        (2, 3, 7)
    ]


def test_burst_detection_includes_flows_arriving_weeks_late(deliver, published):
    initial_batch = [
        make_flow(1, time="2020-10-04 00:00"),
        make_flow(2, time="2020-11-01"),
    ]
    late_batch = [
        make_flow(3, time="2020-10-04 00:59:59"),
        make_flow(4, time="2020-10-04 01:59:59"),
    ]
    for batch in (initial_batch, late_batch):
        deliver(flows.flag_debit_bursts, {"min_debits": 2}, ledger_flows=batch)
    assert sorted_column_values(published(flows.DEBIT_BURSTS), "window_start") == [
        at("2020-10-04")
    ]


def test_mismatch_is_inserted_updated_and_deleted(spark, deliver, published):
    documents_df = make_dataframe(spark, "billing_documents", [document(1)])
    steps = [
        ([make_billing_line(1, 1, 5)], [], [-5]),
        ([], [make_flow(1, 3)], [-2]),
        ([], [make_flow(2, 2)] * 2, []),
    ]
    for lines, postings, expected in steps:
        tables = {"billing_lines": lines, "ledger_flows": postings}
        deliver(flows.track_mismatches, {"documents": documents_df}, **tables)
        assert (
            sorted_column_values(published(flows.LIVE_MISMATCHES), "difference")
            == expected
        )


def test_mismatch_tracking_handles_nulls_duplicates_and_empty_batches(
    spark, deliver, published
):
    documents = [
        document(1),
        document(2, None),
        document(3, bb_status="n"),
        document(4, ""),
    ]
    options = {"documents": make_dataframe(spark, "billing_documents", documents)}

    def run_batch(lines, postings):
        deliver(
            flows.track_mismatches, options, billing_lines=lines, ledger_flows=postings
        )
        return sorted(published(flows.LIVE_MISMATCHES).collect())

    ignored_lines = [
        make_billing_line(1, 1, None),
        make_billing_line(2, None),
        make_billing_line(3, 2),
        make_billing_line(4, 3),
        make_billing_line(5, 9),
    ]
    ignored_flows = [
        make_flow(1, None),
        make_flow(2, order_number=None),
        make_flow(3, currency_code=None),
    ]
    postings = [make_flow(4, 2, shard=None), make_flow(5, 3, types_of_fee=None)]
    assert run_batch([], []) == []
    assert run_batch(ignored_lines, [*ignored_flows, make_flow(None)]) == []
    expected = [("", "USD", 2, 0, -2), ("K1", "USD", 0, 5, 5)]
    assert run_batch([make_billing_line(6, 4)] * 2, postings * 2) == expected
    assert run_batch([], []) == expected
    assert (
        run_batch([make_billing_line(7, 1, 5)], [*postings, make_flow(5, 100)])
        == expected[:1]
    )


def test_batch_scans_are_bounded_and_cache_is_released(
    spark, source, deliver, published, rows_read
):
    batch_size = 10_000
    source_dir = source(
        billing_documents=[document(n, f"K{n}") for n in range(batch_size)]
    )
    options = {"documents": FileTables(spark, source_dir)["billing_documents"]}

    def count_scans(ids):
        tables = {
            "billing_lines": [make_billing_line(n, n % batch_size) for n in ids],
            "ledger_flows": [
                make_flow(n, 2, order_number=f"K{n % batch_size}") for n in ids
            ],
        }
        return (
            rows_read(lambda: deliver(flows.track_mismatches, options, **tables))
            / batch_size
        )

    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    assert 3 <= count_scans(range(batch_size)) <= 8
    assert 3 <= count_scans(range(batch_size, 2 * batch_size)) <= 14
    assert set(get_persistent_rdds()) <= initial_rdd_ids
    assert (
        sorted_column_values(published(flows.LIVE_MISMATCHES), "difference")
        == [2] * batch_size
    )


def test_pending_charge_becomes_overdue_and_is_cleared_by_late_header(
    deliver, published
):
    def run_on_day(day, documents=(), headers=()):
        tables = {"billing_documents": list(documents), "ledger_orders": list(headers)}
        deliver(
            unsynced.flag_unsynced, {"clock": lambda: date(2020, 10, day)}, **tables
        )
        tables = (unsynced.PENDING_DOCUMENTS, unsynced.OVERDUE_DOCUMENTS)
        return [sorted_column_values(published(table), "bb_id") for table in tables]

    early_headers = [
        make_header("K1", "2020-10-10"),
        make_header("K2", "2020-10-09 23:59:59.999999"),
    ]
    late_headers = [
        make_header("K2", "2020-10-23 00:00:00.000001"),
        make_header("K3", "2020-10-23"),
    ]
    assert run_on_day(10, headers=early_headers) == [[], []]
    assert run_on_day(23, [document(n, f"K{n}", "2020-10-20") for n in (1, 2, 3)]) == [
        [2, 3],
        [],
    ]
    assert run_on_day(24) == [[], [2, 3]]
    assert run_on_day(30, headers=late_headers) == [[], [2]]


def test_recovers_header_timestamps_from_crashed_batch(
    deliver, published, monkeypatch, crash
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Manifest, "_publish", crash)
        deliver(
            unsynced.flag_unsynced,
            billing_documents=[],
            ledger_orders=[make_header("K1")],
        )
    charges = [document(1, "K1"), document(2, "K2")]
    query = deliver(unsynced.flag_unsynced, billing_documents=charges, ledger_orders=[])
    assert "rocksdb" in str(query.lastProgress).lower()
    assert sorted_column_values(published(unsynced.OVERDUE_DOCUMENTS), "bb_id") == [2]


def test_charge_becomes_overdue_while_both_streams_are_idle(
    spark, source, store, published
):
    source_dir = source(billing_documents=[document(1)])
    clock_dates = [date(2020, 10, 21)]
    input_streams = [
        read_landing_stream(spark, source_dir, name)
        for name in ("billing_documents", "ledger_orders")
    ]
    query = unsynced.flag_unsynced(
        *input_streams, store, "1 second", clock=lambda: clock_dates[-1]
    )
    try:
        wait_until(lambda: query.lastProgress)
        assert sorted_column_values(published(unsynced.PENDING_DOCUMENTS), "bb_id") == [
            1
        ]
        clock_dates.append(date(2020, 10, 24))
        wait_until(
            lambda: sorted_column_values(published(unsynced.OVERDUE_DOCUMENTS), "bb_id")
            == [1]
        )
    finally:
        query.stop()


def test_detects_burst_across_month_boundary(deliver, published):
    for flow in (
        make_flow(1, time="2020-09-30 23:50"),
        make_flow(2, time="2020-10-01 00:40"),
    ):
        deliver(flows.flag_debit_bursts, {"min_debits": 2}, ledger_flows=[flow])
    assert sorted_column_values(published(flows.DEBIT_BURSTS), "window_start") == [
        at("2020-09-30 23:45")
    ]


def test_history_lookup_is_limited_to_batch_keys_and_dates(spark, store):
    def append_and_get_ids(*rows):
        batch_df = make_dataframe(spark, "ledger_flows", list(rows))
        return sorted_column_values(
            append_and_get_related(store, "seen", batch_df, ["account_code"]), "flow_id"
        )

    unrelated_flows = [
        make_flow(1, time="2020-01-20"),
        make_flow(2, time="2020-10-19"),
        make_flow(3, account_code="A2"),
    ]
    append_and_get_ids(*unrelated_flows, make_flow(4))
    assert append_and_get_ids(make_flow(4), make_flow(5)) == [4, 5]


def test_interrupted_job_resumes_from_checkpoint(spark, source, output, monkeypatch):
    source_dir = source(
        billing_documents=[document(1)],
        billing_lines=[make_billing_line(n, 1) for n in range(50)],
    )
    original_upsert = ResultStore.upsert
    write_counter = count(1)

    def fail_second_write(*args, **kwargs):
        if next(write_counter) == 2:
            raise ConnectionError
        original_upsert(*args, **kwargs)

    monkeypatch.setattr(ResultStore, "upsert", fail_second_write)
    with pytest.raises(StreamingQueryException):
        streams.stream_amount_mismatch(spark, source_dir, output)
    for _ in range(2):
        assert sorted_column_values(
            streams.stream_amount_mismatch(spark, source_dir, output), "billed"
        ) == [50]
    assert next(write_counter) == 5


def test_running_job_processes_new_landing_files(spark, source, output):
    def read_balances():
        store = ResultStore(spark, output)
        return store.tables() and sorted_column_values(
            store.read(flows.LIVE_BALANCES), "balance"
        )

    landing_dir = source(ledger_flows=[make_flow(1, 1)])
    staging_dir = source(ledger_flows=[make_flow(2, 10)])
    Path(landing_dir, "ledger_flows").mkdir()
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            streams.stream_account_balances,
            spark,
            landing_dir,
            output,
            every="1 second",
        )
        try:
            wait_until(lambda: read_balances() == [-1])
            Path(staging_dir, "ledger_flows.parquet").rename(
                f"{landing_dir}/ledger_flows/new"
            )
            wait_until(lambda: read_balances() == [-11])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted_column_values(job.result(), "flow_count") == [2]
