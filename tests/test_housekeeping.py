from datetime import timedelta
from shutil import copytree

import pytest

from ledgercheck.files import UniqueFolder
from ledgercheck.plans.housekeeping import result_table_cleanup
from ledgercheck.sinks import ResultStore
from ledgercheck.streaming import runner
from tests.compare import sorted_column_values
from tests.samples import make_flow

ZERO_RETENTION = timedelta(0)


@pytest.fixture
def history(spark, store):
    df = spark.range(4).selectExpr("id", "IF(id < 2, 'a/b', 'c') AS day")
    for _ in range(2):
        store.replace("whole", df)
        store.append("grown", df)
    store.replace("dated", df, by="day")
    store.replace_partitions("dated", df.filter("id = 0"), "day")
    store.replace("emptied", df, by="day")
    store.replace("emptied", df.limit(0), by="day")


def run_cleanup(spark, output, retention=ZERO_RETENTION):
    return {
        row.table: row[1:]
        for row in result_table_cleanup(spark, output, retention).collect()
    }


def test_cleanup_deletes_superseded_rows_after_retention(
    spark, history, output, published
):
    retained_counts = {
        "whole": (4, 8),
        "grown": (8, 8),
        "dated": (3, 5),
        "emptied": (0, 4),
    }
    assert run_cleanup(spark, output, timedelta(hours=1)) == retained_counts
    for _ in range(2):
        assert run_cleanup(spark, output) == {
            name: (n, n) for name, (n, _) in retained_counts.items()
        }
    assert sorted_column_values(published("dated"), "id") == [0, 2, 3]


def test_cleanup_preserves_externally_written_directories(
    spark, history, output, tmp_path
):
    external_dir = str(copytree(output, tmp_path / "foreign"))
    assert run_cleanup(spark, external_dir)["whole"] == (4, 8)
    assert len(ResultStore(spark, external_dir).superseded("whole")) == 1


def test_cleanup_preserves_uncommitted_write(spark, store, output, published):
    store.replace("t", spark.range(1))
    with store.transaction():
        store.replace("t", spark.range(2))
        assert run_cleanup(spark, output) == {"t": (1, 3)}
    assert sorted_column_values(published("t"), "id") == [0, 1]


def test_cleanup_preserves_concurrently_committed_write(
    spark, store, output, published, monkeypatch
):
    original_in_use_since = ResultStore._in_use_since

    def in_use_since_with_concurrent_write(self, cutoff):
        in_use = original_in_use_since(self, cutoff)
        ResultStore(spark, output).replace("t", spark.range(2))
        return in_use

    monkeypatch.setattr(
        ResultStore, "_in_use_since", in_use_since_with_concurrent_write
    )
    store.free_replaced(ZERO_RETENTION)
    assert sorted_column_values(published("t"), "id") == [0, 1]


def test_interrupted_cleanup_completes_on_next_run(spark, store, output, monkeypatch):
    original_remove = UniqueFolder.remove

    def remove_and_interrupt(folder):
        original_remove(folder)
        raise KeyboardInterrupt

    for row_count in (1, 2, 4):
        store.replace("t", spark.range(row_count))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(UniqueFolder, "remove", remove_and_interrupt)
        store.free_replaced(ZERO_RETENTION)
    assert (store.read("t").count(), store.stored_rows("t").count()) == (4, 6)
    assert run_cleanup(spark, output) == {"t": (4, 4)}


def test_cleanup_raises_without_published_results(spark, output):
    with pytest.raises(LookupError, match="nothing has been published"):
        run_cleanup(spark, output)


def test_stream_cleans_up_superseded_data(spark, source, store, monkeypatch):
    monkeypatch.setattr(runner, "_BATCHES_PER_CLEANUP", 1)
    monkeypatch.setattr(runner, "_RETENTION", ZERO_RETENTION)
    store.replace("t", spark.range(5))
    flows_df = runner.read_landing_stream(
        spark, source(ledger_flows=[make_flow(1)]), "ledger_flows"
    )
    runner.start(
        "t", flows_df, store, lambda batch_df: store.replace("t", batch_df)
    ).awaitTermination()
    assert store.stored_rows("t").count() == 1
