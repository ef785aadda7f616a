import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgercheck.files import Folder
from ledgercheck.sinks import ConcurrentWriteError, ResultStore, catalog
from ledgercheck.sources import SchemaError
from tests.compare import to_multiset, sorted_column_values


@pytest.fixture
def rows(spark):
    def build(*pairs):
        values = ", ".join(f"('{shard}', {value})" for shard, value in pairs)
        return spark.sql(f"VALUES {values} AS t(shard, value)")

    return build


def make_failing_df(df):
    return df.repartition(2).filter(F.assert_true(F.col("value") < 0).isNull())


def test_replace_can_read_from_target_table(store, rows, published):
    original_df = store.replace("t", rows(("a", 1)))
    store.replace("t", original_df.withColumn("value", F.col("value") + 1))
    assert to_multiset(published("t")) == {("a", 2): 1}
    assert to_multiset(original_df) == {("a", 1): 1}


def test_failed_write_preserves_previous_rows(store, rows, published):
    store.replace("t", rows(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        store.replace("t", make_failing_df(rows(("a", -1), ("b", 2))))
    assert to_multiset(published("t")) == to_multiset(store.read("t")) == {("a", 1): 1}


def test_transaction_is_atomic(spark, store, rows, output):
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.replace("first", rows(("a", 1)))
        store.set_note("done", True)
        assert store.has("first") and not ResultStore(spark, output).has("first")
        raise KeyboardInterrupt
    for reader in (store, ResultStore(spark, output)):
        assert (reader.tables(), reader.note("done")) == ([], None)


def test_nested_transaction_rollback_preserves_outer_changes(spark, store, output):
    with store.transaction():
        store.set_note("outer", True)
        with pytest.raises(KeyboardInterrupt), store.transaction():
            store.set_note("inner", True)
            raise KeyboardInterrupt
    reopened = ResultStore(spark, output)
    assert (reopened.note("outer"), reopened.note("inner")) == (True, None)


def test_sorted_table_files_have_non_overlapping_ranges(spark, store, many_partitions):
    unsorted_df = spark.range(1000).selectExpr("'a' AS shard", "id * 7 % 1000 AS value")
    store.replace("t", unsorted_df.limit(0), by="shard", sort_by="value")
    stored_df = store.append("t", unsorted_df, by="shard").withColumn(
        "file", F.input_file_name()
    )
    file_stats = (
        stored_df.groupBy("file")
        .agg(F.max("value") - F.min("value") + 1, F.count("*"))
        .collect()
    )
    assert len(file_stats) > 1 and all(
        range_size == count for _, range_size, count in file_stats
    )


def test_replace_partitions_preserves_other_partitions_and_column_type(
    store, rows, published
):
    store.replace("t", rows(("001", 1), ("002", 2), ("a/b=c", 3)), by="shard")
    store.replace_partitions("t", rows(("002", 9)), "shard")
    assert to_multiset(published("t")) == {
        ("001", 1): 1,
        ("002", 9): 1,
        ("a/b=c", 3): 1,
    }
    assert to_multiset(published("t", "a/b=c", "absent")) == {("a/b=c", 3): 1}


def test_empty_result_clears_date_partition(store, rows, published):
    dated_df = rows(("2020-11-03", 1), ("2020-11-04", 2)).withColumn(
        "shard", F.to_date("shard")
    )
    store.replace("t", dated_df, by="shard")
    store.replace_partitions("t", dated_df.limit(0), "shard", [date(2020, 11, 4)])
    assert to_multiset(published("t")) == {(date(2020, 11, 3), 1): 1}
    assert published("t", date(2020, 11, 4)).dtypes == dated_df.dtypes


def test_replace_drops_partitions_missing_from_new_data(store, rows, published):
    store.replace("t", rows(("a", 1), ("b", 2)), by="shard")
    store.replace("t", rows(("b", 3)), by="shard")
    assert to_multiset(published("t")) == {("b", 3): 1}


def test_rejects_rows_outside_target_partitions(store, rows):
    with pytest.raises(ValueError, match="outside"):
        store.replace_partitions("t", rows(("a", 1), ("b", 2)), "shard", ["a"])
    assert not store.has("t")


def test_append_resolves_columns_by_name(store, rows, published):
    store.append("t", rows(("a", 1)))
    store.append("t", rows(("a", 1)).select("value", "shard"))
    appended_df = store.append("t", rows(("b", 2)).select("value"))
    assert to_multiset(published("t")) == {("a", 1): 2, (None, 2): 1}
    assert to_multiset(appended_df) == {(None, 2): 1}


@pytest.mark.parametrize("name", ["value", "extra"])
def test_append_rejects_type_mismatch_or_unknown_column(store, rows, name):
    store.append("t", rows(("a", 1)))
    with pytest.raises(SchemaError, match=f"no column {name} string"):
        store.append("t", rows(("a", 1)).withColumn(name, F.lit("x")))


def test_upsert_inserts_updates_and_deletes_across_compactions(spark, store, published):
    def upsert(values):
        changes_df = spark.sql(f"VALUES {values} AS t(key, value, gone)")
        store.upsert("t", changes_df, ["key"], remove="gone", compact_after=3)
        return dict(published("t").collect())

    assert upsert("('a', 1, false), (NULL, 2, false), ('x', 0, true)") == {
        "a": 1,
        None: 2,
    }
    assert upsert("('a', NULL, false), ('b', 3, NULL)") == {"a": None, None: 2, "b": 3}
    assert upsert("(NULL, 0, true), ('b', 4, false)") == {"a": None, "b": 4}
    assert upsert("('a', 0, true), (NULL, 5, false)") == {None: 5, "b": 4}
    assert upsert("('b', 6, false)") == {None: 5, "b": 6}
    assert len(store.locations("t")[""]) == 3


def test_last_upserted_returns_only_latest_batch_across_compactions(spark, store):
    for key, value in [("'a'", 1), ("NULL", 2), ("'b'", 3)]:
        changes_df = spark.sql(
            f"VALUES ({key}, {value}, false), ('x', 0, true) t(key, value, gone)"
        )
        store.upsert("t", changes_df, ["key"], remove="gone", compact_after=2)
        assert to_multiset(store.last_upserted("t")) == to_multiset(
            changes_df.filter("NOT gone").drop("gone")
        )


def test_compaction_preserves_rows_and_reports_superseded_folders(
    store, rows, published
):
    store.append("t", rows(("a", 1), ("b", 2)), by="shard")
    store.append("t", rows(("a", 3)), by="shard")
    first_path, second_path = store.locations("t")["a"]
    store.compact("t", ["a"])
    assert sorted_column_values(published("t"), "value") == [1, 2, 3]
    assert set(store.superseded("t")) == {
        first_path,
        second_path.removesuffix("/shard=a"),
    }


def test_concurrent_writes_to_different_partitions_succeed(
    spark, output, rows, published
):
    first_writer = ResultStore(spark, output)
    second_writer = ResultStore(spark, output)
    first_writer.replace_partitions("t", rows(("a", 1)), "shard")
    second_writer.replace_partitions("t", rows(("b", 2)), "shard")
    assert sorted_column_values(published("t"), "value") == [1, 2]


def test_second_concurrent_write_to_same_table_fails(spark, output, rows, published):
    first_writer = ResultStore(spark, output)
    second_writer = ResultStore(spark, output)
    first_writer.append("t", rows(("a", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append("t", rows(("a", 2)))
    assert sorted_column_values(published("t"), "value") == [1]


@pytest.mark.parametrize("object_store", [False, True])
def test_concurrent_writers_preserve_acknowledged_commits(
    spark, output, monkeypatch, object_store
):
    if object_store:
        monkeypatch.setattr(Folder, "physical_location", lambda folder: "s3a://made-up")
    barrier = Barrier(4)

    def try_commit(commit_id):
        store = ResultStore(spark, output)
        barrier.wait(timeout=60)
        try:
            store.set_note(str(commit_id), True)
        except ConcurrentWriteError:
            return False
        return True

    with ThreadPoolExecutor(4) as pool:
        acknowledged = list(pool.map(try_commit, range(120)))
    store = ResultStore(spark, output)
    assert [
        store.note(str(commit_id), False) for commit_id in range(120)
    ] == acknowledged
    assert all(acknowledged) or object_store


def test_retention_period_starts_when_folder_is_superseded(store, rows, output):
    def backdate_files(days):
        for path in Path(output).rglob("*"):
            os.utime(path, (time.time(), path.stat().st_mtime - days * 86400))

    folders = []
    for value in (1, 2, 3):
        store.replace("t", rows(("a", value)))
        folders += store.locations("t")[""]
        backdate_files(5)
    assert store.superseded("t", timedelta(days=11)) == []
    assert store.superseded("t", timedelta(days=7)) == folders[:1]
    assert store.superseded("t", timedelta(days=1)) == sorted(folders[:2])


def test_new_store_instance_loads_latest_version(spark, store, output):
    for number in range(20):
        store.set_note("number", number)
        assert ResultStore(spark, output).note("number") == number


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table nothing"):
        store.read("nothing")


def test_register_table_syncs_catalog_partitions(spark, store, rows):
    store.replace("t", rows(("01", 1), ("02", 2)), by="shard")
    catalog.register_table(store, "t", "shard", "followed")
    assert sorted_column_values(spark.table("followed"), "value") == [1, 2]
    dropped_partition_dir = Path(store.locations("t")["01"][0].removeprefix("file:"))

    store.replace("t", rows(("02", 3), ("03", 4)), by="shard")
    catalog.register_table(store, "t", "shard", "followed")
    assert to_multiset(spark.table("followed").select("shard", "value")) == {
        ("02", 3): 1,
        ("03", 4): 1,
    }
    assert dropped_partition_dir.exists()


def test_register_table_does_not_overwrite_unrelated_table(spark, store, rows):
    rows(("01", 7)).write.partitionBy("shard").saveAsTable("foreign")
    store.replace("t", rows(("02", 1)), by="shard")
    with pytest.raises(ValueError, match="shows something else"):
        catalog.register_table(store, "t", "shard", "foreign")
    assert sorted_column_values(spark.table("foreign"), "value") == [7]
