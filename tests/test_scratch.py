from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgercheck import scratch


def session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_uses_configured_checkpoint_dir_on_cluster():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_output_folder(cluster_session).startswith("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(
            session("yarn", {"spark.sql.warehouse.dir": "file:/warehouse"})
        )


@pytest.mark.parametrize(
    "master, warehouse", [("yarn", "hdfs:/w"), ("local[2]", "file:/w")]
)
def test_falls_back_to_warehouse_without_checkpoint_dir(master, warehouse):
    folder = scratch.get_shared_folder(
        session(master, {"spark.sql.warehouse.dir": warehouse})
    )
    assert folder.startswith(f"{warehouse}/")


def test_materialized_rows_are_read_from_shared_folder(spark):
    df = scratch.materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        scratch.get_shared_folder(spark).split(":")[-1] in file
        for file in df.inputFiles()
    )


def test_scratch_space_releases_all_but_retained_results(spark):
    with scratch.WorkingSpace():
        with scratch.WorkingSpace() as inner:
            intermediate_df = scratch.materialize(spark.range(5))
            result_df = inner.keep(intermediate_df.filter("id > 1"))
        assert not get_storage_dir(intermediate_df).exists()
        assert result_df.count() == 3
    assert not get_storage_dir(result_df).exists()


def test_replace_materialized_deletes_previous_files(spark):
    old_df = scratch.materialize(spark.range(5))
    new_df = scratch.replace_materialized(old_df, old_df.filter("id > 1"))
    assert not get_storage_dir(old_df).exists()
    assert new_df.count() == 3


def test_release_rejects_untracked_dataframe(spark, output):
    spark.range(5).write.parquet(output)
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(output))
