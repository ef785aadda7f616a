import pytest
from pyspark.sql import functions as F

from ledgercheck.operators.salting import (
    find_hot_keys,
    salted_join_by_position,
    salted_join,
)
from tests.compare import to_multiset, explain_plan


@pytest.fixture
def rows(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 > 0, F.col("id") % 500)
    return spark.range(8000).select(key.alias("key"), "id")


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )


def run_salted_join(df, lookup_df, how="inner"):
    hot_keys = find_hot_keys(df.groupBy("key").count(), "key")
    return salted_join(df, lookup_df, "key", hot_keys, F.col("id"), how)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, table, how):
    assert to_multiset(run_salted_join(rows, table, how)) == to_multiset(
        rows.join(table, "key", how)
    )


def test_hot_key_is_spread_across_partitions(rows, table, configure, many_partitions):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    partition_assignments = (
        run_salted_join(rows, table)
        .select("key", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert len({row.task for row in partition_assignments if row.key == 0}) > 1


@pytest.mark.parametrize("limit, shuffled", [("10k", False), ("-1", True)])
def test_salted_join_by_position_shuffles_only_without_broadcast(
    rows, table, configure, limit, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    joined_df = salted_join_by_position(rows, table, "key", "inner")
    assert ("Exchange hashpartitioning" in explain_plan(joined_df)) == shuffled
    assert to_multiset(joined_df) == to_multiset(rows.join(table, "key"))
