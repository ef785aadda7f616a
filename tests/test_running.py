import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgercheck.operators import running
from tests.compare import to_multiset

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return data with two hot keys (one null) among small groups and a long run of null values."""
    return spark.range(2000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 > 0 THEN id % 101 END AS owner",
        "id * 7 % 2000 AS place",
        "CASE WHEN id * 7 % 2000 NOT BETWEEN 300 AND 1500 THEN id % 13 - 6 END AS value",
    )


def preceding_rows_window(*partition_cols):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@pytest.mark.parametrize("by", [["owner"], []])
def test_running_sum_matches_native_window(rows, by):
    expected_df = rows.withColumn(
        "sum", F.coalesce(F.sum("value").over(preceding_rows_window(*by)), F.lit(0))
    )
    assert to_multiset(
        running.sum_before(rows, by, ["place"], sum=F.col("value"))
    ) == to_multiset(expected_df)


def test_running_max_matches_native_window(rows):
    exprs = {"high": F.col("value"), "rare": F.when(F.col("place") == 1000, 1)}
    expected_df = rows.withColumns(
        {
            name: F.max(expr).over(preceding_rows_window("owner"))
            for name, expr in exprs.items()
        }
    )
    assert to_multiset(
        running.max_before(rows, ["owner"], ["place"], **exprs)
    ) == to_multiset(expected_df)


def test_row_number_matches_native_window(rows):
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy("place"))
    actual_df = running.add_row_number(rows, ["owner"], ["place"], "number")
    assert to_multiset(actual_df) == to_multiset(rows.withColumn("number", row_number))


def test_single_group_is_spread_across_partitions(spark):
    single_group_df = spark.range(4000).withColumn("owner", F.lit(1))
    numbered_df = running.add_row_number(single_group_df, ["owner"], ["id"], "number")
    partition_assignments = numbered_df.select(
        "number", F.spark_partition_id().alias("task")
    ).collect()
    assert (
        max(to_multiset((row.task,) for row in partition_assignments).values()) < 1000
    )
