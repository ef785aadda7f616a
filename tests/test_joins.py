import pytest
from pyspark.sql import functions as F

from ledgercheck.operators import joins
from tests.compare import to_multiset, get_executed_plan


@pytest.fixture
def rows(spark):
    return spark.sql(
        "VALUES ('a', 1), ('a', 1), ('b', 2), (NULL, 3) AS t(key, left_value)"
    )


@pytest.fixture
def other(spark):
    return spark.sql(
        "VALUES ('a', 7), ('a', 8), (NULL, 9), ('z', 0) AS t(key, right_value)"
    )


def test_duplicate_right_keys_add_no_rows_and_null_keys_do_not_match(rows, other):
    assert to_multiset(joins.semi_join(rows, other, "key")) == {("a", 1): 2}
    assert to_multiset(joins.anti_join(rows, other, "key")) == {
        ("b", 2): 1,
        (None, 3): 1,
    }
    flagged_df = joins.flag_matches(rows, other, "key", "found")
    assert to_multiset(flagged_df) == {
        ("a", 1, True): 2,
        ("b", 2, False): 1,
        (None, 3, False): 1,
    }


@pytest.mark.parametrize("join", [joins.lookup, joins.fan_out])
@pytest.mark.parametrize(("null_safe", "partner_of_null"), [(False, None), (True, 9)])
def test_left_joins_preserve_all_left_rows(
    rows, other, join, null_safe, partner_of_null
):
    assert to_multiset(join(rows, other, "key", null_safe=null_safe)) == {
        ("a", 1, 7): 2,
        ("a", 1, 8): 2,
        ("b", 2, None): 1,
        (None, 3, partner_of_null): 1,
    }


def test_lookup_supports_self_join_with_aggregate(rows):
    joined_df = joins.lookup(rows, rows.groupBy("key").count(), "key", "inner")
    assert to_multiset(joined_df) == {("a", 1, 2): 2, ("b", 2, 1): 1}


@pytest.mark.parametrize("other_type", ["bigint", "decimal(5,2)", "decimal(28,2)"])
def test_join_keys_match_across_numeric_types(spark, other_type):
    left_df = spark.range(3).select(F.col("id").cast("int"))
    right_df = spark.range(1, 9).select(F.col("id").cast(other_type))
    assert to_multiset(joins.semi_join(left_df, right_df, "id")) == {(1,): 1, (2,): 1}


class TestHotKey:
    """Skew joins where one key holds a third of the rows and broadcasting is disabled."""

    @pytest.fixture
    def hot(self, spark, configure):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            }
        )
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        df = spark.range(30_000, numPartitions=8)
        return df.select(
            key.alias("key"), F.md5(F.col("id").cast("string")).alias("payload")
        )

    def test_plain_join_with_aggregate_does_not_use_skew_join(self, hot):
        assert "skew=true" not in get_executed_plan(
            hot.join(hot.groupBy("key").count(), "key", "left")
        )

    def test_lookup_with_aggregate_uses_skew_join(self, hot):
        assert "skew=true" in get_executed_plan(
            joins.lookup(hot, hot.groupBy("key").count(), "key")
        )

    def test_lookup_grouped_by_join_key_uses_skew_join(self, hot):
        joined_df = joins.lookup(hot, hot.groupBy("key").count(), "key", "inner")
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("payload"))
        )

    def test_nested_lookup_uses_skew_join(self, hot):
        counts_df = hot.groupBy("key").count()
        lookup_df = joins.lookup(counts_df, counts_df.toDF("key", "again"), "key")
        assert "skew=true" in get_executed_plan(joins.lookup(hot, lookup_df, "key"))

    def test_fan_out_splits_skewed_right_side(self, spark, hot):
        assert "skew=true" in get_executed_plan(
            joins.fan_out(spark.range(9).toDF("key"), hot, "key")
        )


@pytest.mark.parametrize("keys", [0, 3, 300])
@pytest.mark.parametrize("repeats", [0, 10_000])
def test_semi_join_pushdown_finds_keys_after_repeated_nulls(spark, repeats, keys):
    key = F.when(F.col("id") >= 0, F.col("id")).alias("id")
    keys_df = spark.range(-repeats, keys, numPartitions=1).select(key)
    assert to_multiset(
        joins.semi_join_with_pushdown(spark.range(1000), keys_df, "id")
    ) == to_multiset(spark.range(keys))
