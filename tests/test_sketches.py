"""Check that sketch estimates are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgercheck.operators import sketches
from ledgercheck.plans import estimates, sync
from tests.compare import query_duckdb
from tests.samples import make_flow, make_dataframe, make_billing_line


@pytest.fixture(params=["large_extract", "messy", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(actual, groups, probabilities):
    """Assert that the estimated quantiles are within the rank error tolerance.

    Rows in both inputs start with two grouping keys. In `groups`, the sorted values follow.
    """
    values_by_key = {group[:2]: group[2] for group in groups}
    assert {row[:2] for row in actual} == values_by_key.keys()
    for row in actual:
        values = values_by_key[row[:2]]
        row_count = row[2]
        quantiles = row[3:]
        assert row_count == len(values) and list(quantiles) == sorted(quantiles)
        for probability, value in zip(probabilities, quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


def test_distinct_counts(spark, tables):
    expected = query_duckdb(
        tables,
        """
        SELECT months.shard,
               count(DISTINCT order_number) FILTER (f.shard = months.shard),
               count(DISTINCT account_code) FILTER (f.shard = months.shard),
               count(DISTINCT order_number), count(DISTINCT account_code)
        FROM (SELECT DISTINCT shard FROM ledger_flows) months
        JOIN ledger_flows f ON f.shard <= months.shard
        GROUP BY 1 ORDER BY 1
        """,
    )
    actual = estimates.approx_active_orders(spark, tables).collect()
    assert {row[0]: row[1:] for row in actual} == {
        row[0]: pytest.approx(row[1:], rel=0.05, abs=3) for row in expected
    }


def test_estimates_month_range_from_stored_sketches(spark, store):
    orders_by_month = {"01": ["K1"], "02": ["K2", "", None], "03": ["K2", "K3"]}
    flows = [
        make_flow(1, shard=f"2020{month}", order_number=code, account_code=None)
        for month in orders_by_month
        for code in orders_by_month[month]
    ]
    sketches_df = store.replace(
        "t",
        sketches.build_activity_sketches(make_dataframe(spark, "ledger_flows", flows)),
    )
    assert sketches.estimate_activity_between(
        sketches_df, "202002", "202003"
    ).collect() == [(3, 0)]


def test_fee_quantiles(spark, tables):
    groups = query_duckdb(
        tables,
        """
        SELECT ft_code, create_currency_code, list(bi_amount ORDER BY bi_amount) FROM billing_lines
        WHERE bi_amount > 0 AND ft_code IS NOT NULL AND create_currency_code IS NOT NULL
        GROUP BY 1, 2
        """,
    )
    actual = estimates.approx_fee_quantiles(spark, tables).collect()
    assert_quantiles(actual, groups, [0.5, 0.9, 0.99])


def test_fee_quantiles_preserve_18_digit_precision(spark, source):
    amounts = (
        ["99999999999999.99"] * 5
        + ["9999999999999999.98"] * 4
        + ["9999999999999999.99"]
    )
    source_dir = source(
        billing_lines=[
            make_billing_line(n, 1, amount) for n, amount in enumerate(amounts)
        ]
    )
    (actual,) = estimates.approx_fee_quantiles(spark, source_dir).collect()
    assert [str(amount) for amount in actual[3:]] == list(dict.fromkeys(amounts))


def test_lag_quantiles(spark, tables):
    groups = query_duckdb(
        tables,
        """
        SELECT warehouse_id, strftime(bb_charge_time, '%Y%m'),
               list_sort(list(greatest(epoch_us(arrival) - epoch_us(bb_charge_time), 0) // 1000000))
        FROM billing_documents
        JOIN (SELECT order_number, min(add_time) AS arrival FROM ledger_orders GROUP BY 1)
          ON order_number = bb_refer_code
        WHERE bb_status = 'y' AND bb_charge_time IS NOT NULL AND arrival IS NOT NULL
        GROUP BY 1, 2
        """,
    )
    actual = sync.approx_sync_lag_quantiles(spark, tables).collect()
    assert_quantiles(actual, groups, [0.5, 0.95, 0.99])


def test_heavy_hitter_accounts(spark, tables):
    rows = query_duckdb(
        tables,
        "SELECT shard, account_code FROM ledger_flows WHERE account_code NOTNULL",
    )
    counts = Counter(rows)
    shard_sizes = Counter(shard for shard, _ in rows)
    actual = estimates.approx_heavy_accounts(spark, tables).collect()
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.02 * shard_sizes[key[0]]
    }
    assert {row[:2] for row in actual} >= heavy_hitters
    for shard, account, estimate, shard_size in actual:
        assert shard_size == shard_sizes[shard]
        assert (
            counts[shard, account]
            >= 0.01 * shard_size
            >= abs(estimate - counts[shard, account])
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    flows_df = spark.range(500_000, numPartitions=8).selectExpr(
        "'202001' AS shard",
        "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 110 = 1 THEN 'light' ELSE string(id) END"
        " AS account_code",
    )
    (actual,) = sketches.find_heavy_hitter_accounts(flows_df).collect()
    assert actual.account_code == "heavy"
    assert actual.estimated_rows == pytest.approx(10_000, abs=2_500)


def test_missing_order_screen_has_no_false_positives_and_high_recall(spark, tables):
    expected = query_duckdb(
        tables,
        """
        SELECT bb_id, bb_refer_code, bb_charge_time
        FROM billing_documents ANTI JOIN ledger_orders ON order_number = bb_refer_code
        WHERE bb_status = 'y' AND bb_refer_code IS NOT NULL
        """,
    )
    actual = Counter(
        map(tuple, sync.approx_missing_order_screen(spark, tables).collect())
    )
    assert actual <= Counter(expected)
    assert len(expected) - len(actual) <= max(5, 0.03 * len(expected))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    codes_df = spark.range(200_000).withColumn("code", F.format_string("K%d", "id"))
    bloom_filter = sketches.CodeBloomFilter.build(
        codes_df.filter("id < 100000"), "code"
    )
    min_id, count = (
        bloom_filter.surely_absent(codes_df, "code")
        .agg(F.min("id"), F.count("*"))
        .first()
    )
    assert min_id >= 100_000 and count >= 99_500
    assert bloom_filter.words.count() * 8 <= 100_000 * 3
