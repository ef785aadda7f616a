"""Verify that full-history checks scale task count with row count without changing results."""

import pytest
from pyspark.sql import functions as F

from ledgercheck.jobs import JOBS
from ledgercheck.operators import portions
from ledgercheck.sources import FileTables
from tests.compare import to_multiset
from tests.samples import document, make_flow, make_billing_line, money


@pytest.fixture
def widest_stage(spark, request):
    """Yield a function that returns the maximum task count of any stage in this test so far."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_max_task_count() -> int:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    "job",
    [
        "tiered_fee_matching",
        "fee_line_difference",
        "three_way_reconciliation",
        "customer_discrepancy_ranking",
        "settlement_adjustment_journal",
    ],
)
def test_task_count_scales_with_row_count(spark, messy, monkeypatch, widest_stage, job):
    baseline_rows = to_multiset(JOBS[job](spark, messy))
    line_count = FileTables(spark, messy)["billing_lines"].count()
    monkeypatch.setattr(portions, "ROWS_PER_TASK", line_count // 12)
    assert to_multiset(JOBS[job](spark, messy)) == baseline_rows
    assert widest_stage() >= 12


@pytest.mark.parametrize("crowded_key", [7, None])
def test_hot_key_duplicates_are_spread_across_partitions(
    spark, monkeypatch, crowded_key
):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 500)
    key = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(crowded_key)
    df = spark.range(10_000, numPartitions=10).select(key.alias("key"))
    partitioned_df = portions.apply_with_skew_handling(
        df, "key", lambda subset_df: subset_df
    )
    assert to_multiset(partitioned_df) == to_multiset(df)
    assert (
        partitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 500
    )


@pytest.mark.parametrize("large_group", [-1, None])
def test_only_oversized_groups_are_split_across_partitions(
    spark, monkeypatch, large_group
):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 1000)
    group_key = F.when(F.col("id") < 6500, F.col("id") % 1000).otherwise(large_group)
    df = spark.range(10_000, numPartitions=1).withColumn("group", group_key)
    partitioned_df = portions.apply_with_skew_handling(
        df, "id", lambda subset_df: subset_df, group="group"
    )
    assert to_multiset(partitioned_df) == to_multiset(df)
    partition_ids_df = partitioned_df.select(
        "group", F.spark_partition_id().alias("task")
    )
    assert max(to_multiset(partition_ids_df.select("task")).values()) <= 1000
    split_groups_df = (
        partition_ids_df.distinct().groupBy("group").count().filter("count > 1")
    )
    assert to_multiset(split_groups_df.select("group")) == {(large_group,): 1}


def make_balance_log_entry(cbl_id, value="1", code="K1", **overrides):
    entry = {"cbl_id": cbl_id, "cbl_refer_code": code, "cbl_value": money(value)}
    return entry | {"currency_code": "USD", "cbl_type": 2} | overrides


def test_reconciliation_shuffles_each_entry_once_then_aggregates(
    spark, source, monkeypatch, stages_of
):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 200)
    source_dir = source(
        billing_documents=[document(1)],
        billing_lines=[make_billing_line(1, 1)],
        ledger_flows=[make_flow(n, order_number=f"K{n % 200}") for n in range(2000)],
        balance_log=[
            make_balance_log_entry(n, code=f"K{n % 200}") for n in range(2000)
        ],
    )
    stages = stages_of(JOBS["three_way_reconciliation"](spark, source_dir).collect)
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 2 * (2000 + 200) + 1


@pytest.mark.parametrize("rows_per_task", [1000, 10])
def test_reconciliation_handles_nulls_and_duplicate_ids(
    spark, source, monkeypatch, rows_per_task
):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", rows_per_task)
    duplicates = [(1, 1, "K1")] * 20 + [(2, 2, "K2"), (None, 3, "")] * 2
    entries = [*duplicates, (1, 10, "K1"), (2, 20, "K3"), (3, None, "K3"), (4, 4, None)]
    source_dir = source(
        billing_documents=[document(1, "K2"), document(2, None)],
        billing_lines=[
            make_billing_line(1, 1, 2),
            make_billing_line(2, 1, None),
            make_billing_line(3, 2),
            make_billing_line(4, None),
        ],
        balance_log=[
            *(make_balance_log_entry(*entry) for entry in entries),
            make_balance_log_entry(5, currency_code=None),
        ],
        ledger_flows=[
            make_flow(flow_id, amount, order_number=code)
            for flow_id, amount, code in entries
        ],
    )
    assert sorted(JOBS["three_way_reconciliation"](spark, source_dir).collect()) == [
        ("", "USD", 0, 3, 3, "billed"),
        ("K1", "USD", 0, 11, 11, "billed"),
        ("K3", "USD", 0, 20, 20, "billed"),
    ]
