import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgercheck.plans import loading, monitors
from ledgercheck.sinks import ResultStore
from ledgercheck.sources import FileTables, SchemaError
from tests.compare import to_multiset, sorted_column_values
from tests.samples import (
    make_arrow_table,
    at,
    make_current_balance,
    make_flow,
    make_dataframe,
    make_header,
)


def test_assembles_and_reconciles_bills_from_source_tables(
    spark, source, output, published
):
    source_dir = source(ledger_flows=[make_flow(1, 10)], ledger_orders=[make_header()])
    rows_by_table = {
        "ledger_live_balances": [make_current_balance(85)],
        "ledger_bill_funds": [
            make_current_balance(100, bill_id=bill_id) for bill_id in (1, 2, 3, None)
        ],
        "ledger_bills": [
            {"bill_id": n, "examine_status": 1, "task_id": n} for n in (1, 2, None)
        ],
        "ledger_bill_tasks": [
            {"task_id": 1, "account_code": "A1", "period_end": at("2020-10-18")}
        ],
    }
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table, rows), f"{source_dir}/{table}.parquet")
    for _ in range(2):
        loading.bill_tables_assembly(spark, source_dir, output)

    assert sorted_column_values(published(loading.BALANCES), "kind") == [
        "bill",
        "current",
    ]
    unassigned_df = published(loading.UNASSIGNED_FUNDS).select("bill_id", "missing")
    assert to_multiset(unassigned_df) == to_multiset(
        [(2, "task"), (3, "bill"), (None, "bill")]
    )
    tables = loading.LoadedTables(
        ResultStore(spark, output), FileTables(spark, source_dir)
    )
    assert sorted_column_values(
        monitors.balance_reconciliation(spark, tables), "dif_amount"
    ) == [5]


def test_rejects_sources_with_incompatible_schemas(spark, tmp_path, output, published):
    flows_df = make_dataframe(spark, "ledger_flows", [make_flow(1)])
    source_dfs = {
        "narrow": flows_df.withColumn("Id", F.col("flow_id").cast("int")).drop(
            "flow_id"
        ),
        "fine": flows_df.withColumn("amount", F.col("amount").cast("decimal(12,3)")),
        "large": flows_df.withColumn("amount", F.col("amount").cast("bigint")),
        "short": flows_df.drop("shard"),
        "twice": flows_df.withColumn("Id", F.lit(2)),
    }
    for name, df in source_dfs.items():
        df.write.parquet(str(tmp_path / name))
    sources = [
        loading.MappedSource(n, str(tmp_path / n), {"Id": "flow_id"})
        for n in source_dfs
    ]

    loaded_df = loading.mapped_source_load(spark, "ledger_flows", sources, output)
    assert loaded_df.dtypes == [("source", "string"), *flows_df.dtypes]
    assert dict(published("ledger_flows_refused_sources").collect()) == {
        "fine": "ledger_flows.amount is decimal(12,3), expected decimal(18,2)",
        "large": "ledger_flows.amount is bigint, expected decimal(18,2)",
        "short": "ledger_flows.shard is missing",
        "twice": "ledger_flows has more than one column for flow_id",
    }
    with pytest.raises(SchemaError, match="no source fits"):
        loading.mapped_source_load(spark, "ledger_flows", sources[1:], output)
    assert sorted_column_values(published("ledger_flows"), "source") == ["narrow"]
