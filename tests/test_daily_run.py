from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgercheck.plans import daily_run, monitors, sql
from ledgercheck.plans.defaults import RUN_DATE
from ledgercheck.sinks import ResultStore
from ledgercheck.sources import FileTables, SchemaError
from tests.compare import query_duckdb
from tests.samples import make_arrow_table


def test_interrupted_run_resumes_unfinished_monitors(spark, extract, store, output):
    daily_run.run_monitors(FileTables(spark, extract), store, RUN_DATE, stop_after=2)
    assert store.tables() == ["balance_reconciliation", "order_amount_mismatch"]

    summary = daily_run.daily_monitor_run(spark, extract, output).collect()
    expected_counts = [
        len(query_duckdb(extract, sql.get_sql_statements()[row.job])) for row in summary
    ]
    assert [row.row_count for row in summary] == expected_counts
    assert {row.job: row.dtdate for row in summary} == {
        "balance_reconciliation": date(2020, 11, 4),
        "order_amount_mismatch": date(2020, 11, 2),
        "orders_not_in_ledger": date(2020, 11, 1),
        "duplicate_charges": date(2020, 11, 4),
    }
    for table in store.tables():
        assert ResultStore(spark, output).locations(table) == store.locations(table)


def test_failed_monitor_is_reported_and_preserves_previous_results(
    spark, messy, source, output
):
    previous_count = monitors.balance_reconciliation(spark, messy, output).count()
    invalid_source_dir = source()
    table_without_balance = make_arrow_table("ledger_balances", []).drop_columns(
        "balance"
    )
    pq.write_table(
        table_without_balance, f"{invalid_source_dir}/ledger_balances.parquet"
    )

    with pytest.raises(ExceptionGroup) as exc_info:
        daily_run.daily_monitor_run(spark, invalid_source_dir, output)

    store = ResultStore(spark, output)
    assert exc_info.group_contains(SchemaError, match="balance is missing")
    assert daily_run.status(store, monitors.BALANCES, RUN_DATE) == "failed: SchemaError"
    assert daily_run.get_unfinished_monitors(store, RUN_DATE) == [monitors.BALANCES]
    assert store.read("balance_reconciliation").count() == previous_count > 0
