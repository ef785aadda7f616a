import gzip
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgercheck.functions.periods import settlement_period
from ledgercheck.operators import balances
from ledgercheck.sources import CatalogTables, FileTables, NormalizedTables, SchemaError
from ledgercheck.sources.exports import read_exports
from tests.compare import to_multiset, explain_plan
from tests.samples import at, document, make_flow, make_dataframe, money


def test_schema_error_lists_all_violations(spark, tmp_path):
    flows_df = make_dataframe(spark, "ledger_flows", [make_flow(1)])
    invalid_df = flows_df.drop("account_code").withColumns(
        {"amount": F.lit(1.0), "shard": F.lit(202010)}
    )
    invalid_df.write.parquet(f"{tmp_path}/ledger_flows.parquet")
    with pytest.raises(SchemaError) as exc_info:
        FileTables(spark, tmp_path).several("ledger_flows")
    assert str(exc_info.value).split("; ") == [
        "ledger_flows.shard is int, expected string",
        "ledger_flows.account_code is missing",
        "ledger_flows.amount is double, expected decimal(18,2)",
    ]


def test_validates_nested_fields(spark, tmp_path):
    incomplete_reservations = F.transform(
        "reservations", lambda item: item.dropFields("is_fight")
    )
    receipts_df = make_dataframe(spark, "inbound_receipts", []).withColumn(
        "reservations", incomplete_reservations
    )
    receipts_df.write.parquet(f"{tmp_path}/inbound_receipts.parquet")
    with pytest.raises(SchemaError, match=r"reservations\[\].is_fight is missing"):
        FileTables(spark, tmp_path)["inbound_receipts"]


def test_conforms_nested_fields_to_schema_order_and_types(spark, tmp_path):
    raw_reservations = F.expr(
        "array(struct('' AS cabinet_type, 1Y AS IS_FIGHT, 'R1' AS reservation_number, 0))"
    )
    receipts_df = make_dataframe(spark, "inbound_receipts", [{}])
    receipts_df.withColumn("reservations", raw_reservations).write.parquet(
        f"{tmp_path}/inbound_receipts.parquet"
    )
    actual_df = FileTables(spark, tmp_path)["inbound_receipts"]
    assert (actual_df.dtypes, actual_df.first().reservations) == (
        receipts_df.dtypes,
        [("R1", 1, "")],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_ignores_column_case_order_and_extra_columns(spark, tmp_path, file_format):
    flows_df = make_dataframe(spark, "ledger_flows", [make_flow(1)])
    source_df = flows_df.select(
        F.lit(1).alias("extra"), *map(str.upper, reversed(flows_df.columns))
    )
    source_df.write.save(f"{tmp_path}/ledger_flows.{file_format}", file_format)
    tables = FileTables(spark, tmp_path, file_format)
    assert tables.names() == ["ledger_flows"]
    assert to_multiset(tables["ledger_flows"]) == to_multiset(flows_df)


def test_maps_source_column_names_and_widens_numeric_types(spark, tmp_path):
    flows_df = make_dataframe(spark, "ledger_flows", [make_flow(1, "2.5")])
    narrowing_casts = {
        "flow_id": F.expr("int(flow_id)"),
        "amount": F.col("amount").cast("decimal(12,1)"),
    }
    source_names = {"flow_id": "Id", "order_number": "OrderNumber"}
    source_df = flows_df.withColumns(narrowing_casts).withColumnsRenamed(source_names)
    source_df.write.parquet(f"{tmp_path}/ledger_flows.parquet")
    actual_df = FileTables(
        spark, tmp_path, renames={"ledger_flows": {"Id": "flow_id"}}
    )["ledger_flows"]
    assert (actual_df.dtypes, to_multiset(actual_df)) == (
        flows_df.dtypes,
        to_multiset(flows_df),
    )


def test_period_filter_prunes_ledger_partitions(spark, tmp_path):
    flows_df = make_dataframe(
        spark,
        "ledger_flows",
        [make_flow(1, time="2020-01-05"), make_flow(2, time="2020-11-05")],
    )
    flows_df.write.partitionBy("shard").parquet(f"{tmp_path}/ledger_flows.parquet")
    partitioned_df = FileTables(spark, tmp_path)["ledger_flows"]
    assert to_multiset(partitioned_df) == to_multiset(flows_df)
    booked_df = partitioned_df.filter(
        balances.is_booked_in(settlement_period(date(2020, 11, 18)))
    )
    assert re.search("PartitionFilters: .*202011", explain_plan(booked_df, "formatted"))


def test_reads_tables_from_catalog_database(spark):
    flows_df = make_dataframe(spark, "ledger_flows", [make_flow(1)])
    spark.sql("CREATE DATABASE extracts")
    flows_df.write.partitionBy("shard").saveAsTable("extracts.ledger_flows")
    tables = CatalogTables(spark, "extracts")
    assert tables.names() == ["ledger_flows"]
    assert to_multiset(tables["ledger_flows"]) == to_multiset(flows_df)


def test_normalizes_nested_codes_and_preserves_other_fields(spark, source):
    charge = {"wsc_code": "w1", "wsc_type": 1, "reference_code": "v1 "}
    source_dir = source(
        billing_documents=[
            document(1, "k1 ", account_codes=["a1", None], storage_charge=charge),
            document(2, None),
        ]
    )
    documents_df = NormalizedTables(FileTables(spark, source_dir))["billing_documents"]
    actual_df = documents_df.select(
        "bb_status", "bb_refer_code", "account_codes", "storage_charge"
    )
    assert actual_df.collect() == [
        ("y", "K1", ["A1", None], ("w1", 1, "V1")),
        ("y", None, None, None),
    ]


class TestMonthlyExports:
    @pytest.fixture
    def export(self, tmp_path):
        def write(name, text):
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(text.encode())

        return write

    def test_resolves_columns_by_name_and_month_by_folder(
        self, spark, tmp_path, export
    ):
        export(
            "ledger_202001/a.csv",
            "\N{BYTE ORDER MARK}AMOUNT,Extra,FLOW_ID\r\n1.50,x,1\r\n",
        )
        export("ledger_202002/a.csv", "")
        export(
            "ledger_202002/b.csv", "flow_id,add_time\n2,2020-02-03 04:05:06.000007\n"
        )
        export("notes/a.csv", "not a month")
        flows_df = read_exports(spark, tmp_path, ignore=["extra"])
        assert sorted(
            flows_df.select("flow_id", "shard", "amount", "add_time").collect()
        ) == [
            (1, "202001", money("1.5"), None),
            (2, "202002", None, at("2020-02-03 04:05:06.000007")),
        ]

    def test_accepts_column_names_without_underscores(self, spark, tmp_path, export):
        export("202001/a.csv", "FlowId,OrderNumber\n1,K1\n")
        assert read_exports(spark, tmp_path).first().order_number == "K1"

    def test_rejects_unknown_column(self, spark, tmp_path, export):
        export("202001/a.csv", "flow_id,OrderNo\n1,K1\n")
        with pytest.raises(
            SchemaError, match="a.csv: ledger_flows has no column OrderNo"
        ):
            read_exports(spark, tmp_path)

    def test_reads_mixed_headers_and_compression_within_month(
        self, spark, tmp_path, export
    ):
        export("ledger 202001/a.csv", 'flow_id,order_number\n1,"two lines\nflow_id"\n')
        (tmp_path / "ledger 202001/b.csv.gz").write_bytes(
            gzip.compress(b"FLOW_TYPE,flow_id\n0,2")
        )
        flows_df = read_exports(spark, tmp_path).select("flow_id", "flow_type")
        assert dict(flows_df.collect()) == {1: None, 2: 0}

    def test_each_record_is_read_once(self, spark, tmp_path, export, rows_read):
        export("202001/a.csv", "flow_id,amount\n" + "1,\n" * 1000)
        export("202002/a.csv", "AMOUNT,FLOW_ID\n" + "2.50,\n" * 1000)
        assert rows_read(lambda: read_exports(spark, tmp_path).collect()) == 2000

    def test_skips_hidden_and_empty_files(self, spark, tmp_path, export):
        export("202001/a+b 5%.csv", "flow_id,amount\n1,\n1,\n,2")
        export("202001/header.csv", "amount,flow_id")
        export("202001/mark.csv", "\N{BYTE ORDER MARK}")
        (tmp_path / "202001/empty.csv.gz").write_bytes(gzip.compress(b""))
        for name in (
            "_SUCCESS",
            ".draft",
            "_metadata.json",
            "_common_metadata",
            "old/a.csv",
        ):
            export(f"202001/{name}", "no export")
        flows_df = read_exports(spark, tmp_path).select("flow_id", "amount")
        assert to_multiset(flows_df) == {(1, None): 2, (None, 2): 1}

    def test_reads_long_header(self, spark, tmp_path, export):
        column_name = "单" * 3000
        export("202001/a.csv", f"{column_name},flow_id\nx,1\n")
        assert read_exports(spark, tmp_path, ignore=[column_name]).first().flow_id == 1

    def test_decompression_error_includes_file_name(self, spark, tmp_path, export):
        # Simulate a corrupt file by writing plain text with a .gz extension.
        export("202001/broken.csv.gz", "flow_id,amount\n1,1\n")
        with pytest.raises(Exception, match="broken.csv.gz"):
            read_exports(spark, tmp_path)

    def test_preserves_string_values(self, spark, tmp_path, export):
        export(
            "202001/a.csv",
            'flow_id,order_number\n1,\n2,""\n3, k \n4,"a,""b""\r\n\\单"\n',
        )
        flows_df = read_exports(spark, tmp_path).select("flow_id", "order_number")
        assert dict(flows_df.collect()) == {
            1: None,
            2: "",
            3: " k ",
            4: 'a,"b"\r\n\\单',
        }

    # These records are intentionally malformed.
    @pytest.mark.parametrize(
        "text", ["flow_id,amount\n2,x", "flow_id,amount\n2", "2,1"]
    )
    def test_malformed_file_error_includes_file_name(
        self, spark, tmp_path, export, text
    ):
        export("202001/a.csv", "flow_id,amount\n1,1\n")
        export("202001/broken.csv", text)
        with pytest.raises(Exception, match="broken.csv"):
            read_exports(spark, tmp_path).collect()

    def test_rejects_file_without_header(self, spark, tmp_path, export):
        export("202001/a.csv", "1,2.50\n")
        with pytest.raises(SchemaError, match="must name flow_id"):
            read_exports(spark, tmp_path)

    def test_rejects_path_without_month_folders(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_exports(spark, tmp_path)
