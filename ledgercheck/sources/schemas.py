"""Schema definitions and schema validation for the source tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

SOURCE_SCHEMAS = {
    "ledger_flows": """
        flow_id bigint, shard string, serial_number string, account_code string,
        customer_code string, order_number string, currency_code string, charge_type int,
        flow_type int, types_of_fee string, amount decimal(18,2), add_time timestamp_ntz
    """,
    "ledger_flow_marks": "flow_id bigint, mark string, estimate_id bigint",
    "ledger_orders": """
        order_number string, shard string, business_type string, charge_type int,
        currency_code string, add_time timestamp_ntz, order_add_time timestamp_ntz
    """,
    "ledger_balances": """
        account_code string, kind string, currency_code string, balance decimal(18,2),
        bill_id bigint, examine_status int, period_end timestamp_ntz
    """,
    "wms_orders": """
        order_id bigint, order_code string, customer_code string, warehouse_id bigint,
        order_status int, order_type int, add_time timestamp_ntz,
        operation struct<ship_time: timestamp_ntz>
    """,
    "billing_documents": """
        bb_id bigint, ds_code string, bb_status string, warehouse_id bigint,
        bb_charge_time timestamp_ntz, bb_refer_code string, bb_reference_no string,
        account_codes array<string>,
        storage_charge struct<wsc_code: string, wsc_type: int, reference_code: string>
    """,
    "billing_lines": """
        bi_id bigint, bb_id bigint, customer_code string, ft_code string,
        bi_amount decimal(18,2), create_currency_code string, currency_code string,
        bi_status int, bi_create_type int, bi_creator_id bigint, bi_verifier_id bigint,
        bi_add_time timestamp_ntz, bi_verify_time timestamp_ntz, bi_note string
    """,
    "balance_log": """
        cbl_id bigint, cbl_refer_code string, currency_code string, cbl_type int,
        cbl_value decimal(18,2), ft_code string, cbl_add_time timestamp_ntz
    """,
    "inbound_receipts": """
        receiving_code string, customer_code string, warehouse_code string, wp_code string,
        receiving_status int, receiving_type int, receiving_shipping_type int,
        container_number string, tracking_number string, first_sign_time timestamp_ntz,
        deliveried_time timestamp_ntz, shelved_time timestamp_ntz, actual_ship_mode string,
        reservations array<struct<reservation_number: string, is_fight: int, cabinet_type: string>>
    """,
    "return_orders": """
        asro_code string, order_code string, customer_code string, tracking_no string,
        sm_code string, asro_status int, asro_add_time timestamp_ntz
    """,
    "return_checks": """
        list_name string, return_number string, order_number string, tracking_number string,
        warehouse_code string, order_add_time string, customer_amount string,
        total_amount string, charged_amount string, wms_status string, ledger_status string
    """,
    "wms_products": """
        product_barcode string, customer_code string, contain_battery int,
        product_real_weight decimal(10,3), product_real_height decimal(10,2),
        product_real_width decimal(10,2), product_real_length decimal(10,2),
        inventory array<struct<
            customer_code: string, warehouse_code: string,
            pi_sellable: int, pi_reserved: int, pi_unsellable: int, pi_stocking: int
        >>
    """,
    "wms_labels": "entry_id bigint, kind string, code string, label string",
}

# Schemas of the underlying ledger tables that are combined into ledger_balances.
BILL_TABLE_SCHEMAS = {
    "ledger_live_balances": "account_code string, currency_code string, balance decimal(18,2)",
    "ledger_bill_funds": "bill_id bigint, currency_code string, balance decimal(18,2)",
    "ledger_bills": "bill_id bigint, examine_status int, task_id bigint",
    "ledger_bill_tasks": "task_id bigint, account_code string, period_end timestamp_ntz",
}

# String columns and nested fields used as join or grouping keys.
CODE_COLUMNS = frozenset("""
    account_code account_codes asro_code bb_refer_code cbl_refer_code create_currency_code
    currency_code customer_code ft_code order_code order_number product_barcode receiving_code
    reference_code reservation_number return_number tracking_no tracking_number types_of_fee
    """.split())

_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


class SchemaError(ValueError):
    """Raised when a table does not match the schema that a job expects."""


@cache
def schema_of(table: str) -> StructType:
    return StructType.fromDDL((SOURCE_SCHEMAS | BILL_TABLE_SCHEMAS)[table])


def normalize_column_name(column: str) -> str:
    """Lowercase a name and strip underscores, so ``OrderNumber`` matches ``order_number``."""
    return column.lower().replace("_", "")


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate a schema, raising a ``SchemaError`` that lists every missing or mistyped column.

    Names are compared case-insensitively, and extra columns are allowed. Numeric columns may
    have any type that widens losslessly to the declared type.
    """
    if differences := list(
        _find_schema_differences(table, schema_of(table), actual_schema)
    ):
        raise SchemaError("; ".join(differences))


def conform_to_schema(
    table: str, df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate ``df`` against a table's schema, then select and cast the declared columns in order.

    ``renames`` maps source column names to declared names. Names that differ only in case and
    underscores are matched automatically.
    """
    declared = schema_of(table)
    if df.schema == declared and not renames:
        return df
    name_mapping = {normalize_column_name(name): name for name in declared.names}
    name_mapping |= {
        normalize_column_name(raw_name): name
        for raw_name, name in (renames or {}).items()
    }
    df = df.toDF(
        *(
            name_mapping.get(normalize_column_name(raw_name), raw_name)
            for raw_name in df.columns
        )
    )
    if duplicate_cols := [
        name for name in declared.names if df.columns.count(name) > 1
    ]:
        raise SchemaError(
            f"{table} has more than one column for {', '.join(duplicate_cols)}"
        )
    check_schema(table, df.schema)
    return df.select(
        *(
            _cast_to_declared_type(
                F.col(field.name), df.schema[field.name].dataType, field.dataType
            )
            for field in declared
        )
    ).toDF(*declared.names)


def _cast_to_declared_type(
    column: Column, actual: DataType, declared: DataType
) -> Column:
    """Recursively cast a validated column to its declared type, dropping undeclared fields."""
    if actual.simpleString() == declared.simpleString():
        return column
    if isinstance(declared, ArrayType):
        types = actual.elementType, declared.elementType
        return F.transform(
            column, lambda element: _cast_to_declared_type(element, *types)
        )
    if isinstance(declared, StructType):
        types = {field.name.lower(): field.dataType for field in actual}
        fields = (
            _cast_to_declared_type(
                column[field.name], types[field.name], field.dataType
            ).alias(field.name)
            for field in declared
        )
        return F.when(column.isNotNull(), F.struct(*fields))
    return column.cast(declared)


def _is_lossless_cast(actual: DataType, declared: DataType) -> bool:
    """Return whether ``actual`` is an integer or decimal type that widens losslessly to ``declared``."""
    if type(actual) in _INTEGER_DIGITS:
        digits = _INTEGER_DIGITS[type(actual)]
        if type(declared) in _INTEGER_DIGITS:
            return digits <= _INTEGER_DIGITS[type(declared)]
        actual = DecimalType(digits, 0)
    return (
        isinstance(actual, DecimalType)
        and isinstance(declared, DecimalType)
        and 0 <= declared.scale - actual.scale <= declared.precision - actual.precision
    )


def _find_schema_differences(
    path: str, declared: DataType, actual: DataType | None
) -> Iterator[str]:
    if actual is None:
        yield f"{path} is missing"
    elif isinstance(declared, StructType) and isinstance(actual, StructType):
        types = {field.name.lower(): field.dataType for field in actual}
        for field in declared:
            yield from _find_schema_differences(
                f"{path}.{field.name}", field.dataType, types.get(field.name)
            )
    elif isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_differences(
            f"{path}[]", declared.elementType, actual.elementType
        )
    elif declared != actual and not _is_lossless_cast(actual, declared):
        yield f"{path} is {actual.simpleString()}, expected {declared.simpleString()}"
