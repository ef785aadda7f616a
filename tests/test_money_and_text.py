from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgercheck.functions import money, text
from tests.samples import at


def apply_column_function(spark, column_fn, values):
    df = spark.range(1).select(F.explode(F.lit(list(values))))
    return [row[0] for row in df.select(column_fn(F.col("col"))).collect()]


@pytest.mark.parametrize(
    ("amount", "shares"),
    [
        ("1.00", ["0.34", "0.33", "0.33"]),
        ("-0.02", ["-0.01", "-0.01", "0"]),
        ("0", ["0", "0", "0"]),
        ("9" * 26 + ".98", ["3" * 26 + ".33", "3" * 26 + ".33", "3" * 26 + ".32"]),
    ],
)
def test_allocate_evenly_assigns_remainder_to_first_shares(spark, amount, shares):
    def allocate_share(position):
        return money.allocate_evenly(
            F.lit(amount).cast(money.TOTAL), F.lit(3).cast("long"), position
        )

    assert apply_column_function(spark, allocate_share, [1, 2, 3]) == list(
        map(Decimal, shares)
    )


def test_parse_amount_returns_exact_decimal_or_null(spark):
    valid_cases = {"3.1": "3.10", "-0.05": "-0.05", "007": "7", "9" * 16: "9" * 16}
    invalid_inputs = [
        "3,10",
        "$3",
        "1.234",
        ".5",
        "5.",
        "+1",
        "1e3",
        "４",
        "5\n",
        "",
        "9" * 17,
    ]
    assert apply_column_function(spark, text.parse_amount, valid_cases) == list(
        map(Decimal, valid_cases.values())
    )
    assert set(apply_column_function(spark, text.parse_amount, invalid_inputs)) == {
        None
    }


def test_parse_time_requires_valid_timestamp_in_supported_format(spark):
    valid_cases = {
        "2020/02/29": "2020-02-29",
        "2020-10-04 00:30:00": "2020-10-04 00:30",
    }
    invalid_inputs = [
        "2019-02-29",
        "2020-13-01",
        "2100-01-01",
        "2020-1-5",
        "2020-01-05 23:59:60",
    ]
    assert apply_column_function(spark, text.parse_time, valid_cases) == list(
        map(at, valid_cases.values())
    )
    assert set(apply_column_function(spark, text.parse_time, invalid_inputs)) == {None}


def test_code_normalization_changes_only_ascii_case_and_trailing_spaces(spark):
    assert apply_column_function(spark, text.normal_code, [" k1  ", "éß\t"]) == [
        " K1",
        "éß\t",
    ]
