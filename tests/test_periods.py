from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgercheck.functions import periods
from ledgercheck.functions.periods import Period
from tests.samples import at


def create_timestamp_df(spark, *timestamps):
    return spark.range(1).select(
        F.explode(F.lit(list(timestamps)).cast("array<timestamp_ntz>"))
    )


@pytest.mark.parametrize(
    ("run_date", "start", "end"),
    [
        ("2020-11-01", "2020-10-18", "2020-11-04"),
        ("2020-11-04", "2020-10-18", "2020-11-04"),
        ("2020-11-17", "2020-10-18", "2020-11-04"),
        ("2020-11-18", "2020-11-04", "2020-11-18"),
        ("2020-10-31", "2020-09-18", "2020-10-04"),
        ("2020-03-01", "2020-02-18", "2020-03-04"),
        ("2021-03-01", "2021-02-18", "2021-03-04"),
        ("2021-01-04", "2020-12-18", "2021-01-04"),
    ],
)
def test_settlement_period_for_run_date(run_date, start, end):
    assert (
        str(periods.settlement_period(date.fromisoformat(run_date)))
        == f"{start}..{end}"
    )


def test_shards_between_spans_year_boundary():
    shards = periods.shards_between(date(2019, 12, 31), date(2020, 2, 1))
    assert shards == ["201912", "202001", "202002"]


@pytest.mark.parametrize(
    ("day", "days"), [(date(2020, 2, 29), 29), (date(2020, 12, 1), 31)]
)
def test_month_period_ends_at_start_of_next_month(day, days):
    month = Period.month(day)
    assert (month.start.day, month.end - month.start) == (1, timedelta(days=days))


@pytest.mark.parametrize(("closed", "expected"), [(False, 1), (True, 2)])
def test_period_end_is_inclusive_only_when_closed(spark, closed, expected):
    period = Period(date(2020, 1, 1), date(2020, 1, 31), closed)
    df = create_timestamp_df(
        spark, "2019-12-31 23:59:59", "2020-01-01", "2020-01-31", "2020-01-31 00:00:01"
    )
    assert df.filter(period.contains("col")).count() == expected


def test_settlement_period_bounds_for_timestamps(spark):
    start = periods.settlement_start("col")
    df = create_timestamp_df(spark, "2020-01-03 23:59:59", "2020-01-04", "2020-02-18")
    assert df.select(start, periods.settlement_end(start)).collect() == [
        (date(2019, 12, 18), date(2020, 1, 4)),
        (date(2020, 1, 4), date(2020, 1, 18)),
        (date(2020, 2, 18), date(2020, 3, 4)),
    ]


def test_durations_ignore_session_timezone_dst_transition(spark):
    start = periods.timestamp_ntz_literal(at("2020-10-03 23:00"))
    df = create_timestamp_df(spark, "2020-10-04 00:30:00.9", "2020-10-04 02:00")
    seconds_df = df.select(periods.seconds_between(start, F.col("col")))
    assert seconds_df.collect() == [(5400,), (10800,)]
