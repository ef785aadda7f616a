"""Time ranges, ledger months and half-month settlement periods.

All sources use the same timezone-naive clock. Nothing here depends on the session time zone
or reads the current time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accounts are settled at the start of these two days of each month.
FIRST_SETTLEMENT_DAY = 4
SECOND_SETTLEMENT_DAY = 18


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a datetime or date (at midnight) to a ``timestamp_ntz`` literal for pushdown."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` to ``end``. The end instant is excluded unless ``closed``."""

    start: date
    end: date
    closed: bool = False

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day + timedelta(days=1))

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        month_start = day.replace(day=1)
        return cls(month_start, (month_start + timedelta(days=31)).replace(day=1))

    def __str__(self) -> str:
        return f"{self.start}..{'=' if self.closed else ''}{self.end}"

    def contains(self, column: str) -> Column:
        ts = F.col(column)
        end = timestamp_ntz_literal(self.end)
        return (ts >= timestamp_ntz_literal(self.start)) & (
            ts <= end if self.closed else ts < end
        )


def shard_of(day: date) -> str:
    """Return the name of the monthly ledger shard containing ``day``."""
    return f"{day.year:04}{day.month:02}"


def shards_between(start: date, end: date) -> list[str]:
    """Return the names of the monthly ledger shards from ``start`` to ``end``, inclusive."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{month // 12:04}{month % 12 + 1:02}" for month in months]


def settlement_period(run_date: date) -> Period:
    """Return the period to check: 4th to 18th on the 18th, else last month's 18th to the 4th."""
    first_settlement = run_date.replace(day=FIRST_SETTLEMENT_DAY)
    if run_date.day == SECOND_SETTLEMENT_DAY:
        return Period(first_settlement, run_date)
    prev_month_end = run_date.replace(day=1) - timedelta(days=1)
    return Period(prev_month_end.replace(day=SECOND_SETTLEMENT_DAY), first_settlement)


def format_year_month(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyyMM``, the format used for shard names."""
    return F.lpad((F.year(ts) * 100 + F.month(ts)).cast("string"), 6, "0")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (end - start).cast("bigint")


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from year 1."""
    seconds = seconds_between(timestamp_ntz_literal(date.min), ts)
    return F.call_function("div", seconds, F.lit(int(width.total_seconds())))


def settlement_start(ts: Column | str) -> Column:
    """Return the first day of the settlement period containing a timestamp."""
    day = F.to_date(ts)
    month_start = F.trunc(F.date_sub(day, FIRST_SETTLEMENT_DAY - 1), "month")
    second_settlement = F.date_add(month_start, SECOND_SETTLEMENT_DAY - 1)
    return F.when(day >= second_settlement, second_settlement).otherwise(
        F.date_add(month_start, FIRST_SETTLEMENT_DAY - 1)
    )


def settlement_end(start: Column | str) -> Column:
    """Return the exclusive end date of the settlement period that begins on ``start``."""
    return F.when(
        F.dayofmonth(start) == FIRST_SETTLEMENT_DAY,
        F.date_add(start, SECOND_SETTLEMENT_DAY - FIRST_SETTLEMENT_DAY),
    ).otherwise(F.date_add(F.last_day(start), FIRST_SETTLEMENT_DAY))
