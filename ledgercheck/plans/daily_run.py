"""A single, resumable entry point for the four daily monitors."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.operators.joins import union_by_name
from ledgercheck.plans import monitors
from ledgercheck.plans.defaults import RUN_DATE
from ledgercheck.plans.monitors import Monitor
from ledgercheck.sinks import ResultStore, open_store
from ledgercheck.sources import Source, Tables, open_tables

logger = logging.getLogger(__name__)

DAILY_MONITORS = (
    monitors.BALANCES,
    monitors.SHIPPED_AMOUNTS,
    monitors.UNSYNCED_ORDERS,
    monitors.DUPLICATES,
)
FINISHED = "finished"


def daily_monitor_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the day's unfinished monitors and return the finding counts for all four."""
    store = open_store(spark, output)
    run_monitors(open_tables(spark, source), store, run_date)
    return union_by_name(
        *(_count_findings(store, monitor, run_date) for monitor in DAILY_MONITORS)
    )


def run_monitors(
    tables: Tables, store: ResultStore, run_date: date, stop_after: int | None = None
) -> None:
    """Run the unfinished monitors, stopping early if the first ``stop_after`` all succeed.

    A monitor's findings and "finished" status are committed atomically. A failed monitor keeps
    its previous findings and does not block the others; all failures are raised at the end.
    """
    failures = []
    for num_attempted, monitor in enumerate(
        get_unfinished_monitors(store, run_date), start=1
    ):
        try:
            with store.transaction():
                monitor.run(tables, store, run_date)
                store.set_note(_record(monitor, run_date), FINISHED)
        except Exception as error:
            logger.exception("%s failed for %s", monitor.table, run_date)
            store.set_note(
                _record(monitor, run_date), f"failed: {type(error).__name__}"
            )
            error.add_note(f"in monitor {monitor.table}")
            failures.append(error)
        if num_attempted == stop_after and not failures:
            return
    if failures:
        raise ExceptionGroup(f"monitors failed for {run_date}", failures)


def status(store: ResultStore, monitor: Monitor, run_date: date) -> str | None:
    """Return the status of a monitor's latest attempt for a run date, or None if it has not run."""
    return store.note(_record(monitor, run_date))


def get_unfinished_monitors(store: ResultStore, run_date: date) -> list[Monitor]:
    return [
        monitor
        for monitor in DAILY_MONITORS
        if status(store, monitor, run_date) != FINISHED
    ]


def _record(monitor: Monitor, run_date: date) -> str:
    return f"daily_run/{run_date}/{monitor.table}"


def _count_findings(store: ResultStore, monitor: Monitor, run_date: date) -> DataFrame:
    partition_date = monitor.dtdate(run_date)
    return store.read(monitor.table, [partition_date]).agg(
        F.lit(monitor.table).alias("job"),
        F.lit(partition_date).alias("dtdate"),
        F.count("*").alias("row_count"),
    )
