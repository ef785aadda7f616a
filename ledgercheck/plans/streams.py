"""Streaming jobs that read from a landing directory and return their result table.

Each table's Parquet files land at or under ``<source>/<table>`` or ``<source>/<table>.parquet``.
A job processes the files added since its last run with the same output, then stops. If ``every``
sets a trigger interval, such as "1 minute", it polls for new files until the query is stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgercheck.operators import archive
from ledgercheck.plans.defaults import RUN_DATE
from ledgercheck.sinks import ResultStore, open_store
from ledgercheck.sources import open_tables
from ledgercheck.streaming import flows, unsynced
from ledgercheck.streaming.runner import read_landing_stream


def stream_ledger_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest flows exactly once into a table partitioned by month and return its control totals."""
    store = _run_stream(flows.ingest, spark, source, output, every)
    return archive.compute_landing_totals(store.read(flows.LANDED_FLOWS))


def stream_account_balances(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a running balance per account and currency."""
    return _run_stream(flows.track_balances, spark, source, output, every).read(
        flows.LIVE_BALANCES
    )


def stream_duplicate_charges(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Flag duplicate postings on arrival instead of waiting for the next daily batch."""
    return _run_stream(flows.flag_duplicates, spark, source, output, every).read(
        flows.LIVE_DUPLICATES
    )


def stream_debit_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_debits: int = 8,
    every: str | None = None,
) -> DataFrame:
    """Flag accounts with at least ``min_debits`` debits in a one-hour sliding window."""
    start = partial(flows.flag_debit_bursts, min_debits=min_debits)
    return _run_stream(start, spark, source, output, every).read(flows.DEBIT_BURSTS)


def stream_amount_mismatch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    documents_source: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the codes whose billed and posted amounts differ.

    The static billing documents table is read from ``documents_source``, defaulting to ``source``.
    """
    documents = open_tables(spark, documents_source or source)["billing_documents"]
    start = partial(flows.track_mismatches, documents=documents)
    feeds = ["billing_lines", "ledger_flows"]
    return _run_stream(start, spark, source, output, every, feeds).read(
        flows.LIVE_MISMATCHES
    )


def stream_unsynced_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    every: str | None = None,
) -> DataFrame:
    """Alert on charges with no matching ledger order within three days.

    Deadlines are evaluated against the start of ``run_date``, or wall-clock time with ``every``.
    """
    start = partial(
        unsynced.flag_unsynced, clock=datetime.now if every else lambda: run_date
    )
    feeds = ["billing_documents", "ledger_orders"]
    return _run_stream(start, spark, source, output, every, feeds).read(
        unsynced.OVERDUE_DOCUMENTS
    )


def _run_stream(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    landing: str,
    output: str | None,
    every: str | None,
    feeds: Sequence[str] = ("ledger_flows",),
) -> ResultStore:
    store = open_store(spark, output)
    streams = [read_landing_stream(spark, landing, table) for table in feeds]
    start(*streams, store=store, every=every).awaitTermination()
    return store
