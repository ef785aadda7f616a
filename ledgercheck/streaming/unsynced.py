"""Streaming detection of charges that have no ledger header by their deadline.

A stream-stream join would pair every charge with every header of the same code. Instead, event
time is split into buckets as long as a charge's matching window, and the state holds only the
earliest and latest header time per code and bucket. A window covers the end of one bucket and the
start of the next, so those two timestamps determine whether any header falls within it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import timestamp_ntz_literal, time_bucket
from ledgercheck.operators.joins import lookup, union_by_name
from ledgercheck.operators.sync import filter_expected_documents
from ledgercheck.scratch import materialize
from ledgercheck.sinks import ResultStore
from ledgercheck.streaming.runner import start, read_heartbeat_stream

OVERDUE_DOCUMENTS = "overdue_documents"
PENDING_DOCUMENTS = "pending_documents"

# A header matches from MAX_EARLY_ARRIVAL before the charge time until GRACE_PERIOD after it.
MAX_EARLY_ARRIVAL = timedelta(hours=240)
GRACE_PERIOD = timedelta(hours=72)

_CHARGE_COLUMNS = ("bb_id", "bb_refer_code", "bb_charge_time", "deadline")


def flag_unsynced(
    documents: DataFrame,
    headers: DataFrame,
    store: ResultStore,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Flag charges with no matching header whose deadline has passed according to ``clock``.

    The clock is read on every trigger, even when both sources are idle. Charges that are not yet
    due are stored in a separate pending table. An alert is retracted when a late-arriving header
    has an event time within the matching window.
    """
    charges = (
        filter_expected_documents(documents)
        .withColumn("deadline", F.col("bb_charge_time") + F.lit(GRACE_PERIOD))
        .select(*_CHARGE_COLUMNS)
    )
    header_events = headers.filter(all_not_null("order_number", "add_time")).select(
        F.col("order_number").alias("bb_refer_code"),
        _join_bucket(F.col("add_time")).alias("span"),
        "add_time",
    )
    # A new charge updates both of its buckets, so their header times are emitted in the same batch.
    buckets = (
        union_by_name(header_events, _explode_join_buckets(charges))
        .groupBy("bb_refer_code", "span")
        .agg(
            F.min("add_time").alias("first_time"), F.max("add_time").alias("last_time")
        )
    )

    def process_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        new_charges = batch.filter(all_not_null("bb_id")).select(*_CHARGE_COLUMNS)
        updated_buckets = batch.filter(all_not_null("first_time")).select(
            *buckets.columns
        )
        _evaluate_charges(store, new_charges, updated_buckets, clock())

    updates = union_by_name(
        charges, buckets, read_heartbeat_stream(documents.sparkSession)
    )
    return start(OVERDUE_DOCUMENTS, updates, store, process_batch, every)


def _evaluate_charges(
    store: ResultStore, charges: DataFrame, buckets: DataFrame, now: datetime
) -> None:
    """Update the sync status of new and pending charges, and of alerts whose code has a header."""
    synced = F.col("synced")
    alerted = F.col("alerted")
    overdue = F.col("deadline") < timestamp_ntz_literal(now)
    candidates = charges.withColumn("alerted", F.lit(False))
    if store.has(PENDING_DOCUMENTS):
        pending = store.read(PENDING_DOCUMENTS)
        if union_by_name(charges, buckets, pending.filter(overdue)).isEmpty():
            return
        alerts = store.read_keys(OVERDUE_DOCUMENTS, buckets, "bb_refer_code")
        candidates = union_by_name(
            candidates,
            pending.withColumn("alerted", F.lit(False)),
            alerts.withColumn("alerted", F.lit(True)),
        )
    in_window = (F.col("last_time") >= _window_start()) & (
        F.col("first_time") <= F.col("deadline")
    )
    statuses = materialize(
        lookup(_explode_join_buckets(candidates), buckets, ["bb_refer_code", "span"])
        .groupBy(*candidates.columns)
        .agg((F.count_if(in_window) > 0).alias("synced"))
    )
    store.replace(
        PENDING_DOCUMENTS,
        statuses.filter(~alerted & ~overdue & ~synced).select(*_CHARGE_COLUMNS),
    )
    changes = statuses.filter((alerted & synced) | (~alerted & overdue & ~synced)).drop(
        "alerted"
    )
    store.upsert(
        OVERDUE_DOCUMENTS, changes, ["bb_refer_code", "bb_id"], remove="synced"
    )


def _join_bucket(event_time: Column) -> Column:
    return time_bucket(event_time, MAX_EARLY_ARRIVAL + GRACE_PERIOD)


def _window_start() -> Column:
    return F.col("bb_charge_time") - F.lit(MAX_EARLY_ARRIVAL)


def _explode_join_buckets(charges: DataFrame) -> DataFrame:
    first_bucket = _join_bucket(_window_start())
    return charges.withColumn(
        "span", F.explode(F.array(first_bucket, first_bucket + 1))
    )
