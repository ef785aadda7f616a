"""Jobs that maintain the watch list of aged, unsettled flows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgercheck.functions.periods import Period
from ledgercheck.operators import watch_list
from ledgercheck.plans.defaults import (
    FIRST_WATCH_RUN,
    LAST_WATCH_RUN,
    WATCH_SEED_PERIOD,
)
from ledgercheck.scratch import materialize
from ledgercheck.sinks import ResultStore, open_store
from ledgercheck.sources import Source, Tables, open_tables

WATCH_LIST = "watch_list"
_LAST_RUN_KEY = "watch_list/last_run"
_SEEDED_UNTIL_KEY = "watch_list/seeded_until"


def watch_list_seed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    period: Period = WATCH_SEED_PERIOD,
    live_orders_only: bool = True,
) -> DataFrame:
    """Reinitialize the watch list with a period's unsettled flows for orders that still exist."""
    store = open_store(spark, output)
    _seed(open_tables(spark, source), store, period, live_orders_only)
    return store.read(WATCH_LIST)


def watch_list_roll(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = FIRST_WATCH_RUN,
    seed_period: Period = WATCH_SEED_PERIOD,
    match_shard: bool = True,
) -> DataFrame:
    """Remove settled flows from the watch list and add flows that have just turned 90 days old.

    Seeds the list first if it does not exist. Rerunning an already processed date is a no-op.
    """
    return watch_list_catch_up(
        spark,
        source,
        output,
        run_date=run_date,
        first_run=run_date,
        seed_period=seed_period,
        match_shard=match_shard,
    )


def watch_list_catch_up(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = LAST_WATCH_RUN,
    first_run: date = FIRST_WATCH_RUN,
    seed_period: Period = WATCH_SEED_PERIOD,
    match_shard: bool = True,
) -> DataFrame:
    """Backfill all missing daily watch list runs up to and including ``run_date``.

    Each day's list is committed atomically with its run date, so a restart resumes after the
    last committed run. To avoid gaps, a new list is seeded at least up to the flow date that
    ``first_run`` adds, and a list seeded up to an earlier date resumes from that date.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, output)
    first_aged_date = watch_list.newly_old_day(first_run)
    if not store.has(WATCH_LIST):
        _seed(
            tables,
            store,
            replace(seed_period, end=max(seed_period.end, first_aged_date)),
        )
    if last_run_date := last_run(store):
        first_run = last_run_date + timedelta(days=1)
    elif seeded_until := store.note(_SEEDED_UNTIL_KEY):
        first_run -= max(
            first_aged_date - date.fromisoformat(seeded_until), timedelta(0)
        )
    pending_dates = [
        first_run + timedelta(days=offset)
        for offset in range((run_date - first_run).days + 1)
    ]

    flows_df = tables["ledger_flows"]
    if len(pending_dates) > 1:
        aged_period = Period(
            *map(watch_list.newly_old_day, (first_run, run_date + timedelta(days=1)))
        )
        flows_df = materialize(
            watch_list.get_candidate_flows(
                store.read(WATCH_LIST), flows_df, aged_period
            )
        )
    for pending_date in pending_dates:
        current_df = store.read(WATCH_LIST)
        aged_date = watch_list.newly_old_day(pending_date)
        updated_df = watch_list.roll_watch_list(
            current_df, flows_df, aged_date, match_shard=match_shard
        )
        _publish(store, updated_df, pending_date)
    return store.read(WATCH_LIST)


def last_run(store: ResultStore) -> date | None:
    """Return the last run date applied to the stored watch list, if any."""
    iso_date = store.note(_LAST_RUN_KEY)
    return date.fromisoformat(iso_date) if iso_date else None


def _seed(
    tables: Tables, store: ResultStore, period: Period, live_orders_only: bool = True
) -> None:
    source_dfs = tables.several("ledger_flows", "wms_orders")
    seed_df = watch_list.seed_watch_list(
        *source_dfs, period, live_orders_only=live_orders_only
    )
    with store.transaction():
        _publish(store, seed_df, None)
        store.set_note(_SEEDED_UNTIL_KEY, period.end.isoformat())


def _publish(
    store: ResultStore, watch_list_df: DataFrame, run_date: date | None
) -> None:
    with store.transaction():
        store.replace(WATCH_LIST, watch_list_df)
        store.set_note(_LAST_RUN_KEY, run_date and run_date.isoformat())
