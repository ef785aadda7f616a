"""Jobs that load the ledger into output tables and keep those tables in sync."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha1
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.functions.periods import Period, shard_of
from ledgercheck.operators import archive, watch_list
from ledgercheck.operators.joins import union_by_name
from ledgercheck.plans.defaults import EXTRACT_PERIOD, HEADER_DELIVERY_STARTS
from ledgercheck.scratch import materialize
from ledgercheck.sinks import ResultStore, catalog, open_store
from ledgercheck.sources import Source, open_tables
from ledgercheck.sources.exports import read_exports

ARCHIVE = "ledger_archive"
ARCHIVE_CHANGES = "ledger_archive_changes"
IMPORTED_FLOWS = "imported_flows"
CURRENT_ORDERS = "current_ledger_orders"

_ARCHIVE_NAME_KEY = "ledger_archive/catalog_name"
_UNFINISHED_RUN_KEY = "current_ledger_orders/unfinished_run"


def ledger_range_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    period: Period = EXTRACT_PERIOD,
) -> DataFrame:
    """Extract a period's open flows from the shard of its start month into a staging table."""
    flows = open_tables(spark, source)["ledger_flows"]
    extract = watch_list.get_flows_in_range(flows, shard_of(period.start), period)
    return open_store(spark, output).replace("ledger_range_extract", extract)


def ledger_month_archive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    name: str | None = None,
) -> DataFrame:
    """Archive deduplicated ledger flows, partitioned by month, and return the control totals.

    The latest month keeps receiving rows during a long initial load, so it is reloaded at the end.
    The archive is registered in the catalog as ``name``, derived from its location by default.
    """
    flows = open_tables(spark, source)["ledger_flows"]
    store = open_store(spark, output)
    store.replace(ARCHIVE, flows.distinct(), by="shard", sort_by="flow_id")
    if shards := store.locations(ARCHIVE):
        reload_month(store, open_tables(spark, source)["ledger_flows"], max(shards))
    name = name or f"{ARCHIVE}_{sha1(store.folder.location.encode()).hexdigest()[:8]}"
    catalog.register_table(store, ARCHIVE, "shard", name)
    store.set_note(_ARCHIVE_NAME_KEY, name)
    return archive.compute_control_totals(spark.table(name))


def reload_month(store: ResultStore, flows: DataFrame, shard: str) -> None:
    """Overwrite one monthly partition of the archive, leaving the others unchanged."""
    month_flows = flows.filter(F.col("shard") == shard).distinct()
    store.replace_partitions(ARCHIVE, month_flows, "shard", [shard])


def ledger_archive_refresh(
    spark: SparkSession, source: Source, output: str, *, months_per_step: int = 6
) -> DataFrame:
    """Sync an existing archive with the live ledger and return the change log."""
    live_flows = open_tables(spark, source)["ledger_flows"]
    return refresh_archive(ResultStore(spark, output), live_flows, months_per_step)


def refresh_archive(
    store: ResultStore, live_flows: DataFrame, months_per_step: int = 6
) -> DataFrame:
    """Apply inserts, updates and deletes so that the archive matches ``live_flows``.

    Only changed monthly partitions are rewritten. Each batch of partitions is committed atomically
    with its change log entries. On restart, committed partitions have no diff and are skipped.
    """
    changes = materialize(archive.diff_flows(store.read(ARCHIVE), live_flows))
    changed_shards = changes.select(
        F.explode(F.array_compact(F.array("old.shard", "new.shard")))
    )
    months = sorted(shard for (shard,) in changed_shards.distinct().collect())
    for shards in batched(months, months_per_step):
        deletes = changes.filter(F.col("old.shard").isin(*shards))
        inserts = changes.filter(F.col("new.shard").isin(*shards)).select("new.*")
        unchanged = store.read(ARCHIVE, shards).join(deletes, "flow_id", "anti")
        change_log = archive.build_change_log(changes).filter(
            F.col("shard").isin(*shards)
        )
        with store.transaction():
            store.replace_partitions(
                ARCHIVE, union_by_name(unchanged, inserts), "shard", shards
            )
            store.append(ARCHIVE_CHANGES, change_log)
    if name := store.note(_ARCHIVE_NAME_KEY):
        catalog.register_table(store, ARCHIVE, "shard", name)
    return archive.build_change_log(changes)


def ledger_shard_file_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Load a directory of monthly CSV exports into a typed table, overwriting only those months.

    A column outside the table's schema fails the load unless it is listed in ``ignore``.
    """
    flows = read_exports(spark, source, ignore=ignore)
    return open_store(spark, output).replace_partitions(IMPORTED_FLOWS, flows, "shard")


def ledger_order_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    delivery_starts: Sequence[str] = HEADER_DELIVERY_STARTS,
) -> DataFrame:
    """Upsert order headers in batches, keeping the latest record for each ledger order.

    ``delivery_starts`` splits the monthly shards into batches. A resumed run skips batches it has
    already merged. Historical months can also change, so each new run merges every batch.
    """
    headers = open_tables(spark, source)["ledger_orders"]
    store = open_store(spark, output)
    shard = F.col("shard")
    for start, end in pairwise(["", *delivery_starts, None]):
        batch = headers.filter(
            (shard >= start) & (shard < end) if end else shard >= start
        )
        merged_ranges = store.note(_UNFINISHED_RUN_KEY, [])
        if [start, end] not in merged_ranges:
            with store.transaction():
                merge_headers(store, batch)
                store.set_note(
                    _UNFINISHED_RUN_KEY, [*merged_ranges, [start, end]] if end else None
                )
    return store.read(CURRENT_ORDERS)


def merge_headers(store: ResultStore, headers: DataFrame) -> None:
    """Upsert a batch of headers into the current orders table.

    Only new or changed orders are written, so merging the same batch again writes no rows.
    """
    upserts = archive.get_latest_orders(headers)
    if store.has(CURRENT_ORDERS):
        upserts = archive.compute_order_upserts(store.read(CURRENT_ORDERS), upserts)
    store.upsert(CURRENT_ORDERS, upserts, ["order_number"])
