"""Flow history tables for streaming queries. Each batch reads only the subset it needs.

The tables are committed together with the query's results. Unlike the streaming state store, they
are accessed through batch joins, which pre-aggregate duplicates and hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercheck.functions.periods import format_year_month, shard_of
from ledgercheck.operators.entries import build_id_range_predicate
from ledgercheck.operators.joins import semi_join, union_by_name
from ledgercheck.scratch import materialize
from ledgercheck.sinks import ResultStore

_COMPACTION_THRESHOLD = 256


def append_new_flows(store: ResultStore, table: str, batch: DataFrame) -> DataFrame:
    """Append and return the flows not already in ``table``, which is partitioned by ``shard``.

    Only the batch's months and ID ranges are read, so file statistics let the scan skip most files.
    """
    incoming = materialize(batch.distinct())
    if not store.has(table):
        return store.replace(table, incoming, by="shard", sort_by="flow_id")
    months = [shard for (shard,) in incoming.select("shard").distinct().collect()]
    existing = store.read(table, months).filter(
        build_id_range_predicate(incoming, "flow_id")
    )
    return _append(store, table, incoming.join(existing, "flow_id", "anti"), "shard")


def append_and_get_related(
    store: ResultStore,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    time_margin: timedelta = timedelta(0),
) -> DataFrame:
    """Append new flows by event time and return them with stored flows matching the incoming keys.

    ``incoming`` must already be deduplicated. Only days within ``time_margin`` of an incoming flow
    are read. The margin must be less than one day.
    """
    event_time = F.col("add_time")
    incoming = incoming.withColumns(
        {"month": format_year_month(event_time), "day": F.to_date(event_time)}
    )
    if not store.has(table):
        return store.replace(table, incoming, by="month", sort_by="flow_id")
    candidate_days = F.array(
        F.to_date(event_time - F.lit(time_margin)),
        "day",
        F.to_date(event_time + F.lit(time_margin)),
    )
    days = [
        day
        for (day,) in incoming.select(F.explode(candidate_days)).distinct().collect()
    ]
    existing = store.read(table, map(shard_of, days)).filter(F.col("day").isin(days))
    related = materialize(semi_join(existing, incoming, keys, null_safe=True))
    return union_by_name(
        _append(store, table, incoming.join(related, "flow_id", "anti"), "month"),
        related,
    )


def _append(
    store: ResultStore, table: str, df: DataFrame, partition_by: str
) -> DataFrame:
    appended = store.append(table, df, partition_by)
    locations = store.locations(table)
    if fragmented_partitions := [
        partition
        for partition in locations
        if len(locations[partition]) > _COMPACTION_THRESHOLD
    ]:
        store.compact(table, fragmented_partitions)
    return appended
