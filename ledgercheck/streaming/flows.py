"""Streaming queries over ledger flows. Each maintains one table in the result store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgercheck import codes
from ledgercheck.functions.money import TOTAL, balance_change, total
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.operators.duplicates import POSTING_DEDUP_KEY
from ledgercheck.operators.entries import (
    ACCOUNT_KEY,
    is_money_movement,
    build_id_range_predicate,
    get_posted_fees,
    filter_valid_documents,
)
from ledgercheck.operators.joins import semi_join, union_by_name
from ledgercheck.scratch import materialize
from ledgercheck.sinks import ResultStore
from ledgercheck.streaming.history import append_new_flows, append_and_get_related
from ledgercheck.streaming.runner import read_once, start

LANDED_FLOWS = "landed_flows"
LIVE_BALANCES = "live_balances"
LIVE_DUPLICATES = "live_duplicates"
LIVE_MISMATCHES = "live_mismatches"
DEBIT_BURSTS = "debit_bursts"

_CODE_TOTALS = "live_code_totals"


def ingest(
    flows: DataFrame, store: ResultStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate flows and append them to a table partitioned by month."""

    def append_batch(batch: DataFrame) -> None:
        append_new_flows(store, LANDED_FLOWS, batch)

    return start(LANDED_FLOWS, flows, store, append_batch, every)


def track_balances(
    flows: DataFrame, store: ResultStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the balance, flow count and latest event time per account and currency."""
    movements = flows.filter(is_money_movement() & all_not_null(*ACCOUNT_KEY)).select(
        "flow_id",
        "shard",
        *ACCOUNT_KEY,
        balance_change().alias("balance"),
        F.col("add_time").alias("last_time"),
    )

    def upsert_batch(batch: DataFrame) -> None:
        subtotals = append_new_flows(store, f"{LIVE_BALANCES}_flows", batch).withColumn(
            "flow_count", F.lit(1)
        )
        if store.has(LIVE_BALANCES):
            subtotals = union_by_name(
                subtotals, store.read_keys(LIVE_BALANCES, subtotals, "account_code")
            )
        balances = subtotals.groupBy(*ACCOUNT_KEY).agg(
            total("balance").alias("balance"),
            F.sum("flow_count").alias("flow_count"),
            F.max("last_time").alias("last_time"),
        )
        store.upsert(LIVE_BALANCES, balances, ACCOUNT_KEY)

    return start(LIVE_BALANCES, movements, store, upsert_batch, every)


def flag_duplicates(
    flows: DataFrame, store: ResultStore, every: str | None = None
) -> StreamingQuery:
    """Flag duplicate postings, i.e. those recorded under more than one flow ID."""

    def upsert_batch(batch: DataFrame) -> None:
        incoming = materialize(batch.distinct())
        postings = (
            append_and_get_related(
                store, f"{LIVE_DUPLICATES}_flows", incoming, POSTING_DEDUP_KEY
            )
            .groupBy(*POSTING_DEDUP_KEY)
            .agg(
                F.count("*").alias("repeat_cnt"),
                F.min("flow_id").alias("first_id"),
                F.max("flow_id").alias("last_id"),
            )
        )
        store.upsert(
            LIVE_DUPLICATES, postings.filter(F.col("repeat_cnt") > 1), POSTING_DEDUP_KEY
        )

    timestamped_flows = flows.filter(all_not_null("add_time")).select(
        "flow_id", *POSTING_DEDUP_KEY
    )
    return start(LIVE_DUPLICATES, timestamped_flows, store, upsert_batch, every)


def flag_debit_bursts(
    flows: DataFrame, store: ResultStore, every: str | None = None, min_debits: int = 8
) -> StreamingQuery:
    """Flag windows (1 hour, 15-minute slide) where an account has ``min_debits`` or more debits."""
    key = [*ACCOUNT_KEY, "window_start"]
    columns = [*ACCOUNT_KEY, "amount", "add_time"]

    def assign_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start", F.window("add_time", "1 hour", "15 minutes").start
        )

    def upsert_batch(batch: DataFrame) -> None:
        incoming = materialize(batch.distinct())
        related_debits = append_and_get_related(
            store, f"{DEBIT_BURSTS}_flows", incoming, ACCOUNT_KEY, timedelta(hours=1)
        )
        bursts = (
            assign_windows(related_debits)
            .groupBy(*key)
            .agg(
                F.count("*").alias("debit_count"), total("amount").alias("debit_amount")
            )
            .filter(F.col("debit_count") >= min_debits)
        )
        store.upsert(
            DEBIT_BURSTS, semi_join(bursts, assign_windows(incoming), key), key
        )

    debits = flows.filter((F.col("flow_type") == codes.DEBIT) & all_not_null(*columns))
    return start(
        DEBIT_BURSTS, debits.select("flow_id", *columns), store, upsert_batch, every
    )


def track_mismatches(
    lines: DataFrame,
    flows: DataFrame,
    documents: DataFrame,
    store: ResultStore,
    every: str | None = None,
) -> StreamingQuery:
    """Track codes whose billed and posted totals differ, removing them once they reconcile.

    ``lines`` and ``flows`` are streams. ``documents`` is a static table, of which each batch
    reads only the relevant ID ranges.
    """
    key = ["code", "currency"]
    amounts = lines.filter(
        all_not_null("bb_id", "create_currency_code", "bi_amount")
    ).select(
        "bb_id",
        F.col("create_currency_code").alias("currency"),
        F.col("bi_amount").alias("billed"),
    )
    postings = get_posted_fees(flows, "shard").filter(all_not_null("currency"))
    postings = postings.select("flow_id", "shard", *key, "posted")
    code_lookup = filter_valid_documents(documents).select(
        "bb_id", F.col("bb_refer_code").alias("code")
    )

    def compute_running_totals(batch: DataFrame) -> DataFrame:
        new_lines = batch.filter(all_not_null("bb_id"))
        billed = new_lines.groupBy("bb_id", "currency").agg(
            total("billed").alias("billed")
        )
        billed = billed.join(
            code_lookup.filter(
                all_not_null("code") & build_id_range_predicate(new_lines, "bb_id")
            ),
            "bb_id",
        )
        new_flows = batch.filter(all_not_null("flow_id")).select(postings.columns)
        posted = append_new_flows(store, f"{LIVE_MISMATCHES}_flows", new_flows)
        batch_totals = _sum_by_code(union_by_name(billed, posted))
        if not store.has(_CODE_TOTALS):
            return batch_totals
        batch_totals = materialize(batch_totals)
        return _sum_by_code(
            union_by_name(
                batch_totals, store.read_keys(_CODE_TOTALS, batch_totals, "code")
            )
        )

    def upsert_batch(batch: DataFrame) -> None:
        with read_once(batch):
            store.upsert(
                _CODE_TOTALS, compute_running_totals(batch), key, compact_after=256
            )
        totals = store.last_upserted(_CODE_TOTALS)
        difference = (F.col("posted") - F.col("billed")).cast(TOTAL)
        changes = totals.withColumns(
            {"difference": difference, "agreed": difference == 0}
        )
        store.upsert(LIVE_MISMATCHES, changes, key, remove="agreed")

    return start(
        LIVE_MISMATCHES, union_by_name(amounts, postings), store, upsert_batch, every
    )


def _sum_by_code(amounts: DataFrame) -> DataFrame:
    sums = total("billed").alias("billed"), total("posted").alias("posted")
    return amounts.groupBy("code", "currency").agg(*sums)
