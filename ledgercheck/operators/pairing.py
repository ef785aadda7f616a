"""One-to-one matching of billed fees to ledger debits, in passes from strictest to loosest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.operators.entries import get_billing_history, deduplicate_flow_history
from ledgercheck.operators.joins import anti_join, semi_join, union_by_name
from ledgercheck.operators.portions import repartition_by_key, weighted_sample
from ledgercheck.operators.running import add_row_number
from ledgercheck.scratch import materialize

# Every pass matches on code and fee, plus the additional columns listed for it.
_FEE_KEYS = ("code", "fee")
MATCH_PASSES = {
    "exact": ("currency", "amount"),
    "other_currency": ("amount",),
    "other_amount": ("currency",),
}


def pair_fees(
    documents: DataFrame,
    lines: DataFrame,
    flows: DataFrame,
    *,
    crowd_size: int = 10_000,
) -> DataFrame:
    """Match billed lines to debits, returning each exactly once whether matched or not.

    Each pass pairs a group's nth unmatched line with its nth unmatched debit. A (code, fee) key is
    normally processed in one task, with one shuffle for all passes. Hot keys, estimated by sampling
    to exceed ``crowd_size`` entries, are distributed across partitions instead, with the same result.
    """
    entries = materialize(_build_fee_entries(documents, lines, flows))
    row_count = entries.count()
    key_sizes = (
        weighted_sample(entries, crowd_size)
        .groupBy(*_FEE_KEYS)
        .agg(F.sum("weight").alias("size"))
    )
    hot_keys = key_sizes.filter(F.col("size") > crowd_size)
    if hot_keys.isEmpty():
        paired = _pair_within_partitions(entries, row_count)
    else:
        hot_keys = materialize(hot_keys)
        paired = union_by_name(
            _pair_within_partitions(anti_join(entries, hot_keys, _FEE_KEYS), row_count),
            _pair_across_partitions(semi_join(entries, hot_keys, _FEE_KEYS)),
        )
    unmatched_outcome = F.when(F.col("is_line"), "line_only").otherwise("flow_only")
    outcome = F.coalesce("outcome", unmatched_outcome).alias("outcome")
    return paired.select("bi_id", "flow_id", "code", outcome)


def _build_fee_entries(
    documents: DataFrame, lines: DataFrame, flows: DataFrame
) -> DataFrame:
    billed_lines = get_billing_history(documents, lines).select(
        "bi_id", *_FEE_KEYS, "currency", F.col("billed").alias("amount")
    )
    debits = deduplicate_flow_history(
        flows.filter(F.col("flow_type") == codes.DEBIT),
        F.col("order_number").alias("code"),
        F.col("types_of_fee").alias("fee"),
        F.col("currency_code").alias("currency"),
        "amount",
    )
    return (
        union_by_name(billed_lines, debits)
        .filter(all_not_null(*_FEE_KEYS, "currency") & (F.col("amount") > 0))
        .withColumns(
            {"is_line": all_not_null("bi_id"), "outcome": F.lit(None).cast("string")}
        )
    )


def _pair_within_partitions(entries: DataFrame, row_count: int) -> DataFrame:
    entries = repartition_by_key(entries, row_count, *_FEE_KEYS)
    for outcome, match_cols in MATCH_PASSES.items():
        window = Window.partitionBy(
            *_FEE_KEYS, *match_cols, "outcome", "is_line"
        ).orderBy("bi_id", "flow_id")
        ranked = entries.withColumn("turn", F.row_number().over(window))
        entries = _merge_pairs_by_rank(ranked, match_cols, outcome)
    return entries


def _pair_across_partitions(entries: DataFrame) -> DataFrame:
    matched_dfs = []
    for outcome, match_cols in MATCH_PASSES.items():
        ranked = add_row_number(
            entries, [*_FEE_KEYS, *match_cols, "is_line"], ["bi_id", "flow_id"], "turn"
        )
        merged = materialize(_merge_pairs_by_rank(ranked, match_cols, outcome))
        matched_dfs.append(merged.filter(all_not_null("outcome")))
        entries = merged.filter(~all_not_null("outcome"))
    return union_by_name(*matched_dfs, entries)


def _merge_pairs_by_rank(
    ranked: DataFrame, match_cols: Sequence[str], outcome: str
) -> DataFrame:
    """Merge each line with the debit of the same rank. Earlier matches pass through unchanged."""
    passthrough_cols = [
        name for name in ("currency", "amount") if name not in match_cols
    ]
    return (
        ranked.groupBy(*_FEE_KEYS, *match_cols, "outcome", "turn")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("bi_id", "flow_id", "is_line", *passthrough_cols)
            )
        )
        .withColumn(
            "outcome",
            F.coalesce("outcome", F.when(all_not_null("bi_id", "flow_id"), outcome)),
        )
        .drop("turn")
    )
