"""Data quality checks to run on the source extracts before relying on a reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.bits import WORD_BITS, WORD_SHIFT, bit_mask
from ledgercheck.functions.money import net_charge, total
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import format_year_month
from ledgercheck.operators.entries import deduplicate_flows
from ledgercheck.operators.joins import lookup, union_by_name
from ledgercheck.operators.running import max_before


def build_flow_rules() -> dict[str, Column]:
    """Return the validation rules for ledger flows, mapping each name to its failure condition."""

    def is_blank(name: str) -> Column:
        return F.col(name).isNull() | (F.trim(name) == "")

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "missing_key": is_blank("account_code")
        | is_blank("customer_code")
        | is_blank("order_number"),
        "bad_currency": is_not_true(F.col("currency_code").rlike(r"\A[A-Z]{3}\z")),
        "bad_type": is_not_true(
            F.col("flow_type").isin(codes.CREDIT, codes.DEBIT, codes.FREEZE)
            & F.col("charge_type").isin(codes.OPEN, codes.SETTLED, codes.HELD)
        ),
        "bad_amount": is_not_true(F.col("amount") >= 0),
        "missing_time": F.col("add_time").isNull(),
        "wrong_shard": format_year_month("add_time") != F.col("shard"),
    }


def validate_flows(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated valid and invalid flows, the latter with ``reasons`` and ``copies``."""
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in build_flow_rules().items()
        ),
    )
    valid_flows = flows.filter(reasons == "").distinct()
    invalid_flows = (
        flows.filter(reasons != "")
        .groupBy(*flows.columns, reasons.alias("reasons"))
        .agg(F.count("*").alias("copies"))
    )
    return valid_flows, invalid_flows


def find_id_gaps(flows: DataFrame) -> DataFrame:
    """Return gaps in the ledger's flow ID sequence, with the shards on either side.

    IDs are packed map-side into 64-bit bitmaps, and only the boundaries of each consecutive
    run are sorted. A nearly complete ledger therefore shuffles only a fraction of its rows.
    """
    flow_id = F.col("flow_id")
    bitmap = F.col("bits")
    bit_index = F.col("bit")
    start_bits = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    end_bits = bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1)))
    run_boundaries = (
        flows.groupBy("shard", F.shiftright(flow_id, WORD_SHIFT).alias("word"))
        .agg(F.bit_or(bit_mask(flow_id)).alias("bits"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1))))
        .filter(F.bit_get(start_bits.bitwiseOR(end_bits), bit_index) == 1)
        .select(
            (F.shiftleft("word", WORD_SHIFT) + bit_index).alias("flow_id"),
            "shard",
            (F.bit_get(start_bits, bit_index) == 1).alias("starts_run"),
        )
    )
    missing_count = flow_id - F.col("previous.flow_id") - 1
    return (
        max_before(
            run_boundaries, [], ["flow_id"], previous=F.struct("flow_id", "shard")
        )
        .filter(F.col("starts_run") & (missing_count > 0))
        .select(
            F.col("previous.flow_id").alias("after_id"),
            flow_id.alias("before_id"),
            missing_count.alias("missing_count"),
            F.col("previous.shard").alias("after_shard"),
            F.col("shard").alias("before_shard"),
        )
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key between single-column DataFrames: ``referring`` values must exist in ``target``."""

    name: str
    referring: DataFrame
    target: DataFrame


def check_referential_integrity(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return row, null and orphan counts for each foreign key."""

    def tag_values(name: str, df: DataFrame, is_referencing: bool) -> DataFrame:
        return df.toDF("value").select(
            F.lit(name).alias("link"),
            F.col("value").cast("string"),
            F.lit(is_referencing).alias("refers"),
        )

    tagged_dfs = [tag_values(fk.name, fk.referring, True) for fk in foreign_keys]
    tagged_dfs += [tag_values(fk.name, fk.target, False) for fk in foreign_keys]
    # A foreign key between two empty tables must still be reported.
    fk_names = F.explode(F.lit([fk.name for fk in foreign_keys])).alias("link")
    placeholder_rows = (
        tagged_dfs[0].sparkSession.range(1, numPartitions=1).select(fk_names)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_orphan = all_not_null("value") & (F.col("targets") == 0)
    return (
        union_by_name(*tagged_dfs, placeholder_rows)
        .groupBy("link", "value")
        .agg(
            F.count_if("refers").alias("rows"),
            F.count_if(~F.col("refers")).alias("targets"),
        )
        .groupBy("link")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(F.col("value").isNull()).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def find_partly_settled_orders(flows: DataFrame) -> DataFrame:
    """Return orders whose flows have mixed settlement states, with the net charge per state."""
    states = {
        "open_amount": codes.OPEN,
        "settled_amount": codes.SETTLED,
        "held_amount": codes.HELD,
    }
    state, net = F.col("charge_type"), F.col("net")
    keys = ["order_number", "currency_code"]
    valid_flows = flows.filter(
        all_not_null("order_number") & state.isin(*states.values())
    )
    return (
        deduplicate_flows(
            valid_flows, *keys, state, "add_time", net_charge().alias("net")
        )
        .groupBy(*keys)
        .agg(
            *(
                total(F.when(state == code, net)).alias(name)
                for name, code in states.items()
            ),
            F.max("add_time").alias("last_time"),
            (F.min(state) != F.max(state)).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )


def find_currency_mismatches(flows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return flows whose currency differs from the one shared by all their same-month headers."""
    keys = ["order_number", "shard"]
    single_currency_headers = (
        headers.groupBy(*keys)
        .agg(
            F.min("currency_code").alias("header_currency"),
            F.max("currency_code").alias("last"),
        )
        .filter(F.col("header_currency") == F.col("last"))
    )
    return (
        lookup(
            deduplicate_flows(flows, *keys, "currency_code", "amount"),
            single_currency_headers,
            keys,
            "inner",
        )
        .filter(F.col("currency_code") != F.col("header_currency"))
        .select("flow_id", *keys, "currency_code", "header_currency", "amount")
    )
