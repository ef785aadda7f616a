"""Compare billed and posted amounts over the full history.

Each comparison unions the systems' rows and aggregates them once, so hot codes are partially
aggregated before the shuffle and no outer join is needed. Input partitions are kept small
because each task holds aggregation state for every code it processes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import (
    TOTAL,
    credit_amount,
    debit_amount,
    zero_if_null,
    total,
)
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import timestamp_ntz_literal
from ledgercheck.operators.entries import (
    get_billing_history,
    deduplicate_flows,
    deduplicate_flow_history,
    is_money_movement,
    get_posted_fees,
    filter_valid_documents,
)
from ledgercheck.operators.joins import lookup, union_by_name
from ledgercheck.operators.portions import apply_with_skew_handling
from ledgercheck.operators.salting import salted_join_by_position
from ledgercheck.scratch import materialize


def find_three_way_differences(
    documents: DataFrame, lines: DataFrame, balance_log: DataFrame, flows: DataFrame
) -> DataFrame:
    """Find codes whose billing, balance log and ledger totals disagree, and label the outlier."""
    keys = ["code", "currency"]
    log_with_codes = balance_log.filter(all_not_null("cbl_refer_code"))
    billed = F.col("billed")
    logged = F.col("logged")
    posted = F.col("posted")
    mismatched_source = (
        F.when(logged == posted, "billed")
        .when(billed == posted, "logged")
        .when(billed == logged, "posted")
        .otherwise("all")
    )
    return (
        union_by_name(
            get_billing_history(documents, lines),
            apply_with_skew_handling(
                log_with_codes, "cbl_id", _select_logged_fees, group="cbl_refer_code"
            ),
            deduplicate_flow_history(
                get_posted_fees(flows), *keys, "posted", group="code"
            ),
        )
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            *(total(source).alias(source) for source in ("billed", "logged", "posted"))
        )
        .filter((billed != logged) | (logged != posted))
        .withColumn("odd_one", mismatched_source)
    )


def find_fee_line_differences(
    documents: DataFrame, lines: DataFrame, flows: DataFrame
) -> DataFrame:
    """Find individual fees whose counts, net of reversals, differ between billing and the ledger."""

    def net_count(column: str) -> Column:
        return F.count_if(F.col(column) > 0) - F.count_if(F.col(column) < 0)

    keys = ["code", "fee", "currency"]
    billed = get_billing_history(documents, lines).filter(
        ~F.col("fee").eqNullSafe(codes.TOP_UP_FEE)
    )
    return (
        union_by_name(
            billed, deduplicate_flow_history(get_posted_fees(flows), *keys, "posted")
        )
        .groupBy(*keys, F.abs(F.coalesce("billed", "posted")).alias("amount"))
        .agg(
            net_count("billed").alias("wms_count"),
            net_count("posted").alias("ledger_count"),
        )
        .filter(F.col("wms_count") != F.col("ledger_count"))
    )


def rank_disputed_customers(
    documents: DataFrame, lines: DataFrame, flows: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top customers per currency by total overcharges and undercharges across codes."""
    keys = ["currency", "customer_code", "code"]
    difference = F.col("gap")
    customer_totals = (
        union_by_name(
            get_billing_history(documents, lines),
            deduplicate_flow_history(get_posted_fees(flows), *keys, "posted"),
        )
        .filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(total(F.coalesce("posted", -F.col("billed"))).alias("gap"))
        .filter(difference != 0)
        .groupBy("currency", "customer_code")
        .agg(
            F.count("*").alias("code_count"),
            total(F.when(difference > 0, difference)).alias("overcharged"),
            total(F.when(difference < 0, -difference)).alias("undercharged"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so each currency's partition stays small.
    rank_window = Window.partitionBy("currency").orderBy(
        (F.col("overcharged") + F.col("undercharged")).desc(), "customer_code"
    )
    return customer_totals.select(
        "currency",
        F.row_number().over(rank_window).alias("position"),
        "customer_code",
        "code_count",
        "overcharged",
        "undercharged",
    ).filter(F.col("position") <= top_n)


def compute_adjustments(
    documents: DataFrame,
    lines: DataFrame,
    flows: DataFrame,
    run_date: date,
    journal: DataFrame | None = None,
) -> DataFrame:
    """Compute the debit per code that makes posted equal billed, net of prior ``journal`` entries."""
    keys = ["code", "currency"]
    cutoff = timestamp_ntz_literal(run_date)
    billed = get_billing_history(documents, lines.filter(F.col("bi_add_time") < cutoff))
    posted = deduplicate_flow_history(
        get_posted_fees(flows.filter(F.col("add_time") < cutoff)), *keys, "posted"
    )
    amounts = union_by_name(billed, posted).withColumn(
        "adjustment", F.lit(None).cast(TOTAL)
    )
    if journal is not None:
        amounts = union_by_name(amounts, journal.select(*keys, "adjustment"))
    outstanding = F.col("billed") - F.col("posted") - F.col("adjusted_before")
    return (
        amounts.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            total("billed").alias("billed"),
            total("posted").alias("posted"),
            total("adjustment").alias("adjusted_before"),
        )
        .select(
            F.lit(run_date).alias("run_date"),
            "*",
            outstanding.cast(TOTAL).alias("adjustment"),
        )
        .filter(F.col("adjustment") != 0)
    )


def find_unreversed_estimates(documents: DataFrame, flows: DataFrame) -> DataFrame:
    """Find fees paid twice because the estimate was not fully reversed when the actual fee was posted.

    An estimate is a debit posted before its code's first valid document was charged.
    """
    keys = ["order_number", "types_of_fee", "currency_code"]
    first_charges = (
        filter_valid_documents(documents)
        .groupBy(F.col("bb_refer_code").alias("order_number"))
        .agg(F.min("bb_charge_time").alias("charge_time"))
    )
    movements = deduplicate_flows(
        flows.filter(is_money_movement()), *keys, "flow_type", "amount", "add_time"
    )
    is_estimate = F.col("add_time") < F.col("charge_time")
    return (
        lookup(
            movements.filter(all_not_null(*keys)),
            first_charges,
            "order_number",
            "inner",
        )
        .groupBy(*keys)
        .agg(
            total(F.when(is_estimate, debit_amount())).alias("estimated"),
            total(F.when(~is_estimate, debit_amount())).alias("actual"),
            total(credit_amount()).alias("credited"),
        )
        .withColumn("refund_due", (F.col("estimated") - F.col("credited")).cast(TOTAL))
        .filter(
            (F.col("actual") > 0) & (F.col("estimated") > 0) & (F.col("refund_due") > 0)
        )
    )


def find_reversal_mismatches(marks: DataFrame, flows: DataFrame) -> DataFrame:
    """Find flows marked as estimates that do not have exactly one reversal for the same amount.

    Marks that reference flows missing from the ledger are ignored.
    """
    detail_columns = ["order_number", "currency_code", "amount", "add_time"]
    distinct_marks = materialize(marks.distinct())
    marked_flows = salted_join_by_position(
        flows.select("flow_id", *detail_columns), distinct_marks, "flow_id", "inner"
    )
    marked_flows = materialize(marked_flows.distinct())
    reversals = (
        marked_flows.filter(F.col("mark") == codes.REVERSAL)
        .groupBy(F.col("estimate_id").alias("flow_id"))
        .agg(F.count("*").alias("count"), total("amount").alias("reversed"))
    )
    mismatch_reason = (
        F.when(F.isnull("count"), "not_reversed")
        .when(F.col("count") > 1, "reversed_again")
        .when(~F.col("reversed").eqNullSafe(F.col("amount")), "other_amount")
    )
    return (
        marked_flows.filter(F.col("mark") == codes.ESTIMATE)
        .join(reversals, "flow_id", "left")
        .select(
            "flow_id",
            *detail_columns,
            F.zeroifnull("count").alias("reversal_count"),
            zero_if_null("reversed").alias("reversed_amount"),
            mismatch_reason.alias("fault"),
        )
        .filter(all_not_null("fault"))
    )


def _select_logged_fees(balance_log: DataFrame) -> DataFrame:
    entry_type = F.col("cbl_type")
    amount = F.col("cbl_value")
    return (
        balance_log.filter(entry_type.isin(codes.LOG_DEBIT, codes.LOG_CREDIT))
        .select(
            "cbl_id",
            F.col("cbl_refer_code").alias("code"),
            F.col("currency_code").alias("currency"),
            F.when(entry_type == codes.LOG_DEBIT, amount)
            .otherwise(-amount)
            .alias("logged"),
        )
        .distinct()
    )
