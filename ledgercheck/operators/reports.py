"""Detail and summary reports on fees, products and orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck import codes
from ledgercheck.functions.money import AMOUNT, total
from ledgercheck.functions.periods import Period, format_year_month, shard_of
from ledgercheck.operators.entries import filter_valid_documents
from ledgercheck.operators.joins import lookup
from ledgercheck.operators.labels import with_label
from ledgercheck.operators.salting import salted_join_by_position


def get_manual_receivables(
    lines: DataFrame,
    documents: DataFrame,
    labels: DataFrame,
    flows: DataFrame,
    month: date,
) -> DataFrame:
    """Return manually entered fees verified in ``month``, with labels, accounts and ledger state.

    A fee appears once per account on its document and per charge type that its reference code
    has in that month's ledger.
    """
    fees = lines.filter(
        (F.col("bi_create_type") == codes.MANUAL_ENTRY)
        & (F.col("bi_status") >= codes.VERIFIED)
        & Period.month(month).contains("bi_verify_time")
    )
    manual_documents = filter_valid_documents(documents).filter(
        F.col("ds_code").isin(codes.OTHER, codes.VALUE_ADDED)
    )
    ledger_states = (
        flows.filter(F.col("shard") == shard_of(month))
        .select(F.col("order_number").alias("bb_refer_code"), "charge_type")
        .distinct()
    )
    report = lookup(
        fees.join(manual_documents, "bb_id"),
        ledger_states,
        "bb_refer_code",
        null_safe=True,
    )
    for kind, join_key, output_col in (
        ("fee_type", "ft_code", "ft_name_cn"),
        ("user", "bi_creator_id", "set_user"),
        ("user", "bi_verifier_id", "check_user"),
        ("warehouse", "warehouse_id", "warehouse_desc"),
    ):
        report = with_label(report, labels, kind, F.col(join_key), output_col)
    return report.select(
        "bi_amount",
        "bi_verify_time",
        "bi_add_time",
        "customer_code",
        "bi_note",
        "create_currency_code",
        "bb_refer_code",
        "bb_reference_no",
        "ft_name_cn",
        "set_user",
        "check_user",
        "warehouse_desc",
        F.explode_outer("account_codes").alias("account_code"),
        "charge_type",
    )


def audit_approvals(
    lines: DataFrame, labels: DataFrame, late_after: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Count manual fees per creator and month that were self-approved, late or had no approver."""
    is_verified = F.col("bi_status") >= codes.VERIFIED
    verifier = F.col("bi_verifier_id")
    delay = F.col("bi_verify_time") - F.col("bi_add_time")
    count_exprs = {
        "line_count": F.count("*"),
        "self_approved": F.count_if(is_verified & (verifier == F.col("bi_creator_id"))),
        "no_approver": F.count_if(is_verified & verifier.isNull()),
        "approved_late": F.count_if(is_verified & (delay > F.lit(late_after))),
    }
    creator_counts = (
        lines.filter(F.col("bi_create_type") == codes.MANUAL_ENTRY)
        .groupBy("bi_creator_id", format_year_month("bi_add_time").alias("month"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    labelled = with_label(
        creator_counts, labels, "user", F.col("bi_creator_id"), "user_name"
    )
    return labelled.select("bi_creator_id", "month", "user_name", *count_exprs)


def split_fee_debits_and_credits(
    balance_log: DataFrame,
    orders: DataFrame,
    fee_code: str = codes.TRANSFER_FEE,
    order_type: int = codes.TRANSFER_ORDER,
) -> DataFrame:
    """Return balance log entries for one fee and order type, split into debit and credit columns."""

    def amount_for_type(entry_type: int) -> Column:
        is_type = F.col("cbl_type") == entry_type
        return F.when(is_type, F.col("cbl_value")).otherwise(F.lit(0).cast(AMOUNT))

    order_codes = orders.filter(F.col("order_type") == order_type).select(
        F.col("order_code").alias("cbl_refer_code")
    )
    entries = balance_log.filter(F.col("ft_code") == fee_code).select(
        "cbl_refer_code",
        "currency_code",
        amount_for_type(codes.LOG_DEBIT).alias("out_amount"),
        amount_for_type(codes.LOG_CREDIT).alias("in_amount"),
    )
    return salted_join_by_position(
        entries, order_codes.distinct(), "cbl_refer_code", "semi"
    )


def summarize_battery_stock(
    products: DataFrame, *, own_stock_only: bool = True
) -> DataFrame:
    """Return the dimensions, weight and total stock of each customer's pure battery products.

    Customers can share a barcode; set ``own_stock_only=False`` to include other customers' stock.
    """

    def add_stock(acc: Column, stock: Column) -> Column:
        units = (
            stock.pi_sellable.cast("bigint")
            + stock.pi_reserved
            + stock.pi_unsellable
            + stock.pi_stocking
        )
        if own_stock_only:
            units = F.when(stock.customer_code == F.col("customer_code"), units)
        return F.coalesce(acc + units, acc, units)

    quantity = F.aggregate("inventory", F.lit(None).cast("bigint"), add_stock)
    measurements = F.struct(
        "product_real_weight",
        "product_real_height",
        "product_real_width",
        "product_real_length",
    )
    return (
        products.filter(F.col("contain_battery") == codes.PURE_BATTERY)
        .filter(F.col("product_real_weight") > 0)
        .groupBy("product_barcode", "customer_code")
        .agg(F.max(measurements).alias("measures"), F.sum(quantity).alias("quantity"))
        .select(
            "product_barcode",
            "customer_code",
            F.lit(codes.PURE_BATTERY_LABEL).alias("contain_battery"),
            "measures.*",
            "quantity",
        )
    )


def roll_up_fees(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up billed fees by currency, month, warehouse and fee type, with subtotals at each level."""
    # A document has one month and warehouse. Pre-aggregating by document and currency, with and
    # without fee type, makes document counts additive and avoids a distinct count.
    per_document = (
        lines.withColumnRenamed("create_currency_code", "currency")
        .groupingSets(
            [["bb_id", "currency"], ["bb_id", "currency", "ft_code"]],
            "bb_id",
            "currency",
            "ft_code",
        )
        .agg(
            (F.grouping("ft_code") == 0).alias("by_fee"),
            F.count("*").alias("line_count"),
            F.lit(1).alias("document_count"),
            total("bi_amount").alias("amount"),
        )
    )
    document_dimensions = filter_valid_documents(documents).select(
        "bb_id", format_year_month("bb_charge_time").alias("month"), "warehouse_id"
    )
    sum_exprs = [
        F.sum("line_count").alias("line_count"),
        F.sum("document_count").alias("document_count"),
        total("amount").alias("amount"),
    ]
    dimensions = ["currency", "month", "warehouse_id", "ft_code"]
    rollup_cols = [
        F.when(F.col("depth") >= depth, F.col(name)).alias(name)
        for depth, name in enumerate(dimensions, start=1)
    ]
    depths = F.when(F.col("by_fee"), F.lit([4])).otherwise(F.lit([1, 2, 3]))
    return (
        per_document.join(document_dimensions, "bb_id")
        .groupBy("by_fee", *dimensions)
        .agg(*sum_exprs)
        .withColumn("depth", F.explode(depths))
        .groupBy("depth", *rollup_cols)
        .agg(*sum_exprs)
    )


def preview(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, nulls last, regardless of partitioning."""
    return df.orderBy(*map(F.asc_nulls_last, order_by)).limit(limit).select(*columns)
