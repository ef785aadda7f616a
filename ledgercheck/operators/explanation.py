"""Explain an account's reconciliation difference by attributing it to individual flows.

Confirmed causes are identified first. Every flow between the account's latest approved bill and
the period end should be counted exactly once, so each flow that the reconciliation miscounted
explains a known part of the difference:

``doubled``           delivered twice, or its order has multiple open headers
``no_open_header``    its order has no open header in the flow's monthly shard
``other_month``       stored in a monthly shard outside the period
``before_period``     posted after the latest approved bill but before the period start
``not_due``           counted, but already on the bill or posted after the period

For the residual, a subset-sum search finds the smallest set of suspects that matches it exactly:

``double_posting``    a duplicate posting of a charge, which the balance may not reflect
``undated``           a flow with a null timestamp
``other_currency``    a flow whose currency code is missing or malformed
``not_posted``        a billed fee not posted to the account, or posted with a different amount
``cutoff``            a flow within a day of either boundary, which may belong to the adjacent period

If no subset matches, the residual is reported as ``no_balance`` if the account has no current
balance, ``too_many_suspects`` if the search was not exhaustive, and ``unexplained`` otherwise. All
suspects for that account are then listed for manual review.

A row's ``finding`` is ``fact``, ``match``, ``ambiguous_match`` (another subset also matches),
``remainder`` or ``suspect``. Excluding ``suspect`` rows, the effects always sum to the difference.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercheck.functions.money import (
    TOTAL,
    balance_change,
    zero_if_null,
    multiply_amount,
    total,
)
from ledgercheck.functions.nulls import all_not_null
from ledgercheck.functions.periods import (
    Period,
    timestamp_ntz_literal,
    format_year_month,
)
from ledgercheck.functions.text import normal_code
from ledgercheck.operators import balances as reconciliation
from ledgercheck.operators.duplicates import POSTING_DEDUP_KEY
from ledgercheck.operators.entries import (
    ACCOUNT_KEY,
    billed_fees,
    deduplicate_flows,
    prune_lines_by_id_range,
    is_money_movement,
    get_posted_fees,
)
from ledgercheck.operators.joins import lookup, semi_join, union_by_name
from ledgercheck.operators.salting import salted_join_by_position
from ledgercheck.operators.subsets import MAX_HALF_SETS, find_smallest_subsets_by_group
from ledgercheck.scratch import WorkingSpace, materialize

# Ordered from most to least likely; the order breaks ties between subsets of equal size.
SUSPECT_CAUSES = ("double_posting", "undated", "other_currency", "not_posted", "cutoff")

_CUTOFF_MARGIN = timedelta(days=1)
_CASE_KEY = (*ACCOUNT_KEY, "dif_amount")
_ITEM_COLUMNS = ("cause", "flow_id", "order_number", "types_of_fee", "effect")


def explain_differences(
    flows: DataFrame,
    headers: DataFrame,
    balances: DataFrame,
    documents: DataFrame,
    lines: DataFrame,
    period: Period,
    max_half_sets: int = MAX_HALF_SETS,
) -> DataFrame:
    """Return one row per item with a confirmed or possible ``effect`` on an account's ``dif_amount``.

    An account with multiple current balances has multiple differences, each explained separately.
    """
    with WorkingSpace() as scratch:
        differences = reconciliation.reconcile_balances(
            flows, headers, balances, period
        )
        cases = materialize(differences.select(*_CASE_KEY).distinct())
        recent_flows = materialize(
            _get_flows_since_closing(cases, flows, headers, balances, period)
        )
        miscounted_flows = _find_miscounted_flows(recent_flows, period)
        explained_totals = miscounted_flows.groupBy(*ACCOUNT_KEY).agg(
            total("effect").alias("known")
        )
        open_cases = materialize(
            _join_on_account(cases, explained_totals)
            .withColumn(
                "rest", (F.col("dif_amount") - zero_if_null("known")).cast(TOTAL)
            )
            .filter(F.col("rest") != 0)
        )
        candidates = union_by_name(
            _find_suspect_flows(recent_flows, open_cases, period),
            _find_unposted_fees(recent_flows, flows, documents, lines, period),
        )
        rank = F.array_position(F.lit(list(SUSPECT_CAUSES)), F.col("cause")).alias(
            "rank"
        )
        suspects = materialize(
            _join_on_account(
                candidates.filter(F.col("effect") != 0), open_cases, "inner"
            ).withColumn(
                "item", F.struct(rank, "flow_id", "order_number", "types_of_fee")
            )
        )
        search_results = materialize(
            find_smallest_subsets_by_group(
                suspects, _CASE_KEY, SUSPECT_CAUSES, max_half_sets
            )
        )
        unresolved_cases = lookup(
            open_cases, search_results, _CASE_KEY, null_safe=True
        ).filter(F.isnull("size"))
        findings = union_by_name(
            _join_on_account(miscounted_flows, cases, "inner").withColumn(
                "finding", F.lit("fact")
            ),
            _resolve_suspects(suspects, search_results),
            _build_residual_items(unresolved_cases, balances),
        )
        return scratch.keep(findings.select(*_CASE_KEY, *_ITEM_COLUMNS, "finding"))


def _resolve_suspects(suspects: DataFrame, search_results: DataFrame) -> DataFrame:
    """Return the selected suspects for resolved cases and all suspects for unresolved ones."""
    is_selected = F.array_contains("items", F.col("item")) | F.array_contains(
        "causes", F.col("cause")
    )
    finding = (
        F.when(F.isnull("size"), "suspect")
        .when(is_selected & F.col("ambiguous"), "ambiguous_match")
        .when(is_selected, "match")
    )
    suspects_with_results = lookup(
        suspects, search_results, _CASE_KEY, "inner", null_safe=True
    )
    return suspects_with_results.withColumn("finding", finding).filter(
        all_not_null("finding")
    )


def _join_on_account(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    return lookup(df, lookup_df, ACCOUNT_KEY, how, null_safe=True)


def _is_since_closing(time: Column) -> Column:
    return F.col("closed_at").isNull() | (time >= F.col("closed_at"))


def _get_flows_since_closing(
    cases: DataFrame,
    flows: DataFrame,
    headers: DataFrame,
    balances: DataFrame,
    period: Period,
) -> DataFrame:
    """Return each account's flows since its latest bill.

    ``counted`` is the number of times a flow was counted; ``due`` is whether it should be counted.
    """
    time = F.col("add_time")
    is_booked = reconciliation.is_booked_in(period)
    accounts = lookup(
        cases.select("account_code").distinct(),
        reconciliation.get_latest_closing_times(balances),
        "account_code",
        null_safe=True,
    )
    # Wrap the account code in a struct to make the join null-safe.
    join_key = F.struct("account_code").alias("account")
    flow_columns = ["flow_id", "shard", "account_code", *POSTING_DEDUP_KEY]
    movements = flows.filter(is_money_movement()).select(join_key, *flow_columns)
    recent_flows = (
        salted_join_by_position(
            movements,
            materialize(accounts.select(join_key, "closed_at")),
            "account",
            "inner",
        )
        .filter(
            is_booked
            | _is_since_closing(time + F.lit(_CUTOFF_MARGIN))
            | (time.isNull() & (F.col("shard") >= format_year_month("closed_at")))
        )
        .groupBy(*flow_columns, "closed_at")
        .agg(F.count("*").alias("copies"))
    )
    header_counts = reconciliation.count_open_headers(headers, period)
    times_counted = F.when(is_booked, F.col("copies") * F.col("header_count"))
    return lookup(recent_flows, header_counts, ["order_number", "shard"]).withColumns(
        {
            "counted": F.coalesce(times_counted, F.lit(0)),
            "due": (
                _is_since_closing(time) & (time < timestamp_ntz_literal(period.end))
            ).eqNullSafe(True),
        }
    )


def _build_items(df: DataFrame, cause: Column, effect: Column) -> DataFrame:
    return df.withColumns({"cause": cause, "effect": effect.cast(TOTAL)}).select(
        *ACCOUNT_KEY, *_ITEM_COLUMNS
    )


def _find_miscounted_flows(recent_flows: DataFrame, period: Period) -> DataFrame:
    count_delta = F.col("counted") - F.col("due").cast("int")
    cause = (
        F.when(~F.col("due"), "not_due")
        .when(count_delta > 0, "doubled")
        .when(reconciliation.is_booked_in(period), "no_open_header")
        .when(F.col("add_time") < timestamp_ntz_literal(period.start), "before_period")
        .otherwise("other_month")
    )
    return _build_items(
        recent_flows, cause, multiply_amount(balance_change(), count_delta)
    ).filter(F.col("effect") != 0)


def _find_suspect_flows(
    recent_flows: DataFrame, open_cases: DataFrame, period: Period
) -> DataFrame:
    change = balance_change()
    time = F.col("add_time")
    currency = F.col("currency_code")
    due_flows = recent_flows.filter("due")
    posting_keys = ["account_code", *POSTING_DEDUP_KEY]
    first_ids = due_flows.groupBy(*posting_keys).agg(F.min("flow_id").alias("first_id"))
    duplicate_postings = lookup(
        due_flows, first_ids, posting_keys, "inner", null_safe=True
    ).filter("flow_id > first_id")
    # A flow with an invalid currency is overcounted under that currency and missing from the correct one.
    invalid_currency_flows = due_flows.filter(
        currency.isNull() | (currency != normal_code(currency))
    )
    valid_currency_accounts = (
        open_cases.filter(currency == normal_code(currency))
        .select(*ACCOUNT_KEY)
        .distinct()
    )
    reassigned_flows = (
        invalid_currency_flows.withColumnRenamed("currency_code", "written")
        .join(valid_currency_accounts, "account_code")
        .filter(F.col("written").isNull() | (normal_code("written") == currency))
    )
    cutoff_distance = F.least(
        F.abs(time - F.col("closed_at")),
        F.abs(time - timestamp_ntz_literal(period.end)),
    )
    near_cutoff_flows = recent_flows.filter(cutoff_distance <= F.lit(_CUTOFF_MARGIN))
    return union_by_name(
        _build_items(duplicate_postings, F.lit("double_posting"), change),
        _build_items(recent_flows.filter(time.isNull()), F.lit("undated"), -change),
        _build_items(invalid_currency_flows, F.lit("other_currency"), change),
        _build_items(reassigned_flows, F.lit("other_currency"), -change),
        _build_items(
            near_cutoff_flows,
            F.lit("cutoff"),
            F.when(F.col("due"), change).otherwise(-change),
        ),
    )


def _find_unposted_fees(
    recent_flows: DataFrame,
    flows: DataFrame,
    documents: DataFrame,
    lines: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute billed minus posted per fee, attributed to the account paying for its code or customer."""
    fee_keys = ["customer_code", "currency", "code", "fee"]
    candidate_codes = materialize(_get_candidate_codes(recent_flows, documents, lines))
    charges = documents.select("bb_id", "bb_status", "bb_refer_code", "bb_charge_time")
    charges = materialize(
        semi_join(charges, candidate_codes.toDF("bb_refer_code"), "bb_refer_code")
    )
    billed = billed_fees(charges, prune_lines_by_id_range(charges, lines))
    posted = get_posted_fees(flows.filter(all_not_null("account_code")))
    posted = salted_join_by_position(posted, candidate_codes, "code", "semi")
    differences = (
        union_by_name(billed, deduplicate_flows(posted, *fee_keys, "posted"))
        .groupBy(*fee_keys)
        .agg(total("billed") - total("posted"), F.max("charge_time"))
        .toDF(
            "customer_code",
            "currency_code",
            "order_number",
            "types_of_fee",
            "gap",
            "time",
        )
        .filter(
            (F.col("gap") != 0) & (F.col("time") < timestamp_ntz_literal(period.end))
        )
    )
    differences = _with_most_frequent_account(
        differences, recent_flows, ["order_number"], "code_payer"
    )
    differences = _with_most_frequent_account(
        differences, recent_flows, ["customer_code", "currency_code"], "customer_payer"
    )
    return (
        differences.withColumn("payer", F.coalesce("code_payer", "customer_payer"))
        .select("*", "payer.*")
        .filter(all_not_null("account_code") & _is_since_closing(F.col("time")))
        .groupBy(*ACCOUNT_KEY, "order_number", "types_of_fee")
        .agg(F.lit("not_posted").alias("cause"), total("gap").alias("effect"))
    )


def _get_candidate_codes(
    recent_flows: DataFrame, documents: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the codes of recent flows, plus codes billed to their customers since the latest bill."""
    earliest_closing = F.min(
        F.coalesce("closed_at", timestamp_ntz_literal(date.min))
    ).alias("since")
    customers = materialize(recent_flows.groupBy("customer_code").agg(earliest_closing))
    fees = billed_fees(documents, semi_join(lines, customers, "customer_code"))
    recent_fees = lookup(fees, customers, "customer_code", "inner").filter(
        "charge_time >= since"
    )
    return (
        recent_fees.select("code").union(recent_flows.select("order_number")).distinct()
    )


def _with_most_frequent_account(
    df: DataFrame, recent_flows: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Add the most frequent account among the recent flows that match each row's keys."""
    payers = (
        recent_flows.filter(all_not_null("account_code"))
        .groupBy(*keys, "account_code", "closed_at")
        .count()
        .groupBy(*keys)
        .agg(F.max(F.struct("count", "account_code", "closed_at")).alias(output_column))
    )
    return lookup(df, payers, keys)


def _build_residual_items(
    unresolved_cases: DataFrame, balances: DataFrame
) -> DataFrame:
    balances_by_account = reconciliation.get_current_balances(balances).groupBy(
        *ACCOUNT_KEY
    )
    cause = (
        F.when(F.zeroifnull("balances") == 0, "no_balance")
        .when(~F.col("complete"), "too_many_suspects")
        .otherwise("unexplained")
    )
    return _join_on_account(
        unresolved_cases, balances_by_account.agg(F.count("balance").alias("balances"))
    ).withColumns(
        {"cause": cause, "effect": F.col("rest"), "finding": F.lit("remainder")}
    )
