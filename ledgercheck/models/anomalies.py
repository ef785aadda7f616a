"""Anomaly detection on each account's daily flows.

Each day is compared with a leave-one-out baseline of the account's other days, so an outlier
cannot mask itself. The baseline is shrunk towards that of all accounts, so an account with little
history is scored mostly against its peers. The four scores are roughly on a z-score scale.

Per-account windows run over daily and per-class aggregates, never over raw flows, so their size
does not depend on the account's flow volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck.functions.nulls import all_not_null
from ledgercheck.operators.entries import deduplicate_flows
from ledgercheck.operators.joins import lookup
from ledgercheck.operators.running import add_row_number
from ledgercheck.scratch import materialize

_ACCOUNT_DAY_KEY = ("account_code", "day")
_CLASS_KEY = ("aspect", "class")
_HOURS_PER_SLOT = 4
# Prior strength: the flow and day counts at which an account and its peers get equal weight.
_PRIOR_FLOWS = 10
_PRIOR_DAYS = 5
# Variance floor that keeps scores finite when the log values are constant.
_MIN_VARIANCE = 0.01


def score_account_days(flows: DataFrame) -> DataFrame:
    """Compute anomaly scores on four aspects for every account day with flows.

    ``volume`` covers the flow count, ``size`` the amounts relative to flows of the same kind,
    ``mix`` the fee types, directions and currencies, and ``timing`` the time of day. ``score``
    combines all four, and ``main_aspect`` names the highest-scoring one.
    """
    daily_features = materialize(
        _compute_daily_features(materialize(_aggregate_by_class(flows)))
    )
    log_volume = F.log("flow_count")
    peer_stats = F.struct(
        F.avg(log_volume).alias("volume"),
        F.avg(log_volume**2).alias("volume_squared"),
        *(
            (F.sum(f"{aspect}_deviance") / F.sum(f"{aspect}_classes")).alias(
                f"{aspect}_dispersion"
            )
            for aspect in ("mix", "timing")
        ),
    )
    scores = {
        "volume": _volume_score(log_volume),
        "size": _size_score(),
        "mix": _likelihood_ratio_score("mix"),
        "timing": _likelihood_ratio_score("timing"),
    }
    score_structs = [
        F.struct(F.col(f"{aspect}_score").alias("score"), F.lit(aspect).alias("aspect"))
        for aspect in scores
    ]
    return (
        daily_features.withColumn("peers", daily_features.agg(peer_stats).scalar())
        .select(
            *_ACCOUNT_DAY_KEY,
            "flow_count",
            *(scores[name].alias(f"{name}_score") for name in scores),
        )
        .withColumn("score", F.sqrt(sum(aspect.score**2 for aspect in score_structs)))
        .withColumn("main_aspect", F.greatest(*score_structs).aspect)
    )


def rank_anomalies(scored_days: DataFrame, min_score: float) -> DataFrame:
    """Return days scoring at least ``min_score``, ranked by descending score in ``position``."""
    anomalies = scored_days.filter(F.col("score") >= min_score)
    with_sort_key = anomalies.withColumn("usualness", -F.round("score", 6))
    ranked = add_row_number(
        with_sort_key, [], ["usualness", *_ACCOUNT_DAY_KEY], "position"
    )
    return ranked.select("position", *scored_days.columns)


def _aggregate_by_class(flows: DataFrame) -> DataFrame:
    """Aggregate flow counts and log amounts per account day, by kind and by time slot."""
    valid_flows = flows.filter(all_not_null("account_code", "add_time", "amount"))
    kind = F.concat_ws("/", "types_of_fee", "flow_type", "currency_code").alias("kind")
    time_slot = F.floor(F.hour("add_time") / _HOURS_PER_SLOT).cast("string")
    class_by_aspect = F.create_map(F.lit("mix"), "kind", F.lit("timing"), time_slot)
    log_amount = F.log1p(F.abs("amount"))
    return (
        deduplicate_flows(valid_flows, "account_code", "add_time", "amount", kind)
        .select(
            "*",
            F.to_date("add_time").alias("day"),
            F.explode(class_by_aspect).alias(*_CLASS_KEY),
        )
        .groupBy(*_ACCOUNT_DAY_KEY, *_CLASS_KEY)
        .agg(
            F.count("*").alias("flows"),
            F.sum(log_amount).alias("sum"),
            F.sum(log_amount**2).alias("squares"),
        )
    )


def _compute_daily_features(class_stats: DataFrame) -> DataFrame:
    """Summarize per-kind amount z-scores and class deviances for each account day."""
    flow_count = F.col("flows")
    z_score = F.col("excess")
    deviance = F.col("deviance")
    is_mix = F.col("aspect") == "mix"
    peer_stats = materialize(
        class_stats.groupBy(*_CLASS_KEY).agg(
            F.sum(flow_count).alias("peer_flows"),
            (F.sum("sum") / F.sum(flow_count)).alias("mean"),
            (F.sum("squares") / F.sum(flow_count)).alias("mean_square"),
        )
    )
    total_flows = peer_stats.filter(is_mix).agg(F.sum("peer_flows")).scalar()

    def count_account_flows(*keys: str) -> Column:
        return F.sum(flow_count).over(
            Window.partitionBy("account_code", "aspect", *keys)
        )

    expected_share = (
        count_account_flows("class") - flow_count + F.col("peer_share") * _PRIOR_FLOWS
    ) / (count_account_flows() - count_account_flows("day") + _PRIOR_FLOWS)
    stddev = _stddev_from_moments(F.col("mean"), F.col("mean_square"))
    return (
        lookup(class_stats, peer_stats, _CLASS_KEY, "inner")
        .withColumn("peer_share", F.col("peer_flows") / total_flows)
        .withColumn("excess", (F.col("sum") / flow_count - F.col("mean")) / stddev)
        .repartition("account_code")
        .withColumn(
            "deviance",
            flow_count
            * F.log(flow_count / count_account_flows("day") / expected_share)
            * 2,
        )
        .groupBy(*_ACCOUNT_DAY_KEY)
        .agg(
            F.sum(F.when(is_mix, flow_count)).alias("flow_count"),
            F.sum(F.when(is_mix, z_score * flow_count)).alias("total_excess"),
            F.min(F.when(is_mix, z_score)).alias("lowest_excess"),
            F.max(F.when(is_mix, z_score)).alias("highest_excess"),
            F.sum(F.when(is_mix, deviance)).alias("mix_deviance"),
            F.count_if(is_mix).alias("mix_classes"),
            F.sum(F.when(~is_mix, deviance)).alias("timing_deviance"),
            F.count_if(~is_mix).alias("timing_classes"),
        )
    )


def _leave_one_out_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("account_code")) - value


def _volume_score(log_volume: Column) -> Column:
    day_count = _leave_one_out_sum(F.lit(1)) + _PRIOR_DAYS
    mean = (
        _leave_one_out_sum(log_volume) + F.col("peers.volume") * _PRIOR_DAYS
    ) / day_count
    mean_square = (
        _leave_one_out_sum(log_volume**2) + F.col("peers.volume_squared") * _PRIOR_DAYS
    ) / day_count
    return F.abs(log_volume - mean) / _stddev_from_moments(mean, mean_square)


def _size_score() -> Column:
    """Return the day's largest gap between a kind's amount z-score and the account baseline."""
    baseline = _leave_one_out_sum(F.col("total_excess")) / (
        _leave_one_out_sum(F.col("flow_count")) + _PRIOR_FLOWS
    )
    return F.greatest(
        F.col("highest_excess") - baseline, baseline - F.col("lowest_excess")
    )


def _likelihood_ratio_score(aspect: str) -> Column:
    """Score a likelihood-ratio test using Fisher's normal approximation to chi-squared.

    An order's flows arrive together, which inflates the deviance of all days equally. Dividing by
    the dispersion across all days corrects for this overdispersion.
    """
    dispersion = F.greatest(F.col(f"peers.{aspect}_dispersion"), F.lit(1.0))
    statistic = F.abs(F.col(f"{aspect}_deviance")) / dispersion
    score = F.sqrt(statistic * 2) - F.sqrt(F.col(f"{aspect}_classes") * 2 - 1)
    return F.greatest(score, F.lit(0.0))


def _stddev_from_moments(mean: Column, mean_square: Column) -> Column:
    return F.sqrt(F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE)))
