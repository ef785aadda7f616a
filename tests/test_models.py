"""Evaluate models against simple baselines on held-out data."""

import random
from datetime import date, timedelta
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgercheck.models import anomalies, forecast, sync_risk, weights
from ledgercheck.plans import estimates, sync
from ledgercheck.sources import FileTables
from tests.compare import to_multiset, sorted_column_values, query_duckdb
from tests.samples import make_flow, make_dataframe


def area_under_curve(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


class TestSyncRisk:
    def test_auc_beats_warehouse_failure_rate_baseline(self, spark, large_extract):
        ground_truth = query_duckdb(
            large_extract,
            """
            WITH documents AS (
                SELECT *, bb_charge_time < TIMESTAMP '2020-10-01' AS old,
                       NOT EXISTS (FROM ledger_orders WHERE order_number = bb_refer_code) AS lost
                FROM billing_documents
                WHERE bb_status = 'y' AND bb_refer_code IS NOT NULL AND bb_charge_time IS NOT NULL
            )
            SELECT bb_id, lost, avg(lost::INT) FILTER (old) OVER (PARTITION BY warehouse_id)
            FROM documents QUALIFY NOT old ORDER BY bb_id
            """,
        )
        ids, labels, baseline_scores = zip(*ground_truth)
        result_columns = zip(
            *sorted(sync.sync_failure_risk(spark, large_extract).collect())
        )
        assert (next(result_columns), next(result_columns)) == (ids, labels)
        assert (
            area_under_curve(labels, next(result_columns))
            > area_under_curve(labels, baseline_scores) + 0.03
        )

    @pytest.mark.parametrize(
        ("history", "low", "high"), [(0, 0.49, 0.51), (100, 0, 0.02)]
    )
    def test_scores_risk_when_training_data_has_no_failures(
        self, spark, store, history, low, high
    ):
        train_df = spark.range(history).selectExpr(
            "id AS warehouse_id", "'so' AS ds_code", "1 AS hour", "false AS missing"
        )
        sync.save_risk_model(store, sync_risk.train(train_df))
        unseen_df = spark.sql(
            "SELECT bigint(NULL) AS warehouse_id, 'new' AS ds_code, 5 AS hour"
        )
        assert (
            low
            < sync_risk.score(sync.load_risk_model(store), unseen_df).first().risk
            < high
        )


class TestForecast:
    def test_beats_recent_mean_baseline(self, spark, large_extract):
        counts = query_duckdb(
            large_extract,
            """
            SELECT currency_code, add_time::DATE, count(DISTINCT flow_id) FROM ledger_flows
            WHERE flow_type = 1 AND currency_code IS NOT NULL AND add_time IS NOT NULL GROUP BY ALL
            """,
        )
        actual = {(currency, day): count for currency, day, count in counts}
        baseline_days = [date(2020, 9, day) for day in range(3, 31)]
        predictions = estimates.daily_charge_forecast(spark, large_extract).collect()

        currencies = {currency for currency, day in actual if day < date(2020, 10, 1)}
        keys = [
            (currency, date(2020, 10, day))
            for currency in currencies
            for day in range(1, 15)
        ]
        assert to_multiset(row[:3] for row in predictions) == to_multiset(
            (*key, actual.get(key, 0)) for key in keys
        )
        means = {
            c: np.mean([actual.get((c, day), 0) for day in baseline_days])
            for c in currencies
        }
        forecast_error = sum(abs(row.forecast - row.actual) for row in predictions)
        assert forecast_error < sum(
            abs(means[row.currency_code] - row.actual) for row in predictions
        )

    def test_learns_weekly_seasonality_without_data_leakage(self, spark):
        monday = date(2020, 10, 5)
        day = F.date_add(F.lit(monday), F.col("id").cast("int"))
        actual = (
            F.when(day >= monday, 7).when(F.weekday(day) == 0, 9000).otherwise(3000)
        )
        counts_df = spark.range(-140, 7).select(
            F.lit("USD").alias("currency_code"),
            day.alias("day"),
            actual.alias("actual"),
        )
        predictions = (
            forecast.forecast_counts(counts_df, monday, days=2).orderBy("day").collect()
        )
        assert [row.forecast for row in predictions] == pytest.approx(
            [9000, 3000], rel=0.01
        )


class TestWeights:
    def test_beats_median_density_baseline(self, spark, large_extract):
        ((baseline_error,),) = query_duckdb(
            large_extract,
            """
            WITH products AS (
                SELECT coalesce(product_barcode[-1] IN ('0', '5'), false) AS held_out,
                       product_real_weight::DOUBLE / product_real_height / product_real_width
                           / product_real_length AS density
                FROM wms_products WHERE COLUMNS('product_real_') > 0
            )
            SELECT avg(abs(ln(density / (SELECT median(density) FROM products WHERE NOT held_out))))
            FROM products WHERE held_out
            """,
        )
        estimates_df = estimates.product_weight_estimate(spark, large_extract)
        abs_log_error = F.abs(
            F.log(F.col("estimated_weight") / F.col("product_real_weight"))
        )
        assert (
            estimates_df.where("role = 'test'").agg(F.avg(abs_log_error)).first()[0]
            < 0.7 * baseline_error
        )

    def test_held_out_weights_do_not_affect_estimates(self, spark, messy):
        products_df = weights.assign_train_test_split(
            FileTables(spark, messy)["wms_products"]
        )
        perturbed_weight = F.when(
            F.col("role") == "train", F.col("product_real_weight")
        ).otherwise(999)
        predictions, perturbed_predictions = (
            sorted_column_values(weights.estimate_weights(df), "estimated_weight")
            for df in (
                products_df,
                products_df.withColumn("product_real_weight", perturbed_weight),
            )
        )
        assert predictions == pytest.approx(perturbed_predictions)
        assert (
            len(predictions) == products_df.count()
            and predictions[0] > 0
            and isfinite(predictions[-1])
        )

    def test_estimates_are_null_without_training_rows(self, spark, messy):
        products_df = weights.assign_train_test_split(
            FileTables(spark, messy)["wms_products"]
        )
        estimates_df = weights.estimate_weights(products_df.where("role <> 'train'"))
        assert {row.estimated_weight for row in estimates_df.collect()} == {None}


class TestAnomalies:
    def test_injected_anomalies_rank_first_with_expected_main_aspect(self, spark):
        rng, flows = random.Random(3), []

        def add_flows(account, day, count=4, hour=10, amount=5.0, **columns):
            timestamp = f"{date(2020, 6, 1) + timedelta(days=day)} {hour:02}:00"
            for _ in range(count):
                jittered_amount = f"{amount * rng.uniform(0.7, 1.3):.2f}"
                flows.append(
                    make_flow(
                        len(flows),
                        jittered_amount,
                        timestamp,
                        account_code=account,
                        **columns,
                    )
                )

        injected_anomalies = {
            "volume": {"count": 80},
            "size": {"amount": 500.0},
            "mix": {"types_of_fee": "ADJUST"},
            "timing": {"hour": 2},
        }
        for day in range(60):
            for account in (*injected_anomalies, "steady"):
                add_flows(account, day, count=rng.choice([3, 4, 5]))
            add_flows("always at night", day, hour=2, types_of_fee="ADJUST")
        for account, overrides in injected_anomalies.items():
            add_flows(account, 60, **overrides)

        scored_df = anomalies.score_account_days(
            make_dataframe(spark, "ledger_flows", flows + flows[:50])
        )
        ranked_rows = sorted(
            anomalies.rank_anomalies(scored_df, min_score=5.0).collect()
        )
        assert [row.position for row in ranked_rows] == [1, 2, 3, 4]
        assert {
            (row.account_code, row.main_aspect, row.day) for row in ranked_rows
        } == {(aspect, aspect, date(2020, 7, 31)) for aspect in injected_anomalies}

    def test_scores_are_finite_on_messy_data(self, spark, messy):
        scored_df = anomalies.score_account_days(
            FileTables(spark, messy)["ledger_flows"]
        )
        assert all(isfinite(row.score) for row in scored_df.collect())

    def test_anomaly_rate_is_low_on_normal_data(self, spark, extract):
        ((account_day_count,),) = query_duckdb(
            extract,
            "SELECT count(DISTINCT (account_code, add_time::DATE)) FROM ledger_flows",
        )
        assert (
            0
            < estimates.account_anomaly_scores(spark, extract).count()
            < 0.02 * account_day_count
        )
