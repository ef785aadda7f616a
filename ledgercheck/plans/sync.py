"""Jobs that track charges whose sync to the ledger is delayed or fails."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.functions.periods import timestamp_ntz_literal
from ledgercheck.models import sync_risk
from ledgercheck.operators import sketches, sync
from ledgercheck.operators.entries import filter_valid_documents
from ledgercheck.plans.defaults import RUN_DATE, TRAINING_END
from ledgercheck.scratch import materialize
from ledgercheck.sinks import ResultStore, open_store
from ledgercheck.sources import Source, open_tables

CASES = "unsynced_code_cases"
ORDER_FILTER = "ledger_order_filter"

_TABLES = ("billing_documents", "ledger_orders")
_CASES_AS_OF_KEY = "unsynced_code_cases/as_of"
_FILTER_SIZE_KEY = "ledger_order_filter/size"
_RISK_MODEL_PATH_KEY = "sync_risk_model/folder"


def unsynced_code_cases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Track a case for each code that missed the ledger sync deadline, resolving it once synced.

    The table is updated to match a full recompute as of ``run_date``, so late-arriving rows can
    correct or withdraw cases. A run dated before the last applied date is a no-op.
    """
    store = open_store(spark, output)
    day = run_date.isoformat()
    if day >= store.note(_CASES_AS_OF_KEY, day):
        sources = open_tables(spark, source).several(*_TABLES)
        cases = materialize(sync.get_cases_as_of(*sources, run_date))
        existing = store.read(CASES) if store.has(CASES) else cases.limit(0)
        with store.transaction():
            store.upsert(
                CASES, sync.diff_cases(existing, cases), ["bb_refer_code"], "withdrawn"
            )
            store.set_note(_CASES_AS_OF_KEY, day)
    return store.read(CASES)


def sync_failure_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Find warehouses, business types and hours with unusually high sync failure rates."""
    return sync.find_failure_hotspots(
        sync.get_sync_outcomes(*open_tables(spark, source).several(*_TABLES))
    )


def approx_sync_lag_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate ledger sync lag quantiles, used to size the monitors' lookback windows."""
    lags = sync.compute_sync_lags(*open_tables(spark, source).several(*_TABLES))
    group_columns = ["warehouse_id", "month"]
    return sketches.estimate_quantiles(
        lags, group_columns, "lag", [50, 95, 99], "document_count"
    )


def approx_missing_order_screen(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Use a Bloom filter to find valid documents whose code is definitely not in the ledger."""
    tables = open_tables(spark, source)
    store = open_store(spark, output)
    store_order_filter(store, tables["ledger_orders"])
    missing = screen_documents(store, tables["billing_documents"])
    return store.replace("approx_missing_order_screen", missing)


def store_order_filter(store: ResultStore, headers: DataFrame) -> None:
    """Publish a Bloom filter of the ledger's order numbers."""
    bloom_filter = sketches.CodeBloomFilter.build(headers, "order_number")
    with store.transaction():
        store.replace(ORDER_FILTER, bloom_filter.words)
        store.set_note(_FILTER_SIZE_KEY, bloom_filter.size)


def screen_documents(store: ResultStore, documents: DataFrame) -> DataFrame:
    """Screen documents against the published Bloom filter without reading the ledger."""
    bloom_filter = sketches.CodeBloomFilter(
        store.read(ORDER_FILTER), store.note(_FILTER_SIZE_KEY)
    )
    valid_documents = filter_valid_documents(documents).select(
        "bb_id", "bb_refer_code", "bb_charge_time"
    )
    return bloom_filter.surely_absent(valid_documents, "bb_refer_code")


def sync_failure_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Score each new charge's sync failure risk with a model trained on earlier charges."""
    outcomes = materialize(
        sync.get_sync_outcomes(*open_tables(spark, source).several(*_TABLES))
    )
    is_new = F.col("bb_charge_time") >= timestamp_ntz_literal(training_end)
    store = open_store(spark, output)
    save_risk_model(store, sync_risk.train(outcomes.filter(~is_new)))
    scored = sync_risk.score(load_risk_model(store), outcomes.filter(is_new))
    return store.replace("sync_failure_risk", scored.select("bb_id", "missing", "risk"))


def save_risk_model(store: ResultStore, model: LogisticRegressionModel) -> None:
    """Save the model as a new version, keeping earlier ones, then mark it as current."""
    model_dir = f"sync_risk_model/{uuid4().hex}"
    model.save(store.folder.path(model_dir))
    store.set_note(_RISK_MODEL_PATH_KEY, model_dir)


def load_risk_model(store: ResultStore) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(
        store.folder.path(store.note(_RISK_MODEL_PATH_KEY))
    )
