"""Retention cleanup to prevent unbounded growth of a long-running application's result tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.operators.joins import union_by_name
from ledgercheck.scratch import materialize
from ledgercheck.sinks import ResultStore


def result_table_cleanup(
    spark: SparkSession, output: str, retention: timedelta
) -> DataFrame:
    """Delete results published by this application and superseded more than ``retention`` ago.

    Returns, for each ``table``, the ``row_count`` visible to readers and the ``stored_rows`` in
    all remaining files. ``stored_rows`` is larger when superseded rows are still retained or
    belong to another application, or when an upserted table holds multiple revisions.
    """
    store = ResultStore(spark, output)
    if not store.tables():
        raise LookupError(f"nothing has been published in {store.folder.location}")
    store.free_replaced(retention)

    def count_rows(table: str, df: DataFrame, count_col: str) -> DataFrame:
        return df.agg(F.lit(table).alias("table"), F.count("*").alias(count_col))

    counts = union_by_name(
        *(
            count_rows(table, store.read(table), "row_count")
            for table in store.tables()
        ),
        *(
            count_rows(table, store.stored_rows(table), "stored_rows")
            for table in store.tables()
        ),
    )
    totals = (F.sum(name).alias(name) for name in ("row_count", "stored_rows"))
    return materialize(counts.groupBy("table").agg(*totals))
