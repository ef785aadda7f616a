"""Display names from the warehouse system's lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The lookup table column that serves as the join key for each kind of entry.
_JOIN_KEY_BY_KIND = {
    "warehouse": "entry_id",
    "user": "entry_id",
    "fee_type": "code",
    "return_status": "code",
}


def with_label(
    df: DataFrame, labels: DataFrame, kind: str, join_key: Column, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the label matching ``join_key``, or null if there is no match."""
    label_lookup = labels.filter(F.col("kind") == kind).select(
        F.col(_JOIN_KEY_BY_KIND[kind]).alias("_entry"), F.col("label").alias("_label")
    )
    labelled = df.join(label_lookup, join_key == F.col("_entry"), "left")
    return labelled.withColumn(output_col, F.col("_label")).drop("_entry", "_label")


def with_return_status(df: DataFrame, labels: DataFrame, output_col: str) -> DataFrame:
    """Set ``output_col`` to the display name of ``asro_status``."""
    return with_label(
        df, labels, "return_status", F.col("asro_status").cast("string"), output_col
    )
