"""Shared helpers for corpus operators: document projections, hashing and text UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgercheck.shipping import ship_library

# Join key for per-document results. The hash separates rows with the same id but different text.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    return documents.where(F.col("doc_id").isNotNull())


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``."""
    return drop_null_doc_ids(documents).select(
        *document_key_columns(), sanitized_text().alias("text")
    )


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the full ``row`` as a struct to avoid name clashes."""
    return drop_null_doc_ids(documents).select(
        *document_key_columns(), F.struct("*").alias("row")
    )


def hash128(value: Column | str) -> Column:
    """Return a 128-bit hash. With 64 bits, distinct lines in a large corpus would collide."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def is_held_out() -> Column:
    """Check whether a document is in the deterministic 25% holdout set, excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size if no limit is set.

    Spark's default batch of 10,000 documents, with its copies on the JVM and Python sides, would
    use a few hundred megabytes of off-heap memory per task.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


def apply_text_udf(
    spark: SparkSession, func: Callable[[str], object], return_type: pa.DataType
) -> Column:
    """Apply a Python function to each row's text using an Arrow UDF."""
    prepare_workers(spark)

    @F.arrow_udf(from_arrow_type(return_type))
    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in batch], return_type)

    # Mark the expensive UDF nondeterministic so Spark never copies it into a filter and reruns it.
    return process_batch.asNondeterministic()(sanitized_text())
