"""Streaming file sources and exactly-once micro-batch writes to the result store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgercheck.scratch import WorkingSpace
from ledgercheck.session import is_local_mode, get_shuffle_partitions
from ledgercheck.sinks import ResultStore
from ledgercheck.sources.schemas import schema_of

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()
_RETENTION = timedelta(days=1)
_BATCHES_PER_CLEANUP = 256


def read_landing_stream(
    spark: SparkSession, landing: str, table: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files recursively from ``<table>`` or ``<table>.parquet`` in ``landing``."""
    return (
        spark.readStream.schema(schema_of(table))
        # The default maxFileAge would ignore files over a week older than the newest file.
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=batch_bytes,
            maxFileAge="36500d",
        ).parquet(f"{landing}/{{{table},{table}.parquet}}")
    )


def read_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Emit one row with no columns per trigger, so a batch runs even without new input."""
    source = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return source.load().select()


def start(
    name: str,
    updates: DataFrame,
    store: ResultStore,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each batch, resuming from its checkpoint.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all
    available input and stops. The batch ID is committed atomically with the batch's changes, so a
    batch replayed after a crash is not applied twice. Results that this application wrote to the
    store and that were superseded over a day ago are cleaned up periodically.
    """
    last_batch_key = f"{name}/last_batch"

    def process_exactly_once(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.note(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the saved progress of {name} is older than its results"
            )
        if batch_id == last_batch_id:
            # The results are already committed, but the batch must run to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with WorkingSpace(), store.transaction():
            process_batch(_rebind_to_session(store.spark, batch))
            store.set_note(last_batch_key, batch_id)
        if (batch_id + 1) % _BATCHES_PER_CLEANUP == 0:
            store.free_replaced(_RETENTION)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder.path(f"_progress/{name}"))
        .foreachBatch(process_exactly_once)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _stream_settings(updates.sparkSession):
        return writer.start()


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Persist a batch to executor disks within the context to avoid rereading its sources.

    This preserves partitioning, unlike a materialized copy, whose narrow files would be packed
    into fewer, larger tasks. A partition lost with its executor is recomputed from the source.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        batch.unpersist()


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a streaming query.

    Streaming does not coalesce small partitions, so local mode is capped at the number of cores.
    """
    sc = spark.sparkContext
    shuffle_partitions = get_shuffle_partitions(spark)
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if is_local_mode(spark)
        else shuffle_partitions
    )


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``, since AQE skew handling is disabled in the streaming session."""
    view = f"batch_{uuid4().hex}"
    batch.createGlobalTempView(view)
    try:
        return spark.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming settings. A query started in this context clones the session."""
    with _START_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = get_state_partitions(spark)
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        _configure(spark, settings)
        try:
            yield
        finally:
            _configure(spark, original_settings)


def _configure(spark: SparkSession, settings: dict[str, str | int | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
