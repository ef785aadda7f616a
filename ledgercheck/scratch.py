"""Working space that every executor can reach, below ``spark.checkpoint.dir``."""

from __future__ import annotations

from contextvars import ContextVar
from typing import Self
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgercheck.files import TemporaryFolder
from ledgercheck.session import is_local_mode

_ACTIVE_SCRATCH_SPACE: ContextVar[WorkingSpace | None] = ContextVar(
    "working_space", default=None
)
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a folder in the session's warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/ledgercheck-scratch"


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique output path for a run that has no explicit output location."""
    return f"{get_shared_folder(spark).rstrip('/')}/ledgercheck-output-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and return a Parquet-backed copy that survives executor loss.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the optimizer
    accurate size statistics, so a small result is broadcast without shuffling the other side of
    a join. The copy is deleted when the enclosing ``WorkingSpace`` or the application exits.
    """
    return _write_copy(df, _ACTIVE_SCRATCH_SPACE.get())


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's DataFrame and release the previous one."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a materialized DataFrame. It must not be read afterwards."""
    _MATERIALIZED_FOLDERS.pop(materialized_df).remove()


class WorkingSpace:
    """Context manager that deletes, on exit, all data its thread materialized within the block."""

    def __enter__(self) -> Self:
        self.folders: list[TemporaryFolder] = []
        self._outer = _ACTIVE_SCRATCH_SPACE.get()
        _ACTIVE_SCRATCH_SPACE.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _ACTIVE_SCRATCH_SPACE.set(self._outer)
        for folder in self.folders:
            folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the outer scope so that it outlives this block."""
        return _write_copy(df, self._outer)


def _write_copy(df: DataFrame, owner: WorkingSpace | None) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "ledgercheck-step")
    if owner:
        owner.folders.append(folder)
    df.write.mode("append").parquet(folder.location)
    materialized_df = spark.read.schema(df.schema).parquet(folder.location)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df
