"""Merge-on-read revisions for keyed tables, so that an upsert writes only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REVISION = "_revision"
_REMOVED = "_removed"


def as_revision(
    changes_df: DataFrame, revision: int, delete_col: str | None = None
) -> DataFrame:
    """Tag changes with a revision number. The boolean column ``delete_col`` marks tombstones."""
    revision_df = changes_df.withColumn(_REVISION, F.lit(revision))
    if delete_col is None:
        return revision_df.withColumn(_REMOVED, F.lit(False))
    return revision_df.withColumn(_REMOVED, F.col(delete_col).eqNullSafe(True)).drop(
        delete_col
    )


def drop_tombstones(revision_df: DataFrame) -> DataFrame:
    """Drop the tombstones and revision metadata columns from a single revision."""
    return revision_df.filter(~F.col(_REMOVED)).drop(_REVISION, _REMOVED)


def get_latest_revisions(revisions_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, unless it is a tombstone. Null is a valid key value."""
    output_cols = [
        name for name in revisions_df.columns if name not in (_REVISION, _REMOVED)
    ]
    value_cols = [name for name in output_cols if name not in key_cols]
    return (
        revisions_df.groupBy(*key_cols)
        .agg(
            *(F.max_by(name, _REVISION).alias(name) for name in (*value_cols, _REMOVED))
        )
        .filter(~F.col(_REMOVED))
        .select(*output_cols)
    )
