"""Running aggregates that scale to arbitrarily large groups.

A plain window sends a whole group to one task. Here rows are range-partitioned by the group and
sort keys into blocks of roughly equal size, so a large group spans many blocks. The window is
evaluated within each block, then combined with the aggregate of the group's preceding blocks.

``order`` must be unique within each group; otherwise the order of tied rows is nondeterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck.operators.joins import lookup
from ledgercheck.scratch import materialize
from ledgercheck.session import get_shuffle_partitions

_BLOCK = "_block"


def sum_before(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a running sum of each named value over the group's preceding rows (0 if none)."""

    def add_offset(offset: Column, block_sum: Column) -> Column:
        return F.coalesce(offset, F.lit(0)) + F.coalesce(block_sum, F.lit(0))

    return _aggregate_before(rows, by, order, values, F.sum, add_offset)


def max_before(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a running maximum of each named value over the group's preceding rows (null if none)."""
    return _aggregate_before(rows, by, order, values, F.max, F.greatest)


def add_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return sum_before(rows, by, order, **{output_col: F.lit(1)}).withColumn(
        output_col, F.col(output_col) + 1
    )


def _aggregate_before(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range bounds are sampled, so materialize the blocks to keep both reads consistent.
    blocks = materialize(
        rows.repartitionByRange(*by, *order).withColumn(_BLOCK, F.spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*by, _BLOCK).orderBy(*order).rowsBetween(*preceding_frame)
    )
    block_window = Window.partitionBy(*by).orderBy(_BLOCK).rowsBetween(*preceding_frame)
    offset_cols = {name: f"_carried_{name}" for name in values}

    # Partition by block ID for one block per task; hash partitioning would cause collisions.
    block_aggregates = blocks.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _BLOCK
    ).withColumns(
        {name: aggregate(value).over(row_window) for name, value in values.items()}
    )
    offsets = (
        blocks.groupBy(*by, _BLOCK)
        .agg(
            *(
                aggregate(value).alias(offset_cols[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {name: aggregate(name).over(block_window) for name in offset_cols.values()}
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    # Safe to broadcast: a block boundary splits at most one group, so there are fewer offset
    # rows than partitions.
    joined = lookup(
        block_aggregates, F.broadcast(offsets), [*by, _BLOCK], null_safe=True
    )
    return joined.withColumns(
        {name: combine(F.col(offset_cols[name]), F.col(name)) for name in values}
    ).drop(_BLOCK, *offset_cols.values())
