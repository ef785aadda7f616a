"""Co-locate linked documents in evenly sized shards using balanced label propagation.

Based on Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (2013).
In each pass, every linked document proposes a move to the shard with most of its neighbours, and
the best moves are accepted up to a quota per shard pair. Documents without edges skip these
passes and are assigned afterwards to balance the shards.

All steps are DataFrame operations. Only per-shard totals are collected to the driver.
"""

from __future__ import annotations

from itertools import accumulate
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck.llm.corpus import hash128, select_texts
from ledgercheck.operators.joins import lookup
from ledgercheck.operators.running import sum_before
from ledgercheck.operators.salting import find_hot_keys, salted_join
from ledgercheck.scratch import WorkingSpace, materialize, release

_ID_BYTES = 8
_ASSIGNMENT_COLUMNS = ["doc_id", "weight", "shard"]


def shard_documents(
    documents: DataFrame,
    n_shards: int,
    edges: DataFrame | None = None,
    *,
    balance: Literal["bytes", "rows"] = "bytes",
    passes: int = 8,
) -> DataFrame:
    """Assign rows to shards, returning ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard consecutively. ``size`` is the text's UTF-8 byte length
    plus 8 for the id. ``edges`` has ``doc_id`` and ``other_id`` columns; if omitted, identical
    texts are linked. Balance takes priority: every shard ends up within one document of the mean
    load, so a group too large for one shard is split. Iteration stops early if no document moves.

    A null text counts as zero bytes, and rows with a null id are dropped. Rows that share an id
    go to the same shard, each with its own slot. Edges are deduplicated, and those with a null or
    unknown endpoint are ignored. Ties are broken by a hash of the id, so the result is
    independent of input partitioning.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    weight = {"bytes": F.sum("size"), "rows": F.count("*")}[balance]
    with WorkingSpace() as scratch:
        doc_stats = materialize(
            select_texts(documents).select(
                "doc_id",
                (F.octet_length("text").cast("long") + _ID_BYTES).alias("size"),
                F.crc32("text").alias("text_crc32"),
                hash128("text").alias("digest"),
            )
        )
        nodes = materialize(doc_stats.groupBy("doc_id").agg(weight.alias("weight")))
        assignments = _partition_graph(
            nodes,
            _build_duplicate_edges(doc_stats) if edges is None else edges,
            n_shards,
            passes,
        )
        assigned_rows = materialize(
            lookup(
                doc_stats.drop("digest"), assignments.drop("weight"), "doc_id", "inner"
            )
        )
        return scratch.keep(
            sum_before(
                assigned_rows, ["shard"], ["doc_id", "text_crc32"], slot=F.lit(1)
            )
        )


def write_shards(documents: DataFrame, assignments: DataFrame, location: str) -> None:
    """Write ``doc_id`` and ``text`` to new partition directories ``<location>/shard=<n>``.

    ``assignments`` is the output of ``shard_documents``. A large shard is written by multiple
    tasks; reading its Parquet files in filename order returns the rows in slot order.
    """
    assigned_docs = lookup(
        select_texts(documents),
        assignments.select("doc_id", "shard").distinct(),
        "doc_id",
    )
    sorted_docs = assigned_docs.select("doc_id", "text", "shard").orderBy(
        "shard", "doc_id", F.crc32("text")
    )
    sorted_docs.write.parquet(location, partitionBy="shard")


def _build_duplicate_edges(df: DataFrame) -> DataFrame:
    """Link each duplicate text to the smallest id in its group, to avoid generating all pairs."""
    groups = df.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    groups = materialize(groups.filter("n > 1"))
    return salted_join(
        df, groups, "digest", find_hot_keys(groups, "digest", "n"), F.col("doc_id")
    )


class _Graph:
    """Bidirectional edge list that uses salted joins to handle skew from high-degree nodes."""

    def __init__(self, edges: DataFrame):
        endpoints = edges.select(
            F.col("doc_id").cast("long"), F.col("other_id").cast("long")
        )
        endpoints = endpoints.filter("doc_id <> other_id")
        self.edges = materialize(
            endpoints.union(endpoints.select("other_id", "doc_id")).distinct()
        )
        self.degrees = materialize(self.edges.groupBy("doc_id").count())
        self._hubs = find_hot_keys(self.degrees, "doc_id")

    def edges_of(self, nodes: DataFrame) -> DataFrame:
        return salted_join(self.edges, nodes, "doc_id", self._hubs, F.col("other_id"))

    def with_neighbours(self, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join each edge to its neighbour's row in ``nodes``, added as the struct ``other``."""
        neighbours = nodes.select(
            F.col("doc_id").alias("other_id"), F.struct("*").alias("other")
        )
        return salted_join(edges, neighbours, "other_id", self._hubs, F.col("doc_id"))


def _partition_graph(
    nodes: DataFrame, edges: DataFrame, n_shards: int, passes: int
) -> DataFrame:
    total_weight, mean_weight = nodes.agg(F.sum("weight"), F.avg("weight")).first()
    empty_assignments = nodes.withColumn("shard", F.lit(0)).limit(0)
    if not total_weight:
        return empty_assignments
    graph = _Graph(edges)
    capacity = total_weight // n_shards
    assignments = _assign_by_free_capacity(
        nodes.join(graph.degrees, "doc_id", "semi"),
        empty_assignments,
        n_shards,
        total_weight,
    )
    for iteration in range(passes):
        with WorkingSpace() as scratch:
            moves = _select_moves(graph, assignments, capacity, seed=iteration)
            if moves.isEmpty():
                break
            updated = assignments.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            updated = updated.withColumn("shard", F.coalesce("target", "shard"))
            previous, assignments = assignments, scratch.keep(
                updated.select(_ASSIGNMENT_COLUMNS)
            )
        release(previous)

    assignments = _enforce_capacity(assignments, capacity)
    unassigned = materialize(nodes.join(assignments, "doc_id", "anti"))
    # Assign small documents last so they fill the capacity left by the large ones.
    for size_filter in (F.col("weight") > mean_weight, F.col("weight") <= mean_weight):
        assignments = assignments.union(
            _assign_by_free_capacity(
                unassigned.filter(size_filter), assignments, n_shards, total_weight
            )
        )
    return assignments


def _select_moves(
    graph: _Graph, assignments: DataFrame, capacity: int, seed: int
) -> DataFrame:
    """Return the documents to move in one pass, each with its ``target`` shard."""
    candidates = materialize(
        _filter_improving_moves(
            graph, materialize(_propose_moves(graph, assignments, seed))
        )
    )
    if candidates.isEmpty():
        return candidates
    move_keys = ["shard", "target"]
    ranked = sum_before(candidates, move_keys, ["turn"], ahead=F.col("weight"))
    with_quotas = lookup(
        ranked,
        _compute_move_quotas(candidates, assignments, capacity),
        move_keys,
        "inner",
    )
    return materialize(with_quotas.filter("ahead + weight <= quota"))


def _propose_moves(graph: _Graph, assignments: DataFrame, seed: int) -> DataFrame:
    """Return each document's best ``target`` shard and a ``turn`` sort key, largest gain first."""
    neighbour_counts = (
        graph.with_neighbours(graph.edges, assignments)
        .groupBy("doc_id", F.col("other.shard").alias("target"))
        .count()
    )
    is_current_shard = F.col("target") == F.col("shard")
    best_shard = F.max(
        F.struct("count", is_current_shard, F.xxhash64("target", F.lit(seed)), "target")
    )
    loss = (
        F.sum(F.when(is_current_shard, F.col("count")).otherwise(0))
        - best_shard["count"]
    )
    tiebreaker = F.xxhash64("doc_id", F.lit(seed))
    return (
        neighbour_counts.join(assignments, "doc_id")
        .groupBy(_ASSIGNMENT_COLUMNS)
        .agg(
            best_shard["target"].alias("target"),
            F.struct(loss.alias("loss"), tiebreaker.alias("draw")).alias("turn"),
        )
    )


def _filter_improving_moves(graph: _Graph, proposals: DataFrame) -> DataFrame:
    """Keep moves that still reduce the edge cut after higher-priority neighbours have moved.

    Without this check, two neighbours would swap shards indefinitely.
    """
    edges = graph.with_neighbours(
        graph.edges_of(proposals.filter("target <> shard")), proposals
    )
    neighbour_moves_first = F.col("other.turn") < F.col("turn")
    neighbour_shard = F.when(neighbour_moves_first, F.col("other.target")).otherwise(
        F.col("other.shard")
    )
    gain = F.count_if(neighbour_shard == F.col("target")) - F.count_if(
        neighbour_shard == F.col("shard")
    )
    return edges.groupBy(proposals.columns).agg(gain.alias("gain")).filter("gain > 0")


def _compute_move_quotas(
    candidates: DataFrame, assignments: DataFrame, capacity: int
) -> DataFrame:
    """Compute the weight allowed from ``shard`` to ``target``: swapped weight plus free capacity."""
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    preceding_window = (
        Window.partitionBy("target")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    loads = assignments.groupBy(F.col("shard").alias("target")).agg(
        F.sum("weight").alias("load")
    )
    swapped_weight = F.when(
        F.count("*").over(pair_window) == 2, F.min("asked").over(pair_window)
    ).otherwise(0)
    reserved_capacity = F.sum(F.col("asked") - F.col("traded")).over(preceding_window)
    free_capacity = F.greatest(
        capacity - F.zeroifnull("load") - F.zeroifnull(reserved_capacity), F.lit(0)
    )
    return (
        candidates.groupBy("shard", "target")
        .agg(F.sum("weight").alias("asked"))
        .withColumn("traded", swapped_weight)
        .join(loads, "target", "left")
        .select("shard", "target", (F.col("traded") + free_capacity).alias("quota"))
    )


def _enforce_capacity(assignments: DataFrame, capacity: int) -> DataFrame:
    """Unassign the heaviest documents from shards that uneven swaps have pushed over capacity."""
    if all(load <= capacity for load in _get_shard_loads(assignments).values()):
        return assignments
    running_totals = sum_before(
        assignments, ["shard"], ["weight", "doc_id"], below=F.col("weight")
    )
    within_capacity = F.col("below") + F.col("weight") <= capacity
    return materialize(
        running_totals.filter(within_capacity).select(_ASSIGNMENT_COLUMNS)
    )


def _assign_by_free_capacity(
    nodes: DataFrame, assignments: DataFrame, n_shards: int, total_weight: int
) -> DataFrame:
    """Assign nodes to shards in hash order, in proportion to each shard's free capacity."""
    loads = _get_shard_loads(assignments)
    added_weight = nodes.agg(F.sum("weight")).first()[0] or 0
    *cumulative_free, total_free = accumulate(
        max(total_weight - n_shards * loads.get(n, 0), 0) for n in range(n_shards)
    )
    # Double the offsets so that each document's midpoint is an integer.
    boundaries = F.lit(
        [2 * added_weight * limit // max(total_free, 1) for limit in cumulative_free]
    ).cast("array<long>")
    running_totals = sum_before(
        nodes.withColumn("draw", F.xxhash64("doc_id")),
        [],
        ["draw"],
        ahead=F.col("weight"),
    )
    midpoint = 2 * F.col("ahead") + F.col("weight")
    shard = F.size(F.filter(boundaries, lambda boundary: boundary < midpoint))
    return materialize(
        running_totals.withColumn("shard", shard).select(_ASSIGNMENT_COLUMNS)
    )


def _get_shard_loads(assignments: DataFrame) -> dict[int, int]:
    return dict(assignments.groupBy("shard").agg(F.sum("weight")).collect())
