"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to one leaf. A query probes
leaves best-bin-first. The number of probes is calibrated against exact search on sampled queries.

For the search, leaves are packed into cells of bounded size: small leaves share a cell, and an
oversized leaf is split across several. Each cogroup pairs one cell with one block of the queries
that probe it, so task memory is independent of both corpus size and query count. A cell is
replicated once per query block, so a cell that no query probes is not shuffled at all.

Vectors and queries are DataFrames of ``vec_id`` and ``embedding``. Rows are dropped if the id is
null, or the vector is null, zero, has a null or non-finite component, or does not have the most
common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
columns are ignored, and an empty input gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ledgercheck.llm.kmeans_tree import KMeansTree
from ledgercheck.llm.sampling import hash_sample
from ledgercheck.operators.joins import lookup
from ledgercheck.scratch import WorkingSpace, materialize
from ledgercheck.session import get_shuffle_partitions
from ledgercheck.shipping import ship_library

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)
_ROUTE_TYPE = pa.list_(
    pa.struct(
        {
            "first_cell": pa.int32(),
            "n_cells": pa.int32(),
            "leaves": pa.list_(pa.int32()),
        }
    )
)
_SEARCH_KEYS = ("cell", "block")
_MIN_CELL_SIZE = 256
_QUERY_BATCH_SIZE = 256
_EXPANSION_FACTOR = 1.1
_ROUNDING_TOLERANCE = 1e-12


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall achieved on the trial queries."""

    visits: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, *, recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and search an index, adding ``leaf_visits`` and ``trial_recall`` columns."""
    index = VectorIndex(vectors)
    calibration = index.calibrate(queries, k, recall=recall)
    return index.search(queries, k, calibration.visits).withColumns(
        {
            "leaf_visits": F.lit(calibration.visits),
            "trial_recall": F.lit(calibration.recall),
        }
    )


class VectorIndex:
    """A k-means tree index over all valid vectors, fitted on at most ``sample_size`` of them."""

    def __init__(
        self,
        vectors: DataFrame,
        *,
        sample_size: int = 32_768,
        branching: int = 8,
        leaf_size: int = 128,
    ):
        self._spark = vectors.sparkSession
        ship_library(self._spark)
        with WorkingSpace() as scratch:
            valid_vectors = materialize(_clean_vectors(vectors))
            dimension_counts = valid_vectors.groupBy(
                F.size("embedding").alias("length")
            ).count()
            most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
            self.dimension = most_common["length"] if most_common else 0
            valid_vectors = valid_vectors.where(F.size("embedding") == self.dimension)
            sample = np.unique(
                _to_matrix(_sample_vectors(valid_vectors, sample_size)["embedding"]),
                axis=0,
            )
            self.tree = tree = KMeansTree(sample, branching, leaf_size)

            @F.arrow_udf("int")
            def assign_leaf(embeddings: pa.Array) -> pa.Array:
                return pa.array(tree.leaves_of(_to_matrix(embeddings)))

            self.entries = scratch.keep(
                valid_vectors.withColumn("leaf", assign_leaf("embedding"))
            )

    def calibrate(
        self, queries: DataFrame, k: int, *, recall: float, trials: int = 256
    ) -> Calibration:
        """Increase the probe count until ``trials`` sampled queries reach the target recall.

        The mean recall must exceed the target by at least two standard errors.
        """
        trial_queries = _sample_vectors(self._fitting(queries), trials)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_top_k(pa.table(batch), trial_queries, k).to_batches()

        candidates = self.entries.mapInArrow(
            brute_force_search, from_arrow_schema(_RESULT_SCHEMA)
        )
        ground_truth = dict(
            _rank_top_k(candidates, k)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
            .collect()
        )
        probe_ranks = [
            np.argsort(list(self.tree.best_bins(query)))[ground_truth[query_id]]
            for query_id, query in zip(
                trial_queries["vec_id"].to_pylist(),
                _to_matrix(trial_queries["embedding"]),
            )
            if query_id in ground_truth
        ]
        n_probes = 1
        while probe_ranks and n_probes < self.tree.n_leaves:
            recalls = np.array([np.mean(ranks < n_probes) for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall:
                return Calibration(n_probes, float(recalls.mean()))
            n_probes = ceil(n_probes * _EXPANSION_FACTOR)
        return Calibration(self.tree.n_leaves, 1.0)

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int,
        *,
        cell_size: int = 8192,
        block_size: int = 2048,
    ) -> DataFrame:
        """Return the top ``k`` neighbours of each query.

        The columns are ``query_id``, one-based ``rank``, ``vec_id`` and the exact ``score``. Ties
        go to the smaller id, and the query's own id is excluded. A query probes more than
        ``n_probes`` leaves if needed to reach ``k`` candidates, so only a small index returns
        fewer results.
        """
        leaf_sizes = defaultdict(int, self.entries.groupBy("leaf").count().collect())
        tree = self.tree
        n_partitions = get_shuffle_partitions(self._spark)
        # Use smaller cells for a small index so that it still spreads across the partitions.
        cell_size = min(
            cell_size, max(sum(leaf_sizes.values()) // n_partitions, _MIN_CELL_SIZE)
        )
        cell_ranges = _assign_leaf_cells(
            [leaf_sizes[leaf] for leaf in range(tree.n_leaves)], cell_size
        )

        def route_query(query: np.ndarray) -> list[tuple]:
            leaves_by_range = defaultdict(list)
            n_candidates = 0
            for n_probed, leaf in enumerate(tree.best_bins(query), 1):
                leaves_by_range[cell_ranges[leaf]].append(leaf)
                n_candidates += leaf_sizes[leaf]
                if n_probed >= n_probes and n_candidates > k:
                    break
            return [
                (*cell_range, leaves) for cell_range, leaves in leaves_by_range.items()
            ]

        @F.arrow_udf(from_arrow_type(_ROUTE_TYPE))
        def route_queries(embeddings: pa.Array) -> pa.Array:
            return pa.array(map(route_query, _to_matrix(embeddings)), _ROUTE_TYPE)

        def search_cell(entries: pa.Table, cell_queries: pa.Table) -> pa.Table:
            return _search_top_k(entries, cell_queries, k)

        layout = self._spark.createDataFrame(
            pa.table(
                dict(
                    zip(("first_cell", "n_cells"), zip(*cell_ranges)),
                    leaf=range(len(cell_ranges)),
                )
            )
        )
        id_hash = F.xxhash64("vec_id")
        first_cell = F.col("first_cell").cast("long")
        entries = self.entries.join(F.broadcast(layout), "leaf").select(
            *self.entries.columns,
            (first_cell + F.pmod(id_hash, F.col("n_cells"))).alias("cell"),
        )
        # Repartition by the id's hash. Spark would drop a shuffle on the id itself as redundant
        # and coalesce the partitions.
        queries = self._fitting(queries).repartition(n_partitions, id_hash)
        routed_queries = materialize(
            queries.withColumn("route", route_queries("embedding"))
        )
        cell_queries = routed_queries.select(
            *queries.columns, F.inline("route")
        ).select(
            *queries.columns,
            "leaves",
            F.explode(F.sequence(first_cell, first_cell + F.col("n_cells") - 1)).alias(
                "cell"
            ),
        )
        # The compute cost per byte is high, so AQE must not coalesce these partitions.
        entries, cell_queries = (
            df.repartition(n_partitions, *_SEARCH_KEYS).groupBy(*_SEARCH_KEYS)
            for df in assign_query_blocks(entries, cell_queries, block_size)
        )
        candidates = entries.cogroup(cell_queries).applyInArrow(
            search_cell, from_arrow_schema(_RESULT_SCHEMA)
        )
        return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).where(F.size("embedding") == self.dimension)


def assign_query_blocks(
    entries: DataFrame, queries: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split each ``cell``'s queries into blocks of about ``block_size`` rows.

    Return the entries, replicated once per block of their cell, and the queries with their block.
    """
    # At most one row per cell: Spark broadcasts this as long as its measured size allows.
    block_counts = materialize(
        queries.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    query_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    return (
        entries.join(block_counts, "cell")
        .withColumn("block", all_blocks)
        .drop("blocks"),
        lookup(queries, block_counts, "cell", "inner")
        .withColumn("block", query_block)
        .drop("blocks"),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    sampled_ids = hash_sample(vectors.select("vec_id"), "vec_id", size)
    return (
        vectors.join(F.broadcast(sampled_ids), "vec_id", "semi")
        .toArrow()
        .sort_by("vec_id")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(embeddings):
        return np.empty((0, 0))
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _assign_leaf_cells(leaf_sizes: list[int], cell_size: int) -> list[tuple[int, int]]:
    """Pack leaves into cells and return ``(first_cell, n_cells)`` for each leaf."""
    cell_ranges = []
    first_cell = 0
    n_cells = 0
    n_vectors = cell_size + 1
    for size in leaf_sizes:
        if n_vectors + size > cell_size:
            first_cell = first_cell + n_cells
            n_cells = max(ceil(size / cell_size), 1)
            n_vectors = 0
        n_vectors += size
        cell_ranges.append((first_cell, n_cells))
    return cell_ranges


def _search_top_k(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries within its ``leaves``.

    All entries are searched if ``queries`` has no ``leaves`` column.
    """
    if not entries.num_rows or not queries.num_rows:
        return _RESULT_SCHEMA.empty_table()
    entries = entries.sort_by("leaf")
    ids = entries["vec_id"].to_numpy()
    leaves = entries["leaf"].to_numpy()
    vectors = _to_matrix(entries["embedding"])
    tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1).max()
    results = []
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_vectors = _to_matrix(batch["embedding"])
        products = _compute_dot_products(vectors, leaves, query_vectors, batch)
        for query_id, query, approx_scores in zip(
            batch["vec_id"].to_pylist(), query_vectors, products
        ):
            approx_scores[ids == query_id] = -np.inf
            rows = np.flatnonzero(approx_scores > -np.inf)
            if len(rows) > k:
                threshold = np.partition(approx_scores[rows], -k)[
                    -k
                ] - tolerance * np.linalg.norm(query)
                rows = rows[approx_scores[rows] >= threshold]
            # Rounding in a matrix product depends on row position. Rescore row by row so that
            # identical vectors tie exactly.
            scores = (vectors[rows] * query).sum(axis=1)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            rows = rows[top_k]
            results.append(
                (np.full(len(rows), query_id), ids[rows], leaves[rows], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _compute_dot_products(
    vectors: np.ndarray,
    leaves: np.ndarray,
    query_vectors: np.ndarray,
    queries: pa.RecordBatch,
) -> np.ndarray:
    """Compute the query-by-vector dot products leaf by leaf, with ``-inf`` for unprobed leaves."""
    if "leaves" not in queries.schema.names:
        return query_vectors @ vectors.T
    probed_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    query_indices = pc.list_parent_indices(queries["leaves"]).to_numpy()
    products = np.full((len(query_vectors), len(vectors)), -np.inf)
    for leaf, start, size in zip(
        *np.unique(leaves, return_index=True, return_counts=True)
    ):
        rows = query_indices[probed_leaves == leaf]
        leaf_slice = slice(start, start + size)
        products[rows, leaf_slice] = query_vectors[rows] @ vectors[leaf_slice].T
    return products


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(score_window)).where(
        F.col("rank") <= k
    )
