import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgercheck.llm.kmeans_tree import KMeansTree
from ledgercheck.llm.neighbours import (
    VectorIndex,
    assign_query_blocks,
    find_nearest_neighbours,
)
from tests.compare import to_multiset


@pytest.fixture
def vectors(spark):
    extra_columns = {
        name: F.lit("extra") for name in ("leaf", "cell", "score", "rank", "leaves")
    }
    schema = "vec_id long, embedding array<double>"
    return lambda rows: spark.createDataFrame(rows, schema).withColumns(extra_columns)


def brute_force_neighbours(rows, queries, k):
    ids, matrix = (np.array(column) for column in zip(*rows))
    for query_id, query in queries:
        scores = (matrix * np.array(query)).sum(axis=1)
        ranked_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        for rank, i in enumerate(ranked_indices[:k], 1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def recall(actual, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 12))[rng.integers(40, size=count)]
    points = (centroids + 0.3 * rng.normal(size=(count, 12))) * rng.uniform(
        0.5, 2, (count, 1)
    )
    return list(enumerate(points.tolist()))


def test_best_bins_lists_every_leaf_once():
    points = np.array([vector for _, vector in make_clustered_vectors(500)])
    tree = KMeansTree(points, branching=3, leaf_size=10)
    assert sorted(tree.best_bins(points[0])) == list(range(tree.n_leaves))
    assert tree.leaves_of(points).max() < tree.n_leaves


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(vectors):
    rows = make_clustered_vectors(400)
    rows += [(1000 - i, rows[0][1]) for i in range(200)]
    index = VectorIndex(vectors(rows), sample_size=200, leaf_size=16)
    result = index.search(
        vectors(rows[::20]), 5, index.tree.n_leaves, cell_size=64, block_size=8
    )
    assert to_multiset(result) == to_multiset(
        brute_force_neighbours(rows, rows[::20], 5)
    )


def test_calibrated_search_maintains_recall_on_held_out_queries(vectors):
    rows = make_clustered_vectors(4000)
    index = VectorIndex(vectors(rows), sample_size=2000, leaf_size=32)
    calibration = index.calibrate(vectors(rows[:100]), 10, recall=0.95)
    assert calibration.visits < index.tree.n_leaves / 4
    result = index.search(vectors(rows[100:400]), 10, calibration.visits).collect()
    assert len(result) == 3000
    assert recall(result, brute_force_neighbours(rows, rows[100:400], 10)) >= 0.93


def test_ignores_invalid_and_duplicate_rows(vectors):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 2.0]), (3, [1.0, 0.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = vectors(
        [
            *valid_rows,
            valid_rows[0],
            (None, [5.0, 5.0]),
            *enumerate(invalid_embeddings, 10),
        ]
    )
    result = find_nearest_neighbours(df, df, 20).select(
        "query_id", "rank", "vec_id", "score"
    )
    assert to_multiset(result) == to_multiset(
        brute_force_neighbours(valid_rows, valid_rows, 20)
    )


def test_returns_no_neighbours_for_empty_inputs_or_self_match(vectors):
    empty_df = vectors([])
    single_row_df = vectors([(1, [1.0])])
    for corpus, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(corpus, queries, 3).collect() == []


def test_replicates_each_cell_only_for_its_query_blocks(spark):
    corpus = spark.range(3).selectExpr("id AS vec_id", "id AS cell")
    queries = spark.range(105).selectExpr(
        "id AS vec_id", "IF(id < 100, 0L, 1L) AS cell"
    )
    join_sides = assign_query_blocks(corpus, queries, 25)
    corpus_blocks, query_blocks = (
        side.select("cell", "block").collect() for side in join_sides
    )
    assert sorted(corpus_blocks) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]
    assert len(query_blocks) == 105 and set(query_blocks) == set(corpus_blocks)
