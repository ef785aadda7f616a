import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ledgercheck.operators.subsets import (
    find_smallest_subsets_by_group,
    find_smallest_subset,
)
from tests.samples import money

CAUSES = ("a", "b", "c")


@pytest.fixture(scope="module")
def groups():
    rng, groups = random.Random(5), {}
    for owner in [None, *range(200)]:
        group_fields = {"owner": owner, "rest": money(rng.randint(1, 20))}
        groups[owner] = [
            dict(
                group_fields,
                item=item,
                cause=rng.choice(CAUSES),
                effect=money(rng.randint(-4, 9)),
            )
            for item in range(rng.randint(1, 8))
        ]
    return groups


def search(spark, groups, **kwargs):
    candidates_df = spark.createDataFrame(
        pa.Table.from_pylist(sum(groups.values(), []))
    )
    return {
        row.owner: row
        for row in find_smallest_subsets_by_group(
            candidates_df, ["owner"], CAUSES, **kwargs
        ).collect()
    }


def get_subsets_up_to(candidates, max_size):
    return [
        list(subset)
        for count in range(max_size)
        for subset in combinations(candidates, count + 1)
    ]


def find_smallest_matching_subsets(subsets, target_sum):
    matches = [
        subset
        for subset in subsets
        if sum(candidate["effect"] for candidate in subset) == target_sum
    ]
    return [subset for subset in matches if len(subset) == min(map(len, matches))]


def test_subset_search_matches_brute_force(spark, groups, many_partitions):
    actual = search(spark, groups)
    for owner, candidates in groups.items():
        smallest_subsets = find_smallest_matching_subsets(
            get_subsets_up_to(candidates, len(candidates)), candidates[0]["rest"]
        )
        expected_items = (
            [candidate["item"] for candidate in smallest_subsets[0]]
            if smallest_subsets
            else None
        )
        assert actual[owner]["items"] == expected_items
        assert bool(actual[owner].ambiguous) == (len(smallest_subsets) > 1)
        assert actual[owner].complete
    assert {row.size for row in actual.values()} >= {None, 1, 2, 3, 4}


def test_oversized_groups_fall_back_to_singletons_pairs_and_cause_combinations(
    spark, groups
):
    actual = search(spark, groups, max_half_sets=0)
    for owner, candidates in groups.items():
        small_subsets = get_subsets_up_to(candidates, 2)
        target_sum = candidates[0]["rest"]
        cause_combinations = get_subsets_up_to(CAUSES, 3)
        cause_subsets = [
            [row for row in candidates if row["cause"] in combination]
            for combination in cause_combinations
        ]
        items, causes = actual[owner]["items"] or [], actual[owner]["causes"] or []
        selected_rows = [
            row for row in candidates if row["item"] in items or row["cause"] in causes
        ]
        assert selected_rows in (
            find_smallest_matching_subsets(small_subsets + cause_subsets, target_sum)
            or [[]]
        )
        assert actual[owner].complete == (bool(items) or len(candidates) == 1)
        if items:
            assert actual[owner].ambiguous == (
                len(find_smallest_matching_subsets(small_subsets, target_sum)) > 1
            )


def test_search_reports_incomplete_at_memory_limit():
    amounts = [1 << bit for bit in range(20)]
    assert find_smallest_subset(amounts, 0b11111, max_half_sets=200) == ([], 0, False)
    assert find_smallest_subset(amounts, sum(amounts), 250_000) == (
        list(range(20)),
        1,
        True,
    )


def test_skips_sorting_when_no_partial_sums_match():
    amounts = [2 << bit for bit in range(20)]
    with patch.object(np, "argsort", wraps=np.argsort) as argsort_spy:
        assert find_smallest_subset(amounts, 1_000_001, 250_000) == ([], 0, True)
    argsort_spy.assert_not_called()
