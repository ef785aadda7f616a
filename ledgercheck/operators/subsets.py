"""Subset-sum search for the smallest set of amounts that adds up to a target.

Subsets are searched in order of size using meet-in-the-middle, which matches the sums of all
half-size subsets against each other. Their number grows exponentially, so a search that would
need more than ``max_half_sets`` of them stops and is reported as incomplete.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import comb
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgercheck.functions.money import TOTAL, total
from ledgercheck.operators.joins import lookup, union_by_name
from ledgercheck.shipping import ship_library

# Covers all subsets for 20 candidates, up to size 6 for 100, and up to size 4 for 700.
MAX_HALF_SETS = 250_000


class SubsetSearchResult(NamedTuple):
    """The result of a subset-sum search.

    ``positions`` is the lexicographically first smallest match, ``ways`` is the number of matches
    of that size, and ``complete`` is false if the search hit its limit.
    """

    positions: list[int]
    ways: int
    complete: bool


class _Combinations(NamedTuple):
    """All combinations of one size, in lexicographic order.

    Each is stored as a parent combination in ``smaller`` plus a ``last`` position.
    """

    first: np.ndarray
    last: np.ndarray
    sums: np.ndarray
    parents: np.ndarray | None = None
    smaller: _Combinations | None = None

    def grown(self, values: np.ndarray) -> Self:
        child_counts = len(values) - 1 - self.last
        parents = np.repeat(np.arange(len(child_counts)), child_counts)
        last = np.arange(len(parents)) + (len(values) - child_counts.cumsum())[parents]
        first = self.first[parents] if self.smaller else last
        return _Combinations(
            first, last, self.sums[parents] + values[last], parents, self
        )

    def members(self, index: int) -> list[int]:
        if not self.smaller:
            return []
        return [*self.smaller.members(self.parents[index]), int(self.last[index])]


def find_smallest_subsets_by_group(
    candidates: DataFrame,
    by: Sequence[str],
    causes: Sequence[str],
    max_half_sets: int = MAX_HALF_SETS,
) -> DataFrame:
    """Find each group's smallest subset of candidates whose ``effect`` sums to its ``rest``.

    ``item`` identifies a candidate, and lower values win ties. The subset is returned in ``items``
    and is ``ambiguous`` if another subset of the same ``size`` also matches. A search that is not
    ``complete`` may fall back to whole ``causes``, meaning all candidates with those ``cause``
    values. ``size`` is null if nothing matches. Groups too large for one task use joins instead.
    """
    counts = candidates.groupBy(*by).agg(F.count("*").alias("suspects"))
    with_counts = lookup(candidates, counts, by, "inner", null_safe=True)
    pairs_within_limit = (
        F.col("suspects") * (F.col("suspects") - 1) <= 2 * max_half_sets
    )
    results = union_by_name(
        _search_subsets(with_counts.where(pairs_within_limit), by, max_half_sets),
        _match_singles_and_pairs(with_counts.where(~pairs_within_limit), by),
        _match_cause_totals(candidates, by, causes),
        counts,
    )
    solution = F.when(
        F.col("size") > 0, F.struct("size", "causes", "items", "ambiguous")
    )
    return (
        results.groupBy(*by)
        .agg(
            F.min(solution).alias("best"),
            (F.count_if("complete") > 0).alias("complete"),
        )
        .select(*by, "best.*", "complete")
    )


def find_smallest_subset(
    amounts: Sequence[int], target: int, max_half_sets: int
) -> SubsetSearchResult:
    """Find the smallest subset of ``amounts`` that sums to ``target``.

    Sums are computed modulo 2**64 to support amounts of any magnitude.
    """
    values = np.array([amount % 2**64 for amount in amounts], np.uint64)
    sorted_amounts = sorted(amounts)
    subsets_by_size = [
        _Combinations(np.array([-1]), np.array([-1]), np.zeros(1, np.uint64))
    ]
    for size in range(1, len(values) + 1):
        half_size = (size + 1) // 2
        if half_size > 1 and comb(len(values), half_size) > max_half_sets:
            return SubsetSearchResult([], 0, False)
        if not sum(sorted_amounts[:size]) <= target <= sum(sorted_amounts[-size:]):
            continue
        while len(subsets_by_size) <= half_size:
            subsets_by_size.append(subsets_by_size[-1].grown(values))
        positions, num_matches = _meet_in_the_middle(
            subsets_by_size[size // 2],
            subsets_by_size[half_size],
            target % 2**64,
            len(values),
        )
        if num_matches:
            return SubsetSearchResult(positions, num_matches, True)
    return SubsetSearchResult([], 0, True)


def _meet_in_the_middle(
    heads: _Combinations, tails: _Combinations, target: int, num_values: int
) -> tuple[list[int], int]:
    """Match each head to tails that have the complementary sum and start after its last member."""
    complements = np.uint64(target) - heads.sums
    head_ids = _prefilter_by_low_bits(complements, tails.sums)
    if not len(head_ids):
        return [], 0
    tail_ids = _prefilter_by_low_bits(tails.sums, complements[head_ids])
    sums = np.concatenate([complements[head_ids], tails.sums[tail_ids]])
    ranks = np.unique(sums, return_inverse=True)[1] * num_values
    head_ranks, tail_ranks = np.split(ranks, [len(head_ids)])
    sort_keys = tail_ranks + tails.first[tail_ids]
    sort_order = np.argsort(sort_keys, kind="stable")
    match_starts = np.searchsorted(
        sort_keys[sort_order], head_ranks + heads.last[head_ids] + 1
    )
    match_counts = (
        np.searchsorted(sort_keys[sort_order], head_ranks + num_values) - match_starts
    )
    if not match_counts.any():
        return [], 0
    head_index = np.flatnonzero(match_counts)[0]
    tail_index = sort_order[match_starts[head_index]]
    return heads.members(head_ids[head_index]) + tails.members(
        tail_ids[tail_index]
    ), int(match_counts.sum())


def _prefilter_by_low_bits(sums: np.ndarray, other_sums: np.ndarray) -> np.ndarray:
    """Return indices of sums whose low bits occur in ``other_sums``, so only those need sorting."""
    seen = np.zeros(16 << len(other_sums).bit_length(), bool)
    low_bits_mask = len(seen) - 1
    seen[other_sums.view(np.int64) & low_bits_mask] = True
    return np.flatnonzero(seen[sums.view(np.int64) & low_bits_mask])


def _search_subsets(
    candidates: DataFrame, by: Sequence[str], max_half_sets: int
) -> DataFrame:
    ship_library(candidates.sparkSession)
    schema = candidates.select(*by, F.array("item").alias("items")).schema.toNullable()
    schema = schema.add("ambiguous", "boolean").add("complete", "boolean")
    arrow_schema = to_arrow_schema(schema)

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        *amounts, target = (
            int(amount * 100)
            for amount in (*group["effect"].to_pylist(), group["rest"][0].as_py())
        )
        result = find_smallest_subset(amounts, target, max_half_sets)
        output_row = {name: group[name][0].as_py() for name in by} | {
            "items": [group["item"][position].as_py() for position in result.positions],
            "ambiguous": result.ways > 1,
            "complete": result.complete,
        }
        return pa.Table.from_pylist([output_row], arrow_schema)

    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("item"))
    ranked = candidates.select(*by, "rest", "effect", "item", row_number.alias("place"))
    return (
        ranked.groupBy(*by)
        .applyInArrow(search_group, schema)
        .withColumn("size", F.size("items"))
    )


def _match_singles_and_pairs(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    effect = F.col("effect")
    target = F.col("rest")
    count = F.col("count")
    effects = candidates.groupBy(*by, target, effect).agg(
        F.min("item").alias("first"),
        F.max("item").alias("last"),
        F.count("*").alias("count"),
    )
    singles = effects.where(effect == target).withColumns(
        {"items": F.array("first"), "involved": count}
    )
    # An effect that is its own complement needs a second candidate with the same amount.
    is_self_complement = effect * 2 == target
    complements = effects.select(
        *by,
        (target - effect).cast(TOTAL).alias("effect"),
        F.when(is_self_complement, F.col("last"))
        .otherwise(F.col("first"))
        .alias("other"),
        F.when(is_self_complement, 0).otherwise(count).alias("others"),
    )
    pairs = (
        lookup(effects, complements, [*by, "effect"], "inner", null_safe=True)
        .where(F.col("first") < F.col("other"))
        .withColumns(
            {"items": F.array("first", "other"), "involved": count + F.col("others")}
        )
    )
    return (
        union_by_name(singles, pairs)
        .groupBy(*by, F.size("items").alias("size"))
        .agg(F.min("items").alias("items"), F.sum("involved").alias("involved"))
        .withColumns(
            {"ambiguous": F.col("involved") > F.col("size"), "complete": F.lit(True)}
        )
    )


def _match_cause_totals(
    candidates: DataFrame, by: Sequence[str], causes: Sequence[str]
) -> DataFrame:
    """Find combinations of causes whose total ``effect`` equals the group's ``rest``.

    These matches are only selected beyond the searched subset sizes, where other subsets may
    also match, so they are always marked ambiguous.
    """
    cause_combinations = [
        F.lit(list(combination))
        for num_causes in range(1, len(causes) + 1)
        for combination in combinations(causes, num_causes)
    ]
    return (
        candidates.groupBy(*by, "rest", "cause")
        .agg(F.count("*").alias("size"), total("effect").alias("effect"))
        .withColumn("causes", F.explode(F.array(*cause_combinations)))
        .where(F.array_contains("causes", F.col("cause")))
        .groupBy(*by, "rest", "causes")
        .agg(F.sum("size").alias("size"), total("effect").alias("effect"))
        .where(F.col("effect") == F.col("rest"))
        .withColumn("ambiguous", F.lit(True))
    )
