from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgercheck.llm.bktree import BKForest
from ledgercheck.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    group_fingerprints,
)
from tests.compare import to_multiset, sorted_column_values
from tests.llm.samples import random_text


def to_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def make_random_walk_fingerprints(seed, count):
    """Generate fingerprint chains, clusters and outliers by flipping bits in earlier values."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]
    while len(fingerprints) < count:
        distance = rng.choice([0, 1, 4, 4, 5, 30])
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        fingerprints.append(
            rng.choice(fingerprints[-3:] + fingerprints[:1]) ^ flip_mask
        )
    rng.shuffle(fingerprints)
    return fingerprints


def reference_groups(fingerprints, radius):
    groups = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius:
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return groups


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 4, 40])
def test_bk_forest_finds_all_same_bucket_matches_within_radius(radius):
    indexed = to_int64(make_random_walk_fingerprints(1, 600))
    queries = to_int64(make_random_walk_fingerprints(1, 700))
    forest = BKForest.build(np.arange(600) % 3, indexed)
    buckets = np.arange(700) % 4
    actual = [
        pair
        for batch in forest.search(buckets, queries, radius)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count(
        (queries[:, None] ^ forest.fingerprints).view(np.uint64)
    )
    expected = np.argwhere((distances <= radius) & (buckets[:, None] == forest.buckets))
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("size", [0, 10**6, 10**8, 10**10, 10**13])
def test_near_duplicates_share_a_bucket_at_any_corpus_size(size):
    masks = build_bucket_masks(size, 4)
    rng = Random(size)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "slice_size, limit", [(32, "-1"), (32, "10m"), (10_000, "10m")]
)
def test_groups_match_brute_force(spark, configure, slice_size, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    fingerprints = make_random_walk_fingerprints(2, 500)
    df = spark.createDataFrame(
        enumerate(to_int64(fingerprints).tolist()), ["doc_id", "fingerprint"]
    )
    actual = (
        group_fingerprints(df, 4, slice_size=slice_size).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == reference_groups(fingerprints, 4)


def test_splits_skewed_bucket_without_losing_matches(spark):
    shared_bits = build_bucket_masks(0, 4)[0] | (1 << 24) - 1
    fingerprints = [
        value & ~shared_bits for value in make_random_walk_fingerprints(3, 300)
    ]
    df = spark.createDataFrame(
        enumerate(to_int64(fingerprints).tolist()), ["doc_id", "fingerprint"]
    )
    assert len(set(fingerprints)) > 4 * 32
    actual = group_fingerprints(df, 4, slice_size=32).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == reference_groups(fingerprints, 4)


def test_keeps_one_row_per_near_duplicate_group(documents):
    base = random_text(1, 600)
    docs_df = documents(
        [(9, base), (4, base + " x"), (4, base + " x"), (5, None), (6, ""), (7, "a")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted_column_values(deduplicated_df, "doc_id") == [4, 5, 7]
    assert deduplicated_df.columns == docs_df.columns
    assert drop_near_duplicates(documents([])).isEmpty()
