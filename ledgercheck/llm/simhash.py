"""Group near-duplicate documents using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, then their 64 bits are split into blocks. Fingerprints within
the Hamming radius differ in at most that many blocks, so they share a bucket for some combination
of blocks, and only that bucket's tree has to be searched. Oversized buckets are subdivided in the
same way, without losing any matches.

Buckets are hashed into shards, and each shard's trees are built once and stored as one row. An
oversized shard is split into slices that probe each other's trees. The trees are broadcast if
they fit the session's broadcast threshold; otherwise they are shuffle-joined to probes by shard.
Each search returns only enough edges to connect its matches, rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgercheck.llm.bktree import BKForest
from ledgercheck.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    drop_null_doc_ids,
    apply_text_udf,
    wrap_rows,
)
from ledgercheck.operators.components import find_connected_components
from ledgercheck.operators.joins import union_by_name
from ledgercheck.operators.salting import find_hot_keys, salted_join
from ledgercheck.scratch import WorkingSpace, materialize
from ledgercheck.session import get_broadcast_threshold, get_shuffle_partitions
from ledgercheck.shipping import ship_library

_BITS = 64
_SEED = 42
_TARGET_BUCKET_SIZE = 512
_MAX_SLICES = 4
_SHINGLE_BATCH_SIZE = 1 << 16
_NODE_BYTES = 8 * len(BKForest._fields)
_FOREST_SCHEMA = """
    shard long, slice long, buckets array<long>, fingerprints array<long>, edges array<long>
"""


def compute_simhash(text: str, shingle_words: int = 4) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half its shingle hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are hashed with XXH64.
    A text shorter than one shingle is a single shingle, and a text with no words hashes to 0.
    """
    words = text.encode().lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def group_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are linked. ``component_id`` is the
    smallest ``doc_id`` in the connected component, including the document itself.

    Null, empty and blank texts have fingerprint 0 and so form one group. Rows with a null id are
    dropped. Rows that share an id are all returned, each grouped by its own text.
    """
    fingerprint = apply_text_udf(
        documents.sparkSession,
        lambda text: compute_simhash(text, shingle_words),
        pa.int64(),
    )
    fingerprints = drop_null_doc_ids(documents).select(
        *document_key_columns(), fingerprint.alias("fingerprint")
    )
    return group_fingerprints(fingerprints, radius)


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Duplicates of that row are dropped. See ``group_near_duplicates`` for how groups are formed.
    """
    groups = group_near_duplicates(
        documents, shingle_words=shingle_words, radius=radius
    )
    canonical_keys = groups.filter("doc_id = component_id").select(DOCUMENT_KEY)
    dedup_window = Window.partitionBy(DOCUMENT_KEY).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        wrap_rows(documents)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(canonical_keys, DOCUMENT_KEY, "semi")
        .select("row.*")
    )


def group_fingerprints(
    df: DataFrame, radius: int, *, slice_size: int = 1 << 14
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with non-null ``doc_id`` and ``fingerprint`` columns.

    Each search loads trees of about ``slice_size`` fingerprints; this does not affect the result.
    """
    if not 0 <= radius < _BITS // 2:
        raise ValueError(f"radius must be from 0 to {_BITS // 2 - 1}")
    ship_library(df.sparkSession)
    min_doc_id = F.min("doc_id")
    row_count = F.count("*").alias("count")
    with WorkingSpace() as scratch:
        df = materialize(df)
        fingerprints = materialize(
            df.groupBy("fingerprint").agg(min_doc_id.alias("doc_id"), row_count)
        )
        entries = _assign_buckets(fingerprints, radius, _MAX_SLICES * slice_size)
        forests = materialize(_build_shard_forests(entries, slice_size))
        roots = find_connected_components(
            _find_near_duplicate_edges(forests, radius)
        ).toDF("fingerprint", "root")
        matched = materialize(fingerprints.join(roots, "fingerprint"))
        components = materialize(
            matched.groupBy("root").agg(min_doc_id.alias("component_id"), row_count)
        )
        labelled = salted_join(
            matched,
            components,
            "root",
            find_hot_keys(components, "root"),
            F.col("fingerprint"),
        )
        component_ids = fingerprints.join(
            labelled.select("fingerprint", "component_id"), "fingerprint", "left"
        )
        component_ids = component_ids.select(
            "fingerprint", F.nvl("component_id", "doc_id").alias("component_id")
        )
        hot_keys = find_hot_keys(fingerprints, "fingerprint")
        grouped = salted_join(
            df, component_ids, "fingerprint", hot_keys, F.col("doc_id")
        )
        return scratch.keep(grouped.select(*df.columns, "component_id"))


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that fingerprints within ``radius`` match under at least one mask.

    Larger inputs use more and wider masks to keep the average bucket small.
    """
    for n_matching in range(1, 5):
        n_blocks = radius + n_matching
        if n_fingerprints <= _TARGET_BUCKET_SIZE << (_BITS * n_matching // n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks) for selected_blocks in combinations(blocks, n_matching)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to its buckets.

    Buckets larger than both ``max_bucket_size`` and ``2**radius`` are repeatedly subdivided by
    blocks of their unmasked bits.
    """
    entries = _bucket_by_masks(
        fingerprints, F.lit(build_bucket_masks(fingerprints.count(), radius))
    )
    final_entries = []
    while True:
        bucket_sizes = entries.groupBy("bucket", "mask").count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > max(max_bucket_size, 1 << radius))
        )
        if oversized.isEmpty():
            return union_by_name(entries, *final_entries).select(
                "fingerprint", "bucket"
            )
        refined_masks = oversized.select("bucket", _refine_masks(radius).alias("finer"))
        hot_keys = find_hot_keys(oversized, "bucket")
        salt = F.col("fingerprint")
        joined = materialize(
            salted_join(entries, refined_masks, "bucket", hot_keys, salt, "left")
        )
        final_entries.append(joined.filter(F.isnull("finer")))
        entries = _bucket_by_masks(joined, F.col("finer"))


def _bucket_by_masks(df: DataFrame, masks: Column) -> DataFrame:
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    exploded = df.select(
        "fingerprint", F.explode(masks.cast("array<long>")).alias("mask")
    )
    return exploded.withColumn("bucket", bucket)


def _refine_masks(radius: int) -> Column:
    """Return ``mask`` extended by each of ``radius + 1`` blocks of its unmasked bits.

    Fingerprints within ``radius`` must match on at least one of these blocks.
    """
    bits = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), position) for position in range(_BITS))
    )
    unmasked_bits = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)

    def extend_mask(block_index: int) -> Column:
        block = F.filter(
            unmasked_bits, lambda _, position: position % (radius + 1) == block_index
        )
        return F.aggregate(block, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return F.array(*map(extend_mask, range(radius + 1)))


def _build_shard_forests(entries: DataFrame, slice_size: int) -> DataFrame:
    # Target half a slice per shard so that only an oversized bucket forces a split.
    n_shards = max(ceil(2 * entries.count() / slice_size), 1)
    entries = entries.withColumn("shard", F.pmod("bucket", F.lit(n_shards)))
    shard_sizes = materialize(entries.groupBy("shard").count())
    with_sizes = salted_join(
        entries,
        shard_sizes,
        "shard",
        find_hot_keys(shard_sizes, "shard"),
        F.col("fingerprint"),
    )
    slice_id = F.pmod(F.hash("fingerprint"), F.ceil(F.col("count") / slice_size))
    sliced = with_sizes.select(
        "shard", slice_id.alias("slice"), "bucket", "fingerprint"
    )
    return sliced.groupBy("shard", "slice").applyInArrow(_build_forest, _FOREST_SCHEMA)


def _build_forest(entries: pa.Table) -> pa.Table:
    forest = BKForest.build(
        entries["bucket"].to_numpy(), entries["fingerprint"].to_numpy()
    )
    group_key = {name: entries[name][:1] for name in ("shard", "slice")}
    return pa.table(
        group_key | {name: [values] for name, values in forest._asdict().items()}
    )


def _find_near_duplicate_edges(forests: DataFrame, radius: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees, probes in zip(batch["trees"], batch["probes"]):
                yield _find_spanning_edges(
                    _deserialize_forest(trees), _deserialize_forest(probes), radius
                )

    trees, probes = (
        forests.select("shard", F.struct("slice", *BKForest._fields).alias(name))
        for name in ("trees", "probes")
    )
    n_partitions = get_shuffle_partitions(forests.sparkSession)
    n_nodes = forests.agg(F.sum(F.size("edges"))).first()[0] or 0
    if n_nodes * _NODE_BYTES <= get_broadcast_threshold(forests.sparkSession):
        slice_pairs = probes.repartition(n_partitions, "shard", "probes.slice").join(
            F.broadcast(trees), "shard"
        )
    else:
        slice_pairs = probes.join(trees, "shard").repartition(
            n_partitions, "shard", "trees.slice", "probes.slice"
        )
    return slice_pairs.filter("trees.slice <= probes.slice").mapInArrow(
        search_batches, "low long, high long"
    )


def _deserialize_forest(serialized: pa.StructScalar) -> BKForest:
    return BKForest(*(serialized[name].values.to_numpy() for name in BKForest._fields))


def _find_spanning_edges(
    trees: BKForest, probes: BKForest, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within this search."""
    all_fingerprints = np.concatenate([trees.fingerprints, probes.fingerprints])
    fingerprints, inverse_indices = np.unique(all_fingerprints, return_inverse=True)
    node_indices, probe_indices = np.split(inverse_indices, [len(trees.fingerprints)])
    parents = np.arange(len(fingerprints))
    for matched_probes, matched_nodes in trees.search(
        probes.buckets, probes.fingerprints, radius
    ):
        _union_components(
            parents, probe_indices[matched_probes], node_indices[matched_nodes]
        )
    is_child = fingerprints[parents] != fingerprints
    return pa.record_batch(
        {"low": fingerprints[parents[is_child]], "high": fingerprints[is_child]}
    )


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, compressing every path to the smallest member."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents
