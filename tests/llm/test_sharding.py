from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import pyarrow.parquet as pq

from ledgercheck.llm.sharding import shard_documents, write_shards
from tests.compare import to_multiset
from tests.llm.samples import EDGE_CASE_TEXTS, random_text


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_balances_bytes_and_colocates_small_duplicate_groups(documents):
    unique_texts = [random_text(seed, 5 + seed % 40) for seed in range(300)]
    small_groups = [random_text(1000 + seed, 10) for seed in range(20)] * 3
    texts = (
        unique_texts + small_groups + [random_text(2000, 20)] * 200 + EDGE_CASE_TEXTS
    )
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (7, "same id, other text"),
        (None, "no id"),
    ]
    assignments = shard_documents(documents(rows), 6).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows[:-1]]
    expected = [(doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded]
    assert to_multiset(row[:3] for row in assignments) == to_multiset(expected)
    assert_contiguous_slots(assignments)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert sorted(shard_sizes) == list(range(6))
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(size - shard_sizes.total() / 6) <= max_doc_size
        for size in shard_sizes.values()
    )
    assert all(len(shards_by_text[text]) == 1 for text in unique_texts + small_groups)


def test_label_propagation_reduces_edge_cut_and_balances_row_counts(spark, documents):
    rng = Random(1)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(200)
        for _ in "abc"
    ]
    dirty_edges = [(1, 1), (1, None), (2, 9999), edges[0]]
    edges_df = spark.createDataFrame(edges + dirty_edges, "doc_id long, other_id long")

    def count_cut_edges(passes):
        assignments_df = shard_documents(
            documents(["x"] * 203), 4, edges_df, balance="rows", passes=passes
        )
        shard_by_doc = {row.doc_id: row.shard for row in assignments_df.collect()}
        assert sorted(Counter(shard_by_doc.values()).values()) == [50, 51, 51, 51]
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)

    assert count_cut_edges(4) < 0.5 * count_cut_edges(0)


def test_handles_large_document_and_fewer_documents_than_shards(
    documents, many_partitions
):
    assignments = shard_documents(documents(["a", "b" * 3_000_000]), 24).collect()
    assert sorted(row.size for row in assignments) == [9, 3_000_008]
    assert all(0 <= row.shard < 24 for row in assignments)
    assert_contiguous_slots(assignments)


def test_shards_are_written_in_slot_order(spark, documents, output, many_partitions):
    assignments_df = spark.range(50).selectExpr("id AS doc_id", "int(id % 2) AS shard")
    write_shards(
        documents([(n, f"text {n}") for n in reversed(range(50))]),
        assignments_df,
        output,
    )
    files = sorted(Path(output, "shard=1").glob("*.parquet"))
    written_texts = [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_texts == [f"text {n}" for n in range(1, 50, 2)]


def test_handles_empty_input(documents):
    assignments_df = shard_documents(documents([]), 3)
    assert assignments_df.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    assert assignments_df.isEmpty()
