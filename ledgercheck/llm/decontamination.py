"""Benchmark contamination detection, including items with changed numbers, names or units.

Items and documents are split into windows of template tokens (see ``templates``) and joined on the
window hashes. A bounded-size Bloom filter drops nearly all corpus windows before the join. It has
no false negatives, so an oversized benchmark only raises the false positive rate.

A document's matching windows form its excerpt. Excerpts are deduplicated before scoring, so an
instruction shared by many items and many documents does not cause a many-to-many join explosion.

Aligned windows form a passage. Its slots are consistent if the item's values map one-to-one to the
document's: where the item names the same person twice, so does the document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck.llm.corpus import (
    DOCUMENT_KEY,
    hash128,
    document_key_columns,
    drop_null_doc_ids,
    apply_text_udf,
    wrap_rows,
)
from ledgercheck.llm.templates import SLOT_BITS, encode_tokens, iter_window_hashes
from ledgercheck.operators.joins import lookup, semi_join
from ledgercheck.scratch import WorkingSpace, materialize

_WINDOWS_TYPE = pa.list_(
    pa.struct({"hash": pa.int64(), "start": pa.int64(), "codes": pa.list_(pa.int64())})
)
# The Bloom filter has at most 2^22 words of 64 bits, which is 32 MB.
_MAX_FILTER_ADDRESS_BITS = 22


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a leak of a benchmark item.

    The passage must cover at least ``min_coverage`` of the item's tokens, or contain at least
    ``min_equal_tokens`` unchanged tokens. Its slot consistency must also reach ``min_consistency``,
    where 1 means one-to-one. Each insertion or deletion may be up to ``max_drift`` tokens long.
    Items shorter than ``window`` are matched whole; those shorter than ``min_item_tokens`` are
    skipped because they could match by chance.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_coverage: float = 0.7
    min_equal_tokens: int = 13
    min_consistency: float = 0.9
    max_drift: int = 4


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per passage leaked from ``benchmark``, a table of ``item_id`` and ``text``.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the passage's ``first_token`` in the
    document, ``coverage``, ``equal_tokens``, ``changed_slots`` and ``consistency``.

    Null and empty texts never match, on either side. Documents with a null id are dropped; items
    with a null id are still searched for. Duplicate rows are reported once, and items with
    identical text are reported under their smallest id. A passage that matches several distinct
    items is reported once per item.
    """
    document_excerpts, leaks = _find_excerpt_leaks(documents, benchmark, rule)
    document_leaks = lookup(document_excerpts, leaks, "excerpt", "inner")
    return document_leaks.withColumn(
        "first_token", F.expr("offset + first_token")
    ).drop("excerpt", "offset")


def summarize_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Aggregate the ``find_leaks`` results to one row per ``doc_id`` and ``text_hash``.

    Each row has ``n_passages``, ``n_reparameterised`` (passages with changed slots), the maximum
    ``coverage`` and the sorted item ids in ``items``.
    """
    document_excerpts, leaks = _find_excerpt_leaks(documents, benchmark, rule)
    summaries = leaks.groupBy("excerpt").agg(
        F.count("*").alias("n_passages"),
        F.count_if(F.col("changed_slots") > 0).alias("n_reparameterised"),
        F.max("coverage").alias("coverage"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    return lookup(document_excerpts, summaries, "excerpt", "inner").drop(
        "excerpt", "offset"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows that ``find_leaks`` does not flag, preserving all columns and duplicates."""
    document_excerpts, leaks = _find_excerpt_leaks(documents, benchmark, rule)
    contaminated_keys = materialize(
        semi_join(document_excerpts, leaks, "excerpt").select(DOCUMENT_KEY)
    )
    return lookup(wrap_rows(documents), contaminated_keys, DOCUMENT_KEY, "anti").select(
        "row.*"
    )


def _find_excerpt_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return each matching document's ``excerpt`` and ``offset``, and the leaks per excerpt."""
    spark = documents.sparkSession
    with WorkingSpace() as scratch:
        item_windows = materialize(_build_benchmark_windows(benchmark, rule))
        n_windows, widths = item_windows.agg(
            F.count("*"), F.collect_set(F.size("item_codes"))
        ).first()
        bloom_filter = spark.sparkContext.broadcast(
            _BloomFilter(item_windows, n_windows)
        )
        candidates = apply_text_udf(
            spark,
            lambda text: _extract_windows(
                encode_tokens(text), widths, bloom_filter.value
            ),
            _WINDOWS_TYPE,
        )
        windows = drop_null_doc_ids(documents).select(
            *document_key_columns(), candidates.alias("windows")
        )
        hits = semi_join(
            windows.select(*DOCUMENT_KEY, F.inline("windows")), item_windows, "hash"
        )
        excerpts = scratch.keep(_build_excerpts(hits))
        distinct_windows = excerpts.select("excerpt", F.inline("windows")).distinct()
        passages = _passages(
            lookup(distinct_windows, item_windows, "hash", "inner"), rule.max_drift
        )
        meets_coverage = F.col("coverage") >= rule.min_coverage
        meets_equal_tokens = F.col("equal_tokens") >= rule.min_equal_tokens
        meets_consistency = F.col("consistency") >= rule.min_consistency
        leaks = scratch.keep(
            passages.filter((meets_coverage | meets_equal_tokens) & meets_consistency)
        )
    return excerpts.drop("windows"), leaks


def _build_excerpts(hits: DataFrame) -> DataFrame:
    """Collect and hash each document's matching ``windows``, with starts relative to the first."""
    windows = F.sort_array(F.collect_set(F.struct("start", "hash", "codes")))
    offset = F.col("windows")[0]["start"]
    relative_windows = F.transform(
        "windows", lambda hit: hit.withField("start", hit["start"] - offset)
    )
    return (
        hits.groupBy(DOCUMENT_KEY)
        .agg(windows.alias("windows"))
        .select(
            *DOCUMENT_KEY, offset.alias("offset"), relative_windows.alias("windows")
        )
        .withColumn("excerpt", hash128(F.to_json("windows")))
    )


class _BloomFilter:
    """A blocked Bloom filter that sets two bits per hash in a single 64-bit word.

    The word index and both bit positions come from the hash's most significant bits.
    """

    def __init__(self, windows: DataFrame, count: int):
        address_bits = min(count.bit_length() + 3, _MAX_FILTER_ADDRESS_BITS)
        self._shifts = [64 - address_bits - 6 * i for i in range(3)]
        word_index, *bits = (
            F.shiftrightunsigned("hash", shift) for shift in self._shifts
        )
        one = F.lit(1).cast("long")
        first_mask, second_mask = (
            F.call_function("shiftleft", one, (bit % 64).cast("int")) for bit in bits
        )
        nonzero_words = (
            windows.groupBy(word_index)
            .agg(F.bit_or(first_mask.bitwiseOR(second_mask)))
            .toArrow()
        )
        self._words = np.zeros(1 << address_bits, np.uint64)
        self._words[nonzero_words[0].to_numpy()] = (
            nonzero_words[1].to_numpy().view(np.uint64)
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        word_index, first_bit, second_bit = (hashes >> shift for shift in self._shifts)
        words = self._words[word_index]
        return ((words >> (first_bit & 63)) & (words >> (second_bit & 63)) & 1).astype(
            bool
        )


def _extract_windows(
    codes: np.ndarray, widths: Sequence[int], bloom_filter: _BloomFilter | None = None
) -> list[tuple[int, int, np.ndarray]]:
    windows, signed_codes = [], codes.view(np.int64)
    for width, starts, hashes in iter_window_hashes(codes, widths):
        selected = bloom_filter.may_hold(hashes) if bloom_filter else slice(None)
        for start, window_hash in zip(
            starts[selected].tolist(), hashes[selected].view(np.int64).tolist()
        ):
            windows.append((window_hash, start, signed_codes[start : start + width]))
    return windows


def _build_benchmark_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    def split_into_windows(text: str) -> tuple[int, list]:
        codes = encode_tokens(text)
        widths = (
            [min(len(codes), rule.window)] if len(codes) >= rule.min_item_tokens else []
        )
        return len(codes), _extract_windows(codes, widths)

    return_type = pa.struct({"n_tokens": pa.int64(), "windows": _WINDOWS_TYPE})
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash"), "cut.n_tokens")
    return items.withColumn(
        "cut", apply_text_udf(benchmark.sparkSession, split_into_windows, return_type)
    ).select(
        item.alias("item"),
        F.inline("cut.windows").alias("hash", "item_start", "item_codes"),
    )


def _passages(matches: DataFrame, max_drift: int) -> DataFrame:
    """Group windows with a similar shift from their item into passages, and score each passage."""
    pair_key = ["excerpt", "item"]
    shift_window = Window.partitionBy(pair_key).orderBy("shift")
    aligned_tokens = F.transform(
        "item_codes",
        lambda code, index: F.struct(
            (F.col("item_start") + index).alias("position"),
            (code.bitwiseAND(SLOT_BITS) != 0).alias("is_slot"),
            code.bitwiseAND(~SLOT_BITS).alias("original"),
            F.get("codes", index).bitwiseAND(~SLOT_BITS).alias("found"),
        ),
    )
    is_changed = F.col("original") != F.col("found")

    def count_distinct_if(value: Column, condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, value)))

    position = F.col("position")
    is_slot = F.col("is_slot")
    n_values = F.least(
        count_distinct_if(F.col("original"), is_slot),
        count_distinct_if(F.col("found"), is_slot),
    )
    n_mappings = count_distinct_if(F.struct("original", "found"), is_slot)
    return (
        matches.withColumn("shift", F.col("start") - F.col("item_start"))
        .withColumn(
            "leaps", F.col("shift") - F.lag("shift").over(shift_window) > max_drift
        )
        .withColumn("passage", F.count_if("leaps").over(shift_window))
        .select(*pair_key, "passage", "start", F.inline(aligned_tokens))
        .groupBy(*pair_key, "passage")
        .agg(
            F.min("start").alias("first_token"),
            (F.size(F.collect_set(position)) / F.col("item.n_tokens")).alias(
                "coverage"
            ),
            count_distinct_if(position, ~is_changed).alias("equal_tokens"),
            count_distinct_if(position, is_changed).alias("changed_slots"),
            F.coalesce(F.try_divide(n_values, n_mappings), F.lit(1.0)).alias(
                "consistency"
            ),
        )
        .withColumn("item", F.col("item.item_id"))
        .withColumnRenamed("item", "item_id")
        .drop("passage")
    )
