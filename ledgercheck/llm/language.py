"""Language identification by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile ranks the most
frequent n-grams of one to three characters, taken from lowercased words padded with a space on
each side. A document is assigned the language whose profile has the smallest out-of-place distance
to its own.

Each n-gram is packed into a single integer, with 21 bits per code point.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercheck.llm.corpus import (
    drop_null_doc_ids,
    apply_text_udf,
    prepare_workers,
    sanitized_text,
)
from ledgercheck.scratch import materialize

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_CHUNK_SIZE = 1 << 18
_MAX_BROADCAST_RANKS = 50_000_000
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def fit_language_profiles(
    documents: DataFrame, *, profile_size: int = 1000
) -> DataFrame:
    """Return the top ``profile_size`` n-grams per ``lang``, as ``gram`` and zero-based ``rank``.

    The full text of every row with a non-null ``lang`` is counted, including duplicate rows.
    N-grams are ranked by frequency, with ties broken by length and then by code points. Only
    partial counts are shuffled.
    """
    prepare_workers(documents.sparkSession)
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    return materialize(
        labelled.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= profile_size)
        .select("lang", "gram", (F.col("place") - 1).alias("rank"))
    )


def identify_languages(
    documents: DataFrame, profiles: DataFrame, *, document_grams: int = 300
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    ``score`` is 1 minus the out-of-place distance of the text's ``document_grams`` most frequent
    n-grams, normalized by the maximum possible distance. Ties are broken by language name. A text
    that is null or has no letters gets ``und`` with score 0, as does every text if ``profiles`` is
    empty. Rows with a null id are dropped, and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    rank_table = spark.sparkContext.broadcast(_RankTable(profiles))
    prediction = apply_text_udf(
        spark,
        lambda text: rank_table.value.closest(text, document_grams),
        _PREDICTION_TYPE,
    )
    return (
        drop_null_doc_ids(documents)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


class _RankTable:
    """Lookup table of ranks by n-gram and language, with -1 where a profile lacks the n-gram."""

    def __init__(self, profiles: DataFrame):
        n_ranks = profiles.agg(
            F.count_distinct("lang") * F.count_distinct("gram")
        ).first()[0]
        if n_ranks > _MAX_BROADCAST_RANKS:
            raise ValueError(
                f"{n_ranks} ranks are too many; use fewer languages or smaller profiles"
            )
        table = profiles.toArrow()
        self._languages, language_indices = np.unique(
            table["lang"].to_numpy(), return_inverse=True
        )
        self._grams, gram_indices = np.unique(
            table["gram"].to_numpy(), return_inverse=True
        )
        self._ranks = np.full((len(self._grams), len(self._languages)), -1, np.int32)
        self._ranks[gram_indices, language_indices] = table["rank"].to_numpy()
        self._depth = int(self._ranks.max(initial=0)) + 1

    def closest(self, text: str, document_grams: int) -> tuple[str, float]:
        grams, counts = _count_ngrams(text)
        if not len(grams) or not len(self._grams):
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[:document_grams]]
        gram_indices = np.searchsorted(self._grams, profile) % len(self._grams)
        ranks = self._ranks[gram_indices]
        penalty = max(self._depth, document_grams)
        is_known = (self._grams[gram_indices] == profile)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(is_known, rank_diffs, penalty).sum(axis=0)
        best = distances.argmin()
        return self._languages[best], float(
            1 - distances[best] / (len(profile) * penalty)
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for row in batch.to_pylist():
            texts_by_language[row["lang"]].append(row["text"])
        for language, texts in texts_by_language.items():
            grams, counts = _count_ngrams(" ".join(texts))
            languages = pa.repeat(language, len(grams))
            yield pa.record_batch({"lang": languages, "gram": grams, "count": counts})


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, processing the text in chunks."""
    padded = f" {text} "
    chunk_counts = [
        np.unique(_grams(padded[start : start + _CHUNK_SIZE + 2]), return_counts=True)
        for start in range(0, len(text) or 1, _CHUNK_SIZE)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    grams, counts = map(np.concatenate, zip(*chunk_counts))
    grams, gram_indices = np.unique(grams, return_inverse=True)
    return grams, np.bincount(gram_indices, counts).astype(np.int64)


def _grams(chunk: str) -> np.ndarray:
    """Extract the n-grams around each letter. The first and last characters are context only."""
    code_points = _build_lowercase_table()[
        np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    ]
    indices = np.flatnonzero(code_points[1:-1] != _SPACE_CODE_POINT)
    before = code_points[indices]
    letter = code_points[indices + 1]
    after = code_points[indices + 2]
    left_bigrams = before << _CODE_POINT_BITS | letter
    bigrams = [
        left_bigrams[before == _SPACE_CODE_POINT],
        letter << _CODE_POINT_BITS | after,
    ]
    return np.concatenate([letter, *bigrams, left_bigrams << _CODE_POINT_BITS | after])


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point table that maps letters to lowercase and everything else to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    table = np.full(len(characters), _SPACE_CODE_POINT, np.int64)
    table[is_letter] = np.strings.lower(characters[is_letter]).view("<u4")
    return table
