"""Pack documents into training sequences with balanced compute cost.

With attention restricted to each document, a piece of ``n`` tokens costs ``n + weight * n * n``.
Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough capacity.

Each task packs its own input in pools of bounded size. Each text is tokenized once and no
shuffle is needed; to mix sources within sequences, shuffle the documents beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercheck.llm.corpus import select_texts
from ledgercheck.llm.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "cost": pa.float64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SEQUENCES_PER_BATCH = 512

type _Pool = list[tuple[int, np.ndarray]]


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    offset: int


@dataclass
class PlannedSequence:
    n_tokens: int = 0
    cost: float = 0.0
    pieces: list[Piece] = field(default_factory=list)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    attention_weight: float = 1 / 4096,
    slack: float = 0.002,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``cost``, ``token_ids`` and ``pieces``.
    Every token belongs to exactly one piece, and ``token_ids`` is not padded. Unused capacity per
    pool is at most the fraction ``slack``, or less than one sequence. Sequence ids are unique
    but not consecutive, and are deterministic for the same input partitions.

    A null or empty text is encoded as just ``end_id``, and a long text spans several sequences.
    Rows with a null id are dropped, duplicate rows are kept, and documents of equal length are
    processed in input order.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_file, end_id)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            sequence_ids = count(partition_id << 32)
            for pool in _iter_pools(encoder.encode(partition_batches), pool_tokens):
                lengths = [len(token_ids) for _, token_ids in pool]
                sequences = plan_sequences(lengths, capacity, attention_weight, slack)
                rows = (
                    _build_sequence_row(next(sequence_ids), sequence, pool)
                    for sequence in sequences
                )
                for batch_rows in batched(rows, _SEQUENCES_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    texts = select_texts(documents).select(
        "doc_id", "text", F.spark_partition_id().alias("partition")
    )
    return texts.mapInArrow(pack_batches, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their checksum."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    token_ids = F.substring(
        "token_ids", F.col("offset") * token_bytes + 1, F.col("length") * token_bytes
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("token_ids"),
    )


def plan_sequences(
    lengths: Sequence[int], capacity: int, attention_weight: float, slack: float
) -> list[PlannedSequence]:
    """Bin-pack documents of the given lengths into as few sequences as ``slack`` allows.

    A document is split only when it fits in no sequence. The sequence with the most free
    capacity is then filled, and the remainder is requeued by its remaining length.
    """
    total_tokens = sum(lengths)
    n_sequences = max(
        -(-total_tokens // capacity), int(total_tokens * (1 + slack) / capacity)
    )
    sequences = [PlannedSequence() for _ in range(n_sequences)]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    heapify(pending)
    # Piece lengths never increase, so a candidate sequence stays eligible until it is selected.
    sequences_by_size = [(0, seq_index) for seq_index in range(n_sequences)]
    candidates_by_cost = []
    while pending:
        _, doc_index, start = heappop(pending)
        remaining = lengths[doc_index] - start
        while sequences_by_size and sequences_by_size[0][0] + remaining <= capacity:
            _, seq_index = heappop(sequences_by_size)
            heappush(candidates_by_cost, (sequences[seq_index].cost, seq_index))
        _, seq_index = heappop(candidates_by_cost or sequences_by_size)
        target = sequences[seq_index]
        length = min(remaining, capacity - target.n_tokens)
        target.pieces.append(Piece(doc_index, start, length, target.n_tokens))
        target.n_tokens += length
        target.cost += length + attention_weight * length * length
        heappush(sequences_by_size, (target.n_tokens, seq_index))
        if length < remaining:
            heappush(pending, (length - remaining, doc_index, start + length))
    return [sequence for sequence in sequences if sequence.pieces]


def _iter_pools(
    encoded_docs: Iterable[tuple[int, np.ndarray]], pool_tokens: int
) -> Iterator[_Pool]:
    pool, n_tokens = [], 0
    for doc_id, token_ids in encoded_docs:
        pool.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def _build_sequence_row(
    sequence_id: int, sequence: PlannedSequence, pool: _Pool
) -> dict:
    token_slices, pieces = [], []
    for doc_index, start, length, offset in sequence.pieces:
        doc_id, token_ids = pool[doc_index]
        token_slices.append(token_ids[start : start + length])
        pieces.append((doc_id, start, length, len(token_ids), offset))
    return {
        "sequence_id": sequence_id,
        "n_tokens": sequence.n_tokens,
        "cost": sequence.cost,
        "token_ids": b"".join(token_slices),
        "pieces": pieces,
    }
