from collections import defaultdict
from itertools import accumulate
from random import Random
from statistics import pstdev
from zlib import crc32

import numpy as np
import pytest
from ledgercheck.llm.packing import (
    pack_documents,
    plan_sequences,
    explode_sequence_pieces,
)
from ledgercheck.llm.tokenizing import TOKEN_ID_DTYPE, default_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, random_text


def reference_pack_sequences(lengths, capacity, weight):
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = sorted(lengths)
    while pending:
        length = pending.pop()
        if candidates := [
            pieces for pieces in sequences if sum(pieces) + length <= capacity
        ]:
            min(
                candidates, key=lambda pieces: sum(n + weight * n * n for n in pieces)
            ).append(length)
        else:
            shortest_sequence = min(sequences, key=sum)
            shortest_sequence.append(capacity - sum(shortest_sequence))
            pending = sorted([*pending, length - shortest_sequence[-1]])
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_assigns_pieces_to_lowest_cost_sequence_with_capacity(seed):
    rng = Random(seed)
    lengths = [
        rng.choice([1, 5, 5, 17, 32, 33, 64, 150]) for _ in range(rng.randrange(80))
    ]
    sequences = plan_sequences(lengths, 64, 1 / 16, slack=0)
    actual = [[piece.length for piece in sequence.pieces] for sequence in sequences]
    assert actual == reference_pack_sequences(lengths, 64, 1 / 16)


def test_balances_cost_across_sequences():
    lengths = [512] * 40 + [32] * 640
    sequences = plan_sequences(lengths, 1024, 1 / 256, slack=0)
    assert pstdev(sequence.cost for sequence in sequences) == 0
    assert sum(len(sequence.pieces) for sequence in sequences) == len(lengths)


def test_packs_every_token_exactly_once(documents, token_ids):
    texts = (
        EDGE_CASE_TEXTS
        + [random_text(seed, seed % 50) for seed in range(200)]
        + [random_text(0, 100) * 500]
    )
    docs_df = documents([*texts, (None, "no id")]).repartition(3)
    options = dict(end_id=1, capacity=128, pool_tokens=3000)
    pieces = explode_sequence_pieces(
        pack_documents(docs_df, default_tokenizer(), **options)
    ).collect()

    tokens_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == crc32(piece.token_ids)
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert min(lengths) > 0 and sum(lengths) <= 128


def test_preserves_duplicate_rows_and_handles_empty_input(documents):
    def collect_sequences(rows):
        return pack_documents(
            documents(rows).coalesce(1), default_tokenizer(), end_id=1
        ).collect()

    (sequence,) = collect_sequences([(4, "word"), (4, "word")])
    assert [tuple(piece) for piece in sequence.pieces] == [
        (4, 0, 2, 2, 0),
        (4, 0, 2, 2, 2),
    ]
    assert collect_sequences([]) == []
