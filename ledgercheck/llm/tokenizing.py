"""Tokenize texts on executors using a Hugging Face ``tokenizers`` file.

In DataFrames, token ids are a binary column of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, TOKEN_ID_DTYPE)`` reads without a copy.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from ledgercheck.llm.corpus import prepare_workers

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_MAX_CACHE_BYTES = 16 << 20


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class DocumentEncoder:
    """A tokenizer that appends ``end_id``. Its file is broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self.largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._end = np.array([end_id], TOKEN_ID_DTYPE)
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        prepare_workers(spark)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row's ``doc_id`` and token ids in input order. ``text`` must not be null."""
        encoder = _get_word_encoder(self._definition.value)
        for batch in batches:
            encoded_texts = encoder.encode(batch["text"])
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded_texts, strict=True
            ):
                yield doc_id, np.concatenate([token_ids, self._end])


class _CachingWordEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    A byte-level tokenizer splits text on a fixed pattern before applying merges, so splitting at
    that pattern's guaranteed boundaries gives identical ids. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        offsets, data = _get_arrow_buffers(texts.cast(pa.large_binary()))
        _, chunk_starts = np.unique(offsets[:-1] // _CHUNK_BYTES, return_index=True)
        for start, end in pairwise([*chunk_starts, len(texts)]):
            chunk_offsets = offsets[start : end + 1]
            yield from self._encode_run(
                data[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
            )

    def _encode_run(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _word_end_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        id_offsets, id_bytes = _get_arrow_buffers(self._ids_of(words))
        doc_offsets = id_offsets[np.searchsorted(word_offsets, offsets)]
        return [
            id_bytes[start:end].view(TOKEN_ID_DTYPE)
            for start, end in pairwise(doc_offsets)
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, word_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices[n_cached:],
        )
        new_ids = pa.array(
            map(self._ask, self._words[n_cached:].to_pylist()), pa.large_binary()
        )
        self._ids = pa.concat_arrays([self._ids, new_ids])
        word_counts = np.bincount(word_indices, minlength=len(self._words))
        self._uses = np.pad(self._uses, (0, len(new_ids))) + word_counts
        token_ids = self._ids.take(word_indices)
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget_rare_words()
        return token_ids

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words, decaying counts to adapt to vocabulary drift."""
        keep_indices = np.argsort(-self._uses)[: len(self._uses) * 3 // 4]
        self._words, self._ids = self._words.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = 0.9 * self._uses[keep_indices]

    def _ask(self, text: str) -> bytes:
        token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(token_ids, TOKEN_ID_DTYPE).tobytes()


_get_word_encoder = lru_cache(1)(_CachingWordEncoder)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag each UTF-8 byte, from the third on, that directly follows a guaranteed word boundary."""
    lead_byte = data[:-2]
    last_byte = data[1:-1]
    next_byte = data[2:]
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible = (last_byte > 0x20) & (last_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_lowercase = (last_byte >= ord("a")) & (last_byte <= ord("z"))
    next_is_whitespace = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    next_is_punctuation = (next_byte == ord(".")) | (next_byte == ord(","))
    return is_visible & next_is_whitespace | is_lowercase & next_is_punctuation


def _get_arrow_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return offsets, np.frombuffer(data or b"", np.uint8)
