"""A file format that bit-packs token ids at the minimum width their vocabulary needs.

All integers are little-endian, and those outside the blocks are 64-bit. The file layout is:

    blocks          ids of ``bits`` bits each, least significant bit first; blocks are byte-aligned
    block table     one entry per block, plus an end sentinel: token offset, byte offset
    document table  one entry per document, in ascending id order: doc_id, token offset
    trailer         bits, block count, document count, and the magic bytes ``TOKBITS1``
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np

from ledgercheck.llm.tokenizing import TOKEN_ID_DTYPE

_MAGIC = b"TOKBITS1"
_TRAILER = struct.Struct("<qqq8s")
_ENTRY_DTYPE = np.dtype(("<i8", 2))
# Eight ids always fill a whole number of bytes, so every group has the same bit layout.
_GROUP_SIZE = 8


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(groups), bits), np.uint8)
    for slot, (byte_range, shift) in enumerate(_layout(bits)):
        shifted = groups[:, slot].astype(np.uint64) << shift
        for i, byte_index in enumerate(byte_range):
            packed[:, byte_index] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(content: bytes, bits: int, count: int) -> np.ndarray:
    packed = np.frombuffer(content + bytes(-len(content) % bits), np.uint8).reshape(
        -1, bits
    )
    groups = np.empty((len(packed), _GROUP_SIZE), TOKEN_ID_DTYPE)
    for slot, (byte_range, shift) in enumerate(_layout(bits)):
        words = sum(
            packed[:, byte_index].astype(np.uint64) << 8 * i
            for i, byte_index in enumerate(byte_range)
        )
        groups[:, slot] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


def _layout(bits: int) -> list[tuple[range, int]]:
    """Return the byte range of each id in a group, and its bit offset within the first byte."""
    starts = range(0, _GROUP_SIZE * bits, bits)
    return [(range(start // 8, (start + bits + 7) // 8), start % 8) for start in starts]


class TokenFileWriter:
    """Streams documents to a file. Add them by ascending id; ``finish`` makes the file readable."""

    def __init__(self, stream: BinaryIO, bits: int, block_tokens: int):
        self.n_tokens = 0
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._blocks = [(0, 0)]
        self._documents = array("q")
        self._waiting = [np.empty(0, TOKEN_ID_DTYPE)]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._documents.extend((doc_id, self.n_tokens))
        self._waiting.append(ids)
        self.n_tokens += len(ids)
        n_buffered = self.n_tokens - self._blocks[-1][0]
        if n_buffered >= self._block_tokens:
            block_ends = range(self._block_tokens, n_buffered + 1, self._block_tokens)
            *full_blocks, remainder = np.split(
                np.concatenate(self._waiting), block_ends
            )
            self._write_blocks(full_blocks)
            self._waiting = [remainder]

    def finish(self) -> None:
        self._write_blocks([np.concatenate(self._waiting)])
        for table in (self._blocks, self._documents):
            self._stream.write(np.array(table, _ENTRY_DTYPE.base).tobytes())
        counts = len(self._blocks) - 1, len(self._documents) // 2
        self._stream.write(_TRAILER.pack(self._bits, *counts, _MAGIC))

    def _write_blocks(self, blocks: Iterable[np.ndarray]) -> None:
        for ids in blocks:
            self._stream.write(pack_bits(ids, self._bits))
            self._blocks.append((self._blocks[-1][0] + len(ids), self._stream.tell()))


class TokenFile:
    """Random-access reader for a token file. Reads only the index tables and requested blocks.

    Document ``doc_ids[n]`` spans the tokens from ``borders[n]`` to ``borders[n + 1]`` (exclusive).
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(0, 2)
        tables_end = max(stream.tell() - _TRAILER.size, 0)
        trailer = self._read(tables_end, _TRAILER.size)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        tables_size = (n_blocks + 1 + n_documents) * _ENTRY_DTYPE.itemsize
        entries = np.frombuffer(
            self._read(tables_end - tables_size, tables_size), _ENTRY_DTYPE
        )
        self._block_starts, self._block_offsets = entries[: n_blocks + 1].T.copy()
        self.doc_ids, doc_starts = entries[n_blocks + 1 :].T.copy()
        self.borders = np.append(doc_starts, self._block_starts[-1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``start`` to ``end`` (exclusive) in this file."""
        if not 0 <= start < end <= self.borders[-1]:
            raise IndexError(
                f"no tokens {start} to {end} in a file of {self.borders[-1]}"
            )
        first_block, last_block = (
            np.searchsorted(self._block_starts, [start, end - 1], "right") - 1
        )
        ids = np.concatenate(
            [self._block(index) for index in range(first_block, last_block + 1)]
        )
        return ids[start - self._block_starts[first_block] :][: end - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[index : index + 1]:
            raise KeyError(doc_id)
        return self.tokens(*self.borders[index : index + 2])

    def _block(self, index: int) -> np.ndarray:
        offset, next_offset = self._block_offsets[index : index + 2].tolist()
        count = self._block_starts[index + 1] - self._block_starts[index]
        return unpack_bits(self._read(offset, next_offset - offset), self.bits, count)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
