import os
from io import BytesIO
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgercheck.llm.bitpacking import (
    TokenFile,
    TokenFileWriter,
    pack_bits,
    unpack_bits,
)
from ledgercheck.llm.token_files import read_token_files, write_token_files
from ledgercheck.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    DocumentEncoder,
    default_tokenizer,
)
from tests.llm.samples import EDGE_CASE_TEXTS, random_text


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_little_endian(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = (
            np.random.default_rng(count)
            .integers(1 << bits, size=count)
            .astype(TOKEN_ID_DTYPE)
        )
        expected = sum(int(value) << bits * index for index, value in enumerate(ids))
        packed = pack_bits(ids, bits)
        assert packed == expected.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], TOKEN_ID_DTYPE), 3)


def test_supports_random_access_by_token_range_and_doc_id():
    ids = np.arange(100, 160, dtype=TOKEN_ID_DTYPE)
    stream = BytesIO()
    writer = TokenFileWriter(stream, bits=11, block_tokens=12)
    for doc_id, doc_token_ids in zip((3, 5, 9), np.split(ids, [1, 41])):
        writer.add(doc_id, doc_token_ids)
    writer.finish()
    token_file = TokenFile(stream)
    for start in range(60):
        for end in range(start + 1, 61):
            assert token_file.tokens(start, end).tolist() == ids[start:end].tolist()
    assert token_file.document(5).tolist() == ids[1:41].tolist()
    for missing_id in (4, 10):
        with pytest.raises(KeyError):
            token_file.document(missing_id)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(BytesIO(stream.getvalue()[:-3]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = Random(1)
    fragments = [
        *" \n\t\r.,'s1é漢😀 \u0085 　\x1c×",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    tokenizer = Tokenizer.from_file(path)
    encoder = DocumentEncoder(spark, path, 0)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    slices = [batch[start : start + 1] for start in range(50)] + [
        batch[50:50],
        batch[50:],
    ]
    actual = [ids.tolist() for _, ids in encoder.encode(slices)]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


def test_round_trip(spark, documents, token_ids, tmp_path, many_partitions):
    texts = (
        EDGE_CASE_TEXTS
        + [random_text(seed, seed) for seed in range(60)]
        + [random_text(0, 400) * 1000]
    )
    rows = [(7 * index % 101 - 20, text) for index, text in enumerate(texts)]
    rows.append(rows[10])
    output_dir = str(tmp_path / "token files")
    options = dict(end_id=0, file_tokens=300, block_tokens=1000)
    docs_df = documents([*rows, (None, "no id")])
    manifest = write_token_files(
        docs_df, output_dir, default_tokenizer(), **options
    ).collect()
    # Orphan files from failed tasks are not in the manifest, so they are never read.
    Path(output_dir, "abandoned.tok").write_bytes(b"half a file")

    expected = [(doc_id, [*token_ids(text), 0]) for doc_id, text in sorted(rows)]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (r.doc_id, np.frombuffer(r.token_ids, TOKEN_ID_DTYPE).tolist()) for r in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in expected),
    ][:-1]
    assert len(manifest) > 8
    with open(Path(output_dir, manifest[0].file), "rb") as stream:
        assert TokenFile(stream).bits == 16
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, default_tokenizer(), **options)


def test_handles_empty_input(spark, documents, output):
    assert write_token_files(
        documents([]), output, default_tokenizer(), end_id=0
    ).isEmpty()
    assert read_token_files(spark, output).isEmpty()
