"""Write and read a corpus as bit-packed token files.

An output directory contains ``*.tok`` files (see ``bitpacking``) and a Parquet ``manifest``.
Each task attempt uses unique filenames. The manifest is written last and lists only files from
successful attempts, so failed, retried or speculative tasks never affect readers.

Tasks access the directory through pyarrow, which supports local mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.files import Folder
from ledgercheck.llm.bitpacking import TokenFile, TokenFileWriter
from ledgercheck.llm.corpus import DOCUMENT_KEY, select_texts
from ledgercheck.llm.tokenizing import DocumentEncoder
from ledgercheck.operators.running import sum_before
from ledgercheck.scratch import WorkingSpace, materialize
from ledgercheck.session import get_shuffle_partitions
from ledgercheck.shipping import ship_library

_MANIFEST = "manifest"
_FILES_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, number long, n_tokens long"
)
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    *,
    end_id: int,
    file_tokens: int = 1 << 28,
    block_tokens: int = 1 << 16,
) -> DataFrame:
    """Write the documents' token ids in ascending ``doc_id`` order and return the manifest.

    The manifest lists each ``file`` with its ``first_doc_id``, ``last_doc_id``, ``n_tokens`` and
    ``start``, its token offset in the corpus. Files roll over at the first document boundary at
    or after ``file_tokens``. Raises ``FileExistsError`` if the location already holds a corpus.

    A null or empty text is encoded as just ``end_id``, and rows with a null id are dropped. Rows
    that share an id are all written, ordered by text hash. Empty input gives an empty manifest.
    """
    spark = documents.sparkSession
    folder = Folder(spark, location)
    if folder.exists(_MANIFEST):
        raise FileExistsError(f"{folder.location} already holds token files")
    encoder = DocumentEncoder(spark, tokenizer_file, end_id)
    bit_width = max(encoder.largest_id.bit_length(), 1)
    root = folder.physical_location()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = encoder.encode(batches)
        for file_index, first_doc in enumerate(encoded_docs):
            filename = f"{first_doc[0]:020d}-{uuid4().hex}.tok"
            with _get_arrow_filesystem(root).open_output_stream(filename) as stream:
                writer = TokenFileWriter(stream, bit_width, block_tokens)
                for doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, token_ids)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            entry = {
                "file": filename,
                "first_doc_id": first_doc[0],
                "last_doc_id": doc_id,
            }
            entry |= {"number": file_index, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions(DOCUMENT_KEY)
    )
    with WorkingSpace():
        files = materialize(sorted_docs.mapInArrow(write_partition, _FILES_SCHEMA))
        manifest = sum_before(
            files, [], ["first_doc_id", "number"], start=F.col("n_tokens")
        )
        manifest.drop("number").write.parquet(folder.path(_MANIFEST))
    return spark.read.parquet(folder.path(_MANIFEST))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, and ``token_ids``."""
    ship_library(spark)
    folder = Folder(spark, location)
    files = spark.read.parquet(folder.path(_MANIFEST)).select("file", "start")
    root = folder.physical_location()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _get_arrow_filesystem(root).open_input_file(entry["file"]) as stream:
                yield from _documents(TokenFile(stream), entry["start"])

    partitioned_files = files.repartitionByRange(get_shuffle_partitions(spark), "start")
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, token_ids binary"
    )


def _documents(file: TokenFile, corpus_offset: int) -> Iterator[pa.RecordBatch]:
    _, batch_starts = np.unique(
        file.borders[:-1] // _TOKENS_PER_READ, return_index=True
    )
    for start, end in pairwise([*batch_starts, len(file.doc_ids)]):
        offsets = file.borders[start : end + 1]
        doc_tokens = np.split(
            file.tokens(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[start:end],
                "start": corpus_offset + offsets[:-1],
                "token_ids": [token_ids.tobytes() for token_ids in doc_tokens],
            }
        )


def _get_arrow_filesystem(location: str) -> FileSystem:
    """Return a pyarrow filesystem rooted at the given Hadoop URI."""
    scheme, _, uri_path = location.partition(":")
    if scheme == "file":
        return SubTreeFileSystem(uri_path, LocalFileSystem())
    filesystem, path = FileSystem.from_uri(
        f"s3:{uri_path}" if scheme == "s3a" else location
    )
    return SubTreeFileSystem(path, filesystem)
