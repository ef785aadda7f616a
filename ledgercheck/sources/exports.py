"""Reader for the ledger's monthly CSV exports, whose schema has drifted over time."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgercheck.files import Folder, read_first_lines
from ledgercheck.operators.joins import union_by_name
from ledgercheck.sources.schemas import SchemaError, normalize_column_name, schema_of

_MONTH_FOLDER_GLOB = "*" + "[0-9]" * 6
_SHARD_PATH_PATTERN = r"([0-9]{6})/[^/]*$"
# Spark lists these hidden files, though it never reads them as data.
_SUMMARY_FILES = ("_metadata", "_common_metadata")


def read_exports(
    spark: SparkSession,
    location: str,
    table: str = "ledger_flows",
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Read the CSV files in each subfolder ending in ``yyyyMM`` as that month's ledger shard.

    Columns are matched by header name, ignoring order, case and underscores. Missing columns
    are filled with null; unknown columns raise an error unless listed in ``ignore``.
    An empty field is read as null and ``""`` as an empty string. A missing header or a malformed
    record fails the read with an error that names the file.
    """
    export_folder = Folder(spark, location)
    month_folders = [
        export_folder.path(name) for name in export_folder.names(_MONTH_FOLDER_GLOB)
    ]
    files_by_header = month_folders and _group_files_by_header(spark, month_folders)
    if not files_by_header:
        raise FileNotFoundError(f"no monthly folder of CSV files in {location}")
    return union_by_name(
        *(
            _read(spark, files, header, table, ignore)
            for header, files in files_by_header.items()
        )
    )


def _group_files_by_header(
    spark: SparkSession, folders: list[str]
) -> dict[str, list[str]]:
    """Group non-empty files by their header line."""
    input_files = sorted(map(unquote, spark.read.text(folders).inputFiles()))
    data_files = [
        path
        for path in input_files
        if not path.rpartition("/")[2].startswith(_SUMMARY_FILES)
    ]
    files_by_header = defaultdict(list)
    for path, header in zip(data_files, read_first_lines(spark, data_files)):
        if header is not None:
            files_by_header[header].append(path)
    return files_by_header


def _resolve_header_columns(
    path: str, header: str, table: str, ignore: Sequence[str]
) -> list[str]:
    """Validate a header and map each of its columns to the declared column name."""
    key_col, *other_cols = schema_of(table).names
    name_mapping = {
        normalize_column_name(name): name for name in (*ignore, key_col, *other_cols)
    }
    raw_names = next(csv.reader([header]))
    columns = [name_mapping.get(normalize_column_name(name)) for name in raw_names]
    if key_col not in columns:
        raise SchemaError(f"{path}: the first line must name {key_col}")
    if unknown_cols := [
        name for name, column in zip(raw_names, columns) if column is None
    ]:
        raise SchemaError(f"{path}: {table} has no column {', '.join(unknown_cols)}")
    if len(set(columns)) < len(columns):
        raise SchemaError(f"{path}: the header names a column twice")
    return columns


def _read(
    spark: SparkSession,
    files: list[str],
    header: str,
    table: str,
    ignore: Sequence[str],
) -> DataFrame:
    columns = _resolve_header_columns(files[0], header, table, ignore)
    declared_types = {field.name: field.dataType for field in schema_of(table)}
    df = spark.read.csv(
        files,
        StructType(
            [
                StructField(name, declared_types.get(name, StringType()))
                for name in columns
            ]
        ),
        header=True,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        lineSep="\r\n" if header.endswith("\r") else "\n",
        # Use a random sentinel, since by default quoted empty strings are also read as null.
        nullValue=uuid4().hex,
    )
    missing_cols = {
        name: F.lit(None).cast(declared_types[name])
        for name in declared_types.keys() - columns
    }
    shard = F.regexp_extract("_metadata.file_path", _SHARD_PATH_PATTERN, 1)
    return df.withColumns({**missing_cols, "shard": shard}).select(*declared_types)
