"""Parquet result tables with atomic commits.

Overwriting a Parquet folder in place loses the old data if the job fails, cannot read from the
table being replaced, and leaves stale rows in a date partition when the new result is empty.
Instead, Spark writes each result to a new folder, and a manifest tracks which folders make up
each table::

    <output>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <output>/_manifests/<number>.json

Committed files are immutable. Superseded files are retained until ``free_replaced`` is called.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgercheck.files import Folder, UniqueFolder
from ledgercheck.operators.joins import semi_join_with_pushdown
from ledgercheck.scratch import new_output_folder
from ledgercheck.sinks.manifest import Manifest
from ledgercheck.sinks.own_writes import WriteRecord, delete_unreferenced, track_writes
from ledgercheck.sinks.revisions import (
    as_revision,
    drop_tombstones,
    get_latest_revisions,
)
from ledgercheck.sources.schemas import SchemaError

# Maps each partition value, as a string, to its folders, relative to the output location.
Parts = dict[str, list[str]]

_UNPARTITIONED = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ResultStore:
    """Manages the tables and job progress metadata under one output location.

    An instance reads a snapshot as of its creation or last commit. Multiple runs may share a
    location; if two modify the same partition concurrently, the later commit fails.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._manifest = Manifest(self.folder)
        self._unpublished: list[WriteRecord] = []

    def tables(self) -> list[str]:
        return sorted(self._manifest.section("table/"))

    def has(self, table: str) -> bool:
        return table in self.tables()

    def locations(self, table: str) -> dict[str, list[str]]:
        """Return a table's current folders, keyed by partition value as a string."""
        parts = self._parts(table)
        return {
            value: [self.folder.path(name) for name in parts[value]]
            for value in sorted(parts)
        }

    def read(self, table: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a snapshot of a table or selected partitions, unaffected by later writes."""
        parts = self._parts(table)
        if partitions is not None:
            parts = {
                value: parts[value]
                for value in parts.keys() & _format_partition_values(partitions)
            }
        df = self._scan(table, parts)
        key = self._layout(table).get("key")
        return get_latest_revisions(df, key) if key else df

    def read_keys(self, table: str, keys_df: DataFrame, join_key: str) -> DataFrame:
        """Read an upserted table's rows that match ``keys_df`` on one of its key columns."""
        matched_df = semi_join_with_pushdown(
            self._scan(table, self._parts(table)), keys_df, join_key
        )
        return get_latest_revisions(matched_df, self._layout(table)["key"])

    def last_upserted(self, table: str) -> DataFrame:
        """Return the rows inserted or updated by the latest upsert, scanning only its files."""
        return drop_tombstones(
            self._scan(table, {_UNPARTITIONED: self._parts(table)[_UNPARTITIONED][-1:]})
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        by: str | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table, optionally partitioned by a column, and return the rows as stored.

        With ``sort_by``, each file in this and later writes covers one range of that column,
        which enables data skipping for filters on it.
        """
        layout = _build_layout(df, by, sort_by)
        new_parts = self._write(table, df, layout)
        self._record(table, layout, dict.fromkeys(self._parts(table)) | new_parts)
        return self._scan(table, new_parts)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        by: str,
        partitions: Iterable[Any] | None = None,
    ) -> DataFrame:
        """Overwrite only the selected partitions and return the new rows as stored.

        Every partition listed in ``partitions`` is overwritten, even if it receives no rows.
        If omitted, the partitions present in ``df`` are overwritten (dynamic partition overwrite).
        """
        df, layout = self._fit(table, df, by)
        requested_values = (
            None if partitions is None else _format_partition_values(partitions)
        )
        new_parts = self._write(
            table, df, layout, one_partition=len(requested_values or ()) == 1
        )
        target_values = (
            new_parts.keys() if requested_values is None else requested_values
        )
        if unexpected_values := sorted(new_parts.keys() - target_values):
            raise ValueError(
                f"{table}: rows with {by} {unexpected_values} are outside {sorted(target_values)}"
            )
        self._record(table, layout, dict.fromkeys(target_values) | new_parts)
        return self._scan(table, new_parts)

    def append(self, table: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Append rows by column name and return them as stored. Missing columns become null."""
        df, layout = self._fit(table, df, by)
        existing_parts = self._parts(table)
        new_parts = self._write(table, df, layout)
        merged_parts = {
            value: existing_parts.get(value, []) + new_parts[value]
            for value in new_parts
        }
        self._record(table, layout, merged_parts)
        return self._scan(table, new_parts)

    def upsert(
        self,
        table: str,
        changes_df: DataFrame,
        key: Sequence[str],
        remove: str | None = None,
        compact_after: int = 16,
    ) -> None:
        """Insert or update rows by key, and delete those flagged in the boolean column ``remove``.

        Only the changes are written, and they must have at most one row per key; reads return
        the latest row for each key. Revisions are compacted once ``compact_after`` accumulate.
        """
        with self.transaction():
            revision = len(self._parts(table).get(_UNPARTITIONED, []))
            if revision >= compact_after:
                self.replace(table, as_revision(self.read(table), 0))
                revision = 1
            self.append(table, as_revision(changes_df, revision, remove))
            self._record(table, self._layout(table) | {"key": list(key)}, {})

    def compact(self, table: str, partitions: Iterable[Any]) -> None:
        """Compact partitions fragmented by repeated appends into one folder each."""
        df = self.read(table, partitions)
        self.replace_partitions(table, df, self._layout(table)["by"])

    def superseded(self, table: str, retention: timedelta = timedelta(0)) -> list[str]:
        """List a table's folders that were neither referenced nor modified within ``retention``.

        They are safe to delete if no reader or writer of the table runs longer than ``retention``.
        """
        cutoff = datetime.now(UTC) - retention
        referenced = self._in_use_since(cutoff)
        unreferenced = []
        for name in self.folder.names(f"{table}/write=*"):
            write_path = f"{table}/{name}"
            if self.folder.modified_at(write_path) <= cutoff:
                part_paths = {
                    f"{write_path}/{part}"
                    for part in self.folder.names(f"{write_path}/*=*")
                }
                unreferenced += (
                    part_paths - referenced
                    if part_paths & referenced
                    else {write_path} - referenced
                )
        return sorted(map(self.folder.path, unreferenced))

    def free_replaced(self, retention: timedelta) -> None:
        """Vacuum folders this application committed here that were superseded over ``retention`` ago.

        Safe to interrupt, as table contents never change. A reader that started before the
        overwrite has ``retention`` to finish. Folders written by other applications are not
        deleted; use ``superseded`` to list them.
        """
        cutoff = datetime.now(UTC) - retention
        delete_unreferenced(self.folder.location, lambda: self._in_use_since(cutoff))

    def stored_rows(self, table: str) -> DataFrame:
        """Return one zero-column row per row in a table's files, including superseded files."""
        reader = self.spark.read.schema(StructType()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.path(table))

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small JSON metadata value that a job saved to track its progress."""
        return self._manifest.section("note/").get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        self._manifest.update({f"note/{name}": value})

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in a ``with`` block atomically, or roll them back if it raises."""
        with self._manifest.transaction():
            yield
        if not self._manifest.in_transaction:
            track_writes(self.folder.location, self._unpublished)
            self._unpublished = []

    def _in_use_since(self, cutoff: datetime) -> set[str]:
        return {
            path
            for entries in Manifest(self.folder).versions_since(cutoff)
            for key, paths in entries.items()
            if key.startswith("part/")
            for path in paths
        }

    def _layout(self, table: str) -> dict[str, Any]:
        if not self.has(table):
            raise LookupError(
                f"no table {table} has been published in {self.folder.location}"
            )
        return self._manifest.section("table/")[table]

    def _parts(self, table: str) -> Parts:
        return self._manifest.section(f"part/{table}/")

    def _record(
        self, table: str, layout: dict[str, Any], parts: dict[str, Any]
    ) -> None:
        entries = {f"part/{table}/{value}": paths for value, paths in parts.items()}
        with self.transaction():
            self._manifest.update({f"table/{table}": layout, **entries})

    def _fit(
        self, table: str, df: DataFrame, by: str | None
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Align ``df`` to the target table's schema and return it with the table's layout."""
        if not self.has(table):
            return df, _build_layout(df, by)
        layout = self._layout(table)
        if layout["by"] != by:
            raise SchemaError(f"{table} is divided by {layout['by']}, not by {by}")
        return (
            _align_to_schema(table, df, StructType.fromJson(layout["schema"])),
            layout,
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        layout: dict[str, Any],
        one_partition: bool = False,
    ) -> Parts:
        by, sort_by = layout["by"], layout["sort_by"]
        # Both sorting and rebalancing give small partitions few files and large ones many tasks.
        if sort_by:
            df = df.orderBy(*filter(None, [by, sort_by]))
        elif by:
            df = df.hint("rebalance") if one_partition else df.hint("rebalance", by)
        folder = UniqueFolder(self.spark, self.folder.path(table), "write=w")
        df.write.parquet(folder.location, partitionBy=by)
        write_path = f"{table}/{folder.name}"
        parts = {_UNPARTITIONED: write_path}
        if by:
            partition_dirs = folder.names(f"{by}=*")
            parts = {
                unquote(name.removeprefix(f"{by}=")): f"{write_path}/{name}"
                for name in partition_dirs
            }
        self._unpublished.append(WriteRecord(folder, set(parts.values())))
        return {value: [path] for value, path in parts.items()}

    def _scan(self, table: str, parts: Parts) -> DataFrame:
        schema = StructType.fromJson(self._layout(table)["schema"])
        paths = [self.folder.path(name) for names in parts.values() for name in names]
        if not paths:
            return _align_to_schema(table, self.spark.range(0).select(), schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(table)
        )
        return reader.parquet(*paths).select(*schema.names)


def open_store(spark: SparkSession, output: str | None) -> ResultStore:
    """Open the store at ``output``, defaulting to a new one in the cluster's shared folder."""
    return ResultStore(spark, output or new_output_folder(spark))


def _build_layout(
    df: DataFrame, by: str | None, sort_by: str | None = None
) -> dict[str, Any]:
    return {"schema": df.schema.toNullable().jsonValue(), "by": by, "sort_by": sort_by}


def _format_partition_values(partitions: Iterable[Any]) -> set[str]:
    return {
        _NULL_PARTITION if value in (None, "") else str(value) for value in partitions
    }


def _align_to_schema(table: str, df: DataFrame, schema: StructType) -> DataFrame:
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    input_types = dict(df.dtypes)
    if mismatches := [
        f"{name} {dtype}"
        for name, dtype in input_types.items()
        if target_types.get(name) != dtype
    ]:
        raise SchemaError(f"{table} has no column {', '.join(mismatches)}")
    return df.select(
        *(
            (
                name
                if name in input_types
                else F.lit(None).cast(target_types[name]).alias(name)
            )
            for name in target_types
        )
    )
