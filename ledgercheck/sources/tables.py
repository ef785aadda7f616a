"""Source tables for a run, each validated against its declared schema on first access."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ledgercheck.files import Folder
from ledgercheck.functions.text import normal_code
from ledgercheck.session import map_in_threads
from ledgercheck.sources.schemas import (
    CODE_COLUMNS,
    SOURCE_SCHEMAS,
    conform_to_schema,
    schema_of,
)

Renames = Mapping[str, Mapping[str, str]]


class Tables(ABC):
    """Base class for accessing source tables by name, e.g. ``tables["ledger_flows"]``.

    Each table is opened once, so all results of a run use the same file listing. For each table,
    ``renames`` maps source column names to the names in the declared schema.
    """

    def __init__(self, spark: SparkSession, renames: Renames | None = None):
        self.spark = spark
        self._renames = renames or {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def several(self, *tables: str) -> list[DataFrame]:
        return map_in_threads(self.spark, self.__getitem__, tables)

    def _as_declared(self, table: str, df: DataFrame) -> DataFrame:
        return conform_to_schema(table, df, self._renames.get(table))

    @abstractmethod
    def _open(self, table: str) -> DataFrame: ...


class FileTables(Tables):
    """Parquet or ORC tables at ``<location>/<table>.<format>``, each a file or a directory.

    Ledger tables partitioned by ``shard=yyyyMM`` are pruned to the months a job needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        renames: Renames | None = None,
    ):
        super().__init__(spark, renames)
        self._folder = Folder(spark, location)
        self._format = file_format

    def _open(self, table: str) -> DataFrame:
        name = f"{table}.{self._format}"
        path = self._folder.path(name)
        df = self.spark.read.load(path, self._format)
        if "shard" in df.columns and self._folder.names(f"{name}/shard=*"):
            # Use an explicit schema, or Spark would infer the partition column as numeric.
            data_schema = StructType(
                [field for field in df.schema if field.name != "shard"]
            )
            df = self.spark.read.load(
                path, self._format, data_schema.add("shard", "string")
            )
        return self._as_declared(table, df)

    def names(self) -> list[str]:
        """Return the names of the declared tables that exist."""
        return [
            table
            for table in SOURCE_SCHEMAS
            if self._folder.exists(f"{table}.{self._format}")
        ]


class CatalogTables(Tables):
    """The tables or views of one database in the session's catalog, such as a Hive metastore."""

    def __init__(
        self, spark: SparkSession, database: str, renames: Renames | None = None
    ):
        super().__init__(spark, renames)
        self._database = database

    def _open(self, table: str) -> DataFrame:
        return self._as_declared(table, self.spark.table(f"{self._database}.{table}"))

    def names(self) -> list[str]:
        """Return the names of the declared tables that exist."""
        existing_tables = {
            table.name for table in self.spark.catalog.listTables(self._database)
        }
        return [table for table in SOURCE_SCHEMAS if table in existing_tables]


class NormalizedTables(Tables):
    """A ``Tables`` wrapper that uppercases code columns and trims their trailing spaces.

    Jobs use exact string comparison. This wrapper makes code comparisons behave as they do in a
    database with a case-insensitive, PAD SPACE collation.
    """

    def __init__(self, tables: Tables):
        super().__init__(tables.spark)
        self._tables = tables

    def _open(self, table: str) -> DataFrame:
        return self._tables[table].select(
            *(
                _normalize_field(F.col(field.name), field).alias(field.name)
                for field in schema_of(table)
            )
        )


def _normalize_field(column: Column, field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, ArrayType):
        element_field = StructField(field.name, data_type.elementType)
        return F.transform(column, lambda item: _normalize_field(item, element_field))
    if isinstance(data_type, StructType):
        for subfield in data_type:
            if subfield.name in CODE_COLUMNS:
                column = column.withField(
                    subfield.name, normal_code(column[subfield.name])
                )
        return column
    return normal_code(column) if field.name in CODE_COLUMNS else column


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a path as a directory of Parquet tables, or return a ``Tables`` instance unchanged."""
    return source if isinstance(source, Tables) else FileTables(spark, source)
