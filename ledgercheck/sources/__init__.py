"""Readers for the source tables: files, a catalog, databases and monthly CSV exports."""

from ledgercheck.sources.schemas import SchemaError
from ledgercheck.sources.tables import (
    CatalogTables,
    FileTables,
    NormalizedTables,
    Source,
    Tables,
    open_tables,
)

__all__ = [
    "CatalogTables",
    "FileTables",
    "NormalizedTables",
    "SchemaError",
    "Source",
    "Tables",
    "open_tables",
]
