"""Sinks that write results to Parquet tables, catalog tables and database tables."""

from ledgercheck.sinks.manifest import ConcurrentWriteError
from ledgercheck.sinks.store import ResultStore, open_store

__all__ = ["ConcurrentWriteError", "ResultStore", "open_store"]
