"""Jobs that load source system tables and conform them to the declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.operators.balances import union_balances
from ledgercheck.operators.joins import union_by_name
from ledgercheck.scratch import WorkingSpace, materialize
from ledgercheck.sinks import ResultStore, open_store
from ledgercheck.sources import SchemaError, Tables
from ledgercheck.sources.schemas import BILL_TABLE_SCHEMAS, conform_to_schema, schema_of

logger = logging.getLogger(__name__)

BALANCES = "ledger_balances"
UNASSIGNED_FUNDS = "unassigned_bill_funds"


@dataclass(frozen=True)
class MappedSource:
    """A source table with a mapping from its column names to those of the declared schema."""

    name: str
    location: str
    renames: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"


class LoadedTables(Tables):
    """Source tables read from the store if published there, otherwise from a fallback source."""

    def __init__(self, store: ResultStore, fallback: Tables):
        super().__init__(store.spark)
        self._store, self._others = store, fallback

    def _open(self, table: str) -> DataFrame:
        if self._store.has(table):
            return conform_to_schema(table, self._store.read(table))
        return self._others[table]


def bill_tables_assembly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    live: str | None = None,
    funds: str | None = None,
    bills: str | None = None,
    tasks: str | None = None,
) -> DataFrame:
    """Build ``ledger_balances`` from the ledger's live balances, bill funds, bills and tasks.

    Each input path defaults to ``<source>/<table>.parquet``. Funds that cannot be joined to an
    account are quarantined. Both output tables are overwritten in one transaction.
    """
    inputs = [
        conform_to_schema(
            table, spark.read.parquet(location or f"{source}/{table}.parquet")
        )
        for table, location in zip(
            BILL_TABLE_SCHEMAS, (live, funds, bills, tasks), strict=True
        )
    ]
    store = open_store(spark, output)
    is_assigned = F.isnull("missing")
    with WorkingSpace(), store.transaction():
        balances = materialize(union_balances(*inputs))
        funds_columns = schema_of("ledger_bill_funds").names
        store.replace(
            UNASSIGNED_FUNDS,
            balances.filter(~is_assigned).select(*funds_columns, "missing"),
        )
        return store.replace(
            BALANCES, conform_to_schema(BALANCES, balances.filter(is_assigned))
        )


def mapped_source_load(
    spark: SparkSession,
    table: str,
    sources: Sequence[MappedSource],
    output: str | None = None,
) -> DataFrame:
    """Overwrite a declared table with the union of several sources, adding a ``source`` column.

    A source with a missing column or a potentially lossy cast is rejected and recorded with the
    reason in ``<table>_refused_sources``. If every source is rejected, the load fails and the
    table is left unchanged.
    """
    accepted, rejected = [], {}
    for source in sources:
        raw = spark.read.load(source.location, source.file_format)
        try:
            conformed = conform_to_schema(table, raw, source.renames)
        except SchemaError as error:
            logger.warning("source %s is refused: %s", source.name, error)
            rejected[source.name] = str(error)
        else:
            accepted.append(conformed.select(F.lit(source.name).alias("source"), "*"))
    if not accepted:
        raise SchemaError(f"no source fits {table}: {rejected}")
    reasons = pa.table({"source": list(rejected), "reason": list(rejected.values())})
    report = spark.createDataFrame(reasons, "source string, reason string")
    store = open_store(spark, output)
    with store.transaction():
        store.replace(f"{table}_refused_sources", report)
        return store.replace(table, union_by_name(*accepted))
