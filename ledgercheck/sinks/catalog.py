"""Register result tables in the session's catalog, such as a Hive metastore."""

from __future__ import annotations

from ledgercheck.sinks.store import ResultStore


def register_table(
    store: ResultStore, table: str, partition_col: str, catalog_table: str
) -> None:
    """Create or sync an external catalog table to match a partitioned table's current state.

    Each partition's location is set to its current folder, so a reloaded partition switches over
    atomically without copying files. Call this again after every change to the table.
    """
    spark = store.spark
    locations = store.locations(table)
    if any(len(folders) > 1 for folders in locations.values()):
        raise ValueError(
            f"{table} has partitions in several folders; compact them first"
        )
    if spark.catalog.tableExists(catalog_table):
        _check_owner(store, table, catalog_table)
    else:
        columns_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in store.read(table, []).dtypes
        )
        spark.sql(
            f"CREATE TABLE {catalog_table} ({columns_ddl}) USING parquet PARTITIONED BY ({partition_col}) "
            f"LOCATION {_sql_literal(store.folder.path(table))} "
            f"COMMENT {_sql_literal(_table_description(store, table))}"
        )

    def format_partition_spec(value: str) -> str:
        return f"PARTITION ({partition_col} = {_sql_literal(value)})"

    partition_rows = spark.sql(f"SHOW PARTITIONS {catalog_table}").collect()
    registered_values = {
        row.partition.removeprefix(f"{partition_col}=") for row in partition_rows
    }
    add_clauses = [
        f"{format_partition_spec(value)} LOCATION {_sql_literal(folder)}"
        for value, (folder,) in locations.items()
        if value not in registered_values
    ]
    if add_clauses:
        spark.sql(f"ALTER TABLE {catalog_table} ADD {' '.join(add_clauses)}")
    for value in sorted(registered_values):
        if value in locations:
            folder = _sql_literal(locations[value][0])
            spark.sql(
                f"ALTER TABLE {catalog_table} {format_partition_spec(value)} SET LOCATION {folder}"
            )
        else:
            spark.sql(
                f"ALTER TABLE {catalog_table} DROP {format_partition_spec(value)}"
            )


def _check_owner(store: ResultStore, table: str, catalog_table: str) -> None:
    if store.spark.catalog.getTable(catalog_table).description != _table_description(
        store, table
    ):
        raise ValueError(
            f"the catalog already has a table {catalog_table} that shows something else"
        )


def _table_description(store: ResultStore, table: str) -> str:
    return f"Published by ledgercheck at {store.folder.path(table)}"


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
