"""Run a reconciliation job, or show or export its published results."""

from __future__ import annotations

import inspect
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgercheck.functions.periods import Period
from ledgercheck.jobs import JOBS
from ledgercheck.scratch import WorkingSpace
from ledgercheck.session import build_session
from ledgercheck.sinks import ResultStore, database
from ledgercheck.sources import CatalogTables, FileTables, NormalizedTables, Source
from ledgercheck.sources.database import Database, DatabaseTables

_FORMATS = ("parquet", "orc", "catalog", "jdbc")


def _parse_period(text: str) -> Period:
    start, separator, end = text.partition("..")
    if not separator:
        raise ArgumentTypeError(
            "expected START..END, or START..=END to include END's midnight"
        )
    bounds = map(date.fromisoformat, (start, end.removeprefix("=")))
    return Period(*bounds, closed=end.startswith("="))


# Maps the type annotation of a job's keyword argument to its argparse options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Period: {"type": _parse_period, "metavar": "START..[=]END"},
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    with WorkingSpace():
        arguments.action(build_session(), arguments)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgercheck", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, action: Callable[..., None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output", required=True, help="location of the result tables"
        )
        subparser.set_defaults(action=action)
        return subparser

    show_parser = add_command("show", _show_table.__doc__, _show_table)
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    export_parser = add_command("export", _export_table.__doc__, _export_table)
    export_parser.add_argument("table")
    export_parser.add_argument(
        "--databases", required=True, help="TOML file that names the target"
    )
    export_parser.add_argument(
        "--date", help="replace only this dtdate", **_ARGPARSE_OPTIONS_BY_TYPE[date]
    )

    expired_parser = add_command("expired", _list_expired.__doc__, _list_expired)
    expired_parser.add_argument(
        "--days", type=float, required=True, help="how long old results are kept"
    )

    for name, job in JOBS.items():
        _add_job_options(add_command(name, inspect.getdoc(job), _run_job), job)
    return parser


def _add_job_options(subparser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    subparser.add_argument(
        "--source", required=True, help="folder, catalog database or TOML file"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    if _reads_tables(job):
        subparser.add_argument("--format", choices=_FORMATS, default="parquet")
        subparser.add_argument(
            "--normalize-codes",
            action="store_true",
            help="ignore case and trailing spaces",
        )
    for option in _get_job_options(job):
        # A scheduled run must never fall back on a default date.
        required = option.name == "run_date"
        subparser.add_argument(
            "--" + option.name.replace("_", "-"),
            required=required,
            default=option.default,
            help=None if required else f"default: {option.default}",
            **_ARGPARSE_OPTIONS_BY_TYPE[option.annotation],
        )


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a job. Unless it writes its own tables, publish its result under the job name."""
    job = JOBS[arguments.command]
    source = _open_source(spark, arguments) if _reads_tables(job) else arguments.source
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    if "output" in _get_job_parameters(job):
        result_df = job(spark, source, arguments.output, **options)
    else:
        store = ResultStore(spark, arguments.output)
        result_df = store.replace(arguments.command, job(spark, source, **options))
    result_df.show(arguments.rows, truncate=60)


def _show_table(spark: SparkSession, arguments: Namespace) -> None:
    """Print a published table, or list all tables if none is given."""
    store = ResultStore(spark, arguments.output)
    if arguments.table:
        store.read(arguments.table).show(arguments.rows, truncate=60)
    else:
        print(*store.tables(), sep="\n")


def _list_expired(spark: SparkSession, arguments: Namespace) -> None:
    """List the folders of superseded results that are past their retention period."""
    store = ResultStore(spark, arguments.output)
    for table in store.tables():
        for folder in store.superseded(table, timedelta(days=arguments.days)):
            print(folder)


def _export_table(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite a database table, or one date's rows, from the published table of the same name."""
    target = Database(**_read_toml(arguments.databases)["target"])
    store = ResultStore(spark, arguments.output)
    table = arguments.table
    day = arguments.date
    if day:
        database.replace_date(target, table, store.read(table, [day]), "dtdate", day)
    else:
        database.replace_table(target, table, store.read(table))


def _open_source(spark: SparkSession, arguments: Namespace) -> Source:
    if arguments.format == "catalog":
        tables = CatalogTables(spark, arguments.source)
    elif arguments.format == "jdbc":
        config = _read_toml(arguments.source)
        ledger = Database(**config["ledger"])
        warehouse = Database(**config["warehouse"])
        tables = DatabaseTables(spark, ledger, warehouse, **config.get("months", {}))
    else:
        tables = FileTables(spark, arguments.source, arguments.format)
    return NormalizedTables(tables) if arguments.normalize_codes else tables


def _read_toml(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job, eval_str=True).parameters)


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in _get_job_parameters(job).values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _reads_tables(job: Callable[..., DataFrame]) -> bool:
    return _get_job_parameters(job)["source"].annotation == Source
