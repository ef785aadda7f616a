"""Run one corpus job over a folder of Parquet tables, and write its result to a new folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from ledgercheck.llm import jobs
from ledgercheck.scratch import WorkingSpace
from ledgercheck.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="ledgercheck.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and job is not jobs.read_table:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument(
                "--source", required=True, help="folder of the source tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)

    writes_files = "output" in inspect.signature(arguments.job).parameters
    options = {"output": f"{arguments.output}/files"} if writes_files else {}
    with WorkingSpace():
        result_df = arguments.job(build_session(), arguments.source, **options)
        result_df.write.parquet(f"{arguments.output}/result")


if __name__ == "__main__":
    main()
