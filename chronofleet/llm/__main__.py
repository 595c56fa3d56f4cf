"""Command-line entry point: ``python -m chronofleet.llm QUERY --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from chronofleet.llm import queries
from chronofleet.session import build_session
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chronofleet.llm")
    commands = parser.add_subparsers(dest="name", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = commands.add_parser(
                name, help=inspect.getdoc(query).splitlines()[0]
            )
            command.add_argument(
                "--data", required=True, help="folder with the corpus tables"
            )
            command.add_argument(
                "--out", required=True, help="folder for the table result"
            )
            command.add_argument(
                "--master", help="Spark master, unless the environment sets it"
            )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    folder = get_job_folder(spark, args.out, args.name)
    replace_table(
        getattr(queries, args.name)(spark, args.data), folder / "result"
    ).show()


if __name__ == "__main__":
    main()
