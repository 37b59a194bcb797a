"""Command-line interface for running jobs, streams, predefined queries or SQL on a warehouse."""

from argparse import ArgumentParser
from collections.abc import Sequence

from stockwright.cli import jobs, listings, streams
from stockwright.cli.commands import CommandRegistry
from stockwright.jobs.runs import ReusedRunError
from stockwright.session import build_session
from stockwright.sources.warehouse import (
    ConcurrentChangeError,
    MissingTableError,
    Warehouse,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="stockwright", description=__doc__)
    registry = CommandRegistry(parser)
    for module in (listings, jobs, streams):
        module.add_commands(registry)
    args = parser.parse_args(argv)

    warehouse = Warehouse(build_session(args.master), args.warehouse, args.tables)
    try:
        args.handler(warehouse, args)
    except (
        MissingTableError,
        ConcurrentChangeError,
        ReusedRunError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"stockwright: {error}") from error
