"""Subcommand registration and shared CLI options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from stockwright.sources.warehouse import Warehouse

Handler = Callable[[Warehouse, Namespace], None]


class CommandRegistry:
    """Registers subcommands that operate on a warehouse."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def reader(
        self, name: str, function: Callable, handler: Handler, **defaults
    ) -> ArgumentParser:
        """Register a command, using the first docstring line of ``function`` as its help text.

        ``function`` and ``defaults`` are passed to the handler in the parsed arguments.
        """
        summary = function.__doc__.splitlines()[0].replace("``", "")
        parser = self._subparsers.add_parser(name, help=summary, description=summary)
        parser.add_argument("warehouse", help="the warehouse's root folder")
        parser.add_argument("--master", help="Spark master, if not set by spark-submit")
        parser.set_defaults(function=function, handler=handler, tables=None, **defaults)
        return parser

    def writer(
        self, name: str, function: Callable, handler: Handler, **defaults
    ) -> ArgumentParser:
        """Register a command that writes to the warehouse and so may need to initialize it."""
        parser = self.reader(name, function, handler, **defaults)
        parser.add_argument(
            "--tables", help="where a new warehouse finds its opening tables"
        )
        return parser


def add_inbound_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbound", help="root of the inbound folders (default: captured lines)"
    )
    parser.add_argument("--encoding", default="UTF-8")
