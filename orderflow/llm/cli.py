"""Command-line interface: run one corpus operator on a folder of tables and write the result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from orderflow.llm import plans
from orderflow.session import build_session


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand for each plan that takes a ``data_dir``."""
    parser = ArgumentParser(
        prog="python -m orderflow.llm",
        description="Prepare training data for language models.",
    )
    commands = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in inspect.getmembers(plans, inspect.isfunction):
        if (
            plan.__module__ == plans.__name__
            and "data_dir" in inspect.signature(plan).parameters
        ):
            command = commands.add_parser(
                name, help=plan.__doc__, description=plan.__doc__
            )
            command.add_argument(
                "data_dir", help="path or URI of the folder with the input tables"
            )
            command.add_argument(
                "output", help="new folder for the result, which is written as Parquet"
            )
            command.set_defaults(plan=plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.plan(build_session(args.plan.__name__), args.data_dir).write.parquet(
        args.output
    )
