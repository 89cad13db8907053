"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from mirante.cli import crime, general, safety, sales, weather
from mirante.cli.options import name_and_value
from mirante.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The parsed arguments expose the selected job as ``job``."""
    parser = argparse.ArgumentParser(
        prog="mirante", description="Run a data job on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting as name=value; repeatable",
        type=name_and_value,
        action="append",
        default=[],
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (general, sales, weather, safety, crime):
        for job, options in module.command.registered:
            subparser = subparsers.add_parser(
                job.__name__.replace("_", "-"), help=job.__doc__
            )
            subparser.description = job.__doc__
            subparser.set_defaults(job=job)
            for flag, kwargs in options:
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code: 1 if its data quality checks failed, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mirante").setLevel(logging.INFO)
    return (
        1 if args.job(build_session(args.master, dict(args.conf)), args) is False else 0
    )
