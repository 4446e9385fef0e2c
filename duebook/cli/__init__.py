"""Build default labels from monthly loan snapshots, and report on them."""

import argparse
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from duebook.cli.commands import COMMANDS


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while the job runs"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, validating its arguments before starting Spark."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    with session(f"duebook {args.command}", args.ui) as spark:
        args.run(spark, args)


@contextmanager
def session(app_name: str, enable_ui: bool = False) -> Iterator[SparkSession]:
    """Yield the active SparkSession, or create one and stop it on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    with SparkSession.builder.appName(app_name).config(
        "spark.ui.enabled", enable_ui
    ).getOrCreate() as spark:
        yield spark
