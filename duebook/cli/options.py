"""Groups of command-line options. Each function adds one group to a subcommand's parser."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterable
from datetime import date

from duebook import policy
from duebook.days import parse_day
from duebook.policy import LabelDefinition
from duebook.sources.extract import FORMATS
from duebook.sources.loaded_snapshots import TARGET_FILE_BYTES
from duebook.sources.run_log import LAYERS
from duebook.sources.stores import BronzeStore
from duebook.sources.tables import FILES_PER_BATCH

OptionGroup = Callable[[ArgumentParser], object]


def _make_argument_type[T](parse: Callable[[str], T]) -> Callable[[str], T]:
    """Wrap ``parse`` so argparse shows its error message instead of a generic one."""

    def parse_argument(text: str) -> T:
        try:
            return parse(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error

    return parse_argument


_DATE_ARG_KWARGS = {"type": _make_argument_type(parse_day), "metavar": "YYYY-MM-DD"}
_DEFINITIONS_ARG_KWARGS = {
    "type": _make_argument_type(LabelDefinition.parse),
    "nargs": "+",
    "metavar": "30dpd_6mob",
}


def name(choices: Iterable[str]) -> OptionGroup:
    """Return an option group for the name of the report or plan to run."""
    return lambda parser: parser.add_argument(
        "name", choices=sorted(choices), metavar="NAME", help="one of %(choices)s"
    )


def input_path(help_text: str) -> OptionGroup:
    """Return an option group for a Parquet input other than the extract."""
    return lambda parser: parser.add_argument(
        "--input", required=True, metavar="PATH", help=help_text
    )


def mart(parser: ArgumentParser) -> None:
    """Add the option for the datamart's root directory."""
    parser.add_argument(
        "--mart", required=True, metavar="PATH", help="the datamart's root folder"
    )


def source(parser: ArgumentParser) -> None:
    """Add the path and read options for the loan extract."""
    add = parser.add_argument
    add(
        "--source",
        required=True,
        metavar="PATH",
        help="the loan extract: a file or folder",
    )
    add(
        "--format",
        choices=FORMATS,
        help="default: csv if the path ends in .csv, else parquet",
    )
    add("--multi-line", action="store_true", help="CSV cells may hold line breaks")


def landing(parser: ArgumentParser) -> None:
    """Add the ingestion options: source extract, datamart and bronze compression."""
    source(parser)
    mart(parser)
    parser.add_argument(
        "--compression",
        choices=BronzeStore.COMPRESSIONS,
        default="lz4",
        help="of bronze files (%(default)s)",
    )


def extras(parser: ArgumentParser) -> None:
    """Add the option listing undeclared source columns to parse as numeric."""
    parser.add_argument(
        "--numeric-extras",
        nargs="*",
        default=policy.NUMERIC_EXTRAS,
        metavar="COLUMN",
        help="undeclared columns that hold numbers (default: %(default)s)",
    )


def snapshot_date(parser: ArgumentParser) -> None:
    """Add the option for a single snapshot date."""
    parser.add_argument(
        "--snapshot-date", required=True, **_DATE_ARG_KWARGS, help="the snapshot's day"
    )


def snapshot_dates(parser: ArgumentParser) -> None:
    """Add the option for one or more snapshot dates."""
    parser.add_argument(
        "--snapshot-date",
        required=True,
        nargs="+",
        **_DATE_ARG_KWARGS,
        help="the snapshots to build",
    )


def month_range(parser: ArgumentParser) -> None:
    """Add the start and end options for a range of monthly snapshots."""
    parser.add_argument(
        "--start", required=True, **_DATE_ARG_KWARGS, help="any day of the first month"
    )
    parser.add_argument(
        "--end", required=True, **_DATE_ARG_KWARGS, help="any day of the last month"
    )


def first_date(parser: ArgumentParser) -> None:
    """Add an optional lower bound on the snapshot date."""
    parser.add_argument(
        "--start", default=date.min, **_DATE_ARG_KWARGS, help="skip earlier snapshots"
    )


def stored_range(parser: ArgumentParser) -> None:
    """Add optional date bounds on the stored snapshots to read."""
    first_date(parser)
    parser.add_argument(
        "--end", default=date.max, **_DATE_ARG_KWARGS, help="skip later snapshots"
    )


def dpd(parser: ArgumentParser) -> None:
    """Add the option for the days-past-due threshold that defines a bad loan."""
    parser.add_argument(
        "--dpd",
        type=int,
        default=policy.BAD_DPD,
        help="bad from these days past due (%(default)s)",
    )


def label(parser: ArgumentParser) -> None:
    """Add the label definition options: days past due and month on book."""
    add = parser.add_argument
    default_label = policy.STANDARD_LABEL
    add(
        "--dpd",
        type=int,
        help=f"bad from these days past due (as stored, or else {default_label.dpd})",
    )
    add(
        "--mob",
        type=int,
        help=f"month on book (as stored, or else {default_label.mob})",
    )


def layer(parser: ArgumentParser) -> None:
    """Add the option to select the bronze, silver or gold layer."""
    parser.add_argument("--layer", required=True, choices=LAYERS, help="where to look")


def compaction(parser: ArgumentParser) -> None:
    """Add the options for the streaming store to compact and its target file size."""
    add = parser.add_argument
    default_mib = TARGET_FILE_BYTES >> 20
    add(
        "--store",
        required=True,
        metavar="PATH",
        help="such as MART/streams/deliveries/silver",
    )
    add(
        "--target-mib",
        type=int,
        default=default_mib,
        help="the size of a file (%(default)s)",
    )


def definitions(parser: ArgumentParser) -> None:
    """Add the option for one or more label definitions."""
    parser.add_argument(
        "--definitions",
        required=True,
        **_DEFINITIONS_ARG_KWARGS,
        help="the labels to build",
    )


def long_run(parser: ArgumentParser) -> None:
    """Add the performance and recovery options for long backfills."""
    add = parser.add_argument
    add(
        "--in-date-order",
        action="store_true",
        help="the extract is sorted: skip its shuffle",
    )
    add(
        "--resume",
        action="store_true",
        help="skip the dates that an earlier run finished",
    )
    add(
        "--dates-per-step",
        type=int,
        metavar="N",
        help="finish N dates at a time (default: all)",
    )


def then_relabel(parser: ArgumentParser) -> None:
    """Add the flag that propagates silver changes to the labels."""
    parser.add_argument(
        "--relabel", action="store_true", help="label the changed snapshots again"
    )


def cohort(parser: ArgumentParser) -> None:
    """Add the start-date cutoff option for the cohort of completed loans."""
    parser.add_argument(
        "--cutoff",
        default=policy.COHORT_CUTOFF,
        **_DATE_ARG_KWARGS,
        help="completed loans started before this day (%(default)s)",
    )


def outcome(parser: ArgumentParser) -> None:
    """Add the options for evaluating candidate labels against the final loan outcome."""
    add = parser.add_argument
    final_mob = policy.FINAL_INSTALLMENT
    add(
        "--final-mob",
        type=int,
        default=final_mob,
        help="the final installment (%(default)s)",
    )
    add(
        "--candidates",
        **_DEFINITIONS_ARG_KWARGS,
        help="labels to compare (default: --dpd at --mob)",
    )


def comparison(parser: ArgumentParser) -> None:
    """Add the comparison report options: input path, grouping column and as-of date."""
    add = parser.add_argument
    add(
        "--input",
        metavar="PATH",
        help="the change feed, restated extract or delivered files",
    )
    add(
        "--by",
        default=policy.BRANCH_COLUMN,
        metavar="COLUMN",
        help="to compare by (%(default)s)",
    )
    add(
        "--as-of",
        default=date.max,
        **_DATE_ARG_KWARGS,
        help="count only what was known before this day",
    )


def output(parser: ArgumentParser) -> None:
    """Add the options for writing or printing the result."""
    add = parser.add_argument
    add(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    add(
        "--rows",
        type=int,
        default=40,
        help="without --output, print this many rows (%(default)s)",
    )


def trigger(parser: ArgumentParser) -> None:
    """Add the options for a stream's trigger interval and micro-batch size."""
    add = parser.add_argument
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes' (default: catch up)",
    )
    add(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="at most (%(default)s)",
    )
