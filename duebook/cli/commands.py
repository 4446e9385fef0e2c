"""Subcommand handlers. Each runs one job, and its docstring is used as the CLI help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.cli import options
from duebook.days import month_starts
from duebook.jobs import inspection, intake, layers, snapshot
from duebook.jobs.audit import audit
from duebook.jobs.backfill import backfill
from duebook.jobs.merge import merge_into_silver, relabel_merged
from duebook.jobs.reports import REPORTS, ReportContext
from duebook.plans.catalog import all_plans
from duebook.policy import STANDARD_LABEL, LabelDefinition
from duebook.sources import tables
from duebook.sources.datamart import Datamart
from duebook.sources.extract import read_extract
from duebook.sources.loaded_snapshots import LoadedSnapshots
from duebook.sources.sizing import tune_session_for_table
from duebook.streaming.deliveries import LOADED_COLUMNS, DeliveryLoader
from duebook.streaming.labels import LabelAppender, LabelUpserter
from duebook.streaming.monitors import BadRateCurve, DailyChangeCounts, Watchlist
from duebook.streaming.runtime import StreamingJob

CommandHandler = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[CommandHandler, tuple[options.OptionGroup, ...]]] = {}

_ALL_LAYER_OPTIONS = (options.landing, options.label, options.extras)
_STREAM_OPTIONS = (options.mart, options.trigger, options.output)
_ROW_STREAM_OPTIONS = (options.input_path("where loan rows arrive"), *_STREAM_OPTIONS)
_CHANGE_STREAM_OPTIONS = (options.input_path("where changes arrive"), *_STREAM_OPTIONS)
_FILE_STREAM_OPTIONS = (options.input_path("where deliveries arrive"), *_STREAM_OPTIONS)


def _register_command(
    name: str, *option_groups: options.OptionGroup
) -> Callable[[CommandHandler], CommandHandler]:
    def decorator(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = handler, option_groups
        return handler

    return decorator


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_extract(spark, args.source, args.format, args.multi_line)


def _open_mart_for_ingest(spark: SparkSession, args: Namespace) -> Datamart:
    return Datamart(spark, args.mart, args.compression)


def _get_label_overrides(args: Namespace) -> dict[str, int]:
    return {
        name: value
        for name in ("dpd", "mob")
        if (value := getattr(args, name)) is not None
    }


def _resolve_label_definition(spark: SparkSession, args: Namespace) -> LabelDefinition:
    """Build the label definition from CLI options, using the stored definition for unset values."""
    if len(overrides := _get_label_overrides(args)) == 2:
        return LabelDefinition(**overrides)
    return replace(layers.resolve_definition(Datamart(spark, args.mart)), **overrides)


def _get_month_starts(args: Namespace) -> tuple[date, ...]:
    months = month_starts(args.start, args.end)
    if not months:
        raise SystemExit(
            f"--end {args.end} is before the month of --start {args.start}"
        )
    return months


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _get_stream_dir(args: Namespace) -> str:
    return f"{args.mart}/streams/{args.command.removeprefix('stream-')}"


def _run_stream(job: StreamingJob, table: str, args: Namespace) -> None:
    stream_df = tables.read_stream(job.spark, args.input, table, args.files_per_batch)
    job.start(stream_df, args.every).awaitTermination()
    _write_or_show(job.result(), args)


@_register_command(
    "backfill", *_ALL_LAYER_OPTIONS, options.month_range, options.long_run
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Build bronze, silver and gold for the first of each month in a range."""
    backfill(
        _read_source(spark, args),
        _open_mart_for_ingest(spark, args),
        _get_month_starts(args),
        _resolve_label_definition(spark, args),
        resume=args.resume,
        dates_per_step=args.dates_per_step,
        in_date_order=args.in_date_order,
        numeric_extras=args.numeric_extras,
    )


@_register_command("run", *_ALL_LAYER_OPTIONS, options.snapshot_dates)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Build all three layers for given dates: the monthly run, or a rerun after a restatement."""
    source_df = _read_source(spark, args)
    mart = _open_mart_for_ingest(spark, args)
    definition = _resolve_label_definition(spark, args)
    backfill(
        source_df,
        mart,
        args.snapshot_date,
        definition,
        numeric_extras=args.numeric_extras,
    )


@_register_command("bronze", options.landing, options.snapshot_date)
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest one snapshot of the extract into bronze."""
    mart = _open_mart_for_ingest(spark, args)
    snapshot.ingest_bronze_snapshot(
        _read_source(spark, args), mart, args.snapshot_date.isoformat()
    )


@_register_command("silver", options.mart, options.snapshot_date, options.extras)
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Build one silver snapshot from bronze."""
    mart = Datamart(spark, args.mart)
    snapshot.silver_snapshot(mart, args.snapshot_date.isoformat(), args.numeric_extras)


@_register_command("gold", options.mart, options.snapshot_date, options.label)
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Build gold labels from one silver snapshot."""
    mart = Datamart(spark, args.mart)
    snapshot.gold_snapshot(
        mart, args.snapshot_date.isoformat(), _resolve_label_definition(spark, args)
    )


@_register_command("relabel", options.mart, options.label)
def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the whole label store with a different label definition."""
    layers.relabel(Datamart(spark, args.mart), _resolve_label_definition(spark, args))


@_register_command(
    "definitions", options.mart, options.definitions, options.stored_range
)
def _definitions(spark: SparkSession, args: Namespace) -> None:
    """Build and store labels for multiple definitions."""
    context = ReportContext(Datamart(spark, args.mart), args.start, args.end)
    layers.build_definitions(
        context.silver, context.mart, context.dates, args.definitions
    )


@_register_command(
    "merge",
    options.input_path("the changes"),
    options.mart,
    options.extras,
    options.then_relabel,
    options.label,
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections, late-arriving rows and deletions into silver."""
    mart = Datamart(spark, args.mart)
    definition = (
        layers.resolve_definition(mart, _resolve_label_definition(spark, args))
        if args.relabel
        else None
    )
    merge_into_silver(
        spark.read.parquet(args.input), mart, numeric_extras=args.numeric_extras
    )
    if args.relabel:
        relabel_merged(mart, definition)


@_register_command(
    "inspect", options.mart, options.layer, options.snapshot_date, options.output
)
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Profile the columns of one stored snapshot and show its rows."""
    snapshot_args = (
        Datamart(spark, args.mart),
        args.layer,
        args.snapshot_date.isoformat(),
    )
    snapshot_df = inspection.read_stored_snapshot(*snapshot_args)
    inspection.describe_snapshot(*snapshot_args).show(
        len(snapshot_df.columns), truncate=False
    )
    _write_or_show(snapshot_df, args)


@_register_command(
    "audit",
    options.source,
    options.mart,
    options.month_range,
    options.label,
    options.output,
)
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Reconcile each stored snapshot with its upstream layer and count mismatched rows."""
    mart = Datamart(spark, args.mart)
    _write_or_show(
        audit(
            _read_source(spark, args),
            mart,
            _get_month_starts(args),
            _resolve_label_definition(spark, args),
        ),
        args,
    )


@_register_command("compact", options.compaction)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that stream-deliveries has left. Stop the stream first."""
    store = LoadedSnapshots(spark, args.store.rstrip("/"), LOADED_COLUMNS)
    if not store.exists():
        raise FileNotFoundError(f"no snapshots are stored in {store.root}")
    print(f"compacted {len(store.compact(args.target_mib << 20))} snapshots")


@_register_command(
    "requests", options.input_path("the queue"), options.landing, options.output
)
def _requests(spark: SparkSession, args: Namespace) -> None:
    """Ingest the snapshots in a request queue into bronze and report each request's result."""
    requests_df = spark.read.parquet(args.input)
    mart = _open_mart_for_ingest(spark, args)
    _write_or_show(
        intake.process_snapshot_requests(requests_df, _read_source(spark, args), mart),
        args,
    )


@_register_command("quarantine", options.source, options.mart, options.month_range)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the rows excluded from a backfill of the range and count them by reason."""
    quarantined_df = intake.quarantine(
        _read_source(spark, args), Datamart(spark, args.mart), _get_month_starts(args)
    )
    quarantined_df.groupBy("reason").count().show()


@_register_command(
    "report",
    options.name(REPORTS),
    options.mart,
    options.stored_range,
    options.label,
    options.cohort,
    options.outcome,
    options.comparison,
    options.output,
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Generate a report from the stored layers."""
    definition = _resolve_label_definition(spark, args)
    tuned_spark = tune_session_for_table(spark, Datamart(spark, args.mart).silver.root)
    context = ReportContext(
        Datamart(tuned_spark, args.mart),
        start=args.start,
        end=args.end,
        label=definition,
        cutoff=args.cutoff,
        final_mob=args.final_mob,
        candidates=args.candidates or [definition],
        as_of=args.as_of,
        input_path=args.input,
        by=args.by,
    )
    _write_or_show(REPORTS[args.name](context), args)


@_register_command(
    "plan",
    options.name(all_plans()),
    options.input_path("the data folder"),
    options.output,
)
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run any job or report on a directory of input tables, without modifying a datamart."""
    _write_or_show(all_plans()[args.name](spark, args.input), args)


@_register_command(
    "stream-labels", *_ROW_STREAM_OPTIONS, options.first_date, options.label
)
def _stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Label loan rows as they arrive."""
    # The stream has its own label store, which must not be affected by relabelling the datamart.
    definition = replace(STANDARD_LABEL, **_get_label_overrides(args))
    job = LabelAppender(spark, _get_stream_dir(args), args.start, definition)
    _run_stream(job, tables.LOAN_DAILY, args)


@_register_command("stream-upserts", *_CHANGE_STREAM_OPTIONS, options.label)
def _stream_upserts(spark: SparkSession, args: Namespace) -> None:
    """Apply changes to the label store as they arrive."""
    job = LabelUpserter(
        Datamart(spark, args.mart), _resolve_label_definition(spark, args)
    )
    _run_stream(job, tables.LOAN_CHANGES, args)


@_register_command("stream-deliveries", *_FILE_STREAM_OPTIONS)
def _stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV files into a silver table as they arrive."""
    _run_stream(DeliveryLoader(spark, _get_stream_dir(args)), tables.CSV_FILES, args)


@_register_command(
    "stream-bad-rate",
    *_ROW_STREAM_OPTIONS,
    options.month_range,
    options.dpd,
    options.cohort,
)
def _stream_bad_rate(spark: SparkSession, args: Namespace) -> None:
    """Update the bad-rate curve as loan rows arrive."""
    job = BadRateCurve(
        spark, _get_stream_dir(args), _get_month_starts(args), args.dpd, args.cutoff
    )
    _run_stream(job, tables.LOAN_DAILY, args)


@_register_command(
    "stream-watchlist", *_ROW_STREAM_OPTIONS, options.month_range, options.dpd
)
def _stream_watchlist(spark: SparkSession, args: Namespace) -> None:
    """Alert on each loan that reaches the DPD threshold, updating the alert as more rows arrive."""
    job = Watchlist(spark, _get_stream_dir(args), _get_month_starts(args), args.dpd)
    _run_stream(job, tables.LOAN_DAILY, args)


@_register_command("stream-change-counts", *_CHANGE_STREAM_OPTIONS)
def _stream_change_counts(spark: SparkSession, args: Namespace) -> None:
    """Count distinct changes per day as they arrive."""
    _run_stream(
        DailyChangeCounts(spark, _get_stream_dir(args)), tables.LOAN_CHANGES, args
    )
