"""Auxiliary bronze jobs: process snapshot requests and quarantine rows excluded from a backfill."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.jobs.layers import ingest_bronze
from duebook.operators.bronze import find_excluded_rows
from duebook.sources.datamart import Datamart
from duebook.sources.local import (
    iter_argument_chunks,
    union_chunk_results,
    create_local_df,
)
from duebook.sources.scratch import write_and_read

log = logging.getLogger(__name__)


def process_snapshot_requests(
    requests_df: DataFrame, source_df: DataFrame, mart: Datamart
) -> DataFrame:
    """Ingest every valid ``snapshot_arg`` date into bronze and return one result per request.

    The source is read once per 1,000 distinct dates, regardless of how often each is requested.
    """
    parsed_df = requests_df.withColumn(
        "snapshot_date", cells.parse_date_argument("snapshot_arg")
    )
    schema = {"snapshot_date": "date", "row_count": "bigint"}
    chunks = iter_argument_chunks(parsed_df.select("snapshot_date"))
    chunk_counts = (
        ingest_bronze(source_df, mart, [day for (day,) in chunk]) for chunk in chunks
    )
    counts_df = union_chunk_results(
        create_local_df(mart.spark, counts.items(), schema) for counts in chunk_counts
    )
    is_accepted = F.col("snapshot_date").isNotNull().alias("accepted")
    results_df = parsed_df.join(counts_df, "snapshot_date", "left")
    return results_df.select("request_id", is_accepted, "snapshot_date", "row_count")


def quarantine(
    source_df: DataFrame, mart: Datamart, dates: Sequence[date]
) -> DataFrame:
    """Quarantine the rows excluded from a backfill of the given dates, and read them back.

    Each run writes to its own directory, so rows quarantined by earlier runs are preserved.
    """
    run_dir = f"{mart.quarantine}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    quarantined_df = write_and_read(find_excluded_rows(source_df, dates), run_dir)
    log.info("quarantined rows are in %s", run_dir)
    return quarantined_df
