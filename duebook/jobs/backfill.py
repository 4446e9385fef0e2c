"""Backfill snapshots through the bronze, silver and gold layers."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.jobs.layers import (
    build_gold,
    build_silver,
    resolve_definition,
    ingest_bronze,
)
from duebook.policy import NUMERIC_EXTRAS, LabelDefinition
from duebook.sources.datamart import Datamart
from duebook.sources.local import create_local_df

log = logging.getLogger(__name__)


class LayerCounts(NamedTuple):
    """Number of rows written to each layer for one snapshot date."""

    bronze: int
    silver: int
    gold: int


def backfill(
    source_df: DataFrame,
    mart: Datamart,
    dates: Sequence[date],
    definition: LabelDefinition | None = None,
    *,
    resume: bool = False,
    dates_per_step: int | None = None,
    in_date_order: bool = False,
    numeric_extras: Collection[str] = NUMERIC_EXTRAS,
) -> dict[date, LayerCounts]:
    """Overwrite the given dates in all three layers and return the row counts for each date.

    This job handles initial loads, monthly runs and reruns from a restated extract. Other dates
    are never modified. With ``resume``, dates that an earlier run completed under the same label
    definition are skipped. ``definition`` defaults to the label store's current one; a different
    one is rejected if it would leave the store with mixed definitions.

    By default the source is read once. With ``dates_per_step``, it is read once per batch of dates
    and each batch is logged on completion, so an interrupted run loses less progress.
    """
    if dates_per_step is not None and dates_per_step < 1:
        raise ValueError("dates_per_step must be at least 1")
    definition = resolve_definition(mart, definition, dates)
    completed_dates = {
        day
        for day, status in mart.runs.status().items()
        if status.is_finished(definition)
    }
    pending_dates = sorted(set(dates) - completed_dates if resume else set(dates))
    if not pending_dates:
        log.info("no snapshots to build")
        return {}

    batch_size = dates_per_step or len(pending_dates)
    mart.runs.begin_run(pending_dates)
    row_counts = {}
    for start in range(0, len(pending_dates), batch_size):
        batch_dates = pending_dates[start : start + batch_size]
        bronze_counts = ingest_bronze(source_df, mart, batch_dates, in_date_order)
        silver_counts = build_silver(mart, batch_dates, numeric_extras)
        gold_counts = build_gold(
            mart, batch_dates, definition, to_follow=pending_dates[start + batch_size :]
        )
        row_counts.update(
            {
                day: LayerCounts(
                    bronze_counts[day], silver_counts[day], gold_counts[day]
                )
                for day in batch_dates
            }
        )
    return row_counts


def labels_with_run_no(mart: Datamart) -> DataFrame:
    """Return the stored labels with the number of the run that last built each snapshot."""
    runs = [(day, status.run_no) for day, status in mart.runs.status().items()]
    schema = {"snapshot_date": "date", "run_no": "int"}
    runs_df = F.broadcast(create_local_df(mart.spark, runs, schema))
    labels_df = mart.gold.read()
    return labels_df.join(runs_df, "snapshot_date", "left").select(
        *labels_df.columns, "run_no"
    )
