"""Build date spines for snapshot reports and backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import cells
from duebook.functions.dates import date_array, month_number, month_start, snapshot_in


def build_date_spine(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Return one row per date, so that reports can include dates with no data."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.explode(date_array(dates)).alias("snapshot_date"))


def sum_counts_on_date_spine(counts_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Sum the count columns for exactly the given dates, zero-filling dates with no data."""
    count_columns = [name for name in counts_df.columns if name != "snapshot_date"]
    zeros_df = build_date_spine(counts_df.sparkSession, dates).withColumns(
        dict.fromkeys(count_columns, F.lit(0))
    )
    totals = [F.sum(name).alias(name) for name in count_columns]
    return (
        counts_df.filter(snapshot_in(dates))
        .unionByName(zeros_df)
        .groupBy("snapshot_date")
        .agg(*totals)
    )


def expand_ranges(requests_df: DataFrame) -> DataFrame:
    """Expand each backfill request into numbered month-start dates, dropping malformed requests."""
    parsed_df = requests_df.withColumns(
        {n: cells.parse_date_argument(n) for n in ("start_arg", "end_arg")}
    )
    ranges_df = parsed_df.select(
        "backfill_id",
        month_start("start_arg").alias("first_date"),
        (month_number("end_arg") - month_number("start_arg") + 1).alias("months"),
    )
    date_no = F.explode(F.sequence(F.lit(1), "months")).alias("date_no")
    exploded_df = ranges_df.filter(F.col("months") > 0).select(
        "backfill_id", "first_date", date_no
    )
    snapshot_date = F.add_months("first_date", F.col("date_no") - 1)
    return exploded_df.select(
        "backfill_id", snapshot_date.alias("snapshot_date"), "date_no"
    )
