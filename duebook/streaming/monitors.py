"""Streaming reports on incoming loan rows and changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.dates import date_sql
from duebook.functions.delinquency import is_bad
from duebook.operators import curves, feed
from duebook.operators.filters import filter_without_pushdown, filter_has_loan_id
from duebook.operators.silver import build_silver_snapshots
from duebook.policy import BAD_DPD, COHORT_CUTOFF
from duebook.schema import Columns
from duebook.sources.batch_table import BatchTable
from duebook.streaming.runtime import StreamingJob, deduplicate_stream


class PublishedReport(StreamingJob):
    """A small running aggregate that is written in complete output mode after each batch."""

    COLUMNS: Columns

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.editions = BatchTable(spark, f"{folder}/editions", self.COLUMNS)

    def _publish(self, report_df: DataFrame) -> DataStreamWriter:
        return report_df.writeStream.outputMode("complete").foreachBatch(
            self.editions.write
        )

    def result(self) -> DataFrame:
        """Return the report written by the latest batch."""
        return self.editions.latest()


class BadRateCurve(PublishedReport):
    """The bad-rate curve of completed loans. The state is two counters per month on book."""

    COLUMNS = {
        "mob": "int",
        "row_count": "bigint",
        "bad_rows": "bigint",
        "bad_rate": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dates: Sequence[date],
        threshold: int = BAD_DPD,
        cutoff: date = COHORT_CUTOFF,
    ):
        super().__init__(spark, folder)
        self.dates = dates
        self.threshold = threshold
        self.cutoff = cutoff

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        silver_df = build_silver_snapshots(stream, self.dates)
        return self._publish(
            curves.bad_counts_by_mob(silver_df, self.threshold, self.cutoff)
        )


class DailyChangeCounts(PublishedReport):
    """Distinct changes per day. State keeps every change id, as duplicates can arrive any time."""

    COLUMNS = {
        "change_day": "date",
        "change_count": "bigint",
        "deletions": "bigint",
        "backdated": "bigint",
    }

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        deduplicated_df = deduplicate_stream(
            feed.extract_change_facts(stream), "change_id"
        )
        return self._publish(feed.daily_change_counts(deduplicated_df))


class Watchlist(StreamingJob):
    """Track loans that have ever been bad, and alert whenever an entry is added or updated.

    State per loan is bounded: its first bad row and, for each snapshot, the timestamp of the
    batch that first reported it as bad. An entry is new or updated if one of those timestamps is
    the current batch's, so duplicate rows raise no alert and earlier alerts need not be read.
    """

    COLUMNS: Columns = {
        "loan_id": "string",
        "first_bad_date": "date",
        "first_bad_dpd": "int",
        "last_bad_date": "date",
        "bad_months": "int",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dates: Sequence[date],
        threshold: int = BAD_DPD,
    ):
        super().__init__(spark, folder)
        self.alerts = BatchTable(spark, f"{folder}/alerts", self.COLUMNS)
        self.dates = sorted(set(dates))
        self.threshold = threshold

    def result(self) -> DataFrame:
        """Return the latest watchlist entry for each loan."""
        entry = F.struct(*(name for name in self.COLUMNS if name != "loan_id"))
        latest = F.max_by(entry, "batch_id").alias("entry")
        return (
            self.alerts.read()
            .groupBy("loan_id")
            .agg(latest)
            .select("loan_id", "entry.*")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        silver_df = filter_has_loan_id(build_silver_snapshots(stream, self.dates))
        state_df = self._states(
            filter_without_pushdown(silver_df, is_bad(self.threshold))
        )
        arrival_times = F.array_append("arrivals", F.col("earliest.arrived"))
        alerts_df = state_df.filter(
            F.array_contains(arrival_times, F.current_timestamp())
        ).selectExpr(
            "loan_id",
            "earliest.snapshot_date AS first_bad_date",
            "-earliest.negated_dpd AS first_bad_dpd",
            "last_bad_date",
            "size(arrivals) AS bad_months",
        )
        return alerts_df.writeStream.outputMode("update").foreachBatch(
            self.alerts.write
        )

    def _states(self, bad_df: DataFrame) -> DataFrame:
        # In a streaming query this is the batch timestamp, which stays the same on replay.
        timestamped_df = bad_df.withColumn("arrived", F.current_timestamp())
        arrival_exprs = (
            f"min(if(snapshot_date = {date_sql(d)}, arrived, NULL))" for d in self.dates
        )
        return timestamped_df.groupBy("loan_id").agg(
            F.expr(
                "min(struct(snapshot_date, -dpd AS negated_dpd, arrived)) AS earliest"
            ),
            F.expr("max(snapshot_date) AS last_bad_date"),
            F.expr(f"array_compact(array({', '.join(arrival_exprs)})) AS arrivals"),
        )
