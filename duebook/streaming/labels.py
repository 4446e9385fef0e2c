"""Incrementally update a label store from streaming loan rows or from the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.dates import is_month_start, date_literal
from duebook.jobs.layers import resolve_definition
from duebook.jobs.merge import upsert_labels
from duebook.operators import corrections, gold
from duebook.operators.bronze import with_snapshot_date
from duebook.operators.silver import to_silver
from duebook.policy import STANDARD_LABEL, LabelDefinition
from duebook.schema import CHANGE_ID, LABEL_COLUMNS, LABEL_INPUTS
from duebook.sources.datamart import Datamart
from duebook.sources.stores import ParquetStore
from duebook.sources.writing import rebalance_for_write
from duebook.streaming.runtime import StreamingJob


class LabelAppender(StreamingJob):
    """Append labels for incoming rows of monthly snapshots on or after ``first_date``.

    The query is stateless, and Spark's file sink commits each batch exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        first_date: date,
        definition: LabelDefinition = STANDARD_LABEL,
    ):
        super().__init__(spark, folder)
        self.store = ParquetStore(spark, f"{folder}/label_store", LABEL_COLUMNS)
        self.first_date = first_date
        self.definition = definition

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        snapshot_date = F.col("snapshot_date")
        date_filter = is_month_start(snapshot_date) & (
            snapshot_date >= date_literal(self.first_date)
        )
        labels_df = gold.labels(
            to_silver(with_snapshot_date(stream).filter(date_filter)), self.definition
        )
        writer = rebalance_for_write(labels_df, "snapshot_date").writeStream.format(
            "parquet"
        )
        return writer.option("path", self.store.root).partitionBy("snapshot_date")

    def result(self) -> DataFrame:
        """Return the labels of all committed batches."""
        return self.store.read()


class LabelUpserter(StreamingJob):
    """Apply the change feed to a datamart's label store, using the store's own definition.

    The query state holds the latest change per loan and date, so a late-arriving older change is
    ignored even after a deletion. Each batch records and upserts the latest changes for the keys
    it affects, which makes replays idempotent. Snapshots that are built later, or rebuilt, pick
    up their latest changes from that record.
    """

    def __init__(self, mart: Datamart, definition: LabelDefinition | None = None):
        super().__init__(mart.spark, f"{mart.root}/streams/upserts")
        self.mart = mart
        self.definition = definition

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Fail fast on a wrong path or definition, before a checkpoint is created.
        self.mart.gold.require_dates()
        resolve_definition(self.mart, self.definition)
        latest_df = corrections.get_latest_changes(
            corrections.to_silver_changes(stream), LABEL_INPUTS
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record a batch of latest changes and rewrite the snapshots whose labels they alter."""
        self.mart.streamed_changes.write(batch_df, batch_id)
        upsert_labels(
            self.mart.streamed_changes.batch(batch_id), self.mart, self.definition
        )

    def result(self) -> DataFrame:
        """Return the stored labels, each with the id of the change that produced it, if any."""
        return self.mart.gold.read(extras=CHANGE_ID)
