"""Directory layout of a datamart."""

from pyspark.sql import SparkSession

from duebook.schema import (
    CHANGE_COLUMNS,
    LABEL_COLUMNS,
    LABEL_INPUTS,
    LOAN_MONTH_KEY,
    SILVER_COLUMNS,
)
from duebook.sources.batch_table import BatchTable
from duebook.sources.run_log import RunLog
from duebook.sources.stores import BronzeStore, DefinitionStore, ParquetStore


class Datamart:
    """The stores under one root directory. Each store is created on first write.

    Uncompressed CSV uses several times the storage of all other layers combined.
    ``bronze_compression`` applies to newly ingested snapshots; reads support any mix of codecs.
    """

    def __init__(
        self, spark: SparkSession, root: str, bronze_compression: str = "none"
    ):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.bronze = BronzeStore(
            spark, f"{root}/bronze/loan_daily", bronze_compression
        )
        self.silver = ParquetStore(spark, f"{root}/silver/loan_daily", SILVER_COLUMNS)
        self.corrections = ParquetStore(
            spark, f"{root}/silver/corrections", {**SILVER_COLUMNS, **CHANGE_COLUMNS}
        )
        self.gold = ParquetStore(spark, f"{root}/gold/label_store", LABEL_COLUMNS)
        streamed_columns = {
            name: SILVER_COLUMNS[name] for name in (*LOAN_MONTH_KEY, *LABEL_INPUTS)
        }
        self.streamed_changes = BatchTable(
            spark,
            f"{root}/streams/upserts/winners",
            {**streamed_columns, **CHANGE_COLUMNS},
        )
        self.definitions = DefinitionStore(spark, f"{root}/gold/labels_by_definition")
        self.quarantine = f"{root}/quarantine"
        self.audits = f"{root}/audits"
        self.runs = RunLog(spark, f"{root}/runs")
