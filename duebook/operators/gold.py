"""Build, deduplicate and preview good/bad loan labels."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.delinquency import bad_flag
from duebook.operators.filters import filter_has_loan_id
from duebook.policy import STANDARD_LABEL, LabelDefinition
from duebook.schema import LABEL_COLUMNS
from duebook.sources.local import iter_argument_chunks, create_local_df


def labels(
    silver: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Label each silver row at the definition's month on book, passing through ``keep`` columns."""
    at_mob = silver.filter(F.col("mob") == definition.mob)
    label_exprs = {
        "label": bad_flag(definition.dpd),
        "label_def": F.lit(definition.name),
    }
    return at_mob.withColumns(label_exprs).select(*LABEL_COLUMNS, *keep)


def iter_requested_definitions(requests: DataFrame) -> Iterator[list[LabelDefinition]]:
    """Yield chunks of definitions, one per distinct non-null (``dpd_threshold``, ``label_mob``)."""
    for pairs in iter_argument_chunks(requests.select("dpd_threshold", "label_mob")):
        yield [LabelDefinition(*pair) for pair in pairs]


def create_definitions_df(
    spark: SparkSession, definitions: Sequence[LabelDefinition]
) -> DataFrame:
    """Create a DataFrame of the distinct definitions.

    Its size is bounded because definitions are job arguments held on the driver.
    """
    rows = [
        (definition.dpd, definition.mob, definition.name)
        for definition in sorted(set(definitions))
    ]
    schema = {"dpd_threshold": "int", "label_mob": "int", "label_def": "string"}
    return create_local_df(spark, rows, schema)


def build_labels_for_definitions(
    silver: DataFrame, definitions: Sequence[LabelDefinition]
) -> DataFrame:
    """Build labels for multiple definitions in a single pass over silver."""
    at_mobs = silver.filter(
        F.col("mob").isin([definition.mob for definition in definitions])
    )
    definitions_df = F.broadcast(
        create_definitions_df(silver.sparkSession, definitions)
    )
    joined = at_mobs.join(definitions_df, F.col("mob") == F.col("label_mob"))
    return joined.withColumn("label", bad_flag("dpd_threshold")).selectExpr(
        *LABEL_COLUMNS
    )


def one_label_per_loan(labels_df: DataFrame) -> DataFrame:
    """Keep each loan's earliest label, preferring bad on a tie, and flag conflicting labels."""
    sort_key = F.struct(
        "snapshot_date",
        (-F.col("label")).alias("bad_first"),
        F.col("customer_id").isNull().alias("known_first"),
        "customer_id",
        "label",
    )
    by_loan = filter_has_loan_id(labels_df).groupBy("loan_id")
    loans = by_loan.agg(
        F.min(sort_key).alias("chosen"),
        F.count("*").alias("label_rows"),
        (F.min("label") != F.max("label")).alias("conflicting"),
    )
    chosen_columns = [
        f"chosen.{name}" for name in ("customer_id", "label", "snapshot_date")
    ]
    return loans.select("loan_id", *chosen_columns, "label_rows", "conflicting")


def preview_labels(labels_df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first rows sorted by the label columns, with row numbers and the total count."""
    sort_columns = [F.asc_nulls_last(name) for name in LABEL_COLUMNS]
    preview = labels_df.orderBy(*sort_columns).limit(num_rows)
    return preview.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("preview_no"),
        *LABEL_COLUMNS,
        labels_df.agg(F.count("*")).scalar().alias("store_rows"),
    )
