"""Bad-rate analyses for selecting and monitoring a label definition."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import borrowers, curves, definitions, monitoring
from duebook.plans import inputs
from duebook.policy import BACKFILL_DATES, BRANCH_COLUMN
from duebook.sources import tables
from duebook.sources.local import iter_argument_chunks, union_chunk_results


def completed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows of loans old enough to have matured, flagged bad or good."""
    return curves.build_flagged_cohort(inputs.load_silver_rows(spark, data_dir))


def actual_bads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed loans at their final installment, flagged bad or good."""
    return curves.actual_bads(inputs.load_silver_rows(spark, data_dir))


def bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate of completed loans by month on book from the silver store."""
    return curves.bad_rate_by_mob(
        inputs.create_silver_mart(spark, data_dir).silver.read()
    )


def bad_rate_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad-rate curve for each requested days-past-due threshold."""
    thresholds_df = tables.read(spark, data_dir, tables.LABEL_DEFINITIONS).select(
        "dpd_threshold"
    )
    silver_df = inputs.load_silver_rows(spark, data_dir)
    chunks = (
        [threshold for (threshold,) in chunk]
        for chunk in iter_argument_chunks(thresholds_df)
    )
    return union_chunk_results(
        curves.bad_rate_by_threshold(silver_df, thresholds) for thresholds in chunks
    )


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and age-adjusted expected bad rows of completed loans by servicing branch."""
    silver_df = inputs.create_bronze_silver_mart(
        spark, data_dir, tables.LOAN_RESTATED
    ).silver.read_as_stored()
    return curves.age_adjusted_performance(silver_df, BRANCH_COLUMN)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count- and balance-weighted bad rates by origination month and loan age."""
    return curves.vintage_curves(inputs.load_silver_rows(spark, data_dir))


def ever_bad_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative ever-bad rate by origination month and loan age."""
    return curves.ever_bad_curves(
        inputs.load_silver_rows(spark, data_dir), BACKFILL_DATES
    )


def time_to_bad_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a loan stays good through each month on book."""
    return curves.survival_curve(inputs.load_silver_rows(spark, data_dir))


def label_definition_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each requested definition against the outcome at the final installment."""
    silver_df = inputs.load_silver_rows(spark, data_dir)
    chunks = inputs.definitions(spark, data_dir)
    return union_chunk_results(
        definitions.backtest(silver_df, candidates) for candidates in chunks
    )


def label_definition_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each requested threshold's curve plateaus and rank the label definitions."""
    silver_df = inputs.load_silver_rows(spark, data_dir)
    chunks = inputs.definitions(spark, data_dir)
    return definitions.rank_definitions(
        union_chunk_results(
            definitions.assess_definitions(silver_df, chunk) for chunk in chunks
        )
    )


def label_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly label volume and bad rate, with rolling three-month and prior-year figures."""
    return monitoring.label_rate_trend(inputs.labels(spark, data_dir), BACKFILL_DATES)


def label_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in labelled loans' tenure and size against the first six months."""
    return monitoring.population_drift(
        inputs.load_silver_rows(spark, data_dir), BACKFILL_DATES
    )


def bad_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label's bad rate by tenure, loan size and origination quarter, with subtotals."""
    return monitoring.bad_rate_by_segment(inputs.load_silver_rows(spark, data_dir))


def repeat_borrower_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bad rates of new borrowers and repeat borrowers with good or bad prior loans."""
    return borrowers.repeat_borrower_bad_rate(inputs.labels(spark, data_dir))
