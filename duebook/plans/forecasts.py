"""Models fitted to the portfolio. Predictions are out-of-time: on loans after the training set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.models import age_vintage, outliers, patterns, predictions, roll_chain
from duebook.operators.silver import to_silver_with_nulls
from duebook.plans import inputs
from duebook.plans.inputs import LAST_DATE


def eventual_default_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a loan in each bucket ever reaches 90 days past due."""
    return roll_chain.default_chances(
        inputs.load_silver_rows(spark, data_dir), LAST_DATE
    )


def bucket_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the bucket distribution twelve months ahead from the latest snapshot."""
    return roll_chain.forecast_buckets(
        inputs.load_silver_rows(spark, data_dir), LAST_DATE
    )


def age_vintage_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose bad rates into multiplicative loan age and origination month effects."""
    return age_vintage.fit_age_vintage_effects(inputs.load_silver_rows(spark, data_dir))


def early_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at month three each loan's probability of being labelled bad at month six."""
    return predictions.predict_label(
        inputs.load_silver_rows(spark, data_dir), date(2024, 4, 1)
    )


def next_month_bad_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active loan's probability of being bad at the next snapshot."""
    return predictions.predict_next_month(
        inputs.load_silver_rows(spark, data_dir), date(2024, 6, 1)
    )


def final_missed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at month six how many installments each loan will be behind at month ten."""
    return predictions.predict_final_missed(
        inputs.load_silver_rows(spark, data_dir), date(2024, 3, 1)
    )


def repayment_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loans into five clusters by missed installments over their first ten months."""
    return patterns.cluster_repayment_patterns(inputs.load_silver_rows(spark, data_dir))


def unusual_loan_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans by how anomalous their amounts are, with the outlier month and reason."""
    return outliers.rank_outlier_loans(
        to_silver_with_nulls(inputs.load_bronze_rows(spark, data_dir))
    )
