"""Estimates from mergeable sketches, and deterministic sampling. Input rows are never shuffled."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.delinquency import is_bad
from duebook.operators.curves import build_flagged_cohort
from duebook.operators.filters import filter_has_customer_id, filter_has_loan_id
from duebook.operators.spine import sum_counts_on_date_spine
from duebook.policy import BAD_DPD, COHORT_CUTOFF

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Each map task sends a sketch to the reducer for its group. Coalescing the input to at most this
# many partitions keeps the merge cost bounded as the table grows.
_MAX_SKETCHES = 20_000


def estimate_distinct_borrowers(
    silver_df: DataFrame, dates: Sequence[date], threshold: int = BAD_DPD
) -> DataFrame:
    """Estimate distinct borrowers per date, and total and bad borrowers over the trailing 12 months.

    A single scan builds per-date HyperLogLog sketches, which are unioned for the trailing year.
    """
    borrowers_df = filter_has_customer_id(silver_df).coalesce(_MAX_SKETCHES)
    customer_id = F.col("customer_id")
    sketches_df = borrowers_df.groupBy(F.col("snapshot_date").alias("seen_on")).agg(
        F.hll_sketch_agg(customer_id, _HLL_BITS).alias("everyone"),
        F.hll_sketch_agg(F.when(is_bad(threshold), customer_id), _HLL_BITS).alias(
            "bad"
        ),
    )
    month_offset = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("age")
    trailing_df = sketches_df.select("*", month_offset).withColumn(
        "snapshot_date", F.add_months("seen_on", "age")
    )
    current_estimate = F.when(
        F.col("age") == 0, F.hll_sketch_estimate("everyone")
    ).otherwise(0)
    estimates_df = trailing_df.groupBy("snapshot_date").agg(
        F.max(current_estimate).alias("borrowers"),
        F.hll_sketch_estimate(F.hll_union_agg("everyone")).alias("borrowers_12m"),
        F.hll_sketch_estimate(F.hll_union_agg("bad")).alias("bad_borrowers_12m"),
    )
    return sum_counts_on_date_spine(estimates_df, dates)


def estimate_overdue_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of arrears for each month on book."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "overdue_amt", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (quantiles[i].alias(name) for i, name in enumerate(percentiles))
    overdue_df = silver_df.filter("overdue_amt > 0").coalesce(_MAX_SKETCHES)
    return overdue_df.groupBy("mob").agg(
        F.count("*").alias("row_count"), *quantile_columns
    )


def find_frequent_borrowers(
    silver_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return all borrowers with at least ``min_share`` of the rows, and none below half that share.

    Counts come from a frequent-items sketch, sized for an error of at most ``min_share / 10``.
    """
    cutoff_share = 0.75 * min_share
    top_k = math.ceil(1 / cutoff_share)
    max_items_tracked = math.ceil(30 / min_share)
    borrowers_df = filter_has_customer_id(silver_df).coalesce(_MAX_SKETCHES)
    top_k_df = borrowers_df.selectExpr(
        f"approx_top_k(customer_id, {top_k}, {max_items_tracked}) AS leaders",
        "count(*) AS total_rows",
    )
    candidates_df = top_k_df.selectExpr(
        "inline(leaders) AS (customer_id, estimated_rows)", "total_rows"
    )
    return candidates_df.filter(
        F.col("estimated_rows") >= F.col("total_rows") * cutoff_share
    )


def sample_loans(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample loans deterministically by hashing the seed and loan ID, keeping all of their rows."""
    scaled_hash = F.xxhash64(F.lit(seed), "loan_id") / 2.0**64 + 0.5
    return filter_has_loan_id(df).filter(scaled_hash < fraction)


def sample_cohort(
    silver_df: DataFrame,
    threshold: int = BAD_DPD,
    cutoff: date = COHORT_CUTOFF,
    fraction: float = 0.1,
) -> DataFrame:
    """Return the flagged histories for a deterministic sample of completed loans."""
    return sample_loans(
        build_flagged_cohort(silver_df, threshold, cutoff), fraction
    ).select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        "snapshot_date",
        "mob",
        "dpd",
        "dpd_flag",
    )
