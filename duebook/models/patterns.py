"""Cluster loans by their delinquency pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.numbers import clamp
from duebook.models.k_means import Centres
from duebook.operators.filters import filter_has_loan_id
from duebook.policy import FINAL_INSTALLMENT
from duebook.sources.scratch import materialize


def build_delinquency_patterns(
    silver: DataFrame, months: int = FINAL_INSTALLMENT
) -> DataFrame:
    """Return missed installments by month on book as ``pattern``, for loans with a full history."""
    loan_months = filter_has_loan_id(silver).filter(F.col("mob").between(1, months))
    max_missed = ", ".join(
        f"max(if(mob = {mob}, missed, NULL))" for mob in range(1, months + 1)
    )
    loans = (
        loan_months.withColumn("missed", clamp("installments_missed", 0, months))
        .groupBy("loan_id")
        .agg(F.expr(f"array({max_missed}) AS pattern"))
    )
    return loans.filter(F.size(F.array_compact("pattern")) == months)


def cluster_repayment_patterns(
    silver: DataFrame, clusters: int = 5, months: int = FINAL_INSTALLMENT, seed: int = 0
) -> DataFrame:
    """Assign loans with a complete pattern to k-means clusters, numbered by increasing severity."""
    loans = materialize(build_delinquency_patterns(silver, months))
    centroids = Centres.fit(loans, "pattern", clusters, seed)
    return loans.select(
        "loan_id",
        F.array_join("pattern", ",").alias("missed_pattern"),
        centroids.nearest("pattern").alias("cluster_id"),
    )
