"""Labels and delinquency per borrower. One borrower may hold a large part of the book."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.delinquency import bad_flag
from duebook.operators.components import connected_components
from duebook.operators.filters import filter_has_customer_id, filter_has_loan_id
from duebook.operators.gold import one_label_per_loan
from duebook.operators.groups import with_group_aggregates
from duebook.policy import BAD_DPD, STANDARD_LABEL, LabelDefinition
from duebook.sources.scratch import materialize, temporary_table


def borrower_labels(
    silver: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Label each borrower who has a loan at the label's age: by those loans, and by any loan."""
    borrower = ["customer_id", "snapshot_date"]
    bad = bad_flag(definition.dpd)
    label = F.when(F.col("mob") == definition.mob, bad)
    loans = (
        filter_has_customer_id(silver)
        .groupBy(*borrower, "loan_id")
        .agg(F.max(label).alias("label"), F.max(bad).alias("bad"))
    )
    borrowers = loans.groupBy(*borrower).agg(
        F.max("label").alias("own_label"),
        F.max("bad").alias("cross_label"),
        F.count("loan_id").alias("loans"),
        F.count_if(F.col("loan_id").isNotNull() & (F.col("bad") == 1)).alias(
            "bad_loans"
        ),
    )
    return borrowers.filter(F.col("own_label").isNotNull())


def repeat_borrower_bad_rate(labels: DataFrame) -> DataFrame:
    """Bad rates by what the borrower's labels of earlier dates said.

    Loans are counted per borrower and date first, so a borrower's window has a row per snapshot.
    """
    loans = filter_has_customer_id(one_label_per_loan(labels))
    by_date = loans.groupBy("customer_id", "snapshot_date").agg(
        F.count("*").alias("loans"), F.sum("label").alias("bad_loans")
    )
    earlier = Window.partitionBy("customer_id").orderBy("snapshot_date")
    bads = F.sum("bad_loans").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    history = F.when(bads > 0, "some_bad").when(bads == 0, "all_good").otherwise("none")
    judged = by_date.withColumn("borrower_history", history)
    totals = judged.groupBy("snapshot_date", "borrower_history").agg(
        F.sum("loans").alias("loans"), F.sum("bad_loans").alias("bad_loans")
    )
    return totals.withColumn("bad_rate", F.col("bad_loans") / F.col("loans"))


def group_linked_borrowers(silver: DataFrame, threshold: int = BAD_DPD) -> DataFrame:
    """Group borrower ids that share loans, directly or through chains, and size up each group.

    Every holder of a loan is linked to its least holder, the anchor, rather than to each other
    holder. The loan is counted at its anchor, which counts it once for the group.
    """
    rows = filter_has_customer_id(filter_has_loan_id(silver))
    bad = F.max(bad_flag(threshold)).alias("bad")
    holdings = materialize(rows.groupBy("loan_id", "customer_id").agg(bad))
    loans = holdings.groupBy("loan_id").agg(
        F.min("customer_id").alias("anchor"),
        F.count("*").alias("holders"),
        F.max("bad").alias("bad"),
    )
    # Few loans change hands. As a table they are broadcast if small, and else split around hubs.
    with temporary_table(
        loans.filter("holders > 1").select("loan_id", "anchor")
    ) as shared:
        links = holdings.join(shared, "loan_id").selectExpr(
            "customer_id AS src", "anchor AS dst"
        )
        components = connected_components(links).withColumnRenamed(
            "node", "customer_id"
        )

    anchored = loans.selectExpr("anchor AS customer_id", "1 AS loans", "bad")
    everyone = anchored.union(holdings.selectExpr("customer_id", "0", "0"))
    borrowers = everyone.groupBy("customer_id").agg(
        F.lit(1).cast("bigint").alias("ids"),
        F.sum("loans").alias("loans"),
        F.sum("bad").alias("bad_loans"),
    )
    measures = {
        "group_id": (F.min, "customer_id"),
        "group_size": (F.sum, "ids"),
        "group_loans": (F.sum, "loans"),
        "group_bad_loans": (F.sum, "bad_loans"),
    }
    placed = materialize(borrowers.join(components, "customer_id", "left"))
    # Most borrowers are a group of their own and need no further shuffle.
    alone = placed.filter("component IS NULL").select(
        "customer_id",
        *(F.col(column).alias(name) for name, (_, column) in measures.items())
    )
    linked = placed.filter("component IS NOT NULL")
    grouped = with_group_aggregates(linked, ["component"], "customer_id", measures)
    return grouped.select(*alone.columns).unionByName(alone)
