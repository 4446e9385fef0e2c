"""Reports computed from a stored datamart.

Reports read the partitioned layers, so they benefit from partition and column pruning. Each shares
its name with the plan that computes it directly from an extract.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from duebook.jobs import inspection
from duebook.models import age_vintage, outliers, patterns, predictions, roll_chain
from duebook.operators import (
    borrowers,
    corrections,
    curves,
    definitions,
    deliveries,
    feed,
    gold,
    histories,
    label_audit,
    monitoring,
    portfolio,
    quality,
    silver,
    sketches,
)
from duebook.policy import (
    BRANCH_COLUMN,
    COHORT_CUTOFF,
    FINAL_INSTALLMENT,
    STANDARD_LABEL,
    LabelDefinition,
)
from duebook.sources.datamart import Datamart
from duebook.sources.extract import read_extract


@dataclass(frozen=True)
class ReportContext:
    """Report parameters and access to a datamart's monthly snapshots within a date range.

    ``input_path`` is used by reports that compare the datamart with an external input: the change
    feed, a restated extract or delivered files. ``by`` is the column to group comparisons by.
    """

    mart: Datamart
    start: date = date.min
    end: date = date.max
    label: LabelDefinition = STANDARD_LABEL
    cutoff: date = COHORT_CUTOFF
    final_mob: int = FINAL_INSTALLMENT
    candidates: Sequence[LabelDefinition] = (STANDARD_LABEL,)
    as_of: date = date.max
    input_path: str | None = None
    by: str = BRANCH_COLUMN

    @cached_property
    def dates(self) -> list[date]:
        """The report dates: first-of-month silver snapshot dates within the range."""
        stored_dates = self.mart.silver.dates()
        dates = [
            day
            for day in stored_dates
            if day.day == 1 and self.start <= day <= self.end
        ]
        if not dates:
            raise FileNotFoundError(
                f"no monthly snapshots to report on in {self.mart.silver.root}"
            )
        return dates

    @property
    def landed(self) -> list[date]:
        """Bronze snapshot dates within the range, including those not yet built in silver."""
        return [
            day
            for day in self.mart.bronze.require_dates()
            if self.start <= day <= self.end
        ]

    @property
    def split(self) -> date:
        """The train/test split date. The first two thirds of the months are used for training."""
        return self.dates[2 * len(self.dates) // 3]

    @property
    def bronze(self) -> DataFrame:
        """Stored bronze rows for the report dates."""
        return self.mart.bronze.read(self.dates)

    @property
    def silver(self) -> DataFrame:
        """Stored silver rows for the report dates."""
        return self.mart.silver.read(self.dates)

    @property
    def silver_with_extras(self) -> DataFrame:
        """Stored silver rows for the report dates, including columns not in the declared schema."""
        return self.mart.silver.read_as_stored(self.dates)

    @property
    def reported(self) -> DataFrame:
        """Silver rows rebuilt from bronze and corrections, with missing numbers left as null."""
        silver_df = silver.to_silver_with_nulls(self.bronze)
        if corrected_dates := self.mart.corrections.stored_of(self.dates):
            changes_df = self.mart.corrections.read(corrected_dates)
            can_broadcast = corrections.collect_change_stats(changes_df).is_small
            return corrections.apply_changes_to_silver(
                silver_df, changes_df, can_broadcast, fill=False
            )
        return silver_df

    @property
    def labels(self) -> DataFrame:
        """Stored labels for the report dates."""
        return self.mart.gold.read(self.dates)

    @property
    def uncorrected_labels(self) -> DataFrame:
        """Labels before any corrections, computed from bronze because merges never modify it."""
        return gold.labels(silver.to_silver(self.bronze), self.label)

    @property
    def restated_labels(self) -> DataFrame:
        """Labels for the report dates, computed from the extract at ``input_path``."""
        extract_df = read_extract(self.mart.spark, self._given_input_path)
        return gold.labels(
            silver.build_silver_snapshots(extract_df, self.dates), self.label
        )

    @property
    def changes(self) -> DataFrame:
        """The change feed at ``input_path``, converted to silver rows for the report dates."""
        return corrections.to_silver_changes(self.input_table, self.dates)

    @property
    def delivered(self) -> DataFrame:
        """The table of delivered files at ``input_path``, as silver rows for the report dates."""
        return silver.build_silver_snapshots(
            deliveries.read_files(self.input_table), self.dates
        )

    @property
    def input_table(self) -> DataFrame:
        """The raw Parquet table at ``input_path``."""
        return self.mart.spark.read.parquet(self._given_input_path)

    @property
    def _given_input_path(self) -> str:
        if self.input_path is None:
            raise ValueError("this report needs an input besides the datamart")
        return self.input_path


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    # Stores
    "label_store_inspect": lambda ctx: inspection.inspect_labels(ctx.mart),
    "layer_row_counts": lambda ctx: inspection.count_stored_rows(ctx.mart, ctx.dates),
    "bronze_column_types": lambda ctx: inspection.infer_bronze_types(
        ctx.mart, ctx.landed
    ),
    "silver_loan_months": lambda ctx: silver.deduplicate_loan_months(ctx.silver),
    "one_label_per_loan": lambda ctx: gold.one_label_per_loan(ctx.labels),
    "borrower_labels": lambda ctx: borrowers.borrower_labels(ctx.silver, ctx.label),
    # Corrections (require input_path)
    "restatement_label_diff": lambda ctx: corrections.diff_labels(
        ctx.labels, ctx.restated_labels
    ),
    "label_store_as_of": lambda ctx: corrections.get_labels_as_of(
        ctx.uncorrected_labels, ctx.changes, ctx.as_of, ctx.label
    ),
    "label_history": lambda ctx: corrections.label_history(
        ctx.uncorrected_labels, ctx.changes, ctx.label
    ),
    "snapshot_settling_time": lambda ctx: feed.compute_change_lag_stats(
        ctx.input_table, ctx.dates
    ),
    "delivery_reconciliation": lambda ctx: quality.find_delivery_mismatches(
        ctx.delivered, ctx.silver, ctx.label.dpd
    ),
    # Bad rates
    "completed_loans": lambda ctx: curves.build_flagged_cohort(
        ctx.silver_with_extras, ctx.label.dpd, ctx.cutoff
    ),
    "actual_bads": lambda ctx: curves.actual_bads(
        ctx.silver_with_extras, ctx.label.dpd, ctx.cutoff, ctx.final_mob
    ),
    "branch_performance": lambda ctx: curves.age_adjusted_performance(
        ctx.silver_with_extras, ctx.by, ctx.label.dpd, ctx.cutoff, ctx.final_mob
    ),
    "bad_rate_by_mob": lambda ctx: curves.bad_rate_by_mob(
        ctx.silver, ctx.label.dpd, ctx.cutoff
    ),
    "bad_rate_by_threshold": lambda ctx: curves.bad_rate_by_threshold(
        ctx.silver, [candidate.dpd for candidate in ctx.candidates], ctx.cutoff
    ),
    "vintage_curves": lambda ctx: curves.vintage_curves(ctx.silver, ctx.label.dpd),
    "ever_bad_curves": lambda ctx: curves.ever_bad_curves(
        ctx.silver, ctx.dates, ctx.label.dpd
    ),
    "time_to_bad_survival": lambda ctx: curves.survival_curve(
        ctx.silver, ctx.label.dpd
    ),
    "label_definition_backtest": lambda ctx: definitions.backtest(
        ctx.silver,
        ctx.candidates,
        LabelDefinition(ctx.label.dpd, ctx.final_mob),
        ctx.cutoff,
    ),
    "label_definition_choice": lambda ctx: definitions.rank_definitions(
        definitions.assess_definitions(
            ctx.silver, ctx.candidates, final_mob=ctx.final_mob, cutoff=ctx.cutoff
        )
    ),
    "label_rate_trend": lambda ctx: monitoring.label_rate_trend(ctx.labels, ctx.dates),
    "label_population_drift": lambda ctx: monitoring.population_drift(
        ctx.silver, ctx.dates, ctx.label.mob
    ),
    "bad_rate_by_segment": lambda ctx: monitoring.bad_rate_by_segment(
        ctx.silver, ctx.label
    ),
    "repeat_borrower_bad_rate": lambda ctx: borrowers.repeat_borrower_bad_rate(
        ctx.labels
    ),
    # Audits
    "repeated_loan_months": lambda ctx: quality.repeated_loan_months(
        ctx.silver, ctx.label.dpd
    ),
    "loan_history_gaps": lambda ctx: quality.find_history_gaps(ctx.silver),
    "loan_id_variants": lambda ctx: quality.find_loan_id_variants(
        ctx.silver, ctx.label.mob
    ),
    "arrears_reconciliation": lambda ctx: quality.find_unreconciled_arrears(ctx.silver),
    "mob_calendar_mismatches": lambda ctx: label_audit.find_mob_mismatches(
        ctx.silver, ctx.label.mob
    ),
    "float_drift_audit": lambda ctx: label_audit.find_float_precision_errors(
        ctx.bronze
    ),
    "doubtful_labels": lambda ctx: label_audit.doubtful_labels(ctx.bronze, ctx.label),
    "unlabelled_loans": lambda ctx: label_audit.find_unlabelled_loans(
        ctx.silver, ctx.dates, ctx.label.mob
    ),
    # Portfolio
    "arrears_ageing": lambda ctx: portfolio.arrears_ageing(ctx.silver),
    "book_roll_forward": lambda ctx: portfolio.book_roll_forward(
        replace(ctx, start=date.min).reported, ctx.dates
    ),
    "top_overdue_borrowers": lambda ctx: portfolio.top_overdue_borrowers(ctx.silver),
    "roll_rate_matrix": lambda ctx: histories.roll_rates(ctx.silver, ctx.dates[-1]),
    "delinquency_spells": lambda ctx: histories.delinquency_spells(
        ctx.silver, ctx.dates[-1]
    ),
    "arrears_by_due_schedule": lambda ctx: histories.arrears_by_due_schedule(
        ctx.silver
    ),
    "loan_outcomes": lambda ctx: histories.loan_outcomes(ctx.silver, ctx.label.dpd),
    "linked_borrowers": lambda ctx: borrowers.group_linked_borrowers(
        ctx.silver, ctx.label.dpd
    ),
    # Estimates
    "approx_distinct_borrowers": lambda ctx: sketches.estimate_distinct_borrowers(
        ctx.silver, ctx.dates, ctx.label.dpd
    ),
    "approx_overdue_quantiles": lambda ctx: sketches.estimate_overdue_quantiles(
        ctx.silver
    ),
    "approx_frequent_borrowers": lambda ctx: sketches.find_frequent_borrowers(
        ctx.silver
    ),
    "cohort_loan_sample": lambda ctx: sketches.sample_cohort(
        ctx.silver, ctx.label.dpd, ctx.cutoff
    ),
    # Models
    "eventual_default_chance": lambda ctx: roll_chain.default_chances(
        ctx.silver, ctx.dates[-1]
    ),
    "bucket_mix_forecast": lambda ctx: roll_chain.forecast_buckets(
        ctx.silver, ctx.dates[-1]
    ),
    "age_vintage_effects": lambda ctx: age_vintage.fit_age_vintage_effects(
        ctx.silver, ctx.label.dpd, ctx.final_mob
    ),
    "early_label_model": lambda ctx: predictions.predict_label(
        ctx.silver, ctx.split, ctx.label.mob // 2, ctx.label
    ),
    "next_month_bad_model": lambda ctx: predictions.predict_next_month(
        ctx.silver, ctx.split, ctx.label.dpd
    ),
    "final_missed_model": lambda ctx: predictions.predict_final_missed(
        ctx.silver, ctx.split, ctx.label.mob, ctx.final_mob
    ),
    "repayment_pattern_clusters": lambda ctx: patterns.cluster_repayment_patterns(
        ctx.silver, months=ctx.final_mob
    ),
    "unusual_loan_histories": lambda ctx: outliers.rank_outlier_loans(ctx.reported),
}
