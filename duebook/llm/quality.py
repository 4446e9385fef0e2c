"""Score document quality using a sparse rule ensemble over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.rule_ensemble import RuleEnsemble, fit_rules
from duebook.llm.support.rows import unwrap_columns, wrap_columns
from duebook.llm.support.training import MAX_TRAINING_ROWS, sample_labelled_texts
from duebook.llm.text_statistics import STATISTICS, text_statistics


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.02,
) -> RuleEnsemble:
    """Fit a rule ensemble to the 0/1 labels in ``column``, joined to ``docs`` on ``doc_id``.

    Uses at most ``max_training_rows`` documents and collects their statistics, not their text, to
    the driver. A higher ``penalty`` selects fewer rules. Null labels are ignored. Unless both
    classes are present, every text gets the same score, which is 0.5 for an empty training set.
    """
    sample = sample_labelled_texts(docs, labels, column, max_training_rows)
    with_stats = sample.select(
        "label", text_statistics(docs.sparkSession).alias("statistics")
    )
    table = with_stats.select("label", "statistics.*").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, table["label"].to_numpy(), trees, depth, penalty)


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the text only.

    A null or empty text is scored with all statistics set to 0. Does not trigger a shuffle.
    """
    with_stats = wrap_columns(
        docs, text_statistics(docs.sparkSession).alias("statistics")
    )
    return unwrap_columns(with_stats, score=rules.score(F.col("statistics")))
