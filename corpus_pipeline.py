"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import decontamination, minhash_dedup, plans, suffix_dedup, toxicity
from duebook.sources.scratch import RollingTable, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are classified the same way.
    """
    training_docs, labels = (
        plans.read(spark, sf_dir, name) for name in ("documents", "labels")
    )
    lexicon = toxicity.fit_lexicon(training_docs, labels)
    return toxicity.drop_toxic(docs, lexicon, plans.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash, keeping one row with the lowest doc_id per cluster.

    Null and empty texts form a single cluster.
    """
    return minhash_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and recompute ``n_chars``.

    Documents that lose all their text are dropped. Documents without repeats are unchanged.
    """
    derived_columns = {"n_chars": F.char_length} if "n_chars" in docs.columns else {}
    return suffix_dedup.remove_repeats(docs, derived=derived_columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, plans.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. A null or empty text counts as one token."""
    return plans.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = plans.read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with RollingTable() as table:
        for _, stage in filter_stages:
            docs = table.replace(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
