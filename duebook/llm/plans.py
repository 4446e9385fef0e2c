"""Corpus operators with default parameters, exposed as functions of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
Each plan reports on every row of its input table and replaces large outputs with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import packing
from duebook.llm.decontamination import find_benchmark_matches
from duebook.llm.embedding_dedup import link_embeddings
from duebook.llm.minhash_dedup import cluster_near_duplicates
from duebook.llm.quality import fit_quality_rules, score_quality
from duebook.llm.sharding import assign_shards
from duebook.llm.suffix_dedup import find_repeats
from duebook.llm.support.texts import as_bytes
from duebook.llm.token_counts import TokenCountCache, count_tokens
from duebook.llm.tokenizer import Tokenizer
from duebook.llm.toxicity import fit_lexicon, score_toxicity
from duebook.sources.scratch import new_scratch_path
from duebook.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
TOKEN_LIMIT = 512
NUM_SHARDS = 16


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Always false for a null ``doc_id``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining text."""
    num_bytes = F.length(as_bytes()).cast("bigint")
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings at cosine similarity >= 0.98; keep one per connected component."""
    return link_embeddings(read(spark, data_dir, "embeddings"), within="label")


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
      AND len(list_filter(embedding, lambda part: part <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles at a similarity threshold of 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's checksum and location in the packed 2,048-token sequences."""
    chunks = packing.chunk_documents(docs, Tokenizer.load())
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise and pack all documents into 2,048-token sequences, returning one row per chunk."""
    return build_packing_layout(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using rules trained on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(2, 4)
    rules = fit_quality_rules(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, rules), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(0, 5)
    lexicon = fit_lexicon(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_toxicity(docs, lexicon), held_out, TOXICITY_THRESHOLD
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, starting from an empty cache, and flag counts above 512."""
    cache = TokenCountCache(spark, new_scratch_path(spark, "token-counts"))
    counts = count_tokens(_read_documents(spark, data_dir), Tokenizer.load(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size.

    Adding a shard to a byte-balanced layout requires a full reshard, so ``grown_shard`` is null.
    """
    docs = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(as_bytes())
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    matches = find_benchmark_matches(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    non_null_ids = F.array_compact(F.col("matches.item_id").cast("array<string>"))
    item_ids = F.sort_array(F.array_distinct(non_null_ids))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda place: array_to_string(words[place : place + width - 1], ' '))) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
), placed AS (
    SELECT id AS doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM worded
    WHERE NOT is_item
), following AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), document_windows AS (
    SELECT doc_id, place, width, array_to_string(words[1 : width], ' ') AS phrase
    FROM following JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (width, phrase)
), summary AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       summary.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN summary ON summary.doc_id = id
WHERE NOT is_item
"""
