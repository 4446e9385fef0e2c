"""Count tokens using a persistent cache, so each text is encoded only once per tokenizer."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.support.fetching import fetch_documents
from duebook.llm.support.skew import SaltedGroups
from duebook.llm.support.tasks import make_arrow_udf, shuffles_released
from duebook.llm.support.texts import as_bytes, as_text, content_digest, document_key
from duebook.llm.tokenizer import BLOCK_BYTES, Tokenizer
from duebook.schema import to_ddl
from duebook.sources.files import FileSystem
from duebook.sources.local import create_local_df
from duebook.sources.scratch import materialize, temporary_table

_CACHE_COLUMNS = {"digest": "binary", "n_tokens": "bigint"}


class TokenCountCache:
    """An append-only Parquet table of token counts, keyed by tokenizer version and content digest.

    Entries never need invalidating, since a new vocabulary or library release changes the version.
    Jobs may write duplicate entries, which is harmless.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, tokenizer: Tokenizer) -> DataFrame:
        """Read the cached counts for a tokenizer, scanning only its version's partition."""
        path = self._folder(tokenizer)
        if not FileSystem(self.spark, path).exists(path):
            return create_local_df(self.spark, [], _CACHE_COLUMNS)
        return self.spark.read.schema(to_ddl(_CACHE_COLUMNS)).parquet(path)

    def append(self, tokenizer: Tokenizer, counts: DataFrame) -> None:
        """Append token counts to the tokenizer's partition."""
        counts.select(*_CACHE_COLUMNS).write.parquet(
            self._folder(tokenizer), mode="append"
        )

    def _folder(self, tokenizer: Tokenizer) -> str:
        return f"{self.root}/tokenizer={tokenizer.version}"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: TokenCountCache,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document.

    Each distinct uncached text is encoded once and its count is cached. Texts are normalised
    before hashing and counting: ``normalise`` is applied if given, then nulls become empty strings
    and invalid UTF-8 is repaired. ``n_bytes`` is the size of the original text. Duplicate rows
    and null ids are preserved. Other columns are dropped.
    """
    spark = docs.sparkSession
    text = as_text(normalise(F.col("text")) if normalise else "text")
    n_bytes = F.length(as_bytes()).cast("bigint").alias("n_bytes")
    texts = docs.select(
        "doc_id", n_bytes, content_digest(text).alias("digest"), text.alias("text")
    )
    digest_groups = SaltedGroups(
        materialize(texts.drop("text")), ["digest"], spread_by=["doc_id"]
    )
    unique_digests = digest_groups.agg(F.min("doc_id").alias("doc_id"))

    # Fetch one document per cache miss, joining by id so duplicate texts don't skew the join.
    join_key = document_key(F.col("doc_id"), F.col("digest"))
    uncached = unique_digests.join(cache.read(tokenizer), "digest", "left_anti").select(
        *join_key
    )
    with shuffles_released(spark), temporary_table(uncached) as cache_misses:
        if not cache_misses.isEmpty():
            uncached_docs = fetch_documents(
                texts.select(*join_key, "text"), cache_misses
            )
            count_udf = make_arrow_udf(
                spark,
                lambda block: tokenizer.encode(block).value_lengths(),
                "bigint",
                BLOCK_BYTES,
            )
            new_counts = uncached_docs.withColumn("n_tokens", count_udf("text"))
            cache.append(
                tokenizer, new_counts.withColumnRenamed("fingerprint", "digest")
            )

    counts = (
        cache.read(tokenizer).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    doc_counts = digest_groups.join(
        unique_digests.drop("doc_id").join(counts, "digest")
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")
