"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.tokenizer import DEFAULT_VOCAB_FILE
from duebook.sources.local import create_local_df

type Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = (
    *"given id fingerprint node salt salts spans data start piece length number size".split(),
    *"score label matches n_words position range shard slot copy digest statistics".split(),
    "a.b",
    "two words",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate random text whose word 5-grams are unique within the text and across seeds."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ja ke lé mo nu pa qui ro sü te vo wa xe yo zu".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return nulls, empty and very long texts, duplicate rows, and duplicate or extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "?!"),
        (9005, "one"),
        (9006, generate_text("long", 60_000)),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("twice", 60)),
        (9008, generate_text("first", 60)),
        (9008, generate_text("second", 60)),
        (None, generate_text("nameless", 60)),
        (None, generate_text("also nameless", 60)),
        (None, None),
        (-(2**63), "日本語の文章 🙂 \x00 " + generate_text("least", 30)),
        (2**63 - 1, generate_text("greatest", 30)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_local_df(spark, documents, {"doc_id": "bigint", "text": "string"})


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CLASHING_COLUMNS``, with its own name as the value."""
    return df.select(
        "*", *(F.lit(n).alias(n) for n in CLASHING_COLUMNS if n not in df.columns)
    )


def assert_columns_preserved(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that column names are unique and only the ``replaced`` clashing columns changed."""
    row = result_df.first().asDict()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {name for name in CLASHING_COLUMNS if row[name] != name} == set(replaced)


def reference_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    roots = list(range(num_nodes))
    for src, dst in edges:
        if (low := min(roots[src], roots[dst])) != (
            high := max(roots[src], roots[dst])
        ):
            roots = [low if root == high else root for root in roots]
    return roots


@cache
def library_tokenizer() -> tokenizers.Tokenizer:
    """Load the default vocabulary directly with the ``tokenizers`` library."""
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCAB_FILE}"
    )


def library_ids(text: str | None) -> list[int]:
    """Return the token ids that the ``tokenizers`` library produces for the whole text."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
