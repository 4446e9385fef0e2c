"""Score documents for toxicity, with a weighted lexicon matched by an Aho-Corasick automaton.

Texts and lexicon entries are normalised the same way, so obfuscated spellings match. Matches inside
an allowlisted phrase are ignored. The remaining weights are summed and normalised by text length,
so a single offensive word doesn't flag a long document. A lexicon can be written by hand or learned
from labels.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.folding import fold, get_normalized_variants
from duebook.llm.support.arrays import lengths_to_parent_indices
from duebook.llm.support.rows import unwrap_columns, wrap_columns
from duebook.llm.support.tasks import make_arrow_udf, map_batches
from duebook.llm.support.texts import as_text, iter_block_slices
from duebook.llm.support.training import (
    MAX_TRAINING_ROWS,
    fit_lasso_logistic,
    sample_labelled_texts,
    probability,
)
from duebook.sources.scratch import temporary_table

# Common English phrases in which an otherwise abusive word is benign.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage bag",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "kill switch",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# The summed weight is divided by sqrt(1 + words / _LENGTH_SCALE). This grows at the same rate as
# the noise from random matches, and slowly enough that benign padding doesn't easily mask abuse.
_LENGTH_SCALE = 100
_MAX_BIAS = -1.0
_BLOCK_BYTES = 4 << 20

_STEM_LENGTHS = range(4, 11)
_MIN_DOCUMENT_FREQUENCY = 3
_MIN_ODDS_RATIO = 10
_L1, _L2 = 0.01, 0.002
_COMMON_SCALE = 3
_HALF_SATURATION_DOCUMENTS = 5


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and a bias (the log odds of a text with no matches).

    A term is a word or a phrase. A trailing ``*`` matches any longer word with that prefix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    bias: float = -3.0

    def to_json(self) -> str:
        """Serialise the lexicon to JSON that can be reviewed, edited and reloaded."""
        fields = {
            "weights": dict(self.weights),
            "exceptions": self.exceptions,
            "bias": self.bias,
        }
        return json.dumps(fields, ensure_ascii=False, indent=2)

    @classmethod
    def from_json(cls, text: str | bytes) -> "Lexicon":
        """Parse a lexicon in the :meth:`to_json` format. Only ``weights`` is required."""
        return cls(**json.loads(text))


class _TermMatcher:
    """A single automaton that matches all terms and allowlisted phrases in one pass."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        ids_by_pattern: dict[str, list[int | None]] = {}
        for term_id, entry in (
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ):
            pattern = fold(entry).rstrip() if entry.endswith("*") else fold(entry)
            if pattern.strip():
                ids_by_pattern.setdefault(pattern, []).append(term_id)
        self._automaton = ahocorasick.Automaton()
        for pattern, term_ids in ids_by_pattern.items():
            self._automaton.add_word(pattern, (len(pattern), term_ids))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[Counter, float]:
        """Return match counts by term index and the text's length normalisation divisor."""
        variants = get_normalized_variants(text)
        matches = {
            (end - length, end, term_id)
            for variant in (variants if len(self._automaton) else ())
            for end, (length, term_ids) in self._automaton.iter(variant)
            if variant[end] == " " or variant[end + 1] != " "
            for term_id in term_ids
        }
        allowed_spans = sorted(
            (start, end) for start, end, term_id in matches if term_id is None
        )
        max_allowed_end = [-1, *accumulate((end for _, end in allowed_spans), max)]
        counts = Counter(
            term_id
            for start, end, term_id in matches
            if max_allowed_end[
                bisect_right(allowed_spans, start, key=lambda span: span[0])
            ]
            < end
        )
        return counts, (1 + (variants[0].count(" ") - 1) / _LENGTH_SCALE) ** 0.5


@lru_cache(maxsize=2)
def _get_matcher(terms: tuple[str, ...], exceptions: tuple[str, ...]) -> _TermMatcher:
    return _TermMatcher(terms, exceptions)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``toxic_terms``, the sorted list of matched terms.

    The score depends only on the text. A text with no matches, including a null or empty one,
    gets the baseline probability implied by the lexicon's bias. Requires no shuffle.
    """
    terms = tuple(sorted(lexicon.weights))
    exceptions = tuple(lexicon.exceptions)
    weights = [lexicon.weights[term] for term in terms]

    def score_batch(texts: pa.Array) -> pa.Array:
        rows = []
        for counts, divisor in map(
            _get_matcher(terms, exceptions).match, texts.to_pylist()
        ):
            term_ids = sorted(counts)
            total_weight = sum(
                weights[term_id] * counts[term_id] for term_id in term_ids
            )
            rows.append(
                {
                    "density": total_weight / divisor,
                    "terms": [terms[i] for i in term_ids],
                }
            )
        return pa.array(rows)

    schema = "struct<density: double, terms: array<string>>"
    matches = make_arrow_udf(docs.sparkSession, score_batch, schema, _BLOCK_BYTES)(
        as_text("given.text")
    )
    score = probability(lexicon.bias + matches["density"])
    return unwrap_columns(wrap_columns(docs), score=score, toxic_terms=matches["terms"])


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(wrap_columns(docs, "text"), lexicon)
    return unwrap_columns(scored.filter(F.col("score") < threshold))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 1_000,
) -> Lexicon:
    """Learn a lexicon from the documents labelled 0 or 1 in ``labels[column]``.

    At most ``max_training_rows`` documents are used. Words and stems that are much more frequent in
    toxic documents become candidates, and benign words sharing those stems are allowlisted. A
    logistic regression then weights the candidates and drops those that only co-occur with others.

    Null labels are ignored. The lexicon is empty unless both classes are present. A text with no
    matches always scores below 0.5.
    """
    with temporary_table(
        sample_labelled_texts(docs, labels, column, max_training_rows)
    ) as sample:
        terms, benign_words = _select_candidate_terms(sample, max_terms)
        exceptions = (*exceptions, *benign_words)
        densities, targets = _compute_term_densities(sample, terms, exceptions)
    bias, weights = _fit_term_weights(densities, targets)
    selected = {
        term: float(weight)
        for term, weight in zip(terms, weights, strict=True)
        if weight
    }
    return Lexicon(selected, exceptions, min(float(bias), _MAX_BIAS))


def _fit_term_weights(
    densities: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the bias and term weights in two stages.

    The first fit selects terms, but gives near-zero weight to those that rarely occur alone. The
    second adds a pooled weight, shared among the selected terms according to their support.
    """
    penalties = _L1 * len(labels) ** 0.5, _L2 * len(labels) ** 0.5
    _, weights = fit_lasso_logistic(densities, labels, *penalties, positive=True)
    selected = densities[:, weights > 0]
    support = np.count_nonzero(selected[labels == 1], axis=0)
    pooling_factors = _COMMON_SCALE * support / (support + _HALF_SATURATION_DOCUMENTS)
    features = np.column_stack((selected @ pooling_factors, selected))
    bias, coefficients = fit_lasso_logistic(features, labels, *penalties, positive=True)
    weights[weights > 0] = coefficients[0] * pooling_factors + coefficients[1:]
    return bias, weights


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield each word's document frequency per class, one block at a time."""
    for block in iter_block_slices(batch["text"], _BLOCK_BYTES):
        counters = Counter(), Counter()
        for row in batch[block].to_pylist():
            counters[row["label"]].update(set(fold(row["text"]).split()))
        words = list(counters[0].keys() | counters[1].keys())
        clean, toxic = (
            [counter.get(word, 0) for word in words] for counter in counters
        )
        yield {"word": words, "toxic": toxic, "clean": clean}


def _select_candidate_terms(
    sample: DataFrame, max_terms: int
) -> tuple[tuple[str, ...], list[str]]:
    """Return the most predictive words and stems, and the most frequent benign words they match."""
    toxic, clean = F.col("toxic"), F.col("clean")
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts = map_batches(
        sample, _count_document_frequencies, "word string, toxic bigint, clean bigint"
    )
    with temporary_table(partial_counts.groupBy("word").agg(*sums)) as words:
        total_toxic, total_clean = words.agg(*sums).first()
        if not (total_toxic and total_clean):
            return (), []
        baseline_odds = total_toxic / total_clean

        def g_test_term(count: Column, class_total: int) -> Column:
            expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
            return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

        stems = (
            F.when(
                F.length("word") > length,
                F.concat(F.substring("word", 1, length), F.lit("*")),
            )
            for length in _STEM_LENGTHS
        )
        word_terms = words.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        terms = word_terms.groupBy("term").agg(
            *sums, F.count_if(toxic > 0).alias("forms")
        )
        candidates = terms.filter(
            (toxic >= _MIN_DOCUMENT_FREQUENCY)
            & (toxic >= _MIN_ODDS_RATIO * baseline_odds * (clean + 1))
            & (
                ~F.col("term").endswith("*")
                | (F.col("forms") >= _MIN_DOCUMENT_FREQUENCY)
            )
        )
        g_score = g_test_term(toxic, total_toxic) + g_test_term(clean, total_clean)
        top_terms = (
            candidates.orderBy(-g_score, "term").select("term", "toxic").take(max_terms)
        )
        selected = _prune_redundant_stems(dict(top_terms))

        is_benign = (clean >= _MIN_DOCUMENT_FREQUENCY) & (
            toxic <= 2 * baseline_odds * clean
        )
        benign = word_terms.filter(is_benign & F.col("term").isin(*selected)).select(
            "word", "clean"
        )
        top_benign = benign.distinct().orderBy(-clean, "word").take(max_terms)
        return selected, [row.word for row in top_benign]


def _prune_redundant_stems(counts: Mapping[str, int]) -> tuple[str, ...]:
    """Drop stems for which a single longer term accounts for at least 90% of the count."""
    redundant_stems = {
        f"{term[:length]}*"
        for term, count in counts.items()
        for length in _STEM_LENGTHS
        if length < len(term.removesuffix("*"))
        and count >= 0.9 * counts.get(f"{term[:length]}*", 0)
    }
    return tuple(term for term in counts if term not in redundant_stems)


def _compute_term_densities(
    sample: DataFrame, terms: tuple[str, ...], exceptions: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length-normalised document-term matrix and labels for the training sample."""

    def vectorize(texts: pa.Array) -> pa.Array:
        rows = [
            {
                "terms": list(counts),
                "values": [count / divisor for count in counts.values()],
            }
            for counts, divisor in map(
                _get_matcher(terms, exceptions).match, texts.to_pylist()
            )
        ]
        return pa.array(rows)

    schema = "struct<terms: array<int>, values: array<double>>"
    matches = make_arrow_udf(sample.sparkSession, vectorize, schema, _BLOCK_BYTES)(
        "text"
    )
    features = sample.select(
        F.xxhash64("text").alias("order"), "label", matches.alias("found")
    )
    table = features.select("order", "label", "found.*").toArrow().sort_by("order")
    term_ids, values = (table[name].combine_chunks() for name in ("terms", "values"))
    densities = np.zeros((len(table), len(terms)))
    row_indices = lengths_to_parent_indices(term_ids.value_lengths().to_numpy())
    densities[row_indices, term_ids.flatten().to_numpy()] = values.flatten().to_numpy()
    return densities, table["label"].to_numpy()
