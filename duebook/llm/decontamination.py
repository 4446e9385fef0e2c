"""Find benchmark text in a training corpus, with suffix arrays over the training text.

Each task splits its documents into shards of a few megabytes, builds a suffix array over each
shard's words, and binary-searches it for every suffix of every benchmark item. That gives each
suffix's longest exact match and all its occurrences. The corpus stays in place and the benchmark
is sent to the tasks, in blocks of bounded size if it is large.

Matching every suffix of a long quotation in full would take quadratic time. The search depth is
therefore capped at 64 words, and longer matches are reconstructed exactly from overlapping chunks.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.suffix_array import SuffixArray
from duebook.llm.suffix_automaton import SuffixAutomaton
from duebook.llm.support.arrays import (
    lengths_to_bounds,
    lengths_to_parent_indices,
    concat_ranges,
    get_run_bounds,
    mark_run_starts,
)
from duebook.llm.support.rows import unwrap_columns, wrap_columns
from duebook.llm.support.tasks import make_arrow_udf
from duebook.llm.support.texts import DOCUMENT_KEY, Words, as_bytes, document_key
from duebook.sources.scratch import materialize

WINDOW = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

_MIN_SHARD_BYTES = 4 << 20
_BYTES_PER_ID = 16
_CHUNK_WORDS = 64


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    chunk_words: int = _CHUNK_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``n_hit``, the number of words covered by any match.

    The benchmark has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lower-cased. A match is a run of at least ``window`` words
    of an item, or all words of a shorter item, not contained in a longer match with that item. It
    has ``start`` and ``length`` in the document's words, ``item_id`` and ``item_start``; if the
    run repeats within the item, the first occurrence is used. Matches are sorted.

    Null and empty texts have no words and match nothing, on either side. Items are deduplicated,
    an item with a null id matches like any other, and match length is unbounded. The corpus is
    scanned once for each ``block_bytes`` of the benchmark, and long matches are found in chunks
    of ``chunk_words``. Neither setting affects the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", as_bytes().alias("text")).distinct()
    total_bytes = items.agg(
        F.sum(F.length("text").cast("bigint") + _BYTES_PER_ID)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    # Every shard is searched for the whole block, so the shard size scales with the block size.
    shard_bytes = max(_MIN_SHARD_BYTES, min(total_bytes or 0, block_bytes))
    id_type = dict(items.dtypes)["item_id"]
    match_type = (
        f"struct<start: bigint, length: bigint, item_id: {id_type}, item_start: bigint>"
    )

    def search_block(block: int) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        search_fn = partial(
            _search_shard, items=_Items.of(block_items.toArrow(), window, chunk_words)
        )
        return_type = f"struct<n_words: bigint, matches: array<{match_type}>>"
        search_udf = make_arrow_udf(
            docs.sparkSession, search_fn, return_type, shard_bytes
        )
        return search_udf(as_bytes("given.text"))

    keyed_docs = wrap_columns(
        docs, *document_key(F.col("doc_id"), F.xxhash64(as_bytes()))
    )
    first_result = search_block(0)
    matches = first_result["matches"]
    if num_blocks > 1:
        match_cols = (
            F.explode(search_block(block)["matches"]).alias("match")
            for block in range(1, num_blocks)
        )
        match_dfs = [
            materialize(keyed_docs.select(*DOCUMENT_KEY, column))
            for column in match_cols
        ]
        grouped = reduce(DataFrame.union, match_dfs).groupBy(*DOCUMENT_KEY)
        keyed_docs = keyed_docs.join(
            grouped.agg(F.collect_set("match").alias("more")), DOCUMENT_KEY, "left"
        )
        matches = F.concat(matches, F.coalesce("more", F.array()))

    annotated_docs = keyed_docs.withColumns(
        {"n_words": first_result["n_words"], "matches": F.sort_array(matches)}
    )
    result_cols = {name: F.col(name) for name in ("n_words", "matches")}
    return unwrap_columns(
        annotated_docs, **result_cols, n_hit=_count_covered_words(F.col("matches"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the documents that have no match in the benchmark, with their columns unchanged."""
    annotated_docs = find_benchmark_matches(
        wrap_columns(docs, "doc_id", "text"), benchmark, window
    )
    return unwrap_columns(annotated_docs.filter(F.size("matches") == 0))


def summarize_leaked_items(annotated_docs: DataFrame) -> DataFrame:
    """Return each matched item's total ``n_matches`` and its longest match, with the ``doc_id``.

    Takes the result of :func:`find_benchmark_matches`. Ties are broken by lowest doc_id and start.
    """
    matches = annotated_docs.select("doc_id", F.inline("matches"))
    sort_key = F.struct(
        (-F.col("length")).alias("rank"), "doc_id", "start", "length", "item_start"
    )
    aggs = F.count("*").alias("n_matches"), F.min(sort_key).alias("longest")
    by_item = matches.groupBy("item_id").agg(*aggs)
    return by_item.select("item_id", "n_matches", "longest.*").drop("rank")


def _count_covered_words(matches: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], match["start"]), max_end
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(matches, make_state(zero, zero), merge_match)["covered"]


@dataclass(frozen=True)
class _Items:
    """A block of tokenized benchmark items.

    ``needed`` is the minimum match length for each item, and ``depth`` the maximum search depth.
    """

    ids: pa.Array
    words: Words
    needed: np.ndarray
    depth: int

    @classmethod
    def of(cls, table: pa.Table, window: int, chunk_words: int) -> "_Items":
        words = Words.of(table["text"].combine_chunks())
        min_lengths = np.clip(words.counts, 1, window)
        depth = min(max(window, chunk_words), words.counts.max(initial=0))
        return cls(table["item_id"].combine_chunks(), words, min_lengths, depth)


def _append_terminators(
    ids: np.ndarray, bounds: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens with a terminator after each text, and the updated bounds."""
    return np.insert(ids.astype(np.int64), bounds[1:], terminator), bounds + np.arange(
        len(bounds)
    )


def _search_shard(texts: pa.Array, items: _Items) -> pa.Array:
    words = Words.of(texts)
    tokens, bounds = _append_terminators(words.ids + 1, words.bounds, 0)
    index = SuffixArray(tokens, items.depth)
    vocab_map = (
        pc.index_in(items.words.vocabulary, words.vocabulary).fill_null(-2).to_numpy()
        + 1
    )
    chunks = _find_longest_matches(index, items, vocab_map)
    item, position, length, item_start = _extend_truncated_matches(
        chunks, tokens, items, vocab_map
    ).T

    # Drop matches that end no later than the previous match, since they are just its suffixes.
    order = np.lexsort((position, item))
    order = order[mark_run_starts(item[order], position[order] + length[order])]
    order = order[np.argsort(position[order], kind="stable")]
    match_offsets = np.searchsorted(position[order], bounds)
    start = position[order] - np.repeat(bounds[:-1], np.diff(match_offsets))
    matches = pa.StructArray.from_arrays(
        [start, length[order], items.ids.take(item[order]), item_start[order]],
        ["start", "length", "item_id", "item_start"],
    )
    matches_per_doc = pa.ListArray.from_arrays(match_offsets, matches)
    return pa.StructArray.from_arrays(
        [words.counts, matches_per_doc], ["n_words", "matches"]
    )


def _find_longest_matches(
    index: SuffixArray, items: _Items, vocab_map: np.ndarray
) -> np.ndarray:
    """Return rows of (item, shard position, longest match length up to the depth, item offset)."""
    tokens, bounds = _append_terminators(
        vocab_map[items.words.ids], items.words.bounds, -1
    )
    token_to_item = lengths_to_parent_indices(np.diff(bounds))
    num_suffixes = len(index.order)

    # Record a range when it first qualifies and whenever it narrows; otherwise update its length.
    ranges = [np.empty((0, 4), np.int64)]
    latest = np.zeros((len(tokens), 4), np.int64)
    for length, queries, low, high in index.search(
        tokens, concat_ranges(bounds[:-1], items.words.counts)
    ):
        is_long_enough = length >= items.needed[token_to_item[queries]]
        queries, low, sizes = (
            queries[is_long_enough],
            low[is_long_enough],
            (high - low)[is_long_enough],
        )
        narrowed = latest[queries[latest[queries, 1] > sizes]]
        ranges.append(narrowed[np.unique(narrowed[:, 0], return_index=True)[1]])
        keys = token_to_item[queries] * num_suffixes + low
        latest[queries] = np.column_stack(
            (keys, sizes, np.full_like(keys, length), queries)
        )
    keys, sizes, lengths, queries = np.concatenate(
        [*ranges, latest[latest[:, 1] > 0]]
    ).T

    # A repetitive item matches the same range many times, so keep only the best-scoring match.
    scores = lengths * len(tokens) + (len(tokens) - 1 - queries)
    order = np.lexsort((-scores, sizes, keys))
    order = order[mark_run_starts(keys[order], sizes[order])]
    keys = keys[order]
    sizes = sizes[order]
    scores = scores[order]

    # An item's ranges are nested or disjoint, so the outermost ones cover each occurrence once.
    max_ends = np.maximum.accumulate(keys + sizes)
    uncovered_starts = np.maximum(keys, np.append(0, max_ends[:-1]))
    occurrences = concat_ranges(uncovered_starts, max_ends - uncovered_starts)
    best_scores = np.zeros(len(occurrences), np.int64)
    offsets = np.searchsorted(occurrences, keys)
    for batch in np.split(
        np.arange(len(keys)),
        np.flatnonzero(np.diff(lengths_to_bounds(sizes) // num_suffixes)),
    ):
        np.maximum.at(
            best_scores,
            concat_ranges(offsets[batch], sizes[batch]),
            np.repeat(scores[batch], sizes[batch]),
        )

    item, suffix_rank = np.divmod(occurrences, num_suffixes)
    length, offset_from_end = np.divmod(best_scores, max(len(tokens), 1))
    item_start = len(tokens) - 1 - offset_from_end - bounds[item]
    return np.column_stack((item, index.order[suffix_rank], length, item_start))


def _extend_truncated_matches(
    matches: np.ndarray, tokens: np.ndarray, items: _Items, vocab_map: np.ndarray
) -> np.ndarray:
    """Return the rows of :func:`_find_longest_matches`, extending those truncated at the depth."""
    is_truncated = (matches[:, 2] == items.depth) & (
        items.words.counts[matches[:, 0]] > items.depth
    )
    chunks = matches[is_truncated]
    item, position, _, item_start = chunks[np.lexsort((chunks[:, 1], chunks[:, 0]))].T
    is_run_start = mark_run_starts(item, position - np.arange(len(chunks)))
    length = np.diff(get_run_bounds(is_run_start)) + items.depth - 1
    runs = np.column_stack(
        (item[is_run_start], position[is_run_start], length, item_start[is_run_start])
    )

    # A run of chunks is one match, unless they map to non-consecutive offsets in a repetitive item.
    needs_rescan = np.zeros(len(runs), bool)
    needs_rescan[
        np.cumsum(is_run_start)[mark_run_starts(item_start - position) & ~is_run_start]
        - 1
    ] = True
    rescanned = []
    for item_index, item_runs in groupby(runs[needs_rescan].tolist(), itemgetter(0)):
        ids = items.words.ids[slice(*items.words.bounds[item_index : item_index + 2])]
        automaton = SuffixAutomaton(vocab_map[ids].tolist())
        for _, start, size, _ in item_runs:
            run_matches = automaton.maximal_matches(
                tokens[start : start + size].tolist()
            )
            rescanned += [
                (item_index, start + offset, *rest) for offset, *rest in run_matches
            ]
    return np.vstack(
        (
            matches[~is_truncated],
            runs[~needs_rescan],
            np.array(rescanned, np.int64).reshape(-1, 4),
        )
    )
