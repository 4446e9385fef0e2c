"""Convert conversation pairs into prompts and masked completions for preference training."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.support.arrays import (
    lengths_to_bounds,
    get_run_bounds,
    mark_run_starts,
)
from duebook.llm.support.skew import SaltedGroups
from duebook.llm.support.tasks import map_batches
from duebook.llm.support.texts import as_text
from duebook.llm.tokenizer import Tokenizer
from duebook.sources.scratch import materialize

_SIDES = ("chosen", "rejected")
_SEGMENT_KEY = ["conv_id", "path"]
_BLOCK_BYTES = 2 << 20
_BYTES_PER_TURN = 64
_SPLIT_POINTS_PER_SEGMENT = 4
_MAX_SPLIT_POINTS = 64
_SPLIT_POINT_BYTES = 16 << 20
_RESULT_SCHEMA = (
    "segment int, status string, prompt_turns bigint, "
    "prompt string, chosen string, rejected string, prompt_ids array<int>, "
    "chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)

# (role, text)
type Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as: start marker, role, newline, text, end marker, newline.

    Each marker is a single token; by default they use the first two ids after the vocabulary. Roles
    and texts are always encoded as plain text, so a message cannot inject a turn boundary.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    marker_ids: tuple[int, int] | None = None
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: Sequence[Turn]) -> str:
        """Render the turns as a single string."""
        return "".join(
            f"{self.start}{role}\n{text}{self.end}\n" for role, text in turns
        )


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = CHAT_ML,
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Build one row per ``conv_id`` from two tables with ``turn``, ``role`` and ``text`` columns.

    The ``prompt`` is the common prefix of ``prompt_turns`` turns with matching role and text, and
    is rendered and encoded once. The rest of each side is its completion, returned as text,
    ``_ids`` and a loss ``_mask`` that is true for the trained role's texts and their end markers.

    ``status`` is the first that applies of ``unpaired`` (a side is missing), ``identical``,
    ``no_prompt`` and ``no_answer`` (a completion has nothing to train on), or ``ok`` otherwise.

    Turns are ordered by number (nulls last), then by role and text. Rows are deduplicated, a null
    text is treated as empty, and a null role defaults to the template's ``missing_role``. Rows with
    a null ``conv_id`` are dropped, and extra columns are ignored.

    Nothing is truncated. A pair larger than ``segment_bytes`` is split at turn boundaries into
    multiple rows, which requires consistent turn numbering on both sides. Concatenating the rows in
    ``segment`` order reconstructs the pair. Only a single-turn row can exceed the limit.
    """
    role = as_text(F.coalesce("role", F.lit(template.missing_role))).alias("role")
    message = F.struct(role, as_text().alias("text")).alias("said")
    turn_number = F.col("turn").cast("bigint")
    # The struct's field order defines the sort order of the turns.
    turn = F.struct(
        turn_number.isNull().alias("unnumbered"), turn_number.alias("number"), message
    )
    chosen_turns, rejected_turns = (
        df.select("conv_id", turn.alias("turn"), F.lit(side).alias("side"))
        for side, df in zip(_SIDES, (chosen, rejected), strict=True)
    )
    segments = _segment_conversations(
        chosen_turns.union(rejected_turns).filter("conv_id IS NOT NULL"), segment_bytes
    )
    prefixes = _find_common_prefixes(segments, template.trained_role)
    examples = segments.join(prefixes, "stretch").withColumns(
        {
            "conv_id": F.col("stretch.conv_id"),
            "size": F.octet_length(F.concat_ws("", "chosen.text", "rejected.text")),
            "prompt": F.slice("chosen", 1, F.col("common")),
            **{
                side: F.slice(side, F.col("common") + 1, F.size(side))
                for side in _SIDES
            },
        }
    )
    format_fn = partial(_format_batch, tokenizer=tokenizer, template=template)
    return map_batches(
        examples,
        format_fn,
        f"conv_id {dict(examples.dtypes)['conv_id']}, {_RESULT_SCHEMA}",
    )


def _segment_conversations(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Collect each side's sorted turns per conversation segment, keyed by ``stretch``.

    Each conversation starts as one segment, and oversized segments are split until none remain. A
    segment's ``path`` records its child index at each split, so path order matches turn order.
    """
    finalized = []
    turns = turns.withColumn("path", F.array().cast("array<int>"))
    while True:
        segments = SaltedGroups(turns, _SEGMENT_KEY, spread_by=["turn"])
        oversized = materialize(_find_oversized_segments(segments, segment_bytes))
        if oversized.isEmpty():
            break
        finalized.append(segments.join(oversized, "left_anti"))
        turns = materialize(_split_oversized_segments(segments, oversized))

    def collect_messages(side: str) -> Column:
        side_turn = F.when(F.col("side") == side, F.col("turn"))
        return F.sort_array(F.collect_set(side_turn))["said"].alias(side)

    segmented_turns = reduce(DataFrame.unionByName, finalized, turns)
    # Group by a struct: with separate keys, Spark would optimise away a constant path and then
    # shuffle again for the join.
    return segmented_turns.groupBy(F.struct(*_SEGMENT_KEY).alias("stretch")).agg(
        *map(collect_messages, _SIDES)
    )


def _find_oversized_segments(segments: SaltedGroups, segment_bytes: int) -> DataFrame:
    """Find oversized multi-turn segments and the number of split points to sample (``draws``)."""
    size = F.octet_length("turn.said.text") + _BYTES_PER_TURN
    turn_hash = F.xxhash64("turn")
    target_samples = _SPLIT_POINTS_PER_SEGMENT * F.sum(size) / segment_bytes
    num_samples = F.ceil(
        F.least(
            target_samples, _SPLIT_POINT_BYTES / F.avg(size), F.lit(_MAX_SPLIT_POINTS)
        )
    )
    is_oversized = (F.sum(size) > segment_bytes) & (F.min(turn_hash) < F.max(turn_hash))
    return segments.agg(F.when(is_oversized, num_samples).alias("draws")).filter(
        "draws IS NOT NULL"
    )


def _split_oversized_segments(
    segments: SaltedGroups, oversized: DataFrame
) -> DataFrame:
    """Split oversized segments at hash-sampled turns and return their turns with updated paths."""
    turn_hash = F.xxhash64("turn", "path")
    buckets = segments.join(oversized).groupBy(
        *_SEGMENT_KEY, F.pmod(turn_hash, "draws")
    )
    sampled = buckets.agg(
        F.min_by("turn", turn_hash).alias("splitter"), F.max("turn").alias("last")
    )
    # Always split off the last turn, so the segment shrinks even if only the first was sampled.
    split_points_agg = F.array_append(F.collect_list("splitter"), F.max("last")).alias(
        "splitters"
    )
    split_points = materialize(
        sampled.groupBy(*_SEGMENT_KEY)
        .agg(split_points_agg)
        .join(oversized, _SEGMENT_KEY)
    )
    child_index = F.size(
        F.filter("splitters", lambda split_point: split_point <= F.col("turn"))
    )
    path = F.array_append("path", child_index).alias("path")
    return segments.join(split_points).select("conv_id", "turn", "side", path)


def _find_common_prefixes(segments: DataFrame, trained_role: str) -> DataFrame:
    """Compute each segment's index and ``common`` prefix length, plus pair-level metadata."""
    turn_matches = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    stat_columns = {
        "agreeing": F.array_position(F.array_append(turn_matches, False), False) - 1
    }
    for side in _SIDES:
        position_from_end = F.nullifzero(
            F.array_position(F.reverse(F.col(side)["role"]), trained_role)
        )
        stat_columns |= {
            side: F.size(side),
            f"{side}_answer": F.size(side) - position_from_end,
        }
    segment_stats = segments.withColumns(
        {"conv_id": F.col("stretch.conv_id"), **stat_columns}
    )

    # The windows below operate on a few numbers per segment rather than the full turn arrays.
    pair_window = Window.partitionBy("conv_id")
    ordered_window = pair_window.orderBy("stretch")
    max_turns = F.greatest(*_SIDES)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    has_diverged = F.bool_or(F.col("agreeing") < max_turns).over(preceding_window)
    prefix_length = F.col("common")

    def any_in_pair(condition: Column) -> Column:
        return F.bool_or(condition.eqNullSafe(True)).over(pair_window)

    has_turns = [any_in_pair(F.col(side) > 0) for side in _SIDES]
    has_answer = [
        any_in_pair(F.col(f"{side}_answer") >= prefix_length) for side in _SIDES
    ]
    status = (
        F.when(~F.least(*has_turns), "unpaired")
        .when(~any_in_pair(prefix_length < max_turns), "identical")
        .when(~any_in_pair(prefix_length > 0), "no_prompt")
        .when(~F.least(*has_answer), "no_answer")
        .otherwise("ok")
    )
    return segment_stats.withColumn(
        "common", F.when(has_diverged, 0).otherwise(F.col("agreeing"))
    ).select(
        "stretch",
        prefix_length.cast("int"),
        (F.row_number().over(ordered_window) - 1).alias("segment"),
        status.alias("status"),
        F.sum(prefix_length).over(pair_window).alias("prompt_turns"),
    )


def _format_batch(
    batch: pa.RecordBatch, tokenizer: Tokenizer, template: ChatTemplate
) -> Iterator[dict]:
    block_bounds = get_run_bounds(
        mark_run_starts(
            lengths_to_bounds(batch["size"].to_numpy())[:-1] // _BLOCK_BYTES
        )
    )
    for start, end in pairwise(block_bounds):
        columns = {name: batch[name][start:end] for name in batch.column_names}
        for name in ("prompt", *_SIDES):
            turn_lists = [
                [(t["role"], t["text"]) for t in turns]
                for turns in columns[name].to_pylist()
            ]
            columns[name] = [template.render(turns) for turns in turn_lists]
            columns[f"{name}_ids"], columns[f"{name}_mask"] = _encode_turns(
                turn_lists, tokenizer, template
            )
        yield columns


def _encode_turns(
    turn_lists: Sequence[list[Turn]], tokenizer: Tokenizer, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the token ids and loss mask for each list of turns."""
    turns = list(chain.from_iterable(turn_lists))
    strings = [*(f"{role}\n" for role, _ in turns), *(text for _, text in turns), "\n"]
    encoded = tokenizer.encode(pa.array(strings), specials_as_text=True)
    first_unused_id = tokenizer.vocabulary_size
    start_id, end_id = template.marker_ids or (first_unused_id, first_unused_id + 1)
    fragment_lookup = pa.concat_arrays(
        [encoded, pa.array([[start_id], [end_id]], encoded.type)]
    )

    # Each turn is five indices into the lookup: start marker, header, text, end marker, newline.
    header_indices = np.arange(len(turns))
    newline_index = 2 * len(turns)
    layout = (
        newline_index + 1,
        header_indices,
        header_indices + len(turns),
        newline_index + 2,
        newline_index,
    )
    fragments = fragment_lookup.take(
        np.column_stack(np.broadcast_arrays(*layout)).ravel()
    )
    is_trained_role = np.array(
        [role == template.trained_role for role, _ in turns], bool
    )
    fragment_mask = np.outer(is_trained_role, [False, False, True, True, False]).ravel()

    lengths = fragments.value_lengths().to_numpy()
    bounds = lengths_to_bounds(lengths)[
        len(layout) * lengths_to_bounds([len(turn_list) for turn_list in turn_lists])
    ]
    ids = fragments.flatten()
    mask = np.repeat(fragment_mask, lengths)
    return pa.ListArray.from_arrays(bounds, ids), pa.ListArray.from_arrays(bounds, mask)
