"""Parse raw chat transcripts into canonical turns with a hidden Markov model.

Each line has a hidden state: a role, and whether the line starts a turn or continues one. The
observed features are its speaker marker, if any, its length, and its first and last characters.
Viterbi decoding combines these with the speaker transition probabilities, so it also infers roles
for personal names and unknown markers, and ignores text that only resembles a marker.

Short transcripts are decoded in one pass, and long ones in blocks of lines. Each block is reduced
to a matrix of best scores from every entry state to every exit state. Combining these small
matrices, hierarchically if there are many, determines the states at the block boundaries, and each
block then decodes its own segment of the path. The result is an exact Viterbi path, and no task
holds more than a fixed number of lines or blocks.

Transcript tables have the columns `conv_id`, `part` and `text`. A conversation may be one row, or
be split at line boundaries into any number of rows, which are read in `part` order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.batches import make_row_udf, indices_within_runs, find_run_bounds
from tablemill.llm.frames import left_join_results, materialize_and_cleanup
from tablemill.operators.ordering import with_lag_and_lead, with_row_numbers
from tablemill.sources import scratch

ROLES = ("system", "user", "assistant")

# A name of up to two words as in "User:", "### Response:", "**Ann Lee:**", "[bot]" or "<human>".
_SPEAKER_PATTERN = r"\p{L}[\p{L}\p{N}_]{0,23}(?: [\p{L}\p{N}]{1,12})?"
_MARKER_PATTERN = rf"^(?:#{{1,4}} )?(?:\*\*{_SPEAKER_PATTERN}:\*\*|{_SPEAKER_PATTERN}:|\[{_SPEAKER_PATTERN}\]|<{_SPEAKER_PATTERN}>)(?: |\z)"

# Speaker names are hashed to keep the model size fixed. Bucket 0 is for lines without a marker.
_MARKER_BUCKETS = 1 << 12
_LENGTH_BUCKETS = 8
_LINE_START_PATTERNS = (r"^\p{Lu}", r"^\p{Ll}", r"^[\s\p{N}*-]")
_LINE_END_CHARS = ("?", ".", ":")
_FEATURE_CARDINALITIES = (
    _MARKER_BUCKETS,
    _LENGTH_BUCKETS,
    len(_LINE_START_PATTERNS) + 1,
    len(_LINE_END_CHARS) + 1,
)

_PART_KEY = ["conv_id", "part", "version"]
_TURNS_TYPE = "array<struct<turn bigint, role string, text string>>"

# The start state is the last row of every transition and step matrix.
_START_STATE = -1

# Log probabilities are stored as integer thousandths, so sums are exact in any order.
_LOG_PROB_SCALE = 1000
_IMPOSSIBLE_LOG_PROB = -(10**9)


class TranscriptModel(NamedTuple):
    """HMM parameters. State 2r starts a turn of role r, and state 2r + 1 continues it.

    The last row of `transitions` is for the start state. `emissions` has a row for each value of
    each feature, and a column for each state.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray


def fit_transcript_model(
    turns: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the model on labelled transcripts in which each part is one turn with a known `role`.

    Parts with any other role or a null text are skipped, and duplicate rows count once. With no
    training rows, the model still treats a marker as the start of a turn.
    """
    with scratch.scope(turns.sparkSession):
        transition_counts, emission_counts = _count_states(turns, roles)
    return TranscriptModel(
        tuple(roles),
        _estimate_transitions(transition_counts),
        _estimate_emissions(emission_counts),
    )


def _count_states(
    turns: DataFrame, roles: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition and emission count matrices."""
    labelled_turns = turns.filter(F.col("role").isin(*roles))
    state = 2 * (F.array_position(F.lit(list(roles)), F.col("role")) - 1) + F.signum(
        "index"
    )
    observations = _extract_line_features(
        _select_parts(labelled_turns, "role")
    ).withColumn("state", state.cast("int"))
    lines = materialize_and_cleanup(
        observations.select(*_PART_KEY, "index", "state", "features").distinct()
    )
    lagged = with_lag_and_lead(
        lines.drop("features"), _PART_KEY[:1], [*_PART_KEY[1:], "index"], ["state"]
    )

    num_states = 2 * len(roles)
    transition_counts = np.zeros((num_states + 1, num_states))
    previous_state = F.coalesce("previous.state", F.lit(num_states))
    for source, target, count in (
        lagged.groupBy(previous_state, "state").count().collect()
    ):
        transition_counts[source, target] = count
    emission_counts = np.zeros((sum(_FEATURE_CARDINALITIES), num_states))
    features = lines.select(F.explode("features").alias("value"), "state")
    for value, target, count in features.groupBy("value", "state").count().collect():
        emission_counts[value, target] = count
    return transition_counts, emission_counts


def parse_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel,
    block_lines: int = 256,
    fan_in: int = 4096,
) -> DataFrame:
    """Return one row per turn: `conv_id`, zero-based `turn`, `role`, and `text` without its marker.

    A null text has no lines and an empty text has one. Rows are deduplicated on all three input
    columns; other ties in `part` are broken deterministically, and nulls sort first. A null
    `conv_id` is treated as a regular key, and extra columns are ignored. `block_lines` and
    `fan_in`, the number of blocks combined at once, only affect the execution plan.
    """
    if block_lines < 1 or fan_in < 2:
        raise ValueError("block_lines must be at least 1, and fan_in at least 2")
    parts = transcripts.dropna(subset="text").select("conv_id", "part", "text")
    line_count = F.sum(F.regexp_count("text", F.lit("\n")) + 1).alias("lines")
    long_transcripts = materialize_and_cleanup(
        parts.groupBy("conv_id").agg(line_count).filter(F.col("lines") > block_lines)
    )
    if long_transcripts.isEmpty():
        return _decode_single_block(parts, model)
    parts_with_counts = left_join_results(
        parts, long_transcripts, {"conv_id": F.col("conv_id")}
    )
    return _decode_single_block(parts_with_counts.filter("lines IS NULL"), model).union(
        _decode_in_blocks(
            parts_with_counts.filter("lines IS NOT NULL"), model, block_lines, fan_in
        )
    )


def _decode_single_block(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Decode transcripts that fit in one block. The text is shuffled once and not materialized."""
    line = F.struct(*_PART_KEY[1:], "index", "features", "marker_length", "line")
    decode_udf = make_row_udf(partial(_decode_block_turns, model=model), _TURNS_TYPE)
    return (
        _extract_line_features(_select_parts(transcripts.repartition("conv_id")))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set(line)).alias("lines"))
        .select("conv_id", F.inline(decode_udf("lines")))
    )


def _decode_in_blocks(
    transcripts: DataFrame, model: TranscriptModel, block_lines: int, fan_in: int
) -> DataFrame:
    """Decode transcripts of any length into turns, block by block."""
    blocks = with_row_numbers(
        materialize_and_cleanup(_build_line_blocks(transcripts, block_lines)),
        ["serial"],
        "block",
    )
    summarise_udf = make_row_udf(partial(_summarise_block, model=model), "binary")
    summaries = blocks.select(
        "conv_id", "block", summarise_udf("lines.features").alias("summary")
    )
    decode_udf = make_row_udf(partial(_decode_block_turns, model=model), _TURNS_TYPE)
    turn_fragments = blocks.join(
        _compute_boundary_states(summaries, fan_in, fan_in), "block"
    ).select(
        "conv_id", "block", F.inline(decode_udf("lines", "entry", "exit", "turns"))
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "text")))["text"], "\n"
    )
    return turn_fragments.groupBy("conv_id", "turn", "role").agg(text.alias("text"))


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as ChatML, with null as empty. Escapes `<|` as `< |` to prevent token injection."""
    escaped_text = F.replace(text, F.lit("<|"), F.lit("< |"))
    return F.concat_ws(
        "",
        F.lit("<|im_start|>"),
        role,
        F.lit("\n"),
        escaped_text,
        F.lit("<|im_end|>\n"),
    )


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse transcripts into turns and add a `rendered` column using `render_turn`."""
    turns = parse_transcripts(transcripts, model)
    return turns.withColumn("rendered", render_turn(F.col("role"), F.col("text")))


def _select_parts(transcripts: DataFrame, *extra_columns: str) -> DataFrame:
    version = F.xxhash64("text", *extra_columns).alias("version")
    return transcripts.dropna(subset="text").select(
        "conv_id", "part", version, "text", *extra_columns
    )


def _build_line_blocks(transcripts: DataFrame, block_lines: int) -> DataFrame:
    """Build blocks of `lines` ordered by `serial`. Deduplicates first to avoid range partition skew."""
    lines = (
        _extract_line_features(
            _select_parts(transcripts).distinct().repartitionByRange(*_PART_KEY)
        )
        .sortWithinPartitions(*_PART_KEY, "index")
        .select("conv_id", F.struct("features", "marker_length", "line").alias("line"))
    )
    schema = lines.selectExpr("conv_id", "array(line) AS lines").schema
    blocks = lines.mapInArrow(partial(_split_into_blocks, size=block_lines), schema)
    return blocks.withColumn("serial", F.monotonically_increasing_id())


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split lines into blocks of at most `size` lines that never span transcripts or batches."""
    for batch in batches:
        ids = (
            batch["conv_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        bounds = find_run_bounds(
            ids, indices_within_runs(np.diff(find_run_bounds(ids))) // size
        )
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(bounds[:-1]),
                "lines": pa.ListArray.from_arrays(
                    bounds.astype(np.int32), batch["line"]
                ),
            }
        )


def _extract_line_features(parts: DataFrame) -> DataFrame:
    """Explode parts into `line`, its `index` in the part, and `features` (emission row indices)."""
    marker = F.regexp_extract("line", _MARKER_PATTERN, 0)
    speaker = F.lower(F.regexp_extract("marker", _SPEAKER_PATTERN, 0))
    body = F.col("body")
    values = [
        F.when(
            F.col("marker") != "", 1 + F.pmod(F.hash(speaker), _MARKER_BUCKETS - 1)
        ).otherwise(0),
        F.least(F.ceil(F.log(3.0, F.length(body) + 1)), F.lit(_LENGTH_BUCKETS - 1)),
        F.array_position(F.array(*map(body.rlike, _LINE_START_PATTERNS)), True),
        F.array_position(F.array(*map(body.endswith, _LINE_END_CHARS)), True),
    ]
    offsets = np.cumsum([0, *_FEATURE_CARDINALITIES]).tolist()
    features = F.array(*(value + offset for value, offset in zip(values, offsets)))
    lines = F.split(F.make_valid_utf8("text"), r"\r?\n")
    return (
        parts.select("*", F.posexplode(lines).alias("index", "line"))
        .withColumn("marker", marker)
        .withColumn("marker_length", F.length("marker"))
        .withColumn("body", F.substr("line", F.col("marker_length") + 1))
        .withColumn("features", features.cast("array<int>"))
        .drop("text", "marker", "body")
    )


def _to_scaled_log_probs(probs: np.ndarray) -> np.ndarray:
    scaled = _LOG_PROB_SCALE * np.log(probs, where=probs > 0, out=np.zeros_like(probs))
    return np.where(probs > 0, np.round(scaled), _IMPOSSIBLE_LOG_PROB).astype(np.int64)


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate transition scores. Any state may start a turn, but a continuation keeps the role."""
    source, target = np.indices(counts.shape)
    smoothed = (counts + 0.5) * ((target % 2 == 0) | (source // 2 == target // 2))
    return _to_scaled_log_probs(smoothed / smoothed.sum(axis=1, keepdims=True))


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    marker_counts, *other_counts = np.split(
        counts, np.cumsum(_FEATURE_CARDINALITIES)[:-1]
    )
    is_turn_start = np.arange(counts.shape[1]) % 2 == 0
    # Witten-Bell smoothing: a state's weight for unseen names is its number of distinct seen names.
    unseen_weight = np.count_nonzero(marker_counts[1:], axis=0) + np.where(
        is_turn_start, 1, 0.01
    )
    prior = np.vstack(
        [
            np.where(is_turn_start, 0.01, 1),
            np.ones_like(marker_counts[1:]) * unseen_weight,
        ]
    )
    prior[1:] /= _MARKER_BUCKETS - 1
    smoothed = [marker_counts + prior, *(feature + 1 for feature in other_counts)]
    return _to_scaled_log_probs(
        np.vstack([feature / feature.sum(axis=0) for feature in smoothed])
    )


def _compute_boundary_states(summaries: DataFrame, span: int, fan_in: int) -> DataFrame:
    """Return each `block` with its best-path `entry` and `exit` states and preceding `turns` count.

    Blocks are grouped into ranges of `span` block numbers. Groups that do not cover a whole
    transcript are merged into coarser summaries, whose boundary states are computed recursively.
    """
    members = F.sort_array(F.collect_list(F.struct("block", "summary")))
    groups = materialize_and_cleanup(
        summaries.groupBy("conv_id", F.floor(F.col("block") / float(span)))
        .agg(F.min("block").alias("block"), members.alias("members"))
        .select("conv_id", "block", "members")
    )
    split_transcripts = materialize_and_cleanup(
        groups.groupBy("conv_id").count().filter("count > 1")
    )
    boundaries_udf = make_row_udf(
        _decode_group_boundaries,
        "array<struct<block bigint, entry int, exit int, turns bigint>>",
    )
    if split_transcripts.isEmpty():
        return groups.select(F.inline(boundaries_udf("members")))
    partial_groups = left_join_results(
        groups, split_transcripts, {"conv_id": F.col("conv_id")}
    ).filter("count > 1")
    group_summaries = partial_groups.withColumn(
        "summary", make_row_udf(_merge_block_summaries, "binary")("members")
    )
    groups_with_boundaries = groups.join(
        _compute_boundary_states(group_summaries, span * fan_in, fan_in),
        "block",
        "left",
    )
    return groups_with_boundaries.select(
        F.inline(boundaries_udf("members", "entry", "exit", "turns"))
    )


def _viterbi(steps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Combine consecutive steps into one, and return it with the backpointers.

    A step is a line or a block. It holds two matrices indexed by entry and exit state: the best
    score, and the number of turns that start on that path.
    """
    (scores, turn_counts), backpointers = steps[0], []
    entries, exits = np.indices(scores.shape, sparse=True)
    for step_scores, step_turn_counts in steps[1:]:
        candidate_scores = scores[:, :, None] + step_scores[:-1]
        backpointers.append(best_prev := candidate_scores.argmax(axis=1))
        scores = candidate_scores.max(axis=1)
        turn_counts = (
            turn_counts[entries, best_prev] + step_turn_counts[best_prev, exits]
        )
    return np.stack([scores, turn_counts]), backpointers


def _decode_best_path(steps: np.ndarray, entry: int, last: int | None) -> list[int]:
    """Return the state after each step, ending in `last`, or the best-scoring state if it is None."""
    (scores, _), backpointers = _viterbi(steps)
    path = [int(scores[entry].argmax()) if last is None else last]
    for backpointer in reversed(backpointers):
        path.append(int(backpointer[entry, path[-1]]))
    return path[::-1]


def _build_line_steps(features: list[list[int]], model: TranscriptModel) -> np.ndarray:
    steps = np.zeros((len(features), 2, *model.transitions.shape), np.int64)
    steps[:, 0] = model.transitions + model.emissions[features].sum(axis=1)[:, None]
    steps[:, 1, :, ::2] = 1
    return steps


def _load_block_steps(blocks: list[dict]) -> np.ndarray:
    summaries = np.frombuffer(b"".join(block["summary"] for block in blocks), np.int64)
    num_states = math.isqrt(len(summaries) // (2 * len(blocks)))
    return summaries.reshape(len(blocks), 2, num_states + 1, num_states)


def _summarise_block(features: list[list[int]], model: TranscriptModel) -> bytes:
    return _viterbi(_build_line_steps(features, model))[0].tobytes()


def _merge_block_summaries(blocks: list[dict]) -> bytes:
    return _viterbi(_load_block_steps(blocks))[0].tobytes()


def _decode_group_boundaries(
    blocks: list[dict],
    entry: int | None = None,
    last: int | None = None,
    turns: int | None = None,
) -> list[tuple[int, int, int, int]]:
    """Decode each block's boundary states. The optional arguments are None for a whole transcript."""
    steps = _load_block_steps(blocks)
    entry = _START_STATE if entry is None else entry
    exits = _decode_best_path(steps, entry, last)
    entries = [entry, *exits[:-1]]
    turn_counts = steps[np.arange(len(blocks)), 1, entries, exits]
    turn_offsets = ((turns or 0) + np.cumsum(turn_counts) - turn_counts).tolist()
    return list(zip((block["block"] for block in blocks), entries, exits, turn_offsets))


def _decode_block_turns(
    lines: list[dict],
    entry: int = _START_STATE,
    last: int | None = None,
    turns: int = 0,
    *,
    model: TranscriptModel,
) -> list[tuple[int, str, str]]:
    """Decode a block into one (turn, role, text) fragment for each turn it overlaps."""
    path = _decode_best_path(
        _build_line_steps([line["features"] for line in lines], model), entry, last
    )
    lines_by_turn: dict[tuple[int, str], list[str]] = {}
    for line, state in zip(lines, path):
        role_index, is_continuation = divmod(state, 2)
        turns += not is_continuation
        text = (
            line["line"] if is_continuation else line["line"][line["marker_length"] :]
        )
        lines_by_turn.setdefault((turns - 1, model.roles[role_index]), []).append(text)
    return [(*turn_key, "\n".join(texts)) for turn_key, texts in lines_by_turn.items()]
