"""Parse the lines of many files, each with its own dialect, into numbered records and cells.

A quoted cell may contain newlines, so whether a line starts a record depends on every preceding
line. Spark's CSV reader handles this by reading each such file in a single task. This module
instead splits a file into chunks and parses each speculatively for both start states: outside a
quoted cell (0) and inside one (1). One summary row per chunk then resolves the actual state.

Multiline cells are recognized by syntax, never by length. A quoted cell continues past the end of
a line only if the next unpaired quote ends a cell. Otherwise the opening quote is treated as
unmatched, and the record ends with the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.sources.scratch import materialize

# A chunk holds up to 2**14 consecutive lines, regardless of their line numbers.
CHUNK_BITS = 14

# In these patterns, D is a placeholder for the delimiter and Q for the quote character; neither may
# be alphanumeric. A quote only opens a quoted cell at the start of a cell, and is literal mid-cell.
_QUOTED_TEXT_PATTERN = "(?:[^Q]++|QQ)*+"
_ENDS_IN_QUOTE_PATTERN = (
    rf"\A(?:(?:Q{_QUOTED_TEXT_PATTERN}Q|(?!Q))[^D]*+D)*+Q{_QUOTED_TEXT_PATTERN}\z"
)
_CLOSING_QUOTE_PATTERN = rf"\A{_QUOTED_TEXT_PATTERN}Q"
_VALID_CLOSING_QUOTE_PATTERN = rf"{_CLOSING_QUOTE_PATTERN}(?:D|\z)"
_CELL_PATTERN = f"((?:Q{_QUOTED_TEXT_PATTERN}Q)?[^D]*+)D"

_CHUNK_KEY = ["file_id", "chunk"]
_DIALECT_COLUMNS = ["field_delimiter", "quote_mark"]
_QUOTE_STATES = (0, 1)


def split_records(
    lines: DataFrame, dialects: DataFrame, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Return `file_id`, `record_no` (1-based), `first_line_no`, `record_text` and `cells`.

    `lines` must have `file_id`, `line_no` and `line_text`. Files without a dialect and empty lines
    outside quotes are skipped. The records are materialized for reuse.
    """
    lines_with_dialect = skew_aware_join(
        lines, dialects.select("file_id", *_DIALECT_COLUMNS), "file_id", "inner"
    )
    chunked = materialize(_compute_quote_transitions(lines_with_dialect, chunk_bits))
    chunk_states = materialize(
        _resolve_chunk_states(
            _propagate_line_states(
                chunked.join(_compute_chunk_lookahead(chunked), _CHUNK_KEY)
            )
        )
    )

    record_key = ["file_id", *_DIALECT_COLUMNS, "record_no"]
    numbered_lines = _propagate_line_states(
        chunked.join(chunk_states, _CHUNK_KEY)
    ).withColumns(
        {
            "record_no": F.col("record_offset")
            + _select_by_start_state("ends_so_far")
            + _select_by_start_state("after"),
            "is_whole": (_select_by_start_state("before") == 0)
            & (_select_by_start_state("after") == 0),
        }
    )
    single_line_records = numbered_lines.filter("is_whole AND line_text != ''").select(
        *record_key, "line_no", "line_text"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    multiline_records = (
        numbered_lines.filter("NOT is_whole")
        .groupBy(*record_key)
        .agg(F.min("line_no"), F.array_join(sorted_lines["line_text"], "\n"))
    )
    return materialize(single_line_records.union(multiline_records)).select(
        "file_id",
        "record_no",
        F.col("line_no").alias("first_line_no"),
        F.col("line_text").alias("record_text"),
        _split_cells(F.col("line_text")).alias("cells"),
    )


def _build_dialect_pattern(template: str) -> Column:
    escaped = F.lit(template.replace("D", r"\D").replace("Q", r"\Q"))
    return F.replace(
        F.replace(escaped, F.lit("D"), "field_delimiter"), F.lit("Q"), "quote_mark"
    )


def _split_cells(text: Column) -> Column:
    delimiter, quote = map(F.col, _DIALECT_COLUMNS)

    def unquote(cell: Column) -> Column:
        is_quoted = cell.startswith(quote) & cell.endswith(quote) & (cell != quote)
        inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
        return F.when(
            is_quoted, F.replace(inner, F.concat(quote, quote), quote)
        ).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(text, delimiter), _build_dialect_pattern(_CELL_PATTERN), 1
    )
    plain_cells = F.split(text, _build_dialect_pattern("D"))
    return F.when(text.contains(quote), F.transform(raw_cells, unquote)).otherwise(
        plain_cells
    )


def _propagate_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Run the quote state machine over rows that transition from state s to `from_<s>`.

    Adds `before_<s>` and `after_<s>`: the state before and after each row if the window starts in
    s. Each row preserves, toggles or forces the state, so the last forced state and the number of
    toggles since then determine the result.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("from_0")
    from_inside = F.col("from_1")
    toggle_count = F.col("swaps")
    last_forced = F.last(
        F.when(from_outside == from_inside, from_outside + toggle_count),
        ignorenulls=True,
    )
    state_columns = {}
    for start_state in _QUOTE_STATES:
        state_before = (
            (F.coalesce("forced", F.lit(start_state)) + toggle_count) % 2
        ).cast("int")
        state_columns[f"before_{start_state}"] = state_before
        state_columns[f"after_{start_state}"] = F.when(
            state_before == 0, from_outside
        ).otherwise(from_inside)
    return (
        transitions.withColumn(
            "swaps", F.count_if(from_outside > from_inside).over(preceding_rows)
        )
        .withColumn("forced", last_forced.over(preceding_rows))
        .withColumns(state_columns)
        .drop("swaps", "forced", "from_0", "from_1")
    )


def _compute_quote_transitions(lines: DataFrame, chunk_bits: int) -> DataFrame:
    """Assign the sorted lines to chunks, and compute each line's quote state transitions.

    `open_<s>` is true if a line that starts in state s ends inside a quoted cell. `closes_well` is
    true if the line's first unpaired quote would end a cell, and null if it has no unpaired quote.
    """
    text = F.col("line_text")
    quote = F.col("quote_mark")
    has_quotes = text.contains(quote)

    def matches(template: str, subject: Column = text) -> Column:
        """Match with `regexp_instr`, which unlike `rlike` only recompiles a changed pattern."""
        return F.regexp_instr(subject, _build_dialect_pattern(template)) == 1

    is_valid_closing_quote = F.when(
        matches(_CLOSING_QUOTE_PATTERN), matches(_VALID_CLOSING_QUOTE_PATTERN)
    )
    sort_columns = ["file_id", "line_no"]
    return (
        lines.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {
                "chunk": F.shiftright(F.monotonically_increasing_id(), chunk_bits),
                "is_filled": text != "",
                "open_0": has_quotes & matches(_ENDS_IN_QUOTE_PATTERN),
                "open_1": ~has_quotes
                | matches(_ENDS_IN_QUOTE_PATTERN, F.concat(quote, text)),
                "closes_well": F.when(has_quotes, is_valid_closing_quote),
            }
        )
    )


def _next_closing_quote_is_valid(partition_columns: list[str], order: str) -> Column:
    """Return `closes_well` from the next row that has an unpaired quote."""
    descending_window = Window.partitionBy(*partition_columns).orderBy(F.desc(order))
    later_rows = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return F.last("closes_well", ignorenulls=True).over(later_rows)


def _compute_chunk_lookahead(chunked: DataFrame) -> DataFrame:
    """Return `closes_later` per chunk: whether a quote left open at its end is validly closed."""
    first_quote_is_valid = F.min_by(
        "closes_well", F.when(F.isnotnull("closes_well"), F.col("line_no"))
    )
    closes_later = _next_closing_quote_is_valid(["file_id"], "chunk").eqNullSafe(True)
    chunk_summaries = chunked.groupBy(*_CHUNK_KEY).agg(
        first_quote_is_valid.alias("closes_well")
    )
    return chunk_summaries.select(*_CHUNK_KEY, closes_later.alias("closes_later"))


def _propagate_line_states(lines: DataFrame) -> DataFrame:
    """Compute each line's quote states and running count of completed records within its chunk."""
    can_continue = F.coalesce(
        _next_closing_quote_is_valid(_CHUNK_KEY, "line_no"), "closes_later"
    )
    transitions = lines.withColumn("may_run_on", can_continue).withColumns(
        {
            f"from_{s}": (F.col(f"open_{s}") & F.col("may_run_on")).cast("int")
            for s in _QUOTE_STATES
        }
    )
    window = Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_record_end = {
        s: F.col("is_filled") & (F.col(f"after_{s}") == 0) for s in _QUOTE_STATES
    }
    return _propagate_state(transitions, window).withColumns(
        {
            f"ends_so_far_{state}": F.count_if(condition).over(running_window)
            for state, condition in is_record_end.items()
        }
    )


def _select_by_start_state(name: str) -> Column:
    """Select `<name>_0` or `<name>_1` according to the chunk's actual start state."""
    return F.when(F.col("start") == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))


def _resolve_chunk_states(line_states: DataFrame) -> DataFrame:
    """Return each chunk's lookahead flag, actual `start` state and count of preceding records."""
    summaries = line_states.groupBy(*_CHUNK_KEY, "closes_later").agg(
        *(F.max_by(f"after_{s}", "line_no").alias(f"from_{s}") for s in _QUOTE_STATES),
        *(F.max(f"ends_so_far_{s}").alias(f"ends_{s}") for s in _QUOTE_STATES),
    )
    file_window = Window.partitionBy("file_id").orderBy("chunk")
    record_offset = F.sum(_select_by_start_state("ends")).over(
        file_window
    ) - _select_by_start_state("ends")
    return (
        _propagate_state(summaries, file_window)
        .withColumnRenamed("before_0", "start")
        .select(
            *_CHUNK_KEY, "closes_later", "start", record_offset.alias("record_offset")
        )
    )
