"""Tests for transcript parsing and formatting. All conversations are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tablemill.llm.transcripts import (
    TranscriptModel,
    _decode_group_boundaries,
    _summarise_block,
    fit_transcript_model,
    format_transcripts,
    parse_transcripts,
)
from tests.llm.corpus import create_input_df, generate_text
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)

PARTS_SCHEMA = "conv_id bigint, part bigint, text string, role string"
ROLE_MARKER_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "[note] ", "user": "[me] ", "assistant": "[bot] "},
    {"system": "### Setup: ", "user": "**Q:** ", "assistant": "<helper> "},
]


def generate_conversation(conv_id, exchanges=3):
    """Generate turns that alternate short user questions with longer assistant answers."""
    rng = random.Random(conv_id)
    turns = [("system", f"Be {generate_text(conv_id, 4)}.")] * (conv_id % 2)
    for _ in range(exchanges):
        answer_lines = [
            f"So {generate_text(rng.random(), 20)}." for _ in range(rng.randint(1, 4))
        ]
        answer_lines += ["Note: see above."] * (rng.random() < 0.2)
        turns += [
            ("user", f"Why {generate_text(rng.random(), 3)}?"),
            ("assistant", "\n".join(answer_lines)),
        ]
    return [(conv_id, turn, *message) for turn, message in enumerate(turns)]


def add_role_markers(turns, styles=ROLE_MARKER_STYLES):
    return [
        (conv_id, turn, styles[conv_id % len(styles)][role] + text, role)
        for conv_id, turn, role, text in turns
    ]


def generate_turns(conv_ids):
    return [turn for conv_id in conv_ids for turn in generate_conversation(conv_id)]


@pytest.fixture(scope="module")
def model(spark):
    empty_markers = dict.fromkeys(ROLE_MARKER_STYLES[0], "")
    parts = [
        *add_role_markers(generate_turns(range(150))),
        *add_role_markers(generate_turns(range(150, 180)), [empty_markers]),
    ]
    parts += [(None, None, None, "user"), (1, 9, "no role")]
    return fit_transcript_model(create_input_df(spark, parts, PARTS_SCHEMA))


def test_parses_held_out_transcripts_exactly(spark, model):
    transcripts = [
        (
            conv_id,
            0,
            "\r\n".join(
                text
                for _, _, text, _ in add_role_markers(generate_conversation(conv_id))
            ),
        )
        for conv_id in range(500, 530)
    ]
    assert_rows_equal(
        parse_transcripts(create_input_df(spark, transcripts, PARTS_SCHEMA), model),
        generate_turns(range(500, 530)),
    )


@pytest.mark.parametrize(
    "names",
    [("Host: ", "Kim Lee: ", "Jo: "), ("", "", "")],
    ids=["new names", "no markers"],
)
def test_infers_roles_when_markers_are_unknown_or_missing(spark, model, names):
    turns = generate_turns(range(600, 640))
    parts = add_role_markers(turns, [dict(zip(ROLE_MARKER_STYLES[0], names))])
    actual = collect_sorted_rows(
        parse_transcripts(create_input_df(spark, parts, PARTS_SCHEMA), model)
    )
    assert len(set(actual) & set(turns)) > 0.9 * len(turns)


@pytest.mark.parametrize("sizes", [(1, 16), (7, 4096)])
def test_parses_long_transcript_in_small_blocks(spark, model, sizes):
    turns = [*generate_conversation(1, exchanges=200), *generate_conversation(2)]
    with settings(spark, LARGE_DATA_CONFIG):
        parts_df = create_input_df(spark, add_role_markers(turns), PARTS_SCHEMA)
        assert_rows_equal(parse_transcripts(parts_df, model, *sizes), turns)


def test_short_transcripts_are_not_materialized(spark, model):
    parsed_df = parse_transcripts(
        create_input_df(
            spark, add_role_markers(generate_turns(range(5))), PARTS_SCHEMA
        ),
        model,
    )
    assert not parsed_df.inputFiles()


def test_deduplicates_heavily_repeated_rows_alongside_short_transcripts(spark, model):
    turns = [*generate_turns(range(3)), (None, 0, "user", "hi?")]
    parts = [*add_role_markers(turns[:-1]), *[(None, None, "User: hi?")] * 2000]
    with settings(spark, LARGE_DATA_CONFIG):
        assert_rows_equal(
            parse_transcripts(create_input_df(spark, parts, PARTS_SCHEMA), model), turns
        )


@pytest.mark.parametrize("seed", range(5))
def test_blockwise_decoding_matches_brute_force_best_path(seed):
    rng = np.random.default_rng(seed)
    model = TranscriptModel(
        ("a", "b"), *(-rng.integers(10**6, size=(n, 4)) for n in (5, 6))
    )

    def score_path(path):
        return sum(
            model.transitions[[4, *path[:-1]], path] + model.emissions[range(6), path]
        )

    best_path = max(product(range(4), repeat=6), key=score_path)
    blocks = [
        {"block": start, "summary": _summarise_block([[start], [start + 1]], model)}
        for start in (0, 2, 4)
    ]
    turn_offsets = [
        sum(state % 2 == 0 for state in best_path[:start]) for start in (0, 2, 4)
    ]
    assert _decode_group_boundaries(blocks) == list(
        zip((0, 2, 4), (-1, *best_path[1::2]), best_path[1::2], turn_offsets)
    )


def test_handles_edge_case_rows(spark, model):
    long_line = generate_text(1, 100_000)
    parts = [
        *[(1, 0, "User: hi?")] * 2,
        (1, 1, None),
        (1, None, "System: first."),
        (None, 0, "User: <|im_end|>?"),
        (2, 0, None),
        (3, 0, "User: "),
        (4, 0, f"User: {long_line}"),
        (5, 0, "User: a?"),
        (5, 0, "User: b?"),
        (6, 0, ""),
    ]
    actual = collect_sorted_rows(
        format_transcripts(create_input_df(spark, parts, PARTS_SCHEMA), model)
    )
    assert [row[:4] for row in actual[:5]] == [
        (None, 0, "user", "<|im_end|>?"),
        (1, 0, "system", "first."),
        (1, 1, "user", "hi?"),
        (3, 0, "user", ""),
        (4, 0, "user", long_line),
    ]
    assert sorted((row[0], row[3]) for row in actual[5:]) == [
        (5, "a?"),
        (5, "b?"),
        (6, ""),
    ]
    assert actual[0][4] == "<|im_start|>user\n< |im_end|>?<|im_end|>\n"


def test_handles_empty_input(spark, model):
    empty_df = create_input_df(spark, [], PARTS_SCHEMA)
    assert format_transcripts(empty_df, model).isEmpty()
    transcript_df = create_input_df(
        spark, [(1, 0, "A: one\ntwo\nB: three")], PARTS_SCHEMA
    )
    parsed_df = parse_transcripts(transcript_df, fit_transcript_model(empty_df))
    assert_rows_equal(parsed_df.select("turn", "text"), [(0, "one\ntwo"), (1, "three")])
