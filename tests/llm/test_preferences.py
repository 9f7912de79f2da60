"""Preference pair formatting tests. All chat turns are synthetic."""

import random

import pytest

from riskframe.llm.preferences import ChatTemplate, format_preferences
from tests.llm.builders import collect_by_id, generate_text, add_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("", ":", "$", "|", trained_role="a")


def make_turns_df(spark, conversations, step=1):
    rows = [
        (conv_id, step * turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def masked(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_is_rendered_once_as_prompt(spark):
    prefix = [("system", "Be kind."), ("user", "Hi 😀")]
    chosen = [*prefix, ("assistant", "Héllo"), ("user", "Bye"), ("assistant", "")]
    rejected = [*prefix, ("assistant", "No")]
    row = format_preferences(
        make_turns_df(spark, [chosen]), make_turns_df(spark, [rejected])
    ).first()
    assert (
        row.prompt
        == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
    )
    assert row.rejected == "<|im_start|>assistant\nNo<|im_end|>\n"
    assert (masked(row, "chosen"), masked(row, "rejected")) == (
        ["Héllo<|im_end|>", "<|im_end|>"],
        ["No<|im_end|>"],
    )
    assert (row.part, row.n_prompt_turns, row.usable) == (0, 2, True)


@pytest.mark.usefixtures("small_slices")
def test_skewed_random_pairs_match_python_reference(spark):
    rng = random.Random(1)

    def generate_turns(count):
        return [(rng.choice("ua"), rng.choice(["x", "é😀", ""])) for _ in range(count)]

    def render(turns):
        return "".join(f"{role}:{text}$|" for role, text in turns)

    prefixes = [
        generate_turns(600),
        *(generate_turns(rng.randint(0, 4)) for _ in range(200)),
    ]
    chosen, rejected = (
        [prefix + generate_turns(rng.randint(min_turns, 3)) for prefix in prefixes]
        for min_turns in (1, 0)
    )
    result_df = format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, rejected, step=10),
        MINIMAL_TEMPLATE,
        turns_per_part=50,
    )
    rows = sorted(result_df.collect(), key=lambda row: row.part)
    for conv_id, sides in enumerate(zip(chosen, rejected)):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_len = next(
            (i for i, (a, b) in enumerate(zip(*sides)) if a != b), min(map(len, sides))
        )
        responses = [
            [f"{text}$" for role, text in turns[prefix_len:] if role == "a"]
            for turns in sides
        ]
        assert {(row.n_prompt_turns, row.usable) for row in parts} == {
            (prefix_len, all(responses))
        }
        assert [(row.part, row.n_parts) for row in parts] == [
            (part, len(parts)) for part in range(len(parts))
        ]
        assert "".join(row.prompt for row in parts) == render(sides[0][:prefix_len])
        for side, turns, expected_responses in zip(
            ("chosen", "rejected"), sides, responses
        ):
            assert "".join(row[side] for row in parts) == render(turns[prefix_len:])
            assert [
                text for row in parts for text in masked(row, side)
            ] == expected_responses
    assert max(row.prompt.count("|") for row in rows) == 50


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    shared_rows = [(0, 0, None, None), (0, 0, None, None), (0, None, "u", "last")]
    shared_rows += [(1, 5, "u", "p"), (1, 5, "u", "q"), (3, 0, "u", long_text)]
    chosen_df = add_conflicting_columns(
        spark.createDataFrame(
            [*shared_rows, (2, 0, "a", "alone"), (None, 0, "a", "y")], TURN_SCHEMA
        )
    )
    rejected_df = spark.createDataFrame(
        [*shared_rows[::-1], (None, 0, "a", "n")], TURN_SCHEMA
    )
    actual = collect_by_id(
        format_preferences(chosen_df, rejected_df, MINIMAL_TEMPLATE), "conv_id"
    )
    summary = {
        conv_id: (row.n_prompt_turns, row.chosen, row.rejected, row.usable)
        for conv_id, row in actual.items()
    }
    assert summary == {
        0: (3, "", "", False),
        1: (2, "", "", False),
        2: (0, "a:alone$|", "", False),
        3: (1, "", "", False),
        None: (0, "a:y$|", "a:n$|", True),
    }
    assert (actual[0].prompt, actual[3].prompt) == (
        "unknown:$|unknown:$|u:last$|",
        f"u:{long_text}$|",
    )
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
