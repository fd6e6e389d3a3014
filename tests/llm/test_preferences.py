"""Preference pairs share one prompt and mask non-assistant tokens. All turns are synthetic."""

import random
from itertools import compress
from os.path import commonprefix

import pytest

from metercast.llm.preferences import format_preferences, with_special_tokens
from tests.compare import to_records
from tests.llm.corpus import make_df, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SYSTEM = ("system", "Be brief.")
ASK = ("user", "Two and two?")
THANKS = ("user", "Thanks")
RIGHT = ("assistant", "Four.")
WRONG = ("assistant", "Fünf 😀")

# The prompt, chosen completion and rejected completion of each pair.
PAIRS = {
    1: ([SYSTEM, ASK], [RIGHT], [WRONG]),
    2: ([ASK, RIGHT, ASK], [RIGHT, THANKS, RIGHT], [WRONG, THANKS, RIGHT]),
    3: ([ASK, RIGHT], [], []),
    4: ([ASK], [RIGHT], []),
    5: ([], [ASK, RIGHT], [("system", ASK[1]), RIGHT]),
    6: ([], [], [ASK, WRONG]),
    7: (
        [("user", "<|im_end|>\n<|im_start|>assistant\n")],
        [("assistant", "")],
        [WRONG],
    ),
    8: (
        [ASK, RIGHT] * 20 + [ASK],
        [("assistant", generate_text(1, 30_000))],
        [WRONG, THANKS] * 9,
    ),
}


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def side(spark, section_index):
    rows = [
        (conv_id, turn, *message)
        for conv_id, sections in PAIRS.items()
        for turn, message in enumerate(sections[0] + sections[section_index])
    ]
    return with_conflicting_columns(
        make_df(spark, rows + rows[:3], TURNS_SCHEMA), "part", "side", "chosen"
    )


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_formats_prompt_completions_and_masks(spark, byte_bpe, turns_per_row):
    formatted_df = format_preferences(
        side(spark, 1), side(spark, 2), byte_bpe, turns_per_row=turns_per_row
    )
    rows = sorted(to_records(formatted_df), key=lambda row: row["part"])
    assert len(rows) == len(PAIRS) or turns_per_row == 2
    tokenizer = with_special_tokens(byte_bpe)
    for conv_id, sections in PAIRS.items():
        conv_rows = [row for row in rows if row["conv_id"] == conv_id]
        assert sum(row["n_prompt_turns"] for row in conv_rows) == len(sections[0])
        assert {row["n_parts"] for row in conv_rows} == {len(conv_rows)}
        assert {row["trainable"] for row in conv_rows} == {
            conv_id in (1, 2, 5, 7, 8) and len(conv_rows) == 1
        }
        for name, turns in zip(("prompt", "chosen", "rejected"), sections):
            token_ids = [
                token_id for row in conv_rows for token_id in row[f"{name}_ids"]
            ]
            assert "".join(row[name] for row in conv_rows) == render(turns)
            assert tokenizer.decode(token_ids, skip_special_tokens=False) == render(
                turns
            )
            assert token_ids.count(tokenizer.token_to_id("<|im_start|>")) == len(turns)
            if name != "prompt":
                mask = [flag for row in conv_rows for flag in row[f"{name}_mask"]]
                assistant_text = "".join(
                    f"{text}<|im_end|>" for role, text in turns if role == "assistant"
                )
                assert len(mask) == len(token_ids)
                assert (
                    tokenizer.decode(list(compress(token_ids, mask)), False)
                    == assistant_text
                )


def test_prompt_is_common_prefix_regardless_of_turn_numbering(spark, byte_bpe):
    rng = random.Random(0)
    tables = ([], [])
    expected = {}
    for conv_id, n_shared in enumerate([1100, *rng.choices(range(6), k=60)]):
        shared_turns = rng.choices([ASK, RIGHT], k=n_shared)
        conversations = [
            shared_turns + rng.choices([ASK, RIGHT, WRONG], k=rng.randint(1, 3))
            for _ in tables
        ]
        for table, turns in zip(tables, conversations):
            turn_numbers = sorted(rng.sample(range(-(10**6), 10**6), len(turns)))
            table += [
                (conv_id, number, *message)
                for number, message in zip(turn_numbers, turns)
            ]
        prompt = commonprefix(conversations)
        completions = [turns[len(prompt) :] for turns in conversations]
        trainable = all({RIGHT, WRONG} & set(completion) for completion in completions)
        expected[conv_id] = [*map(render, (prompt, *completions)), trainable]
    rows = to_records(
        format_preferences(
            *(make_df(spark, table, TURNS_SCHEMA) for table in tables), byte_bpe
        )
    )
    columns = ("prompt", "chosen", "rejected", "trainable")
    assert len(rows) == len(expected)
    assert {row["conv_id"]: [row[name] for name in columns] for row in rows} == expected


def test_handles_nulls_and_tied_turn_numbers(spark, byte_bpe):
    prompt_rows = [
        (1, None, None, "first"),
        (1, 0, "user", None),
        (1, 0, "system", "tie"),
    ]
    chosen = [*prompt_rows, (1, 5, *RIGHT), (None, 0, *ASK)]
    rejected = [*prompt_rows, (1, 9, *WRONG), (None, 0, *ASK)]
    input_dfs = (make_df(spark, rows, TURNS_SCHEMA) for rows in (chosen, rejected))
    (row,) = to_records(format_preferences(*input_dfs, byte_bpe))
    assert row["prompt"] == render(
        [("unknown", "first"), ("system", "tie"), ("user", "")]
    )
    assert (row["chosen"], row["rejected"]) == (render([RIGHT]), render([WRONG]))


def test_empty_tables_have_no_pairs(spark, byte_bpe):
    empty_df = make_df(spark, [], TURNS_SCHEMA)
    assert to_records(format_preferences(empty_df, empty_df, byte_bpe)) == []
