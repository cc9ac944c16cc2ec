import re
from itertools import groupby

import pytest

from hemarisk.cluster import create_small_df
from hemarisk.llm import jobs
from hemarisk.llm.chat import ChatTemplate, rotate_perspectives
from tests.llm.support import get_physical_plan, read_table_rows, with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("S:", "A:", "U(", "):", "$", "|")

# The chat turns in this file are synthetic test data.
MEETING_TURNS = [
    (1, 3, "ann", "Bye \U0001f600"),
    (1, 0, "system", "Be brief"),
    (1, 1, "ann", "Hi"),
    (1, 2, "bo b", "A:fake$"),
    (1, 4, "cy", None),
]


def collect_rotated_perspectives(spark, turns, **options):
    df = with_clashing_columns(create_small_df(spark, turns, SCHEMA))
    return rotate_perspectives(df, template=SIMPLE_TEMPLATE, **options).collect()


def get_loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    rows = {
        row.participant: row
        for row in collect_rotated_perspectives(spark, MEETING_TURNS)
    }
    assert (
        rows["ann"].text
        == "S:Be brief$|A:Hi$|U(bo b):A:fake$$|A:Bye \U0001f600$|U(cy):$|"
    )
    assert rows["ann"].turn_mask == [False, True, False, True, False]
    loss_texts = {name: get_loss_span_texts(row) for name, row in rows.items()}
    assert loss_texts == {
        "ann": ["Hi$", "Bye \U0001f600$"],
        "bo b": ["A:fake$$"],
        "cy": ["$"],
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, 1, "b", "x"),
        (None, 1, "a", "y"),
        (None, 1, "a", "y"),
        (None, None, None, "z"),
    ]
    rows = collect_rotated_perspectives(spark, [*turns, (2, 0, "system", "alone")])
    assert {
        (row.conv_id, row.participant): (row.text, get_loss_span_texts(row))
        for row in rows
    } == {
        (None, "a"): ("U(unknown):z$|A:y$|A:y$|U(b):x$|", ["y$", "y$"]),
        (None, "b"): ("U(unknown):z$|U(a):y$|U(a):y$|A:x$|", ["x$"]),
        (2, None): ("S:alone$|", []),
    }
    assert collect_rotated_perspectives(spark, []) == []


def test_long_conversation_is_not_split_and_escaped_names_do_not_collide(spark):
    names = ["a b", "a_b", "a\nb", "a\\nb"]
    turns = [
        (1, i, name, "x" * 300_000) for i, name in enumerate(["system", "z", *names])
    ]
    rows = {row.participant: row for row in collect_rotated_perspectives(spark, turns)}
    assert len(rows) == 5 and {(row.part, row.n_turns) for row in rows.values()} == {
        (0, 6)
    }
    assert re.findall(r"U\((.*?)\)", rows["z"].text) == [
        "a b",
        "a_b",
        r"a\nb",
        r"a\\nb",
    ]


def test_job_avoids_python_udfs_and_matches_reference_rendering(spark, corpus_dir):
    result = jobs.chat_perspectives(spark, corpus_dir)
    plan = get_physical_plan(result)
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and plan.count("hashpartitioning") == 1
    )
    expected = {}
    turns = sorted(
        tuple(turn.values()) for turn in read_table_rows(corpus_dir, "conversations")
    )
    for conv_id, group in groupby(turns, key=lambda turn: turn[0]):
        messages = [turn[2:] for turn in group]
        for name in {role for role, _ in messages} - {"system"}:
            headers = {role: f"user name={role}" for role, _ in messages}
            headers |= {name: "assistant", "system": "system"}
            text = "".join(
                f"<|im_start|>{headers[role]}\n{text}<|im_end|>\n"
                for role, text in messages
            )
            loss_texts = [
                f"{text}<|im_end|>" for role, text in messages if role == name
            ]
            expected[conv_id, name] = (text, loss_texts)
    assert {
        (r.conv_id, r.participant): (r.text, get_loss_span_texts(r))
        for r in result.collect()
    } == expected
