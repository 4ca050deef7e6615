"""Tests that chat logs resolve to the correct messages and that rendering round-trips. All turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from eventlake.llm.chat import (
    Template,
    audit,
    resolve_messages,
    format_conversations,
    parse_turns,
    find_multipart_conversations,
    turns_as_events,
)
from eventlake.runtime import create_small_df

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [*Template().controls, "\\", "<", "[", "|", "\n", "$1", "é", "🙂", "ok"]
INJECTION_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
ROLES = st.sampled_from(["user", "assistant"]) | INJECTION_TEXTS


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_resolve_messages_applies_deltas_edits_regenerations_and_deletions(spark):
    log = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "first try"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, "Good"),
        (1, 1, 0, 10, "delta", None, "!"),
        (1, 1, 0, 6, "delta", None, " day"),
        (1, 1, 0, 6, "delta", None, " day"),
        (1, 1, 0, 7, "delta", None, None),
        (1, 1, 0, 11, "delta", None, "!"),
        (1, 1, 0, 12, "rating", "user", "5 stars"),
        (1, 1, 0, 13, None, None, "unknown"),
        (1, 2, 0, 14, "message", "user", "withdrawn"),
        (1, 2, 0, 15, "delete", None, None),
        (1, 2, 0, 16, "delta", None, "too late"),
        (1, 3, 0, 17, "delete", "user", None),
        (1, 3, 0, 18, "edit", None, "restored"),
        (2, 0, 0, 1, "delta", None, " tied"),
        (2, 0, 0, 1, "message", "user", "both"),
        (None, None, None, None, "delta", None, "orphan"),
    ]
    conflicting_columns = dict.fromkeys(["part", "event", "restart"], F.lit("extra"))
    events = create_small_df(spark, log[::-1], EVENT_SCHEMA).withColumns(
        conflicting_columns
    )
    assert {
        (row.conv_id, row.turn): (row.role, row.text)
        for row in resolve_messages(events).collect()
    } == {
        (1, 0): ("user", "Hello"),
        (1, 1): ("assistant", "Good day!!"),
        (1, 3): ("user", "restored"),
        (2, 0): ("user", "both tied"),
        (None, None): ("", "orphan"),
    }


def test_template_delimits_turns_and_loss_mask_covers_only_assistant_text(spark):
    turns = create_small_df(
        spark,
        [(1, 0, "user", "🙂</s>"), (1, 1, "assistant", "a\\b [INST]")],
        TURN_SCHEMA,
    )
    [row] = format_conversations(turns_as_events(turns)).collect()
    user_turn = r"<|im_start|>user<|im_sep|>🙂<\/s><|im_end|>"
    assert (
        row.text == user_turn + r"<|im_start|>assistant<|im_sep|>a\\b [\INST]<|im_end|>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_mask] == [
        r"a\\b [\INST]"
    ]


@given(turns=st.lists(st.tuples(ROLES, INJECTION_TEXTS), min_size=20, max_size=40))
def test_rendering_prevents_turn_injection_and_round_trips(spark, turns):
    turns_df = create_small_df(
        spark, [(7, index, *turn) for index, turn in enumerate(turns)], TURN_SCHEMA
    )
    rendered = format_conversations(turns_as_events(turns_df), turns_per_part=6)
    parts = sorted(
        rendered.select(
            "part", "text", parse_turns(F.col("text")).alias("turns")
        ).collect()
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert max(len(part.turns) for part in parts) == 6
    full_text = "".join(part.text for part in parts)
    assert [full_text.count(token) for token in Template().controls] == [
        len(turns)
    ] * 3 + [0] * 5
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert audit(rendered).collect() == [
        (
            7,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
            len(full_text),
        )
    ]


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    long_text = "long " * 200_000
    rows = [
        *[(1, 1, "user", text) for text in "baa"],
        (1, None, None, None),
        (1, -5, "assistant", long_text),
    ]
    turns = create_small_df(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["seq", "kind", "message_id"], F.lit("extra"))
    )
    [row] = audit(format_conversations(turns_as_events(turns))).collect()
    assert row[1:5] == (
        5,
        sha256(f"\n\nassistant\n{long_text}\nuser\na\nuser\na\nuser\nb\n"),
        len(long_text),
        sha256(long_text),
    )
    assert audit(format_conversations(turns_as_events(turns.limit(0)))).isEmpty()


def test_formatting_shuffles_once_and_uses_no_python_udfs(spark, capsys):
    format_conversations(
        create_small_df(spark, [(1, 0, 0, 0, "message", "user", "hi")], EVENT_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)


def test_audit_hashes_single_and_multipart_conversations_identically(spark):
    turns_by_conv_id = {
        1: [0, 1, 2],
        2: [0, 127, 128],
        3: [None, 0, 1],
        4: [-1, 0, 2**62],
        5: [-3, -2, -1],
        None: [0, 1, 999],
    }
    rows = [
        (conv_id, turn, "assistant", text)
        for conv_id, turn_numbers in turns_by_conv_id.items()
        for turn, text in zip(turn_numbers, "cab")
    ]
    turns = create_small_df(spark, rows[::-1], TURN_SCHEMA)
    rendered = format_conversations(turns_as_events(turns))
    multipart = find_multipart_conversations(turns)
    assert {row.conv_id for row in multipart.collect()} == {2, 3, 4, None}
    expected = dict.fromkeys(
        turns_by_conv_id,
        (3, sha256("assistant\nc\nassistant\na\nassistant\nb\n"), 3, sha256("cab")),
    )
    for multipart_hint in (multipart, None):
        assert {
            row.conv_id: row[1:5]
            for row in audit(rendered, split=multipart_hint).collect()
        } == expected
    with pytest.raises(SparkRuntimeException, match="several parts"):
        audit(rendered, split=multipart.where("conv_id != 2")).collect()


def test_formatting_and_auditing_resolved_turns_shuffles_text_once(spark, capsys):
    turns = create_small_df(
        spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], TURN_SCHEMA
    )
    audit(
        format_conversations(turns_as_events(turns)),
        split=find_multipart_conversations(turns),
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_template_rejects_unescapable_control_tokens():
    with pytest.raises(ValueError):
        Template(turn_end="<<END")
