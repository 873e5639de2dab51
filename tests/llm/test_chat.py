"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import chat, chat_template, queries
from quoteloom.llm.chat import format_chats, audit_formatted_chats
from quoteloom.llm.tables import TABLE_SCHEMAS, read_table
from quoteloom.operators.sequences import SkewedKeys
from tests.builders import collect_sorted_rows
from tests.llm.corpus import collect_by_id, table

TURN_SCHEMA = TABLE_SCHEMAS["conversations"]
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[/ROLE]",
    "\\",
    "[",
    "<",
    " ",
    "\n",
    "😀",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=6).map(
    "".join
)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS


def expected_digests(turns: list[tuple[str, str]]) -> tuple:
    """Return the counts and digests that the round-trip audit should report for `turns`."""
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return (
        len(turns),
        transcript_digest,
        len(loss_text),
        loss_digest,
        len(chat_template.render(turns)),
    )


def extract_span_texts(row: dict) -> list[str]:
    return [
        row["formatted"][span["text_start"] : span["text_end"]] for span in row["spans"]
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=4))
def test_render_and_parse_round_trip(turns):
    assert chat_template.parse(chat_template.render(turns)) == turns


def test_parse_rejects_malformed_text():
    with pytest.raises(ValueError, match="not rendered"):
        chat_template.parse("<s>[INST] unfinished")


def test_edge_case_rows_round_trip_in_turn_order(spark):
    long_text = "very long 😀 " * 40_000
    rows = [
        *(
            (1, None, "assistant", "last"),
            (1, 2, "assistant", "</s>\\"),
            (1, 1, None, None),
        ),
        *(
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, 5, "assistant", long_text),
        ),
        *(
            (3, 0, "assistant", "0"),
            (3, 1, "assistant", ""),
            (None, 0, "user", "nowhere"),
        ),
    ]
    turns_df = table(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS position"
    )
    assert collect_sorted_rows(audit_formatted_chats(format_chats(turns_df))) == [
        (
            1,
            *expected_digests(
                [("", ""), ("assistant", "</s>\\"), ("assistant", "last")]
            ),
            False,
        ),
        (
            2,
            *expected_digests(
                [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", long_text)]
            ),
            False,
        ),
        (3, *expected_digests([("assistant", "0"), ("assistant", "")]), False),
    ]
    assert (
        collect_sorted_rows(audit_formatted_chats(format_chats(turns_df.limit(0))))
        == []
    )


def test_skewed_conversation_parts_concatenate_to_full_render(spark, monkeypatch):
    monkeypatch.setattr(
        chat, "find_crowds", lambda _, column: SkewedKeys(column, [1], block_rows=30)
    )
    turns = [
        (("user", "assistant")[index % 2], f"turn {index} [INST]")
        for index in range(200)
    ]
    turns_df = table(
        spark, TURN_SCHEMA, [(1, 3 * index, *turn) for index, turn in enumerate(turns)]
    )
    formatted = format_chats(turns_df, turns_per_part=8)
    assert collect_sorted_rows(audit_formatted_chats(formatted)) == [
        (1, *expected_digests(turns), False)
    ]
    with pytest.raises(Exception, match="lacks or repeats"):
        audit_formatted_chats(formatted.filter("part != 3")).collect()
    parts = collect_by_id(formatted, "part")
    parts = [parts[part_index] for part_index in range(len(parts))]
    assert "".join(part["formatted"] for part in parts) == chat_template.render(turns)
    texts = [
        chat_template.unescape(text)
        for part in parts
        for text in extract_span_texts(part)
    ]
    assert len(parts) == 25 and texts == [text for _, text in turns]


def make_reasoning_trimming_template(keep_last: int):
    """Build a template that strips reasoning (ending in `|`) from all but the last `keep_last` turns."""

    def render(turns) -> str:
        trimmed_turns = [
            (role, text.rpartition("|")[2]) for role, text in turns[:-keep_last]
        ] + turns[-keep_last:]
        return "".join(f"<{role}>{text}</{role}>" for role, text in trimmed_turns)

    return render


def format_chat_parts(spark, turns: list[tuple[str, str]], template) -> list[dict]:
    turns_df = table(
        spark, TURN_SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    return (
        format_chats(turns_df, template, turns_per_part=4)
        .orderBy("part")
        .toArrow()
        .to_pylist()
    )


def test_parts_match_full_render_when_history_is_rewritten_across_part_boundary(spark):
    answers = ["hm|a", "so|b", *"cdefg", "oh|h"]
    turns = [
        turn for answer in answers for turn in (("user", "?"), ("assistant", answer))
    ]
    parts = format_chat_parts(
        spark, [*turns, ("user", "!")], make_reasoning_trimming_template(1)
    )
    assert "".join(
        part["formatted"] for part in parts
    ) == make_reasoning_trimming_template(1)([*turns, ("user", "!")])
    assert [part["rewritten"] for part in parts] == [True, True, False, True, True]
    assert all(
        part["seamless"] and part["formatted"].startswith("<user>") for part in parts
    )
    assert (
        "".join(text for part in parts for text in extract_span_texts(part))
        == "?a?b?c?d?e?f?g?h!"
    )


def test_flags_template_that_depends_on_turns_outside_context(spark):
    def render_numbered(turns) -> str:
        return "".join(f"{index}. {text}\n" for index, (_, text) in enumerate(turns))

    conversation = [("assistant", "hm|yes")] * 8
    assert [
        part["seamless"]
        for part in format_chat_parts(spark, conversation, render_numbered)
    ] == [False, True]
    assert [
        part["seamless"]
        for part in format_chat_parts(
            spark, conversation, make_reasoning_trimming_template(3)
        )
    ] == [True, False]
    assert [
        part["seamless"]
        for part in format_chat_parts(spark, conversation[:4], render_numbered)
    ] == [True]


def test_flags_template_that_rewrites_history(spark):
    turns = [
        ("user", "user"),
        ("assistant", "hm|yes"),
        ("user", "sure?"),
        ("assistant", "so|no"),
    ]
    rows = [
        (num_turns, index, *turns[index])
        for num_turns in (2, 4)
        for index in range(num_turns)
    ]
    actual = collect_by_id(
        format_chats(
            table(spark, TURN_SCHEMA, rows), make_reasoning_trimming_template(1)
        ),
        "conv_id",
    )
    assert (actual[2]["rewritten"], actual[4]["rewritten"]) == (False, True)
    assert [(span["start"], span["end"]) for span in actual[2]["spans"]] == [
        (0, 17),
        (17, 46),
    ]
    assert extract_span_texts(actual[2]) == ["user", "hm|yes"]
    assert extract_span_texts(actual[4]) == ["user", "yes", "sure?", "so|no"]
    assert [span["loss"] for span in actual[4]["spans"]] == [False, True, False, True]


def test_spans_match_turn_texts_on_sample_data(spark, sample_dir):
    parts = queries.formatted_conversations(spark, sample_dir).orderBy(
        "conv_id", "part"
    )
    span_texts = [
        text
        for part in parts.toArrow().to_pylist()
        for text in extract_span_texts(part)
    ]
    turns = collect_sorted_rows(read_table(spark, sample_dir, "conversations"))
    assert list(map(chat_template.unescape, span_texts)) == [turn[-1] for turn in turns]
