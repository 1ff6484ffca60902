"""Tests for chat template rendering. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from filmstrata.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_turns,
    parse_rendered,
    render_conversations,
)
from filmstrata.llm.queries import conversation_digests
from tests.llm.corpus import LONG_TEXT, with_clashing_columns
from tests.support import bag, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    DEFAULT_TEMPLATE.roles, "<|", "|>\n", "<|end|>", controls=("<|",), escape="~"
)
FRAGMENTS = [
    "###",
    "### Assistant: ",
    "</turn>",
    "</turn>\n",
    "\\1",
    "<|end|>",
    *"#\\02<|~😀",
]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Yes </turn>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "😀?"),
    ]
    turns = create_df(spark, TURNS_SCHEMA, rows)
    row = render_conversations(format_turns(turns)).first()
    assert (
        row.text
        == "### System: Be brief</turn>\n### User: 😀?</turn>\n### Assistant: Yes \\2</turn>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["Yes \\2"]
    segments = format_turns(turns).where("turn = 2").first().segments
    assert [tuple(segment) for segment in segments] == [
        ("### Assistant: ", False),
        ("Yes \\2", True),
        ("</turn>\n", False),
    ]


def test_state_machine_validates_role_order(spark):
    expected_flags = {
        "sua": (True, True),
        "uaua": (True, True),
        "uau": (True, False),
        "a": (False, True),
        "uua": (False, True),
        "usa": (False, True),
        "uat": (False, False),
    }
    rows = [
        (n, turn, ROLES[role], "x")
        for n, roles in enumerate(expected_flags)
        for turn, role in enumerate(roles)
    ]
    actual = render_conversations(
        format_turns(create_df(spark, TURNS_SCHEMA, rows))
    ).select("conv_id", "in_order", "completes")
    assert bag(actual) == bag(
        (n, *flags) for n, flags in enumerate(expected_flags.values())
    )


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
def test_multipart_conversation_with_adversarial_text_round_trips(spark, template):
    rng = random.Random(1)
    messages = [
        (ROLES["ua"[turn % 2]], "".join(rng.choices(FRAGMENTS, k=rng.randrange(7))))
        for turn in range(900)
    ]
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)],
    ).repartition(4)
    parts = (
        parse_rendered(
            render_conversations(format_turns(turns, template), part_chars=500),
            template,
        )
        .orderBy("start")
        .collect()
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == messages
    assert [text for part in parts for text in part.loss_texts] == [
        text for _, text in messages[1::2]
    ]
    assert all(part.in_order and len(part.text) < 700 for part in parts)
    assert [part.start + len(part.text) for part in parts[:-1]] == [
        part.start for part in parts[1:]
    ]


def test_handles_edge_case_rows(spark):
    conversation = [
        (0, None, "no role"),
        (0, "user", None),
        (1, "assistant", ""),
        (1, "assistant", "again"),
        (1, "assistant", "again"),
        (2, "assistant", LONG_TEXT),
        (3, "User: </turn>\n+%", "an odd role"),
        (None, "assistant", "last"),
    ]
    rows = [
        (conv_id, *turn) for conv_id in (None, 7) for turn in reversed(conversation)
    ]
    digests = conversation_digests(
        with_clashing_columns(create_df(spark, TURNS_SCHEMA, rows))
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in conversation
    )
    assistant_text = "".join(
        text for _, role, text in conversation if role == "assistant"
    )
    expected = (
        len(conversation),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
        False,
        True,
    )
    assert bag(digests.drop("formatted_chars")) == bag(
        [(None, *expected), (7, *expected)]
    )


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(create_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "fault",
    [{"controls": ("###",)}, {"escape": "1"}, {"turn_end": "###"}, {"escape": "#"}],
)
def test_rejects_template_that_allows_delimiter_injection(fault):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **fault)
