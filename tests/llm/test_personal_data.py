"""All names, addresses and numbers in these tests are synthetic."""

import random
import re

from filmstrata.llm.personal_data import TERM_KIND, sanitise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    make_empty_documents,
    make_edge_case_documents,
    random_words,
)
from tests.support import bag, create_df, get_query_plan


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    "a@b.c",
    "_d@e.f",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "😀",
    "x",
    "1",
    "07",
    "256",
    "1.2.3.4",
    "0000000000255",
    "4111111111111111",
    "4111 1111-1111 1111",
    "4111111111111112",
    "+1 (555) 010-0199",
    "+1234567",
    "\n",
]


def brute_force(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each valid PII match, ordered by kind as in RULES, then by start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entities_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    rows = sanitise(documents(spark, texts)).collect()
    actual = [
        (row.doc_id, span.kind, span.start, span.end)
        for row in rows
        for span in row.spans
    ]
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in brute_force(text)
    ]
    assert {span[1] for span in expected} == set(RULES)
    assert bag(span for span in actual if span[1] != TERM_KIND) == bag(expected)
    for row in rows:
        redacted_positions = {
            position for span in row.spans for position in range(span.start, span.end)
        }
        unredacted_chars = [
            char
            for position, char in enumerate(texts[row.doc_id])
            if position not in redacted_positions
        ]
        assert len(row.text) == len(unredacted_chars) + sum(
            len(span.replacement) for span in row.spans
        )


def test_generalises_or_removes_identifying_terms(spark, large):
    rng = random.Random(2)
    background = [
        "write to the quiet quay at " + " ".join(random_words(rng, 40))
        for _ in range(60)
    ]
    texts = [
        "write to Quillfeather at zyx@example.org Xanadu",
        "xanadu: the QUILLFEATHER ZYX@example.org once",
        "10.0.0.1 " + "the " * 20 + "😀 Quillfeather",
        "the Quillfeather",
        "quillfeather@example.net",
    ]
    rows = sorted(
        sanitise(
            documents(spark, texts + background), max_disclosure=0.8, min_texts=2
        ).collect()
    )
    assert [row.text for row in rows] == [
        "write to qui* at [email] [removed]",
        "[removed]: the qui* [email] once",
        "[ip] " + "the " * 20 + "😀 qui*",
        "the qui*",
        "[email]",
        *background,
    ]
    assert [tuple(span)[:3] for span in rows[2].spans] == [
        (0, 8, "ip"),
        (91, 103, TERM_KIND),
    ]


def test_redacts_name_occurring_only_with_one_phone_number(spark):
    texts = ["Call Quillfeather on +1 (555) 010-0199 today", *["call on us today"] * 50]
    assert (
        min(sanitise(documents(spark, texts)).collect()).text
        == "Call [removed] on [phone] today"
    )


def test_name_linked_to_entity_in_two_texts_is_redacted_in_texts_without_entities(
    spark,
):
    entity_rows = [
        (1, "call Quillfeather on zyx@example.org"),
        (2, "zyx@example.org today: Quillfeather"),
    ]
    name_only_rows = [
        (3, "😀 QUILLFEATHER today"),
        (3, "😀 QUILLFEATHER today"),
        (None, "call Quillfeather on 1234"),
    ]
    background = [(4, "call on us today")] * 30_000
    sanitised_df = sanitise(
        create_df(
            spark, "doc_id long, text string", entity_rows + name_only_rows + background
        )
    )
    result_df = sanitised_df.where("doc_id IS NULL OR doc_id > 2").select(
        "doc_id", "text", "spans.start", "spans.end"
    )
    assert bag(result_df) == {
        (3, "😀 [removed] today", (2,), (14,)): 2,
        (None, "call [removed] on 1234", (5,), (17,)): 1,
        (4, "call on us today", (), ()): 30_000,
    }


def test_exact_and_near_duplicates_do_not_trigger_corpus_wide_redaction(spark):
    rng = random.Random(3)
    body = random_words(rng, 300, 50)
    duplicates = [
        " ".join(words) + " Quillfeather zyx@example.org"
        for words in (body, body, edited(rng, body, 5))
    ]
    background = [" ".join(random_words(rng, 300, 50)) for _ in range(50)]
    rows = sorted(
        sanitise(
            documents(spark, [*duplicates, "the Quillfeather", *background])
        ).collect()
    )
    assert all(row.text.endswith(" [removed] [email]") for row in rows[:3])
    assert [row.text for row in rows[3:]] == ["the Quillfeather", *background]


def test_redacts_name_far_from_associated_address(spark):
    rng = random.Random(4)
    bodies = [" ".join(random_words(rng, 60, 20)) for _ in range(40)]
    messages = [
        f"Quillfeather\n\n{body}\n\nzyx@example.org 10.0.0.1" for body in bodies[:2]
    ]
    near_duplicates = [
        f"Xanadu {bodies[2]} {suffix} 10.0.0.2" for suffix in ("w1", "w2")
    ]
    rows = sorted(
        sanitise(documents(spark, messages + near_duplicates + bodies[3:])).collect()
    )
    assert [row.text for row in rows] == [
        *(f"[removed]\n\n{body}\n\n[email] [ip]" for body in bodies[:2]),
        *(text.replace("10.0.0.2", "[ip]") for text in near_duplicates),
        *bodies[3:],
    ]


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "1" * 300_000 + " a@b.c",
        "x" * 300_000 + " @ 1.2.3.4",
        "a@b" + ".c" * 150_000,
        "a@b.c " * 5000,
    ]
    rows = sorted(sanitise(documents(spark, texts)).collect())
    assert [len(row.spans) for row in rows] == [2, 2, 1, 5000]
    assert rows[2].text == "[email]"


def test_redacts_every_email_in_long_list(spark):
    addresses = " 😀 ".join(f"user{i}@example.org" for i in range(30_000))
    assert sanitise(documents(spark, [addresses])).first().text == " 😀 ".join(
        ["[email]"] * 30_000
    )


def test_handles_edge_case_rows(spark):
    contacts_df = create_df(
        spark,
        "doc_id long, text string",
        [(None, "mail a@b.c"), (5, "mail a@b.c"), (5, "mail a@b.c")],
    )
    sanitised_df = sanitise(
        make_edge_case_documents(spark).unionByName(
            contacts_df, allowMissingColumns=True
        )
    )
    expected = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS] + [
        (doc_id, "[removed] [email]") for doc_id in (None, 5, 5)
    ]
    assert bag(sanitised_df.drop("spans")) == bag(expected)
    assert "Python" not in get_query_plan(sanitised_df)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_empty_documents(spark)).isEmpty()
