"""Format conversations for fine-tuning, with a loss mask, from a declarative template.

The template's roles are the states of a finite-state machine that validates turn order. Each turn's previous
state and text offset come from windows split into slices, and long conversations are
rendered in parts, so no task has to hold an entire conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.frames import extract_substrings, coalesce_text
from filmstrata.operators.ranking import SortedGroups

_UNKNOWN_ROLE = "?"
_SORT_KEY_CHARS = 16


@dataclass(frozen=True)
class Role:
    """A conversation state: its label, allowed transitions, and whether it can start or end a conversation."""

    label: str
    followed_by: tuple[str, ...]
    opens: bool = False
    closes: bool = False
    loss: bool = False


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()]))[key]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role's label, ``after_label``, the text and ``turn_end``.

    Within the text, ``escape`` and each of the ``controls`` are encoded as ``escape`` plus a digit. Both delimiters
    must contain a control string, which prevents delimiter injection. Unknown roles are labelled with their name.
    """

    roles: Mapping[str, Role]
    turn_start: str = "### "
    after_label: str = ": "
    turn_end: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape.isdigit() or len(self.controls) > 9:
            raise ValueError(
                "a template has one escape character, which is no digit, and at most nine controls"
            )
        if any(
            not control or re.search(f"[0-9{re.escape(self.escape)}]", control)
            for control in self.controls
        ):
            raise ValueError(
                "a control string may not be empty, or hold a digit or the escape character"
            )
        if not all(
            any(control in delimiter for control in self.controls)
            for delimiter in (self.turn_start, self.turn_end)
        ):
            raise ValueError(
                "the marks at the start and the end of a turn must each hold a control string"
            )
        if any(
            self.turn_end.startswith(self.turn_end[i:])
            for i in range(1, len(self.turn_end))
        ):
            raise ValueError("the mark at the end of a turn may not end as it begins")

    def escaped(self, text: Column) -> Column:
        for code, control in enumerate([self.escape, *self.controls]):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for code, control in reversed([*enumerate([self.escape, *self.controls])]):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Build the array of (text, loss) segments for a turn."""
        known_label = _map_lookup(
            role, {name: state.label for name, state in self.roles.items()}
        )
        label = F.coalesce(
            known_label, F.concat(F.lit(_UNKNOWN_ROLE), F.url_encode(role))
        )
        parts = [
            (
                F.concat(F.lit(self.turn_start), label, F.lit(self.after_label)),
                F.lit(False),
            ),
            (
                self.escaped(text),
                role.isin([name for name, state in self.roles.items() if state.loss]),
            ),
            (F.lit(self.turn_end), F.lit(False)),
        ]
        return F.array(
            *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``previous_role``, which is null for the first turn."""
        allowed = F.when(
            previous_role.isNull(),
            role.isin([name for name, state in self.roles.items() if state.opens]),
        )
        for name, state in self.roles.items():
            allowed = allowed.when(
                previous_role == name, role.isin([*state.followed_by])
            )
        return allowed.otherwise(False)

    def accepts(self, role: Column) -> Column:
        return role.isin([name for name, state in self.roles.items() if state.closes])

    def parsed(self, turn: Column) -> Column:
        """Parse a formatted turn, without its end delimiter, into a (role, text) struct."""
        body = F.substr(turn, F.lit(len(self.turn_start) + 1))
        label = F.substring_index(body, self.after_label, 1)
        known_role = _map_lookup(
            label, {state.label: name for name, state in self.roles.items()}
        )
        role = F.coalesce(
            known_role, F.url_decode(F.substr(label, F.lit(len(_UNKNOWN_ROLE) + 1)))
        )
        text = F.substr(body, F.length(label) + len(self.after_label) + 1)
        return F.struct(role.alias("role"), self.unescaped(text).alias("text"))


DEFAULT_TEMPLATE = ChatTemplate(
    {
        "system": Role("System", followed_by=("user",), opens=True),
        "user": Role("User", followed_by=("assistant",), opens=True),
        "assistant": Role("Assistant", followed_by=("user",), closes=True, loss=True),
    }
)


def _total_length(segments: Column) -> Column:
    return F.aggregate(
        segments,
        F.lit(0).cast("long"),
        lambda acc, segment: acc + F.length(segment.text),
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format each (conv_id, turn, role, text) row as ``segments``, each holding text and a ``loss`` flag.

    ``start`` is the turn's offset in the formatted conversation, in code points. ``in_order`` is true if
    the template allows the transition from the previous turn, and ``completes`` if the turn is the last and
    ends in an accepting state. Out-of-order turns are still formatted.

    Null roles and texts are treated as empty, and texts are never truncated. Null turn numbers sort last. Rows with
    the same turn number, including duplicates, are all kept and ordered by role, then text. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    role = F.col("role")
    segments = template.segments(F.col("role"), F.col("text"))
    turn_is_null = F.col("turn").isNull().alias("unnumbered")
    df = turns.select(
        "conv_id",
        turn_is_null,
        "turn",
        coalesce_text("role").alias("role"),
        coalesce_text("text").alias("text"),
    )
    df = df.withColumn("opening", F.left("text", F.lit(_SORT_KEY_CHARS)))
    windowed = SortedGroups.of(
        df, ["conv_id"], ["unnumbered", "turn", "role", "opening"], ["text"]
    ).with_columns(
        running={"end": _total_length(segments)},
        previous={"before": role},
        following={"after": role},
    )
    return windowed.rows.select(
        "conv_id",
        "turn",
        (F.col("end") - _total_length(segments)).alias("start"),
        segments.alias("segments"),
        template.allows(F.col("before"), role).alias("in_order"),
        (F.col("after").isNull() & template.accepts(role)).alias("completes"),
    )


def render_conversations(
    formatted: DataFrame, *, part_chars: int = 1 << 18
) -> DataFrame:
    """Concatenate the output of ``format_turns`` into ``text``, with end-exclusive ``loss_spans`` in code points.

    A conversation has one row per range of ``part_chars`` code points in which a turn starts, ordered by ``start``.
    """
    segments = F.col("segments")

    def to_loss_span(segment: Column, index: Column) -> Column:
        start = F.col("start") + _total_length(F.slice(segments, 1, index))
        return F.when(
            segment.loss,
            F.struct(
                start.alias("start"), (start + F.length(segment.text)).alias("end")
            ),
        )

    def to_relative_span(span: Column) -> Column:
        return F.struct(
            *((span[bound] - F.col("start")).alias(bound) for bound in ("start", "end"))
        )

    spans = F.array_compact(F.transform(segments, to_loss_span))
    turn = F.struct(
        "start", F.array_join(segments["text"], "").alias("text"), spans.alias("spans")
    )
    turns = formatted.withColumns(
        {"turn": turn, "part": F.floor(F.col("start") / part_chars)}
    )
    parts = turns.groupBy("conv_id", "part").agg(
        F.min("start").alias("start"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.bool_and("in_order").alias("in_order"),
        F.bool_or("completes").alias("completes"),
    )
    return parts.select(
        "conv_id",
        "start",
        F.array_join("turns.text", "").alias("text"),
        F.transform(F.flatten("turns.spans"), to_relative_span).alias("loss_spans"),
        "in_order",
        "completes",
    )


def parse_rendered(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the parsed ``turns`` and the ``loss_texts`` covered by the loss mask, using only the text and spans."""
    turn_texts = F.split("text", re.escape(template.turn_end))
    return rendered.withColumns(
        {
            "turns": F.transform(
                F.slice(turn_texts, 1, F.size(turn_texts) - 1), template.parsed
            ),
            "loss_texts": F.transform(
                extract_substrings("text", "loss_spans"), template.unescaped
            ),
        }
    )
