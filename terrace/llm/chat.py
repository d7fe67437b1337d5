"""Render conversations as training text that can be parsed back into the original turns losslessly.

Each turn is rendered, parsed and compared with its source. A mismatch means the content conflicts with
the template, so progressively stricter escaping is applied until the turn round-trips. Ordinary text is
left unchanged, and no text can inject a turn. The implementation uses only DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    instr,
    left,
    length,
    lit,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

_ESCAPE = "%"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(opening role separator text closing)*``.

    Rendered roles and texts cannot contain the opening, closing or any ``reserved`` string, and roles cannot
    contain the separator. These are escaped by percent-encoding their first character, as in ``%3C/s>``.
    """

    opening: str = "<s>"
    separator: str = "\n"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if any(
            marker[:1] in f"{_ESCAPE}0123456789ABCDEF"
            for marker in (*self._controls, self.separator)
        ):
            raise ValueError(
                "a marker can neither be empty nor start with a character that escapes consist of"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def parse(self, rendered: Column) -> Column:
        """Parse into an array of ``role``/``text`` structs, or null if unterminated. Malformed turns are null."""
        segments = split(
            rendered,
            "".join(f"\\x{{{ord(character):x}}}" for character in self.closing),
        )
        turns = transform(F.slice(segments, 1, size(segments) - 1), self._parse_turn)
        return when(element_at(segments, -1) == "", turns)

    def unescape(self, content: Column) -> Column:
        """Decode an escaped role or text to its original value."""
        characters = dict.fromkeys(
            marker[0] for marker in (*self._controls, self.separator, _ESCAPE)
        )
        return _replace(
            content, {_percent_encode(character): character for character in characters}
        )

    def render_turn(self, role: Column, text: Column) -> Column:
        """Return the minimally escaped ``head`` and ``body`` that round-trip, and the ``escapes`` level used.

        Level 0 changes nothing and level 1 escapes control tokens. Level 2 escapes every character that
        can start one, for text whose suffix combines with the template to form a marker.
        """
        first_chars = [token[0] for token in self._controls]
        candidates = [
            (role, text),
            (
                _escape(role, [*self._controls, self.separator]),
                _escape(text, self._controls),
            ),
            (
                _escape(role, [*first_chars, self.separator[0]]),
                _escape(text, first_chars),
            ),
        ]
        expected = array(struct(role.alias("role"), text.alias("text")))

        def try_render(level: int, escaped_role: Column, body: Column) -> Column:
            head = concat(lit(self.opening), escaped_role, lit(self.separator))
            turn = struct(
                head.alias("head"), body.alias("body"), lit(level).alias("escapes")
            )
            return when(
                self.parse(concat(head, body, lit(self.closing))) == expected, turn
            )

        error = raise_error(
            "the chat template is ambiguous: its own markers run into each other"
        )
        return coalesce(
            *(
                try_render(level, *candidate)
                for level, candidate in enumerate(candidates)
            ),
            error,
        )

    def _parse_turn(self, segment: Column) -> Column:
        content = substr(segment, lit(len(self.opening) + 1))
        role_end = instr(content, self.separator)
        is_well_formed = segment.startswith(self.opening) & (role_end > 0)
        for token in self._controls:
            is_well_formed &= ~content.contains(token)
        role = left(content, role_end - 1)
        text = substr(content, role_end + len(self.separator))
        return when(
            is_well_formed,
            struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, using a single shuffle.

    The output columns are ``conv_id``, ``part``, ``formatted``, ``loss_mask``, ``n_turns`` and
    ``n_escaped``. The mask lists the ``start`` and exclusive ``end`` offsets, in code points, of each text
    whose role is in ``loss_roles``. To bound row size, a new part starts every ``turns_per_part`` turn
    numbers; concatenating the parts in order gives the full conversation.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn")
    rendered_df = turns.select("conv_id", turn_number, role, text).select(
        "conv_id",
        expr(f"turn div {int(turns_per_part)}").alias("part"),
        "turn",
        "role",
        template.render_turn(col("role"), col("text")).alias("rendered"),
    )

    body = col("rendered.body")
    turn_text = concat("rendered.head", body, lit(template.closing))
    window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "role", template.unescape(body)
    )
    body_end = F.sum(length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.closing)
    offsets_df = rendered_df.withColumn("end", body_end)

    span = struct((col("end") - length(body)).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("end", turn_text.alias("text"))))
    return offsets_df.groupBy("conv_id", "part").agg(
        array_join(sorted_turns.getField("text"), "").alias("formatted"),
        sort_array(collect_list(when(col("role").isin(list(loss_roles)), span))).alias(
            "loss_mask"
        ),
        count("*").alias("n_turns"),
        count_if(col("rendered.escapes") > 0).alias("n_escaped"),
    )


def _percent_encode(character: str) -> str:
    return "".join(f"{_ESCAPE}{byte:02X}" for byte in character.encode())


def _escape(content: Column, markers: Iterable[str]) -> Column:
    return _replace(
        content,
        {
            marker: _percent_encode(marker[0]) + marker[1:]
            for marker in (_ESCAPE, *markers)
        },
    )


def _replace(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
