"""Rendering conversations as training text that provably reads back, in SQL functions alone.

The grammar, with the default template::

    conversation = turn*
    turn         = "### " role ": " text "</turn>" newline

Neither control string may stand in a role or text, nor the separator in a role. Escape codes stand
for them there. Each turn is rendered and parsed again, first as it is and then with more and more
escaping, until the parser returns the source. So content is touched only where it conflicts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    floor,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from feedwright.llm.tasks import let

_ESCAPE_PREFIX = "\\{"


@dataclass(frozen=True)
class ChatTemplate:
    """The strings that open a turn, end its role and close it, and the roles that are learned."""

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = (self.opener, self.separator, self.closer)
        codes = "".join(self.codes.values())
        if len(set(controls)) < 3 or any(
            c in codes or set(c) & set("\\{}") for c in controls
        ):
            raise ValueError(
                "control strings must differ from each other and from escape codes"
            )

    @property
    def codes(self) -> dict[str, str]:
        """Each conflicting string and its escape code, in the order in which they are applied."""
        return {
            _ESCAPE_PREFIX: "\\{}",
            self.opener: "\\{open}",
            self.closer: "\\{close}",
            self.separator: "\\{separator}",
        }


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int | None = None,
) -> DataFrame:
    """One row per ``conv_id``: its ``formatted`` text, ``loss_spans`` and ``n_escaped`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A loss span covers the text of one
    turn of a learned role, by code point (``start``, ``end``) and by UTF-8 byte (``byte_start``,
    ``byte_end``). Rendering and the round trip happen turn by turn before the one shuffle; after
    it, a task only concatenates. A conversation must fit one row, that is 2 GB. With
    ``part_turns`` it is instead cut after every so many turn numbers, and each ``part`` is a row
    with spans of its own. The parts of a huge conversation then go to different tasks, and their
    texts, joined in order, are the whole text; turns without a number have a null part.

    Null roles and texts are empty. Turns without a number come last, and ties are ordered by role
    and text. Repeated rows are repeated turns. Rows without a ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    source = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    key = ["conv_id"]
    if part_turns is not None:
        if part_turns < 1:
            raise ValueError("a part must hold at least one turn")
        source = source.withColumn("part", floor(col("turn") / part_turns))
        key.append("part")
    safe = _escape_turn_minimally(col("role"), col("text"), template)
    checked = source.select(*key, "turn", "role", inline(array(safe)))

    in_order = Window.partitionBy(*key).orderBy(asc_nulls_last("turn"), "role", "body")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rendered = _render_turn(col("head"), col("body"), template)
    bounds = []
    for prefix, measure in (("", length), ("byte_", octet_length)):
        end = F.sum(measure(rendered)).over(so_far) - measure(
            lit(template.closer + "\n")
        )
        bounds += [
            (end - measure("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    placed = checked.select(
        *key,
        "escaped",
        row_number().over(in_order).alias("place"),
        rendered.alias("rendered"),
        when(col("role").isin(*template.loss_roles), struct(*bounds)).alias("span"),
    )
    ordered = sort_array(collect_list(struct("place", "rendered")))
    return placed.groupBy(*key).agg(
        array_join(ordered["rendered"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
        count_if("escaped").alias("n_escaped"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text as an array of (role, text); null if it breaks the grammar."""

    def turn(piece: Column) -> Column:
        def fields(parts: Column) -> Column:
            role, text = (unescape(get(parts, place), template) for place in (0, 1))
            return when(
                size(parts) == 2, struct(role.alias("role"), text.alias("text"))
            )

        content = substr(piece, lit(len(template.opener) + 1))
        stray = content.contains(template.opener) | content.contains(template.closer)
        parts = split(content, re.escape(template.separator), 2)
        return when(piece.startswith(template.opener) & ~stray, let(parts, fields))

    def conversation(pieces: Column) -> Column:
        turns = transform(F.slice(pieces, 1, size(pieces) - 1), turn)
        whole = let(turns, lambda found: when(forall(found, isnotnull), found))
        return when(element_at(pieces, -1) == "", whole)

    return let(split(formatted, re.escape(template.closer + "\n")), conversation)


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The unescaped texts under the loss mask, as an array."""

    def masked(whole: Column, span: Column) -> Column:
        start = span["byte_start"].cast("int")
        end = span["byte_end"].cast("int")
        return unescape(substr(whole, start + 1, end - start).cast("string"), template)

    return let(
        formatted.cast("binary"),
        lambda whole: transform(loss_spans, lambda s: masked(whole, s)),
    )


def unescape(content: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The content with every escape code replaced by the string it stands for."""
    for original, code in reversed(template.codes.items()):
        content = replace(content, lit(code), lit(original))
    return content


def _escape(content: Column, conflicts: list[str], template: ChatTemplate) -> Column:
    for original in conflicts:
        content = replace(content, lit(original), lit(template.codes[original]))
    return content


def _render_turn(head: Column, body: Column, template: ChatTemplate) -> Column:
    opener, separator, closer = map(
        lit, (template.opener, template.separator, template.closer)
    )
    return concat(opener, head, separator, body, closer, lit("\n"))


def _escape_turn_minimally(
    role: Column, text: Column, template: ChatTemplate
) -> Column:
    """The least escaped (head, body) that parses back to the role and text.

    The steps are: nothing, the control strings, and also what looks like an escape code.
    """
    source = array(struct(role.alias("role"), text.alias("text")))
    conflicts, attempts = list(template.codes), []
    for in_role in ([], conflicts[1:], conflicts):
        head = _escape(role, in_role, template)
        body = _escape(text, in_role[:-1], template)
        attempt = struct(
            head.alias("head"), body.alias("body"), lit(bool(in_role)).alias("escaped")
        )
        recovered = parse_turns(_render_turn(head, body, template), template)
        attempts.append(when(recovered == source, attempt))
    return coalesce(
        *attempts, raise_error("a turn does not read back under this template")
    )
