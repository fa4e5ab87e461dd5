"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import pytest
from pyspark.sql.functions import asc_nulls_last, col

from feedwright.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.compare import executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(frame, dice, template):
    fragments = [
        *template.codes,
        *template.codes.values(),
        *"\\{}#<>:/ \n😀",
        "turn",
        "open",
    ]

    def make_adversarial_text():
        return "".join(dice.choices(fragments, k=dice.randrange(7)))

    rows = [
        (
            conv_id,
            turn,
            dice.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(300)
        for turn in range(4)
    ]
    rows += [(300, turn, "assistant", "é" * 1000) for turn in range(2000)]
    rows += [(301, 0, "assistant", f"{template.closer}\\{{" * 100_000)]
    formatted = format_conversations(
        frame(TURNS_SCHEMA, dice.sample(rows, len(rows))), template
    )
    text = col("formatted")
    parsed_rows = formatted.select(
        "*",
        parse_turns(text, template),
        extract_loss_texts(text, col("loss_spans"), template),
    ).collect()
    assert len(parsed_rows) == 302
    for conv_id, text, spans, _, turns, loss_texts in parsed_rows:
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert list(map(tuple, turns)) == expected_turns and text.count(
            template.closer
        ) == len(expected_turns)
        assert loss_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]
        encoded = text.encode()
        assert all(text[a:b].encode() == encoded[c:d] for a, b, c, d in spans)


def test_escapes_only_conflicting_content_and_keeps_null_and_duplicate_rows(frame):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", r"\frac{1}{2}: ok"),
        (1, 0, None, None),
        (1, 2, "user", "b </turn>"),
        (1, 2, "user", "a"),
        (None, 0, "user", "x"),
        (None, 0, "user", "x"),
    ]
    turns = frame(TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS body", "2 AS place", "3 AS formatted"
    )
    formatted = format_conversations(turns)
    assert {
        row.conv_id: (row.formatted, row.n_escaped) for row in formatted.collect()
    } == {
        1: (
            "### : </turn>\n### assistant: \\frac{1}{2}: ok</turn>\n### user: a</turn>\n"
            "### user: b \\{close}</turn>\n### user: last</turn>\n",
            1,
        ),
        None: ("### user: x</turn>\n" * 2, 0),
    }
    plan = executed_plan(formatted)
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_long_conversation_parts_concatenate_to_full_text(frame):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"é{n} </turn>") for n in range(-10, 990)
    ]
    turns = frame(TURNS_SCHEMA, [*rows, (1, None, "assistant", "last")])
    parts = format_conversations(turns, part_turns=100).orderBy(asc_nulls_last("part"))
    loss_texts_col = extract_loss_texts(col("formatted"), col("loss_spans"))
    part_numbers, texts, loss_texts = zip(
        *parts.select("part", "formatted", loss_texts_col).collect()
    )
    assert part_numbers == (*range(-1, 10), None)
    assert "".join(texts) == format_conversations(turns).first().formatted
    assert sum(loss_texts, []) == [row[3] for row in rows if row[2] == "assistant"] + [
        "last"
    ]


def test_parser_returns_null_for_malformed_text(frame):
    texts = [
        "### u: a",
        "u: a</turn>\n",
        "### u</turn>\n",
        "### u: ### v: a</turn>\n",
        None,
    ]
    parsed = frame("text string", zip(texts)).select(parse_turns(col("text")))
    assert [row[0] for row in parsed.collect()] == [None] * len(texts)


def test_empty_input_returns_no_conversations(frame):
    assert format_conversations(frame(TURNS_SCHEMA, [])).collect() == []


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(closer="close")
