"""Compare column functions with plain Python on generated text, including all short bad inputs."""

import math
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from feedwright.functions.dates import digits_to_date, digits_to_ms, hour_start_ms
from feedwright.functions.numbers import (
    ieee_divide,
    is_nonzero_number,
    parse_decimal,
    parse_integer,
    parse_truncated,
)
from feedwright.functions.tags import tag_entries, tag_ids
from feedwright.functions.text import digits, hardware_id, is_real_id, trim
from tests.compare import assert_rows

CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(33)))
BIGINT_EDGE_CASES = [
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
    f"{2**63 - 1}.9",
    "0" * 30 + "7",
]


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for size in range(max_length + 1)
        for chars in product(alphabet, repeat=size)
    ]


def parse_integer_part(text, pattern=r"([+-]?[0-9]+)(\.[0-9]+)?"):
    match = re.fullmatch(pattern, text.strip(CONTROL_AND_SPACE_CHARS))
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


@pytest.fixture
def check(frame):
    def assert_outputs(function, expected):
        input_df = frame("text string", zip(expected)).repartition(2)
        assert (
            dict(input_df.select("text", function(col("text"))).collect()) == expected
        )

    return assert_outputs


def test_trim_strips_control_characters_but_not_unicode_spaces(check):
    texts = generate_strings("\0\t !é\x7f 　", 3)
    check(
        trim,
        {None: None, **{text: text.strip(CONTROL_AND_SPACE_CHARS) for text in texts}},
    )


def test_digits_keeps_ascii_digits_only(check):
    check(
        digits, {"2024/05/31T23:59:59.5": "202405312359595", "２０２４": "", None: None}
    )


def test_hardware_ids_are_trimmed_and_lower_cased(check):
    check(hardware_id, {" AB-12\n": "ab-12", "ÄÖ": "äö", None: None})


def test_placeholders_are_not_real_ids(check):
    check(is_real_id, {"": False, "000": False, "00-00": False, "01": True, " ": True})


def test_parse_integer_requires_ascii_digits_within_bigint_range(check):
    texts = generate_strings("01-+. e\x7f９", 4) + BIGINT_EDGE_CASES
    check(
        parse_integer,
        {text: parse_integer_part(text, "([+-]?[0-9]+)") for text in texts},
    )


def test_parse_truncated_drops_fractional_part(check):
    check(
        parse_truncated,
        {
            text: parse_integer_part(text)
            for text in generate_strings("09-.\ne", 4) + BIGINT_EDGE_CASES
        },
    )


def test_content_id_must_be_nonzero_number(check):
    texts = generate_strings("05-+. ", 5) + BIGINT_EDGE_CASES
    expected = {
        text: parse_integer_part(text) is not None and float(text) != 0
        for text in texts
    }
    check(is_nonzero_number, expected)


def test_parse_decimal_accepts_exponents_and_infinity_but_no_other_literals(check):
    valid_cases = {
        "1e-3": 0.001,
        ".5": 0.5,
        "5.": 5.0,
        "\t-2 ": -2.0,
        "Infinity": math.inf,
    }
    check(
        parse_decimal,
        valid_cases | dict.fromkeys(["", ".", "NaN", "inf", "1d", "0x1p3", None]),
    )


def test_tag_entries_have_three_fields_without_trailing_colons(check):
    def parse_entries(text):
        entries = (tuple(entry.rstrip(":").split(":")) for entry in text.split(","))
        return [entry for entry in entries if len(entry) == 3]

    check(
        tag_entries, {text: parse_entries(text) for text in generate_strings("a:,", 8)}
    )


def test_tag_ids_are_distinct_and_untrimmed(check):
    check(tag_ids, {None: [], "a:7:x,b:7:🌙,c: 7:z,d:8:": ["7", " 7"]})


def test_division_by_zero_follows_floating_point_rules(frame):
    cases = [(6, 4, 1.5), (1, 0, math.inf), (-1, 0, -math.inf), (0, 0, math.nan)]
    cases += [(None, 0, None), (1, None, None)]
    operands_df = frame("a bigint, b bigint", [case[:2] for case in cases])
    assert_rows(
        operands_df.withColumn("quotient", ieee_divide(col("a"), col("b"))), cases
    )


def test_timestamps_are_parsed_as_utc_regardless_of_session_time_zone(check):
    check(lambda _: hour_start_ms("bigint(text)"), {"2024060923": 1717974000000})
    invalid = [
        "20240230000000",
        "20240601240000",
        "20240601235960",
        "2024060123",
        "0" * 14,
    ]
    expected = {"202406092300001": 1717974000000} | dict.fromkeys(invalid)
    check(lambda _: digits_to_ms("text"), expected)


def test_digits_to_date_returns_null_for_invalid_dates(check):
    expected = {
        "2024022910": "2024-02-29",
        "20230229": None,
        "2024": None,
        "00000000": None,
    }
    check(lambda _: digits_to_date("text").cast("string"), expected)
