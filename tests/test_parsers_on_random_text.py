"""Fuzz tests comparing parsers and validators with Python reference implementations on nearly valid input."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tests.builders import evaluate_on_texts
from tillhouse.functions import parsing, validation

pytestmark = pytest.mark.usefixtures("in_any_mode")

SPACES = " \t\n\x0b\x0c\r"
LINE_BREAKS = "\n\r\x85  "
NOISE_TOKENS = [
    *SPACES,
    *LINE_BREAKS,
    *"0159+-.,eE_%x\x00\x1f\x7f\xa0١",
    "00",
    "inf",
    "NaN",
    "\r\n",
]
NUMBERS = [
    "0",
    "7",
    "12.50",
    "-3.755",
    ".19",
    "+15e-1",
    "2147483647",
    "9999999999999999.99",
    "Infinity",
    "nan",
]
PLAIN_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def generate_fuzzed_texts(seed_texts: list[str]) -> list[str]:
    rng = random.Random(4)

    def mutate(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *NOISE_TOKENS])
                + text[position + rng.randrange(2) :]
            )
        return text

    return sorted({mutate(rng.choice(seed_texts)) for _ in range(6000)})


def assert_matches_reference(spark, column_fn, reference_fn, seed_texts):
    actual = evaluate_on_texts(spark, column_fn, generate_fuzzed_texts(seed_texts))
    assert {
        text: value
        for text, value in actual.items()
        if repr(value) != repr(reference_fn(text))
    } == {}
    assert len(set(map(repr, actual.values()))) > 1


def test_parse_amount_as_float_matches_reference(spark):
    def compute_expected(text):
        text = text.strip(SPACES)
        if not (
            PLAIN_NUMBER.fullmatch(text)
            or re.fullmatch("nan|[+-]?inf(inity)?", text.lower())
        ):
            return None
        with np.errstate(over="ignore"):
            return float(np.float32(text))

    assert_matches_reference(spark, parsing.parse_amount, compute_expected, NUMBERS)


def test_parse_amount_as_decimal_matches_reference(spark):
    def compute_expected(text):
        if not PLAIN_NUMBER.fullmatch(text.strip(SPACES)) or abs(float(text)) > 1e17:
            return None
        rounded = Decimal(text if float(text) else 0).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        return +rounded if abs(rounded) < 10**16 else None

    assert_matches_reference(
        spark,
        lambda text: parsing.parse_amount(text, "decimal(18,2)"),
        compute_expected,
        NUMBERS,
    )


def test_parse_quantity_matches_reference(spark):
    def compute_expected(text):
        integer_part, _, fractional_part = text.strip(SPACES).partition(".")
        if not (
            re.fullmatch("[+-]?[0-9]+", integer_part)
            and re.fullmatch("[0-9]*", fractional_part)
        ):
            return None
        return int(integer_part) if -(2**31) <= int(integer_part) < 2**31 else None

    assert_matches_reference(spark, parsing.parse_quantity, compute_expected, NUMBERS)


def test_parse_date_matches_reference(spark):
    def compute_expected(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None

    assert_matches_reference(
        spark,
        parsing.parse_date,
        compute_expected,
        ["1990-02-03", "2000-02-29", "1582-10-10", "0001-12-31"],
    )


def test_extract_city_matches_reference(spark):
    def compute_expected(text):
        text = re.sub(rf"(\r\n|[{LINE_BREAKS}])\Z", "", text, count=1)
        after_postcode = text.lstrip("0123456789")
        if (
            after_postcode == text
            or len(after_postcode) < 2
            or after_postcode[0] not in SPACES
        ):
            return None
        city = after_postcode.lstrip(SPACES) or after_postcode[-1]
        return None if set(city) & set(LINE_BREAKS) else city

    addresses = ["01067 Aue", "1  Bad Aue ", "10115  ", "7"]
    assert_matches_reference(
        spark,
        lambda text: parsing.empty_to_null(parsing.extract_city(text)),
        compute_expected,
        addresses,
    )


def test_is_valid_name_matches_reference(spark):
    def compute_expected(text):
        all_chars_valid = all(
            char.isspace() or char == "-" or (char.isascii() and char.isalpha())
            for char in text
        )
        return all_chars_valid and text != "" and len(text.removesuffix("\n")) <= 50

    assert_matches_reference(
        spark,
        validation.is_valid_name,
        compute_expected,
        ["A", "Roth-Kern", "x" * 49, "x" * 50],
    )
