"""Normalization of names and contact details, plus general string helpers."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    overlay,
    regexp_replace,
    regexp_substr,
    substring_index,
    translate,
    trim,
    when,
)

MIN_TELEPHONE_DIGITS = 6

# Maps each accented lowercase Latin letter up to U+017F to its base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def contains_any(text: Column, *substrings: str) -> Column:
    """Return whether ``text`` contains any of ``substrings``. This cheap check lets most rows skip a costly rewrite."""
    return reduce(or_, map(text.contains, substrings))


def normalize_email(text: Column) -> Column:
    """Trim and lowercase an email address. Return null if it has no ``@``."""
    return when(text.contains("@"), lower(trim(text)))


def normalize_telephone(text: Column) -> Column:
    """Extract the digits of a telephone number. Return null for placeholders with too few digits."""
    return regexp_substr(
        regexp_replace(text, "[^0-9]+", ""), lit(f".{{{MIN_TELEPHONE_DIGITS},}}")
    )


def normalize_letters(text: Column) -> Column:
    """Lowercase ``text``, remove non-letters and strip accents."""
    letters = regexp_replace(lower(text), r"\P{L}+", "")
    return translate(letters, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))


def normalize_name(text: Column) -> Column:
    """Normalize a name to lowercase, unaccented letters.

    Quoted nicknames and any suffix after a comma are removed because they vary between purchases.
    """
    base_name = regexp_replace(text, r'"[^"]*"|(?s),.*', "")
    # Fast path: most names contain only ASCII letters, and checking that is much cheaper than rewriting them.
    return when(text.rlike(r"^[A-Za-z]++\z"), lower(text)).otherwise(
        normalize_letters(base_name)
    )


def extract_name_before_hyphen(text: Column) -> Column:
    """Apply ``normalize_name`` to the first part of a hyphenated name. Return null if there is no hyphen."""
    return when(text.contains("-"), normalize_name(substring_index(text, "-", 1)))


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the code point at the 1-based ``position``. A position past the end leaves ``text`` unchanged."""
    return overlay(text, lit(""), position, 1)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the order given."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
