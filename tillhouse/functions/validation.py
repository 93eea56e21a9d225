"""Validation of purchase lookup arguments. Null fails every check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    octet_length,
    replace,
    unhex,
    when,
)

from tillhouse.functions.text import contains_any

# A valid lookup name has up to 50 ASCII letters, hyphens or Unicode whitespace characters (including
# the separators U+001C to U+001F), plus an optional trailing line feed.
MAX_NAME_LENGTH = 50
NAME_PATTERN = rf"(?U)^[A-Za-z\-\s\x1c-\x1f]{{1,{MAX_NAME_LENGTH}}}\n?\z"

_UUID_DIGITS = 32
_OUTER_BRACES = "{}"


def _strip_uuid_notation(text: Column) -> Column:
    unprefixed = replace(replace(text, lit("urn:")), lit("uuid:"))
    stripped = when(
        contains_any(text, ":", *_OUTER_BRACES), btrim(unprefixed, lit(_OUTER_BRACES))
    ).otherwise(text)
    return replace(stripped, lit("-"))


def _is_bare_uuid(text: Column) -> Column:
    return (octet_length(text) == _UUID_DIGITS) & unhex(text).isNotNull()


def is_uuid(text: Column) -> Column:
    """Return whether ``text`` is 32 hex digits after stripping URN prefixes, outer braces and hyphens."""
    return coalesce(_is_bare_uuid(_strip_uuid_notation(text)), lit(False))


def normalize_uuid(text: Column) -> Column:
    """Normalize a UUID in any notation to 32 lowercase hex digits. Return null for invalid input."""
    stripped = _strip_uuid_notation(text)
    return when(_is_bare_uuid(stripped), lower(stripped))


def is_valid_name(text: Column) -> Column:
    """Return whether ``text`` is a valid last name for a lookup. Accents and apostrophes are rejected."""
    return coalesce(text.rlike(NAME_PATTERN), lit(False))
