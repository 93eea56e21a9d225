"""Parse export strings into typed values. Malformed input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    substring,
    try_to_date,
    when,
)

# Export formats: an address is a postcode, whitespace and a city; dates are ISO.
ZIP_PATTERN = r"^([0-9]+)"
CITY_PATTERN = r"^[0-9]+\s+(.+)$"
DATE_FORMAT = "yyyy-MM-dd"

# Validate strings before casting, because Spark's casts accept more than the export format allows.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL = rf"^\s*+{_NUMBER}\s*+\z"
_FLOAT = rf"^\s*+(?:{_NUMBER}|(?i:nan|[+-]?inf(?:inity)?))\s*+\z"
_QUANTITY = r"^\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z"

# Less than half the smallest increment a Spark decimal can represent.
_DECIMAL_ZERO = 1e-40


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def extract_zip(address: Column) -> Column:
    """Extract the address's leading digits as a string to preserve leading zeros, or ``''`` if there are none."""
    return regexp_extract(address, ZIP_PATTERN, 1)


def extract_city(address: Column) -> Column:
    """Extract the untrimmed city after the postcode and whitespace, or ``''`` if any of the three is missing."""
    return regexp_extract(address, CITY_PATTERN, 1)


def parse_date(text: Column, fmt: str = DATE_FORMAT) -> Column:
    """Parse ``text`` as a date, requiring an exact match of the format ``fmt``."""
    if fmt != DATE_FORMAT:
        return try_to_date(text, fmt)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_amount(text: Column, dtype: str = "float") -> Column:
    """Parse a number with an optional sign, decimal point and exponent; ``12,50`` and ``19%`` return null.

    Floating-point types also accept NaN and infinities. A decimal ``dtype`` is parsed exactly: ties
    round away from zero, and out-of-range values return null.
    """
    if not dtype.lower().startswith("decimal"):
        # Fast path: nearly all amounts start and end with a digit, and the cast alone can validate those.
        is_simple = (text >= "0") & substring(text, -1, 1).between("0", "9")
        return when(is_simple | text.rlike(_FLOAT), text.try_cast(dtype))
    # Detect near-zero values as doubles so the decimal cast never expands an exponent such as 1e-99999999.
    decimal_value = (
        when(F.abs(text.try_cast("double")) < _DECIMAL_ZERO, "0")
        .otherwise(text)
        .try_cast(dtype)
    )
    return when(text.rlike(_DECIMAL), decimal_value)


def parse_quantity(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fractional part, so ``-3.7`` returns -3."""
    return empty_to_null(regexp_extract(text, _QUANTITY, 1)).try_cast("int")
