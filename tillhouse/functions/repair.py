"""Convert unambiguous values that the parsers reject to the standard export format.

The ``standard_`` functions leave all other values unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lpad, regexp_replace, regexp_substr, when

from tillhouse.functions.text import contains_any

POSTCODE_DIGITS = 5

_DAY_FIRST_DATE = r"^\s*+([0-9]{2})\.([0-9]{2})\.([0-9]{4})\s*+\z"
_PADDED_ISO_DATE = r"^\s*+([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9:.]++Z?)?\s*+\z"
_EURO_AMOUNT = r"^\s*+([+-]?[0-9.,]++)\h*+(?:€|EUR)\s*+\z"
# A comma before three digits could be a thousands separator, so accept only one or two decimal places.
_DECIMAL_COMMA = r"^\s*+([+-]?[0-9]++),([0-9]{1,2})\s*+\z"
_PERCENTAGE = r"^\s*+([0-9]++)(?:[.,]([0-9]++))?\h*+%\s*+\z"
# "Stk" abbreviates the German word for pieces.
_QUANTITY_WITH_UNIT = r"^\s*+([+-]?[0-9]++)\h*+Stk\.?\s*+\z"
_LOOSE_ADDRESS = r"^\h*+(?:D-)?([0-9]{4,5})\h*+(?=\p{L})"
_POSTCODE_ANYWHERE = r"(?<![0-9])[0-9]{4,5}(?![0-9])"


def standard_date(text: Column) -> Column:
    """Normalize dates such as ``03.02.1990`` and ``1990-02-03 00:00:00`` to ``1990-02-03``."""
    return regexp_replace(
        regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1"), _PADDED_ISO_DATE, "$1"
    )


def standard_amount(text: Column) -> Column:
    """Normalize amounts such as ``12,50`` and ``12.50 €`` to ``12.50``."""
    normalized = regexp_replace(
        regexp_replace(text, _EURO_AMOUNT, "$1"), _DECIMAL_COMMA, "$1.$2"
    )
    return when(contains_any(text, ",", "€", "EUR"), normalized).otherwise(text)


def standard_rate(text: Column) -> Column:
    """Normalize rates such as ``19%`` and ``0,19`` to strings that parse as 0.19."""
    normalized = regexp_replace(
        regexp_replace(text, _PERCENTAGE, "$1.$2e-2"), _DECIMAL_COMMA, "$1.$2"
    )
    return when(contains_any(text, "%", ","), normalized).otherwise(text)


def standard_quantity(text: Column) -> Column:
    """Strip the unit from a quantity, so ``3 Stk`` becomes ``3``."""
    return regexp_replace(text, _QUANTITY_WITH_UNIT, "$1")


def standard_address(text: Column) -> Column:
    """Strip spaces and any country prefix before the postcode, and put a single space after it."""
    return regexp_replace(text, _LOOSE_ADDRESS, "$1 ")


def recover_postcode(address: Column) -> Column:
    """Extract a postcode from anywhere in the address, restoring a dropped leading zero. Return null if absent."""
    return lpad(regexp_substr(address, lit(_POSTCODE_ANYWHERE)), POSTCODE_DIGITS, "0")
