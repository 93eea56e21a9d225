"""Column expressions for parsing CSV lines with any number of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

# Possessive quantifiers keep the match iterative, so a long field cannot overflow the stack.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only ASCII whitespace."""
    return ltrim(line, lit(" \t\n\v\f\r")) == ""


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def field_count(line: Column) -> Column:
    """Count the fields, including empty ones. Commas inside quoted fields are ignored."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, rf"(?<![^,]){_QUOTED_FIELD}", "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, keeping quotes. Where quoting is malformed, every comma is a delimiter."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if the result is empty."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unescaped)
        .otherwise(field)
    )


def quote_field(value: Column) -> Column:
    """Quote and escape a value as a CSV field. This is the inverse of ``field_value``."""
    return coalesce(
        concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"')), lit("")
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of unquoted, trimmed, lowercase column names."""
    fields = split_fields(strip_trailing_cr(line))
    return transform(
        fields, lambda field: lower(trim(coalesce(field_value(field), lit(""))))
    )
