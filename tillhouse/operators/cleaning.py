"""Clean and deduplicate a raw export into one typed row per purchase."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import (
    empty_to_null,
    extract_city,
    extract_zip,
    parse_amount,
    parse_date,
    parse_quantity,
)
from tillhouse.schema import (
    AMOUNT_FIELDS,
    DECLARED_FIELDS,
    RAW_SCHEMA,
    REQUIRED_FIELDS,
    SILVER_COLUMNS,
    VALUE_FIELDS,
)

PARSERS: dict[str, Callable[[Column], Column]] = {
    "birthday": parse_date,
    "stuckzahl": parse_quantity,
    **dict.fromkeys(AMOUNT_FIELDS, parse_amount),
}

# Deduplication keeps the row that sorts first by these typed fields, in ascending order.
DEDUPE_ORDER_FIELDS = (
    "totalamount",
    *(name for name in VALUE_FIELDS if name != "totalamount"),
)


def project_declared(df: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Select the columns declared in ``schema``, dropping others such as contact details."""
    return df.select(*schema.names)


def nullify_empty_fields(raw: DataFrame) -> DataFrame:
    """Convert empty strings in declared fields to null, as the CSV reader does."""
    return raw.withColumns({name: empty_to_null(col(name)) for name in DECLARED_FIELDS})


def is_complete() -> Column:
    """Check that a raw record has an ID and both names. Empty strings count as missing; whitespace does not."""
    return reduce(
        and_, (col(name).isNotNull() & (col(name) != "") for name in REQUIRED_FIELDS)
    )


def drop_incomplete(
    df: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows in which a required string field is null or empty."""
    return df.filter(reduce(and_, (col(name) != "" for name in required_fields)))


def cast_fields(raw: DataFrame) -> DataFrame:
    """Parse the birthday, the quantity and the five amounts from strings into typed values."""
    return raw.withColumns({name: parse(col(name)) for name, parse in PARSERS.items()})


def split_address(df: DataFrame) -> DataFrame:
    """Add ``zip`` and ``city`` from the combined address field."""
    address = col("addresszipcity")
    return df.withColumns(
        {"zip": extract_zip(address), "city": empty_to_null(extract_city(address))}
    )


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, or an arbitrary one if omitted. Null keys form one group.

    Spark reduces each task's rows to one per key before the shuffle, so a heavily duplicated
    key does not cause skew. With string columns this is also faster than ``dropDuplicates``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys))
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def parse_complete_records(raw: DataFrame) -> DataFrame:
    """Keep records with an ID and both names, and cast their fields. Undeclared columns pass through."""
    return cast_fields(nullify_empty_fields(drop_incomplete(raw)))


def clean_purchases(raw: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Build silver rows from an export: complete, typed, deduplicated by ID, with postcode and city.

    Incomplete records are dropped first, so that a duplicate without a name cannot displace a valid record.
    Deduplication orders by field values, so the result does not depend on input order.

    The undeclared string columns in ``extra_fields`` are appended to the output and used as final tie-breakers.
    """
    extra_columns = (empty_to_null(col(name)).alias(name) for name in extra_fields)
    records = parse_complete_records(raw.select(*DECLARED_FIELDS, *extra_columns))
    deduplicated = dedupe_by_key(
        records,
        ["uniqueid"],
        ascending_nulls_last([*DEDUPE_ORDER_FIELDS, *extra_fields]),
    )
    return split_address(deduplicated).select(*SILVER_COLUMNS, *extra_fields)


def is_positive(column: str = "totalamount") -> Column:
    """Return the gold layer's filter, ``column > 0``. Spark orders NaN above every number, so NaN passes."""
    return col(column) > 0


def keep_positive(df: DataFrame, column: str = "totalamount") -> DataFrame:
    """Keep rows with a positive amount, dropping zero, negative and null amounts."""
    return df.filter(is_positive(column))


def keep_finite_positive(df: DataFrame, column: str = "totalamount") -> DataFrame:
    """Filter like ``keep_positive``, but also drop NaN and infinity, which would propagate into report aggregates."""
    return df.filter(is_positive(column) & (col(column) < math.inf))
