"""Column type conversions for serving tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tillhouse.functions.times import to_utc_ntz

# Spark omits null fields from JSON by default.
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}

_PASSTHROUGH_TYPES = (
    IntegerType,
    LongType,
    DoubleType,
    StringType,
    BooleanType,
    DateType,
    TimestampNTZType,
)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _cast_for_serving(column: Column, dtype: DataType) -> Column:
    if isinstance(dtype, _PASSTHROUGH_TYPES):
        return column
    if isinstance(dtype, (ByteType, ShortType)):
        return column.cast("int")
    if isinstance(dtype, FloatType):
        return column.cast("double")
    if isinstance(dtype, TimestampType):
        return to_utc_ntz(column)
    if isinstance(dtype, (ArrayType, MapType, StructType, VariantType)):
        return to_json(column, JSON_OPTIONS)
    if isinstance(dtype, BinaryType):
        return F.hex(column)
    # Outside ANSI mode, a plain cast would format small decimals in scientific notation.
    return column.try_cast("string")


def conform_types(df: DataFrame) -> DataFrame:
    """Losslessly convert every column to a type that serving tables support.

    Bytes and shorts become ``int``, floats ``double`` and timestamps ``timestamp_ntz`` in UTC. Nested
    values become JSON, binary values hex strings, and decimals and other unsupported types strings.
    """
    return df.select(
        *(
            _cast_for_serving(col(quoted(field.name)), field.dataType).alias(field.name)
            for field in df.schema
        )
    )
