"""Column names and types of the purchase tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


# Purchase fields in export column order, mapped to their types after cleaning.
_DECLARED_TYPES = {
    "uniqueid": StringType(),
    "firstname": StringType(),
    "lastname": StringType(),
    "addresszipcity": StringType(),
    "birthday": DateType(),
    "price": FloatType(),
    "stuckzahl": IntegerType(),
    "salestax": FloatType(),
    "taxamount": FloatType(),
    "totalprice": FloatType(),
    "totalamount": FloatType(),
    "purchasetype": StringType(),
}
_DECLARED_TEXT = dict.fromkeys(_DECLARED_TYPES, StringType())

DECLARED_FIELDS = tuple(_DECLARED_TYPES)
VALUE_FIELDS = DECLARED_FIELDS[1:]
REQUIRED_FIELDS = ("uniqueid", "firstname", "lastname")
AMOUNT_FIELDS = ("price", "salestax", "taxamount", "totalprice", "totalamount")

# Purchases have no buyer ID, so these three fields serve as a composite key.
BUYER_FIELDS = ("firstname", "lastname", "birthday")

# Maps each sales view to its grouping column.
SALES_VIEWS = {"sales_by_type": "purchasetype", "sales_by_city": "city"}

RAW_SCHEMA = struct_of(_DECLARED_TEXT)
EXPORT_SCHEMA = struct_of(
    {**_DECLARED_TEXT, "telephone": StringType(), "email": StringType()}
)
SILVER_SCHEMA = struct_of(
    {**_DECLARED_TYPES, "zip": StringType(), "city": StringType()}
)
FEED_SCHEMA = struct_of(
    {
        "record_id": LongType(),
        "delivery_id": LongType(),
        "changed_at": TimestampType(),
        "received_at": TimestampType(),
        **_DECLARED_TEXT,
    }
)
REQUEST_SCHEMA = struct_of(
    {
        "request_id": LongType(),
        "requested_at": TimestampType(),
        "unique_id": StringType(),
        "lastname": StringType(),
    }
)

SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)


def export_schema(extra_fields: Sequence[str] = ()) -> StructType:
    """Return an all-string export schema covering the declared fields and ``extra_fields``, in file order."""
    if not extra_fields:
        return RAW_SCHEMA
    return struct_of(dict.fromkeys([*EXPORT_SCHEMA.names, *extra_fields], StringType()))
