"""Named tables in a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import EXPORT_SCHEMA, FEED_SCHEMA, REQUEST_SCHEMA, SILVER_SCHEMA

# An explicit schema avoids a schema inference job.
_SCHEMAS = {
    "raw_purchases": EXPORT_SCHEMA,
    "silver_purchases": SILVER_SCHEMA,
    "purchase_feed": FEED_SCHEMA,
    "lookup_requests": REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema, or infer the schema if none is declared."""
    return spark.read.load(table_path(data_dir, name), "parquet", _SCHEMAS.get(name))
