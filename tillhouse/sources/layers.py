"""Read and write the silver and gold layers as Parquet directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schema import SILVER_COLUMNS, empty_dataframe
from tillhouse.sources.files import StoragePath
from tillhouse.sources.merges import MergedLayer


def write_layer(df: DataFrame, path: str) -> None:
    """Overwrite the layer at ``path``, discarding any previously merged changes."""
    MergedLayer(df.sparkSession, path).abandon_merge()
    df.write.parquet(path, mode="overwrite")


def ensure_layer(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty layer unless ``path`` already contains data files."""
    if not StoragePath(spark, path).holds_data():
        empty_dataframe(spark, schema).write.parquet(path, mode="append")


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read the layer's current rows with its stored schema, dropping the ``record_id`` column that merges add."""
    layer = MergedLayer(spark, path)
    return layer.read().drop("record_id") if layer.has_merges() else layer.read()


def get_extra_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the layer's columns that are not in the standard silver schema."""
    return [
        name for name in read_layer(spark, path).columns if name not in SILVER_COLUMNS
    ]
