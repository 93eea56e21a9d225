"""Input tables for the queries.

Tables are stored as ``<name>.parquet`` in a data directory. The root directory of a refresh also
works: its bronze and silver layers are then read as ``raw_purchases`` and ``silver_purchases``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import keep_finite_positive, keep_positive
from tillhouse.operators.serving_types import conform_types
from tillhouse.plans.refresh import LayerFolders, read_bronze_export
from tillhouse.sources.files import StoragePath
from tillhouse.sources.layers import read_layer
from tillhouse.sources.tables import read_table, table_path


def _refreshed_layers(spark: SparkSession, data_dir: str) -> LayerFolders | None:
    layers = LayerFolders.under(data_dir)
    return layers if StoragePath(spark, layers.bronze).exists() else None


def raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of one full export as strings."""
    layers = _refreshed_layers(spark, data_dir)
    return (
        read_bronze_export(spark, layers)
        if layers
        else read_table(spark, data_dir, "raw_purchases")
    )


def silver_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the silver layer."""
    layers = _refreshed_layers(spark, data_dir)
    return layers.silver if layers else table_path(data_dir, "silver_purchases")


def silver_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver layer."""
    layers = _refreshed_layers(spark, data_dir)
    return (
        read_layer(spark, layers.silver)
        if layers
        else read_table(spark, data_dir, "silver_purchases")
    )


def gold_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver purchases with a positive amount."""
    return keep_positive(silver_purchases(spark, data_dir))


def served_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold purchases cast to the serving table's column types."""
    return conform_types(gold_purchases(spark, data_dir))


def finite_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold purchases whose amount is neither NaN nor infinite."""
    return keep_finite_positive(silver_purchases(spark, data_dir))


def purchase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records delivered after the silver layer was written."""
    return read_table(spark, data_dir, "purchase_feed")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup request log."""
    return read_table(spark, data_dir, "lookup_requests")
