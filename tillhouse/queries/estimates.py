"""Approximate queries for when an exact result does not justify a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import estimates
from tillhouse.queries.inputs import finite_sales, raw_purchases


def approx_retention_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether the export will pass the retention check."""
    return estimates.approx_retention_check(raw_purchases(spark, data_dir))


def approx_buyers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per city."""
    return estimates.approx_buyers_per_city(finite_sales(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per purchase type."""
    return estimates.approx_amount_quantiles(finite_sales(spark, data_dir))


def frequent_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last names that appear in at least 0.5% of the export's rows."""
    return estimates.frequent_last_names(raw_purchases(spark, data_dir))
