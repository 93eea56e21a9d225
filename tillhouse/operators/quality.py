"""Row counts, null counts and the retention gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    when,
)

from tillhouse.operators.cleaning import (
    clean_purchases,
    is_complete,
    nullify_empty_fields,
    project_declared,
)

# Minimum percentage of raw rows that cleaning must retain.
MIN_RETENTION_PERCENT = 90


def profile_counts(columns: list[str]) -> list[Column]:
    """Return aggregate expressions that compute ``row_count`` and the ``null_counts`` map in one pass."""
    entries = [
        entry for name in columns for entry in (lit(name), count("*") - count(name))
    ]
    return [count("*").alias("row_count"), create_map(*entries).alias("null_counts")]


def row_count(df: DataFrame, stage: str) -> DataFrame:
    """Return a single row with the stage name and its row count."""
    return df.agg(lit(stage).alias("stage"), count("*").alias("row_count"))


def null_profile(df: DataFrame, stage: str) -> DataFrame:
    """Return one row per column with its null count and the stage's row count. NaN does not count as null."""
    return (
        df.agg(*profile_counts(df.columns))
        .select("row_count", explode("null_counts").alias("column_name", "null_count"))
        .select(lit(stage).alias("stage"), "column_name", "row_count", "null_count")
    )


def stage_metrics(raw: DataFrame) -> DataFrame:
    """Return the null profiles of an export before and after cleaning."""
    bronze = nullify_empty_fields(project_declared(raw))
    return null_profile(bronze, "Bronze").unionByName(
        null_profile(clean_purchases(raw), "Silver")
    )


def retained_count() -> Column:
    """Return an aggregate expression that counts the raw rows cleaning would retain."""
    return count_distinct(when(is_complete(), col("uniqueid")))


def retention_gate(
    input_count: int | Column,
    output_count: int | Column,
    min_percent: float = MIN_RETENTION_PERCENT,
) -> bool | Column:
    """Check that ``output_count`` is at least ``min_percent`` percent of ``input_count``. Empty input passes."""
    return output_count * 100 >= input_count * min_percent


def check_delivery_retention(
    feed: DataFrame, min_percent: float = MIN_RETENTION_PERCENT
) -> DataFrame:
    """Apply the retention gate to each delivery separately. Duplicates within a delivery count as dropped rows."""
    counts = feed.groupBy("delivery_id").agg(
        count("*").alias("bronze_count"), retained_count().alias("silver_count")
    )
    return counts.withColumn(
        "passed", retention_gate(col("bronze_count"), col("silver_count"), min_percent)
    )
