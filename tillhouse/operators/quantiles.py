"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log2,
    struct,
    when,
)

from tillhouse.sources.workspace import materialize

# At this bin width the full 32-bit float range spans fewer than 18,000 bins, each with fewer than
# 200,000 distinct values, regardless of row count.
_BINS_PER_DOUBLING = 64


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group, with a column for each of ``percentiles``. Null keys form their own group.

    The p-th percentile of n values is the one at position ``ceil(n * p / 100)`` in ascending order.
    ``value_col`` must hold finite, positive 32-bit floats, optionally cast to double. A coarse histogram
    locates the bin containing each position, and then only the distinct values in that bin are sorted.
    """
    value_counts = materialize(
        df.groupBy(group_col, value_col)
        .agg(count("*").alias("rows"))
        .withColumn("bin", floor(log2(value_col) * _BINS_PER_DOUBLING)),
        "value-counts",
    )
    percentile_rows = inline(
        array(
            *(
                struct(lit(name).alias("name"), lit(pct).alias("pct"))
                for name, pct in percentiles.items()
            )
        )
    )
    group_window = Window.partitionBy(group_col)
    target_bins = (
        value_counts.groupBy(group_col, "bin")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "before": _rows_before([group_col], "bin"),
                "size": F.sum("rows").over(group_window),
            }
        )
        .select("*", percentile_rows)
        .withColumn("position", expr("(size * pct + 99) div 100"))
        .filter(_contains_position())
        .select(
            col(group_col).alias("target_group"),
            col("bin").alias("target_bin"),
            "name",
            (col("position") - col("before")).alias("position"),
        )
    )
    in_target_bin = [
        col(group_col).eqNullSafe(col("target_group")),
        col("bin") == col("target_bin"),
    ]
    return (
        value_counts.join(target_bins, in_target_bin)
        .withColumn("before", _rows_before([group_col, "name"], value_col))
        .filter(_contains_position())
        .groupBy(group_col)
        .agg(
            *(
                F.max(when(col("name") == name, col(value_col))).alias(name)
                for name in percentiles
            )
        )
    )


def _rows_before(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("rows").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("rows")


def _contains_position() -> Column:
    return (col("position") - col("before")).between(1, col("rows"))
