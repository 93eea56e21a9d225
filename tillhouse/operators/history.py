"""Purchase version history with validity intervals (SCD Type 2).

Versions are computed with a window over each ID's ordered records. A hot key with too many records
for one task is range-partitioned into slices instead. Each slice is versioned independently, then
one summary row per slice is used to reconcile versions across slice boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.changes import parse_feed_records
from tillhouse.operators.cleaning import split_address
from tillhouse.operators.skew import find_hot_keys, null_safe_isin
from tillhouse.schema import VALUE_FIELDS
from tillhouse.sources.workspace import materialize


def version_history(feed: DataFrame) -> DataFrame:
    """Return one row per version: a record whose typed values differ from the previous record with the same ID.

    ``valid_to`` is the start of the next version, or null for the current version. A redelivered record
    equals its predecessor, so no separate deduplication step is needed.
    """
    records = parse_feed_records(feed).select(
        "uniqueid",
        "record_id",
        col("record_time").alias("valid_from"),
        struct(*VALUE_FIELDS).alias("content"),
    )
    hot_keys = find_hot_keys(records, "uniqueid")
    is_hot_key = null_safe_isin(col("uniqueid"), hot_keys)
    versions = _versions_by_partition(records.filter(~is_hot_key), ["uniqueid"])
    if hot_keys:
        versions = versions.unionByName(
            _versions_by_slice(records.filter(is_hot_key), sum(hot_keys.values()))
        )
    return split_address(
        versions.select(
            "uniqueid", "version_no", "record_id", "valid_from", "valid_to", "content.*"
        )
    )


def _versions_by_partition(records: DataFrame, partition_keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy("valid_from", "record_id")
    return (
        records.withColumn(
            "repeats", col("content").eqNullSafe(lag("content").over(window))
        )
        .filter(~col("repeats"))
        .drop("repeats")
        .withColumns(
            {
                "version_no": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )
    )


def _versions_by_slice(records: DataFrame, n_slices: int) -> DataFrame:
    # ``origin`` acts as a salt, so that even duplicates of one record can be split across slices. Range
    # boundaries are non-deterministic, so the slices are materialised before being read twice.
    sliced = (
        records.withColumn("origin", spark_partition_id())
        .repartitionByRange(n_slices, "uniqueid", "valid_from", "record_id", "origin")
        .select(*records.columns, spark_partition_id().alias("slice"))
    )
    slice_versions = materialize(
        _versions_by_partition(sliced, ["uniqueid", "slice"]), "history-slices"
    )
    return (
        slice_versions.join(_slice_boundaries(slice_versions), ["uniqueid", "slice"])
        .filter(col("version_no") > col("continued"))
        .select(
            *records.columns,
            (col("versions_before") + col("version_no") - col("continued"))
            .cast("int")
            .alias("version_no"),
            coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )


def _slice_boundaries(slice_versions: DataFrame) -> DataFrame:
    """Compute ``continued``, ``versions_before`` and ``next_start`` for each ID and slice.

    ``continued`` is 1 if the slice's first version has the same content as the previous slice's last version.
    """
    is_first = col("version_no") == 1
    is_last = col("valid_to").isNull()
    boundaries = (
        slice_versions.filter(is_first | is_last)
        .groupBy("uniqueid", "slice")
        .agg(
            first(
                when(is_first, struct("content", "valid_from", "valid_to")),
                ignorenulls=True,
            ).alias("head"),
            first(
                when(is_last, struct("content", "version_no")), ignorenulls=True
            ).alias("tail"),
        )
    )
    slice_window = Window.partitionBy("uniqueid").orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy("uniqueid")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        col("head.content")
        .eqNullSafe(lag("tail.content").over(slice_window))
        .cast("int")
    )
    first_change_time = when(col("continued") == 1, col("head.valid_to")).otherwise(
        col("head.valid_from")
    )
    new_version_count = col("tail.version_no") - col("continued")
    return boundaries.withColumn("continued", is_continuation).select(
        "uniqueid",
        "slice",
        "continued",
        coalesce(F.sum(new_version_count).over(preceding_window), lit(0)).alias(
            "versions_before"
        ),
        F.min(first_change_time).over(following_window).alias("next_start"),
    )
