"""Change feed processing for new, corrected, cancelled or redelivered records that arrive after a layer is built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, struct, when

from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.cleaning import (
    dedupe_by_key,
    split_address,
    parse_complete_records,
)
from tillhouse.operators.skew import prefilter
from tillhouse.schema import DECLARED_FIELDS, SILVER_COLUMNS, VALUE_FIELDS


def record_time() -> Column:
    """Return a record's event time, falling back to its arrival time."""
    return coalesce("changed_at", "received_at")


def parse_feed_records(feed: DataFrame) -> DataFrame:
    """Parse a feed's complete records into typed declared fields, ``record_id`` and ``record_time``."""
    return parse_complete_records(feed).select(
        *DECLARED_FIELDS, "record_id", record_time().alias("record_time")
    )


def keep_latest_records(records: DataFrame) -> DataFrame:
    """Keep the latest record per ID, regardless of arrival order. A null ``record_time`` sorts as oldest."""
    return dedupe_by_key(
        records,
        ["uniqueid"],
        [desc_nulls_last("record_time"), desc_nulls_last("record_id")],
    )


def get_latest_purchases(feed: DataFrame) -> DataFrame:
    """Return the latest state of each purchase in a feed, with its ``record_id`` and ``record_time``."""
    return split_address(keep_latest_records(parse_feed_records(feed))).select(
        *SILVER_COLUMNS, "record_id", "record_time"
    )


def build_change_report(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Preview a merge into ``target``, classifying each purchase in ``feed`` as ``new``, ``changed`` or ``unchanged``."""
    latest = keep_latest_records(parse_feed_records(feed))
    existing = prefilter(target, feed, "uniqueid").select(
        "uniqueid", struct(*VALUE_FIELDS).alias("stored")
    )
    column_diff = concat_matching_names(
        {name: ~col(name).eqNullSafe(col("stored")[name]) for name in VALUE_FIELDS}
    )
    compared = latest.join(existing, "uniqueid", "left").withColumn(
        "changed_columns", when(col("stored").isNotNull(), column_diff)
    )
    changed_columns = col("changed_columns")
    change_kind = (
        when(changed_columns.isNull(), "new")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return compared.select(
        "uniqueid", "record_id", change_kind.alias("change_kind"), "changed_columns"
    )
