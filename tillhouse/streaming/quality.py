"""Hourly data quality metrics for the purchase stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.parsing import parse_amount
from tillhouse.functions.times import MICROS_PER_HOUR, truncate_to_utc_hour
from tillhouse.operators.changes import record_time
from tillhouse.operators.cleaning import is_complete
from tillhouse.operators.quality import retention_gate
from tillhouse.sources.batches import VersionedTable
from tillhouse.streaming.common import deduplicate_stream, start

LATE_THRESHOLD_HOURS = 24

_COUNT_COLUMNS = ("record_count", "incomplete_count", "null_amount_count", "late_count")
_REPORT_SCHEMA = ", ".join(
    [
        "hour_start timestamp",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "alert boolean",
    ]
)
# The report is small: fewer than 9,000 hourly rows per year.
_REPORT_FILE_COUNT = 8


def _compute_record_metrics(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id`` and return each record's event-time hour and contribution to the counts."""
    delay_micros = unix_micros("received_at") - unix_micros(record_time())
    metric_conditions = {
        "record_count": lit(True),
        "incomplete_count": ~is_complete(),
        "null_amount_count": parse_amount(col("totalamount")).isNull(),
        "late_count": delay_micros > LATE_THRESHOLD_HOURS * MICROS_PER_HOUR,
    }
    metrics_df = feed.select(
        "record_id",
        truncate_to_utc_hour(record_time()).alias("hour_start"),
        *(
            condition.cast("bigint").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    return deduplicate_stream(metrics_df, "record_id").drop("record_id")


def _aggregate_hourly_counts(counts_df: DataFrame) -> DataFrame:
    record_count = col("record_count")
    hourly_df = counts_df.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return hourly_df.withColumn(
        "alert", ~retention_gate(record_count, record_count - col("incomplete_count"))
    )


def start_hourly_quality(
    feed: DataFrame, report: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Count incomplete, null-amount and late records per UTC hour of event time.

    ``alert`` flags hours in which fewer than 90% of the records are complete. There is no
    watermark, so a record that arrives days late is still counted in its event-time hour.

    Each batch writes a new version of ``report`` by adding its counts to the previous version, so
    replays are idempotent. A streaming aggregation would open a state store in every shuffle
    partition for very few rows.
    """

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        report_table = VersionedTable(batch_df.sparkSession, report, _REPORT_SCHEMA)
        combined_df = batch_df.unionByName(
            report_table.read(batch_id - 1).drop("alert")
        )
        report_table.write(
            _aggregate_hourly_counts(combined_df).coalesce(_REPORT_FILE_COUNT), batch_id
        )

    writer = _compute_record_metrics(feed).writeStream.foreachBatch(update_report)
    return start(feed.sparkSession, writer, checkpoint, interval)


def read_hourly_quality(spark: SparkSession, report: str) -> DataFrame:
    """Return the counts as of the last completed batch, or an empty DataFrame if there is none."""
    report_table = VersionedTable(spark, report, _REPORT_SCHEMA)
    return report_table.read(report_table.newest())
