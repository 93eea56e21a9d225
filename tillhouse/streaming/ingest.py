"""Exactly-once ingestion of incoming files and purchases into the bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import (
    is_complete,
    split_address,
    parse_complete_records,
)
from tillhouse.schema import DECLARED_FIELDS, RAW_SCHEMA, SILVER_COLUMNS
from tillhouse.sources.csv_files import (
    LINE_OPTIONS,
    LINE_SCHEMA,
    bind_by_position,
    split_records,
    with_source_metadata,
)
from tillhouse.sources.files import StoragePath, require_disjoint_paths
from tillhouse.streaming.common import deduplicate_stream, start, read_file_stream


def _start_parquet_append(
    path: str, df: DataFrame, checkpoint: str, interval: str | None
) -> StreamingQuery:
    return start(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        checkpoint,
        interval,
    )


def start_file_ingest(
    spark: SparkSession,
    input_dir: str,
    bronze_path: str,
    checkpoint: str,
    interval: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Append the records of each CSV file that arrives in ``input_dir`` to a Parquet table.

    Files must be added atomically, for example by a rename. Columns are mapped by position, as in
    ``scan_csv``; ``options`` are passed to ``read_file_stream``.
    """
    require_disjoint_paths(spark, input_dir, bronze_path)
    lines_df = read_file_stream(
        spark, input_dir, "text", LINE_SCHEMA, **LINE_OPTIONS | options
    )
    records_df = bind_by_position(
        split_records(with_source_metadata(lines_df, StoragePath(spark, input_dir))),
        RAW_SCHEMA,
    )
    return _start_parquet_append(bronze_path, records_df, checkpoint, interval)


def start_silver_appends(
    feed: DataFrame, silver: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Clean the first complete record for each ID and append it to ``silver``. Existing rows are never updated."""
    records_df = parse_complete_records(feed).select(*DECLARED_FIELDS, "record_id")
    purchases_df = split_address(deduplicate_stream(records_df, "uniqueid")).select(
        *SILVER_COLUMNS, "record_id"
    )
    return _start_parquet_append(silver, purchases_df, checkpoint, interval)


def start_quarantine(
    feed: DataFrame, quarantine: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append records with a missing ID or name to ``quarantine``, unmodified."""
    return _start_parquet_append(
        quarantine, feed.filter(~is_complete()), checkpoint, interval
    )
