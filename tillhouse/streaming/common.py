"""Shared helpers for reading, deduplicating and starting streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schema import FEED_SCHEMA, REQUEST_SCHEMA
from tillhouse.session import session_defaults

# Late records are never dropped, so state never expires and must be kept off the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark skips files more than a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession, folder: str, fmt: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream all files that arrive under ``folder``. Use ``maxBytesPerTrigger`` to limit the micro-batch size."""
    return spark.readStream.load(
        folder, fmt, schema, **{**_FILE_SOURCE_OPTIONS, **options}
    )


def read_feed_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream purchase records from Parquet files."""
    return read_file_stream(spark, folder, "parquet", FEED_SCHEMA, **options)


def read_request_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lookup requests from Parquet files."""
    return read_file_stream(spark, folder, "parquet", REQUEST_SCHEMA, **options)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one state
    partition. Deduplicating each Arrow batch before the shuffle adds that step.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``, such as ``"1 minute"``.

    If ``interval`` is ``None``, the query processes all available input and stops.
    Restarting with the same ``checkpoint`` resumes where the query left off.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    with session_defaults(spark, _ROCKSDB_STATE_CONFIG):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
