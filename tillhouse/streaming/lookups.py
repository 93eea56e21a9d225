"""Resolve a stream of lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookups import top_last_name_counts, resolve_requests
from tillhouse.schema import struct_of
from tillhouse.sources.batches import NumberedFolders
from tillhouse.sources.workspace import intermediate_tables
from tillhouse.streaming.common import start

_RESPONSE_SCHEMA = struct_of(
    {"request_id": LongType(), "status": IntegerType(), "outcome": StringType()}
)


def start_lookup_stream(
    purchases_df: DataFrame,
    requests_df: DataFrame,
    responses_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``resolve_requests`` on each micro-batch of ``requests_df`` and append the responses.

    Each batch writes to its own directory, which a replay overwrites, so no response is lost or duplicated.
    Skewed last names, whose responses must be spread across tasks, are detected once rather than per batch.
    """
    name_counts = top_last_name_counts(purchases_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_tables(batch_df.sparkSession):
            responses_df = resolve_requests(purchases_df, batch_df, name_counts)
            NumberedFolders(batch_df.sparkSession, responses_path).write(
                responses_df, batch_id
            )

    return start(
        requests_df.sparkSession,
        requests_df.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def read_responses(
    spark: SparkSession, responses_path: str, purchase_schema: StructType
) -> DataFrame:
    """Read the responses from all completed batches."""
    return NumberedFolders(spark, responses_path).read_all(
        StructType([*_RESPONSE_SCHEMA, *purchase_schema])
    )
