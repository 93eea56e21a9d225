"""Helpers for applying NumPy functions to a DataFrame's text column in batches of a few megabytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import select_id_and_text, sanitized_text
from tillhouse.operators.skew import estimate_size_bytes

T = TypeVar("T")

# Keep slices small: a task's intermediate arrays take roughly a dozen times the memory of the text being processed.
SLICE_BYTES = 2 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame across all cores if it is small enough to be read by a single task."""
    spark = df.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if estimate_size_bytes(df) <= max_partition_bytes
        else df
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices of about ``slice_bytes`` bytes of text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
        offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], result_schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to the text column, returning ``doc_id`` and the ``result_schema`` columns for each input row."""
    schema = result_schema.insert(0, pa.field("doc_id", pa.int64()))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *func(batch["text"])], schema=schema
            )

    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        map_partition, from_arrow_schema(schema)
    )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even in a process that cannot import its class."""

    def __init__(self, value: object) -> None:
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def broadcast_model(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a fixed-size object. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter ``docs`` to rows whose text satisfies ``predicate``, keeping all columns without a join."""
    broadcast_predicate = broadcast_model(docs.sparkSession, predicate)

    @arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        masks = [
            broadcast_predicate.value(batch["text"])
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.zeros(0, bool), *masks]))

    # Mark the UDF as nondeterministic so the optimizer does not push the filter below the repartition.
    return repartition_if_small(docs).where(
        is_accepted.asNondeterministic()(sanitized_text())
    )
