"""Materialize intermediate tables in the cluster's shared directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and
gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import StoragePath

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark).rstrip('/')}/tillhouse/{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so that it is computed only once."""
    path = new_temp_path(df.sparkSession, label)
    _scoped_paths.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_parts(
    first_df: DataFrame, remaining_dfs: Iterable[DataFrame], label: str
) -> DataFrame:
    """Like ``materialize``, but compute and write several DataFrames sequentially into one table."""
    path = new_temp_path(first_df.sparkSession, label)
    _scoped_paths.get([]).append(path)
    first_df.write.parquet(path)
    for part_df in remaining_dfs:
        part_df.write.parquet(path, mode="append")
    return first_df.sparkSession.read.schema(first_df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were materialized inside this block.

    DataFrames are lazy and may still depend on those tables, so consume or write them inside the block.
    """
    temp_paths: list[str] = []
    token = _scoped_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in temp_paths:
            StoragePath(spark, path).remove()
