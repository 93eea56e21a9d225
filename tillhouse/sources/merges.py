"""Upserts and deletes on a layer that stays readable as plain Parquet.

Purchase IDs are random, so even a small batch touches every file of a large layer, and Spark
cannot overwrite a directory while reading it. A merge therefore writes to a staging directory next
to the layer and then publishes the result to the layer's path. There is no merge-on-read overhead::

    layer/                    current rows, each with the record_id that last changed it
    layer.merges/records/     latest version (record_time, record_id) of each changed or deleted ID
    layer.merges/staged/      merged rows waiting to be published
    layer.merges/PUBLISHED    number of the last merge that was published or abandoned

A merge commits when its record versions are written. A failure before that leaves the layer unchanged;
after a later failure, reads use the staged rows until the next merge publishes them.
A full refresh resets the merge state. Concurrent writers are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.operators.skew import fits_broadcast, prefilter, split_by_keys
from tillhouse.sources.batches import VersionedTable
from tillhouse.sources.files import StoragePath
from tillhouse.sources.workspace import intermediate_tables, materialize

_RECORD_SCHEMA = (
    "uniqueid string, version struct<record_time: timestamp, record_id: bigint>"
)
# Marks a layer as written by a merge. Any other overwrite of the layer removes this file.
_MERGED_MARKER = "_MERGED"


class MergedLayer:
    """A Parquet layer with one row per ``uniqueid``, reflecting the latest record for that ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        merge_dir = f"{path.rstrip('/')}.merges"
        self._records = VersionedTable(spark, f"{merge_dir}/records", _RECORD_SCHEMA)
        self._staged = f"{merge_dir}/staged"
        self._published = StoragePath(spark, f"{merge_dir}/PUBLISHED")

    def has_merges(self) -> bool:
        """Return whether any merge has been committed since the last full refresh."""
        return (
            StoragePath(self.spark, self.path).holds(_MERGED_MARKER)
            or self._is_interrupted()
        )

    def read(self) -> DataFrame:
        """Read the current rows with a plain Parquet scan."""
        return self.spark.read.parquet(
            self._staged if self._is_interrupted() else self.path
        )

    def read_with_record_id(self) -> DataFrame:
        """Read the current rows with the ``record_id`` that last changed each one, or null if there is none."""
        df = self.read()
        return (
            df
            if "record_id" in df.columns
            else df.withColumn("record_id", lit(None).cast("bigint"))
        )

    def merge(self, source_df: DataFrame) -> None:
        """Apply the upserts and deletes in ``source_df``.

        Expects one row per ID, with the layer's columns, ``record_id``, ``record_time`` and optionally ``deleted``.

        Records no newer than the stored version of their ID are ignored, so merges are idempotent and
        order-independent, and a stale record cannot restore a deleted row. If no record is newer, nothing
        is written. Existing rows are not shuffled as long as the hashes of the changed IDs can be broadcast.
        Layer columns missing from ``source_df`` are null in the upserted rows.
        """
        versions_df = self._settled_records()
        with intermediate_tables(self.spark):
            changes_df = materialize(
                _filter_newer_records(versions_df, source_df), "news"
            )
            if changes_df.isEmpty():
                return
            target_df = self.read_with_record_id()
            upserts_df = (
                changes_df.filter(~col("deleted"))
                if "deleted" in changes_df.columns
                else changes_df
            )
            upserts_df = upserts_df.select(
                [name for name in target_df.columns if name in upserts_df.columns]
            )
            merged_df = _exclude_changed_ids(target_df, changes_df).unionByName(
                upserts_df, allowMissingColumns=True
            )
            merged_df.write.parquet(self._staged, mode="overwrite")
            self._commit(
                _exclude_changed_ids(versions_df, changes_df).union(
                    changes_df.select(versions_df.columns)
                )
            )

    def put(self, source_df: DataFrame) -> None:
        """Upsert one full row per ID, ignoring versions. As after a full refresh, any subsequent record supersedes it.

        New columns are appended to the layer's schema and are null in unchanged rows.
        ``source_df`` is computed once, directly into the staging directory, and the unchanged rows are then appended.
        """
        versions_df = self._settled_records()
        target_df = self.read()
        observation = Observation()
        # Union each side with an empty copy of the other to align their schemas.
        upserts_df = target_df.limit(0).unionByName(source_df, allowMissingColumns=True)
        upserts_df.observe(observation, count("*").alias("rows")).write.parquet(
            self._staged, mode="overwrite"
        )
        id_count = observation.get["rows"]
        with intermediate_tables(self.spark):
            # Materialize the IDs before more rows are appended to the staging directory they are read from.
            ids_df = materialize(
                self.spark.read.schema(upserts_df.schema)
                .parquet(self._staged)
                .select("uniqueid"),
                "ids",
            )
            unchanged_df = _exclude_changed_ids(
                target_df, ids_df, id_count
            ).unionByName(source_df.limit(0), allowMissingColumns=True)
            unchanged_df.write.parquet(self._staged, mode="append")
            self._commit(
                _exclude_changed_ids(versions_df, ids_df, id_count)
                if self.has_merges()
                else versions_df
            )

    def refresh_staged_copy(self) -> None:
        """Overwrite the staged data left by an abandoned merge with the current layer, so no stale rows remain."""
        if (
            StoragePath(self.spark, self._staged).exists()
            and not self._is_interrupted()
        ):
            self.read().write.parquet(self._staged, mode="overwrite")

    def abandon_merge(self) -> None:
        """Abandon any interrupted merge before a full refresh overwrites the layer."""
        if self._is_interrupted():
            self._published.write_text(str(self._records.newest()))

    def _settled_records(self) -> DataFrame:
        """Finish any interrupted merge, then return the latest version of each changed ID."""
        if self._is_interrupted():
            self._publish()
        return self._records.read(self._records.newest() if self.has_merges() else None)

    def _commit(self, versions_df: DataFrame) -> None:
        self._records.write(versions_df, (self._records.newest() or 0) + 1)
        self._publish()
        StoragePath(self.spark, self._staged).remove()

    def _is_interrupted(self) -> bool:
        last_commit = self._records.newest()
        return last_commit is not None and not (
            self._published.exists() and self._published.read_text() == str(last_commit)
        )

    def _publish(self) -> None:
        self.spark.read.parquet(self._staged).write.parquet(self.path, mode="overwrite")
        StoragePath(self.spark, f"{self.path}/{_MERGED_MARKER}").write_text("")
        self._published.write_text(str(self._records.newest()))


def _filter_newer_records(versions_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the source records that are newer than the stored version of their ID, with a ``version`` column."""
    incoming_df = source_df.withColumn("version", struct("record_time", "record_id"))
    if not fits_broadcast(versions_df):
        incoming_df = materialize(incoming_df, "records")
    known_versions_df = prefilter(versions_df, incoming_df, "uniqueid").toDF(
        "uniqueid", "known_version"
    )
    is_newer = col("known_version").isNull() | (col("version") > col("known_version"))
    return (
        incoming_df.join(known_versions_df, "uniqueid", "left")
        .filter(is_newer)
        .drop("known_version")
    )


def _exclude_changed_ids(
    df: DataFrame, changes_df: DataFrame, id_count: int | None = None
) -> DataFrame:
    candidates_df, unmatched_df = split_by_keys(
        df, changes_df, "uniqueid", key_count=id_count
    )
    return unmatched_df.unionByName(
        candidates_df.join(changes_df.select("uniqueid"), "uniqueid", "left_anti")
    )
