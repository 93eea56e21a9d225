"""Tables with idempotent batch writes, so a batch can be retried after a crash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part
from pyspark.sql.types import StructType

from tillhouse.sources.files import StoragePath

_VERSION_MARKER_PREFIX = "_EDITION_"


class NumberedFolders:
    """Parquet batches stored in the subdirectories ``0``, ``1``, ... of a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from an earlier attempt with the same ID."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._root}/{batch_id}", mode="overwrite")

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all batches up to and including the latest committed one."""
        root = StoragePath(self._spark, self._root)
        reader = self._spark.read.schema(schema)
        batch_ids = sorted(
            (int(name) for name in root.child_names() if name.isdigit()), reverse=True
        )
        latest_committed = next(
            (batch_id for batch_id in batch_ids if root.holds(f"{batch_id}/_SUCCESS")),
            None,
        )
        if latest_committed is None:
            return reader.parquet()
        batch_id = split_part(col("_metadata.file_path"), lit("/"), lit(-2)).cast(
            "long"
        )
        return reader.parquet(self._root, recursiveFileLookup=True).filter(
            batch_id <= latest_committed
        )


class VersionedTable:
    """A table that is fully replaced on each write, with each version derived from the previous one.

    Writes alternate between two directories, so the previous version stays intact until the new one
    is committed and old versions do not accumulate.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema

    def newest(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        names = [
            name
            for slot in (0, 1)
            for name in StoragePath(self._spark, self._folder(slot)).child_names()
        ]
        return max(
            (
                int(name.removeprefix(_VERSION_MARKER_PREFIX))
                for name in names
                if name.startswith(_VERSION_MARKER_PREFIX)
            ),
            default=None,
        )

    def read(self, version: int | None) -> DataFrame:
        """Read the latest or previous version. Return an empty DataFrame if ``version`` is negative or ``None``."""
        if version is None or version < 0:
            return self._spark.read.schema(self._schema).parquet()
        if not StoragePath(self._spark, self._folder(version)).holds(
            f"{_VERSION_MARKER_PREFIX}{version}"
        ):
            raise FileNotFoundError(f"{self._root} does not hold edition {version}")
        return self._spark.read.schema(self._schema).parquet(self._folder(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write the next version, or overwrite the latest one."""
        if version < (self.newest() or 0):
            raise FileExistsError(
                f"{self._root} holds later editions than {version}, made by another job"
            )
        df.write.parquet(self._folder(version), mode="overwrite")
        StoragePath(
            self._spark, f"{self._folder(version)}/{_VERSION_MARKER_PREFIX}{version}"
        ).write_text("")

    def _folder(self, version: int) -> str:
        return f"{self._root}/{version % 2}"
