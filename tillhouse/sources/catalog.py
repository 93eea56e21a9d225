"""The serving table and its views in Spark's catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.serving_types import quoted
from tillhouse.schema import SALES_VIEWS
from tillhouse.session import session_settings
from tillhouse.sources.files import StoragePath
from tillhouse.sources.serving import SERVING_TABLE, ServingStore
from tillhouse.sources.workspace import new_temp_path


class CatalogStore(ServingStore):
    """A serving store backed by a Parquet table in ``database``.

    If ``location`` is set, a new table stores its files under that directory instead of the warehouse.
    A session without a persistent metastore can then ``attach`` to the same files.

    If ``buckets`` is set, a new table is bucketed and sorted by purchase ID. This adds a shuffle
    to each load, but lets a lookup by ID read one file instead of scanning all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table: str = SERVING_TABLE,
        *,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, table)
        self.database = database
        self.location = location
        self.buckets = buckets

    def ensure_table(self, schema: StructType) -> None:
        bucket_clause = (
            f"CLUSTERED BY (uniqueid) SORTED BY (uniqueid) INTO {self.buckets:d} BUCKETS"
            if self.buckets
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} {self._location_clause('')}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(self.table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {bucket_clause} {self._location_clause(self.table)}"
        )

    def add_text_columns(self, names: Sequence[str]) -> None:
        if names:
            column_defs = ", ".join(f"{quoted(name)} STRING" for name in names)
            self.spark.sql(
                f"ALTER TABLE {self._qualified(self.table)} ADD COLUMNS ({column_defs})"
            )

    def reload_table(self, df: DataFrame) -> None:
        if self.buckets:
            # Repartition by the bucket key, or every task would write a file for every bucket.
            df = df.repartition(self.buckets, "uniqueid")
        columns = ", ".join(map(quoted, df.columns))
        # Dynamic overwrite mode would leave stale data in partitions that receive no new rows.
        with session_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self._qualified(self.table)} ({columns}) SELECT * FROM {{rows}}",
                rows=df,
            )

    def register_views(self) -> None:
        for view, column in SALES_VIEWS.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._qualified(view)} AS "
                f"SELECT {column}, sum(totalamount) AS totalsales FROM {self._qualified(self.table)} GROUP BY {column}"
            )

    def read(self, name: str | None = None) -> DataFrame:
        return self.spark.table(self._qualified(name or self.table))

    def attach(self) -> None:
        """Register the table and its views over the files in ``location``, unless the table already exists.

        A location without files raises an error, so a mistyped path is not treated as an empty table.
        """
        if self.location is not None and not self.spark.catalog.tableExists(
            self._qualified(self.table)
        ):
            self.ensure_table(
                self.spark.read.parquet(f"{self.location}/{self.table}").schema
            )
            self.register_views()

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def _location_clause(self, subdirectory: str) -> str:
        if self.location is None:
            return ""
        directory = StoragePath(self.spark, f"{self.location}/{subdirectory}")
        directory.make_folder()
        escaped_path = str(directory).replace("\\", "\\\\").replace("'", "\\'")
        return f"LOCATION '{escaped_path}'"


def create_scratch_store(spark: SparkSession) -> CatalogStore:
    """Create a store with its own database in the shared temp directory, isolating trial runs from live tables."""
    return CatalogStore(
        spark, f"tillhouse_{uuid.uuid4().hex}", new_temp_path(spark, "serving")
    )
