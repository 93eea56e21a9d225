"""An append-only Parquet table, bucketed by purchase ID so that joins on the ID do not shuffle it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import StoragePath


class BucketedLedger:
    """A ledger with one subdirectory per batch. The first writer's shuffle partition count sets the bucket count."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = str(StoragePath(spark, path))
        self._schema = schema

    def write(self, entries_df: DataFrame, batch_id: int) -> None:
        """Append a batch of entries, overwriting any partial output from an earlier attempt at ``batch_id``."""
        num_buckets = self._buckets()
        writer = entries_df.repartition(num_buckets, "uniqueid").write.bucketBy(
            num_buckets, "uniqueid"
        )
        with self._table_name() as table_name:
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=f"{self._path}/{batch_id}"
            )

    def read(self) -> DataFrame:
        """Read all ledger entries."""
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY (uniqueid) INTO {self._buckets()} BUCKETS LOCATION {{path}}",
                path=self._path,
            )
            return self._spark.table(table_name)

    def _buckets(self) -> int:
        marker = StoragePath(self._spark, f"{self._path}/_BUCKETS")
        if not marker.exists() or not marker.read_text():
            marker.write_text(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return int(marker.read_text())

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
        """
        table_name = f"tillhouse_ledger_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
