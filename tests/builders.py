"""Test data builders. Tests override only the fields they need; all personal data is fictional."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import (
    DECLARED_FIELDS,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    REQUEST_SCHEMA,
    SILVER_SCHEMA,
)

SOME_UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"
HEADER = ",".join(DECLARED_FIELDS)

_RAW = {
    "firstname": "Ada",
    "lastname": "Lindner",
    "addresszipcity": "01067 Aue",
    "birthday": "1990-02-03",
    "price": "5",
    "stuckzahl": "2",
    "salestax": "0.25",
    "taxamount": "2.5",
    "totalprice": "10",
    "totalamount": "12.5",
    "purchasetype": "Online",
}
_TYPED = {
    **_RAW,
    "birthday": date(1990, 2, 3),
    "price": 5.0,
    "stuckzahl": 2,
    "salestax": 0.25,
    "taxamount": 2.5,
    "totalprice": 10.0,
    "totalamount": 12.5,
    "zip": "01067",
    "city": "Aue",
}


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(hours=hours)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        EXPORT_SCHEMA,
        ({**_RAW, "uniqueid": f"p{i}", **row} for i, row in enumerate(rows)),
    )


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        SILVER_SCHEMA,
        ({**_TYPED, "uniqueid": f"p{i}", **row} for i, row in enumerate(rows)),
    )


def record(
    record_id: int, uniqueid: str | None, hour: float | None, **fields: object
) -> dict:
    """Build a feed record with ``changed_at`` set to the given hour offset."""
    timestamps = {
        "changed_at": None if hour is None else timestamp_at(hour),
        "received_at": timestamp_at(20),
    }
    return {
        **_RAW,
        "record_id": record_id,
        "delivery_id": 1,
        "uniqueid": uniqueid,
        **timestamps,
        **fields,
    }


def feed(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, FEED_SCHEMA, records)


def requests(
    spark: SparkSession, *lookup_args: tuple[str | None, str | None], first_id: int = 0
) -> DataFrame:
    return table(
        spark,
        REQUEST_SCHEMA,
        ((i, timestamp_at(0), *pair) for i, pair in enumerate(lookup_args, first_id)),
    )


def csv_line(uniqueid: str, **fields: str) -> str:
    return ",".join(
        {**_RAW, "uniqueid": uniqueid, **fields}[name] for name in DECLARED_FIELDS
    )


def write_file(path: Path, *lines: str, end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def evaluate_on_texts(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Sequence[str | None],
) -> dict:
    """Apply ``column_fn`` to each text and return the results keyed by text."""
    input_df = table(spark, "text string", ((text,) for text in texts)).repartition(1)
    return dict(input_df.select("text", column_fn(col("text"))).collect())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of bytes streamed from local files while ``job`` runs. Requires a local-mode session."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    job()
    return statistics.getLong("bytesRead") - bytes_before
