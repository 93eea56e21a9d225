"""Read and write tables as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StructType

from tillhouse.operators.serving_types import JSON_OPTIONS


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object with a field for every column. NaN and infinities become strings."""
    return df.select(to_json(struct("*"), JSON_OPTIONS).alias("json_record"))


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines files, overwriting ``path``."""
    to_json_records(df).write.mode("overwrite").text(path)


def scan_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the parsed fields of each exported line, followed by the raw line as ``json_record``."""
    lines_df = spark.read.text(path).toDF("json_record")
    return lines_df.withColumn("members", from_json("json_record", schema)).select(
        "members.*", "json_record"
    )
