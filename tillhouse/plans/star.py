"""Star schema for the gold layer: a purchase fact table with buyer, place and type dimensions.

Dimensions are append-only, so surrogate keys stored by reports stay stable across loads.
Keys are sequential rather than hashed, because 64-bit hashes of billions of buyers would collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, octet_length
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.skew import lookup_join
from tillhouse.schema import BUYER_FIELDS, SILVER_SCHEMA, empty_dataframe
from tillhouse.sources.files import StoragePath
from tillhouse.sources.layers import write_layer
from tillhouse.sources.workspace import intermediate_tables, materialize

DIMENSIONS = {
    "buyer": BUYER_FIELDS,
    "place": ("zip", "city"),
    "type": ("purchasetype",),
}
MEASURES = ("price", "stuckzahl", "salestax", "taxamount", "totalprice", "totalamount")
KEYS = tuple(f"{name}_key" for name in DIMENSIONS)


class StarSchema:
    """The Parquet tables ``fact_purchase``, ``dim_buyer``, ``dim_place`` and ``dim_type`` under ``root``.

    Dimension members are matched by exact, null-safe equality. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def load(self, purchases: DataFrame) -> None:
        """Append new dimension members from the stored table ``purchases``, then overwrite the fact table.

        This order preserves referential integrity even if the load is interrupted.
        The load is idempotent: repeating it changes no keys or rows.
        """
        natural_keys = (
            _natural_key(fields).alias(name) for name, fields in DIMENSIONS.items()
        )
        facts = purchases.select("uniqueid", *natural_keys, *MEASURES)
        with intermediate_tables(self.spark):
            # Join buyers last: it is the only join likely to shuffle, and by then the rows are narrow.
            for name, fields in reversed(DIMENSIONS.items()):
                self._add_members(name, purchases)
                key_lookup = self.dimension(name).select(
                    _natural_key(fields).alias(name), f"{name}_key"
                )
                facts = lookup_join(facts, key_lookup, name).drop(name)
            write_layer(
                facts.select("uniqueid", *KEYS, *MEASURES), f"{self.root}/fact_purchase"
            )

    def facts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/fact_purchase")

    def dimension(self, name: str) -> DataFrame:
        """Return the surrogate key and attributes of every member ever loaded into the dimension."""
        schema = StructType(
            [
                StructField(f"{name}_key", LongType()),
                *(SILVER_SCHEMA[f] for f in DIMENSIONS[name]),
            ]
        )
        if not StoragePath(self.spark, self._folder(name)).holds_data():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._folder(name))

    def with_members(self, facts: DataFrame) -> DataFrame:
        """Join dimension attributes to facts from the current or an earlier load, placing the measures last."""
        non_measure_cols = [name for name in facts.columns if name not in MEASURES]
        for name in reversed(DIMENSIONS):
            facts = lookup_join(facts, self.dimension(name), f"{name}_key")
        return facts.select(
            *non_measure_cols,
            *(field for fields in DIMENSIONS.values() for field in fields),
            *MEASURES,
        )

    def _add_members(self, name: str, purchases: DataFrame) -> None:
        fields = DIMENSIONS[name]
        existing = self.dimension(name)
        join_condition = [
            F.col(f"seen.{field}").eqNullSafe(F.col(f"known.{field}"))
            for field in fields
        ]
        incoming = purchases.select(*fields).distinct().alias("seen")
        new_members = materialize(
            incoming.join(existing.alias("known"), join_condition, "left_anti"),
            f"unseen-{name}",
        )
        if new_members.isEmpty():
            return
        max_key = existing.agg(F.max(f"{name}_key")).first()[0] or 0
        keyed_members = _with_row_number(new_members).select(
            (F.col("number") + max_key).alias(f"{name}_key"), *fields
        )
        keyed_members.write.parquet(self._folder(name), mode="append")

    def _folder(self, name: str) -> str:
        return f"{self.root}/dim_{name}"


def _natural_key(fields: Sequence[str]) -> Column:
    """Encode ``fields`` as a collision-free join key: values are length-prefixed and nulls become a dash."""
    string_cols = (F.col(name).cast("string") for name in fields)
    return concat(
        *(
            coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
            for col in string_cols
        )
    )


def _with_row_number(parquet_df: DataFrame) -> DataFrame:
    """Add a gapless, 1-based ``number`` to a Parquet scan. File order keeps it deterministic across task retries."""
    rows = parquet_df.select("*", "_metadata.file_name", "_metadata.row_index")
    # This unpartitioned window only processes one row per file.
    offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    file_offsets = (
        rows.groupBy("file_name").count().select("file_name", offset.alias("earlier"))
    )
    return lookup_join(rows, file_offsets, "file_name").withColumn(
        "number", F.col("earlier") + F.col("row_index") + 1
    )
