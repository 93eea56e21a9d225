"""DataFrame helpers that run no Python on the executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum number of rows (two integers each) that ``prefilter_by_bitmap`` broadcasts.
_BITMAP_WORDS = 1 << 19


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with intermediate ones."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Build a small DataFrame with the given column types, embedded in the query plan to avoid a Python worker."""
    parsed_rows = from_json(
        lit(json.dumps(list(rows), separators=(",", ":"))), "array<array<string>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(explode(parsed_rows).alias("cells"))
        .select(
            *(
                col("cells")[index].cast(dtype).alias(name)
                for index, (name, dtype) in enumerate(column_types.items())
            )
        )
    )


def nest_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct, so intermediate columns cannot collide with the caller's."""
    return df.select(struct("*").alias("row"))


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return call_function("div", dividend, lit(divisor))


def rank_within(
    rows: DataFrame,
    key: str,
    sort_hash: Column,
    tiebreakers: Sequence[Column] = (),
    *,
    width: Column | int = 1,
) -> DataFrame:
    """Add a 0-based ``rank`` within each non-null ``key``, ordered by ``sort_hash``.

    Each row occupies ``width`` positions. The leading bits of the 64-bit ``sort_hash`` split each key into
    as many buckets as there are shuffle partitions. A rank is the offset within the bucket plus the total
    width of the preceding buckets. This spreads a skewed key across all tasks, and the ranks do not
    depend on the bucket count. ``rows`` is evaluated twice and must be deterministic.
    """
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = rows.withColumn("_draw", sort_hash).withColumn(
        "_lane", shiftright(shiftright("_draw", 32) * num_buckets, 32)
    )
    bucket_sizes_df = bucketed_df.groupBy(key, "_lane").agg(
        F.sum(lit(width)).alias("places")
    )
    bucket_offset = F.sum("places").over(
        Window.partitionBy(key).orderBy("_lane")
    ) - col("places")
    offsets_df = bucket_sizes_df.select(key, "_lane", bucket_offset.alias("_start"))
    running_window = (
        Window.partitionBy(key, "_lane")
        .orderBy("_draw", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_in_bucket = F.sum(lit(width)).over(running_window) - width
    return (
        bucketed_df.withColumn("rank", rank_in_bucket)
        .join(offsets_df, [key, "_lane"])
        .withColumn("rank", col("_start") + col("rank"))
        .drop("_draw", "_lane", "_start")
    )


def prefilter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: str, *, negate: bool = False
) -> DataFrame:
    """Return all ``rows`` whose key is in ``keys_df``, plus some false positives, without shuffling ``rows``.

    Keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). It is selective up to about ten
    million keys, with increasingly many false positives beyond that. ``negate`` returns the complement.
    """
    bit_index = pmod(xxhash64(key), lit(64 * _BITMAP_WORDS))
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_bit_set = [word_index == col("_word"), mask.bitwiseAND(col("_bits")) != 0]
    return rows.join(
        broadcast(bitmap_df), is_bit_set, "left_anti" if negate else "left_semi"
    )
