"""Joins that handle skewed join keys.

Adaptive query execution splits a skewed partition only in some plan shapes, and it considers the
size of a join's input, not its output. These joins first check whether the right side is small
enough to broadcast. If not, a sketch finds the heavy hitters and only those keys are salted, so the
other rows are shuffled once, as in a regular join.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.sources.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.tillhouse.hotKey.rowsPerTask"
FILTER_KEYS_SETTING = "spark.tillhouse.keyFilter.maxKeys"

Key = str | int | None

_DEFAULT_ROWS_PER_TASK = 20_000
_BYTES_PER_HASH = 8
# Any key ranked below this limit accounts for less than 0.1% of the rows.
_MAX_HEAVY_HITTERS = 1_000
# With this many counters, the error of an estimated count is below 0.05% of the total row count.
_SKETCH_COUNTERS = 10_000
_SKETCH_SHARDS = 64


def sketch_frequencies(df: DataFrame, column: Column) -> DataFrame:
    """Estimate the counts of frequent values in one pass, shuffling a bounded-size sketch from each task.

    The sketches are merged in shards, so that no single task receives them all. Returns one row
    per shard with its ``row_count`` and ``frequent``, an array of ``(item, count)``.
    """
    return (
        df.select(
            column.alias("value"),
            pmod(spark_partition_id(), lit(_SKETCH_SHARDS)).alias("shard"),
        )
        .groupBy("shard")
        .agg(
            count("*").alias("row_count"),
            expr(f"approx_top_k(value, {_SKETCH_COUNTERS}, {_SKETCH_COUNTERS})").alias(
                "frequent"
            ),
        )
    )


def find_heavy_hitters(df: DataFrame, key: str) -> dict[Key, int]:
    """Return estimated row counts for the most frequent values of ``key``, including null."""
    counts = (
        sketch_frequencies(df, col(key))
        .select(inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("rows"))
    )
    return dict(counts.orderBy(desc("rows")).take(_MAX_HEAVY_HITTERS))


def compute_salt_counts(
    spark: SparkSession, row_counts: Mapping[Key, int]
) -> dict[Key, int]:
    """Return the number of salt buckets for each key that has too many rows for one task."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    # A few salt buckets per shuffle partition even out hash collisions; more would only add replication.
    max_salt_count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        value: min(max_salt_count, 2 ** math.ceil(math.log2(row_count / rows_per_task)))
        for value, row_count in row_counts.items()
        if row_count > rows_per_task
    }


def find_hot_keys(df: DataFrame, key: str) -> dict[Key, int]:
    """Return the salt count for each hot key of ``df``, or an empty dict if it is small enough to broadcast."""
    return (
        {}
        if fits_broadcast(df)
        else compute_salt_counts(df.sparkSession, find_heavy_hitters(df, key))
    )


def null_safe_isin(key: Column, values: Collection[Key]) -> Column:
    """Test membership like ``isin``, except that null matches ``None`` and the result is never null."""
    return when(key.isNull(), None in values).otherwise(
        key.isin([v for v in values if v is not None])
    )


def salt_count_for_key(key: Column, salt_counts: Mapping[Key, int]) -> Column:
    """Look up each row's key in ``salt_counts``, defaulting to 1."""
    count_expr = lit(1)
    for salt_count in sorted(set(salt_counts.values())):
        count_expr = when(
            null_safe_isin(key, [v for v, n in salt_counts.items() if n == salt_count]),
            salt_count,
        ).otherwise(count_expr)
    return count_expr


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. It is based on file sizes and ignores filter selectivity."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _broadcast_limit(df.sparkSession)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to the shared folder, unless its input is so small that recomputing it is cheaper."""
    return df if fits_broadcast(df) else materialize(df, label)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, *, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches of ``keys_df``.

    The distinct keys are counted, and their hashes are broadcast if they fit within the limit.
    If not, or if ``df`` is too small to benefit, all rows are returned as possible matches.
    Pass the number of keys, or an upper bound, as ``key_count`` to skip the count.
    """
    spark = df.sparkSession
    max_keys = int(
        spark.conf.get(
            FILTER_KEYS_SETTING, str(_broadcast_limit(spark) // _BYTES_PER_HASH)
        )
    )
    hashes = keys_df.select(xxhash64(key).alias("_wanted_hash")).distinct()
    if (
        max_keys <= 0
        or fits_broadcast(df)
        or (hashes.count() if key_count is None else key_count) > max_keys
    ):
        return df, df.filter(lit(False))
    hashes = broadcast(hashes)
    hash_matches = xxhash64(key) == col("_wanted_hash")
    return df.join(hashes, hash_matches, "left_semi"), df.join(
        hashes, hash_matches, "left_anti"
    )


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key may be in ``keys_df``.

    Spark cannot broadcast the preserved side of an outer join. Filtering the other side first has
    a similar effect: only the potentially matching rows of a large table are shuffled.
    """
    return split_by_keys(df, keys_df, key)[0]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    null_safe: bool = False,
    key_counts: Mapping[Key, int] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, as an inner, left, semi or anti join.

    The optimizer overestimates aggregates, so a lookup that appears large is materialized and
    measured before a broadcast is ruled out. ``null_safe`` lets null keys match each other.
    ``key_counts`` accepts a precomputed ``find_heavy_hitters(df, key)``.
    """
    lookup = materialize_if_large(lookup, "lookup")
    if fits_broadcast(lookup):
        return _join(df, broadcast(lookup), key, how, null_safe)
    if key_counts is None:
        key_counts = find_heavy_hitters(df, key)
    return _salted_join(
        df,
        lookup,
        key,
        how,
        null_safe,
        compute_salt_counts(df.sparkSession, key_counts),
        {},
    )


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    right_counts: Mapping[Key, int] | None = None,
) -> DataFrame:
    """Left join to a materialized table, balancing the output across tasks regardless of key skew.

    For each key that produces too many rows, the side with more rows is salted and the other
    side is replicated to every salt bucket. ``right_counts`` accepts a precomputed
    ``find_heavy_hitters(right, key)``.
    """
    if fits_broadcast(right):
        return _join(left, broadcast(right), key, "left", null_safe=False)
    right = prefilter(right.filter(col(key).isNotNull()), left, key)
    left_freqs = find_heavy_hitters(left, key)
    right_freqs = (
        find_heavy_hitters(right, key) if right_counts is None else dict(right_counts)
    )
    output_counts = {
        value: left_freqs.get(value, 1) * right_freqs.get(value, 1)
        for value in left_freqs | right_freqs
    }
    left_salt_counts, right_salt_counts = {}, {}
    for value, salt_count in compute_salt_counts(
        left.sparkSession, output_counts
    ).items():
        larger_side = (
            left_salt_counts
            if left_freqs.get(value, 1) >= right_freqs.get(value, 1)
            else right_salt_counts
        )
        larger_side[value] = salt_count
    # A key salted on the right is known to match, so drop replicated left rows that land in an empty salt bucket.
    joined = _salted_join(
        left,
        right.withColumn("_matched", lit(True)),
        key,
        "left",
        False,
        left_salt_counts,
        right_salt_counts,
    )
    return joined.filter(
        col("_matched").isNotNull() | ~null_safe_isin(col(key), right_salt_counts)
    ).drop("_matched")


def _with_salt(
    df: DataFrame,
    key: str,
    salt_counts: Mapping[Key, int],
    replica_counts: Mapping[Key, int],
) -> DataFrame:
    """Add ``_salt``: rows with a ``salt_counts`` key get one bucket, rows with a ``replica_counts`` key get all."""
    # The partition ID spreads out identical rows. Unlike a random salt, it is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    first_salt = when(
        null_safe_isin(col(key), salt_counts),
        pmod(row_hash, salt_count_for_key(col(key), salt_counts)),
    ).otherwise(0)
    salted = df.withColumn("_salt", first_salt)
    if not replica_counts:
        return salted
    last_salt = col("_salt") + salt_count_for_key(col(key), replica_counts) - 1
    return salted.withColumn("_salt", explode(sequence("_salt", last_salt)))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    null_safe: bool,
    left_salt_counts: Mapping[Key, int],
    right_salt_counts: Mapping[Key, int],
) -> DataFrame:
    if not left_salt_counts and not right_salt_counts:
        return _join(left, right, key, how, null_safe)
    left = _with_salt(left, key, left_salt_counts, right_salt_counts)
    right = _with_salt(
        right, key, right_salt_counts, left_salt_counts
    ).withColumnRenamed("_salt", "_right_salt")
    salt_matches = col("_salt") == col("_right_salt")
    return _join(left, right, key, how, null_safe, salt_matches).drop(
        "_salt", "_right_salt"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    null_safe: bool,
    *conditions: Column,
) -> DataFrame:
    key_matches = (
        col(key).eqNullSafe(col("_right_key"))
        if null_safe
        else col(key) == col("_right_key")
    )
    return left.join(
        right.withColumnRenamed(key, "_right_key"), [key_matches, *conditions], how
    ).drop("_right_key")
