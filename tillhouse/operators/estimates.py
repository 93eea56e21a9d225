"""Single-pass approximate aggregations that shuffle small sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    upper,
    when,
    xxhash64,
)

from tillhouse.operators.cleaning import is_complete
from tillhouse.operators.quality import MIN_RETENTION_PERCENT, retention_gate
from tillhouse.operators.skew import sketch_frequencies
from tillhouse.schema import BUYER_FIELDS

# A retention estimate within this many percentage points of the threshold is inconclusive.
RETENTION_MARGIN = 2
FREQUENT_NAME_THRESHOLD = 0.005
REPORTED_PERCENTILES = (25, 50, 75, 90, 99)

# Summing 64 HyperLogLog estimates (2^12 registers each) over disjoint IDs gives a standard error of 0.2%.
_ID_SHARDS = 64
_ID_SKETCH_BITS = 12
# 2^14 registers give a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14
# A percentile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000
# The error bound of ``sketch_frequencies``, as a fraction of all rows.
_FREQUENCY_ERROR = 0.0005


def _approx_distinct_count(hashes: Column, precision_bits: int) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(hashes, precision_bits))


def approx_retention_check(
    raw: DataFrame, min_percent: float = MIN_RETENTION_PERCENT
) -> DataFrame:
    """Return one row estimating the retention check as ``pass``, ``fail`` or ``unsure``, without cleaning the data."""
    id_hash = when(is_complete(), xxhash64("uniqueid"))
    shards = (
        raw.select(id_hash.alias("id_hash"))
        .groupBy(pmod("id_hash", lit(_ID_SHARDS)))
        .agg(
            count("*").alias("rows"),
            count("id_hash").alias("complete"),
            _approx_distinct_count(col("id_hash"), _ID_SKETCH_BITS).alias("ids"),
        )
    )
    row_count, complete_count, id_count = (
        coalesce(F.sum(name), lit(0)) for name in ("rows", "complete", "ids")
    )
    silver_estimate = least(id_count, complete_count)
    verdict = (
        when(
            retention_gate(row_count, silver_estimate, min_percent + RETENTION_MARGIN),
            "pass",
        )
        .when(
            retention_gate(row_count, silver_estimate, min_percent - RETENTION_MARGIN),
            "unsure",
        )
        .otherwise("fail")
    )
    return shards.agg(
        row_count.alias("bronze_count"),
        complete_count.alias("complete_count"),
        silver_estimate.alias("silver_estimate"),
        verdict.alias("verdict"),
    )


def approx_buyers_per_city(purchases: DataFrame) -> DataFrame:
    """Return the exact purchase count and approximate distinct buyer count per city."""
    buyer_estimate = _approx_distinct_count(xxhash64(*BUYER_FIELDS), _BUYER_SKETCH_BITS)
    return purchases.groupBy("city").agg(
        count("*").alias("purchase_count"),
        least(buyer_estimate, count("*")).alias("buyer_estimate"),
    )


def approx_amount_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = REPORTED_PERCENTILES
) -> DataFrame:
    """Return one row per purchase type and approximate percentile. Amounts are observed values, not interpolated."""
    amounts = percentile_approx(
        "totalamount", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantiles_by_type = purchases.groupBy("purchasetype").agg(
        count("*").alias("purchase_count"),
        map_from_arrays(lit(list(percentiles)), amounts).alias("amounts"),
    )
    return quantiles_by_type.select(
        "*", explode("amounts").alias("pct", "amount")
    ).select("purchasetype", "pct", "purchase_count", col("amount").cast("double"))


def frequent_last_names(
    raw: DataFrame, min_support: float = FREQUENT_NAME_THRESHOLD
) -> DataFrame:
    """Return the upper-cased last names whose relative frequency among non-empty names is at least ``min_support``.

    There are no false negatives. Names below the threshold by up to 0.1% of the rows may also be returned.
    """
    shards = sketch_frequencies(raw.filter(col("lastname") != ""), upper("lastname"))
    # The window covers only the sketch's small, fixed number of shards.
    total_rows = F.sum("row_count").over(Window.partitionBy(col("shard").isNull()))
    return (
        shards.withColumn("all_rows", total_rows)
        .select("all_rows", inline("frequent"))
        .groupBy(col("item").alias("name_upper"), "all_rows")
        .agg(F.sum("count").alias("count_estimate"))
        .filter(
            col("count_estimate") >= col("all_rows") * (min_support - _FREQUENCY_ERROR)
        )
        .drop("all_rows")
    )
