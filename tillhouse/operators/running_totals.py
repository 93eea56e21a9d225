"""Sales totals that can be updated incrementally without rescanning all purchases.

Totals are stored as *balances*: integer units per view, group and magnitude band (see
``tillhouse.functions.amounts``). Retracting a purchase is exact, so rounding errors never accumulate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillhouse.functions.amounts import from_units, magnitude_band, to_units
from tillhouse.operators.cleaning import keep_finite_positive
from tillhouse.operators.sales import explode_by_view

BALANCE_SCHEMA = "view_name string, group_value string, band int, purchase_count bigint, units decimal(38,0)"
SALE_SCHEMA = "struct<purchasetype: string, city: string, totalamount: float>"


def sale_struct() -> Column:
    """Return a struct of the purchase columns needed to compute the totals."""
    return struct("purchasetype", "city", "totalamount")


def to_balance_deltas(purchases: DataFrame, sign: Column) -> DataFrame:
    """Return balance deltas that add (``sign`` 1) or retract (-1) purchases with a finite, positive amount."""
    amount = col("totalamount")
    deltas = (
        keep_finite_positive(purchases)
        .withColumn("band", magnitude_band(amount))
        .withColumns(
            {
                "purchase_count": sign.cast("bigint"),
                "units": to_units(amount * sign, col("band")),
            }
        )
    )
    return explode_by_view(deltas, "band", "purchase_count", "units")


def merge_balances(*balances: DataFrame) -> DataFrame:
    """Sum balances and deltas, dropping groups whose purchases have all been retracted."""
    return (
        reduce(DataFrame.unionByName, balances)
        .groupBy("view_name", "group_value", "band")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("units").alias("units"),
        )
        .filter(col("purchase_count") != 0)
    )


def sales_totals(balances: DataFrame) -> DataFrame:
    """Aggregate balances into ``purchase_count`` and ``totalsales`` per view and group."""
    return balances.groupBy("view_name", "group_value").agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.sum(from_units(col("units"), col("band"))).alias("totalsales"),
    )
