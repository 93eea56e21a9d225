"""Consistency checks, outlier detection and imputation for stored purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct

from tillhouse.functions.amounts import is_finite
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.skew import lookup_join

# Amounts are rounded to cents and then stored as 32-bit floats; a sum can include error from both steps.
ABSOLUTE_TOLERANCE = 0.015
RELATIVE_TOLERANCE = 1e-6

OUTLIER_IQR_MULTIPLIER = 3.0


def check_amount_arithmetic(purchases: DataFrame) -> DataFrame:
    """Return one row for each net total, tax or gross total that is inconsistent with the other amounts."""
    price, rate, net, tax, gross = (
        col(name).cast("double")
        for name in ("price", "salestax", "totalprice", "taxamount", "totalamount")
    )
    checks = {
        "totalprice": (net, price * col("stuckzahl")),
        "taxamount": (tax, net * rate),
        "totalamount": (gross, net + tax),
    }
    stack_args = [
        arg for name, values in checks.items() for arg in (lit(name), *values)
    ]
    stored = col("stored_value")
    expected = col("expected_value")
    return purchases.select(
        "uniqueid",
        stack(lit(len(checks)), *stack_args).alias(
            "column_name", "stored_value", "expected_value"
        ),
    ).filter(
        is_finite(stored)
        & is_finite(expected)
        & (
            F.abs(stored - expected)
            > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
        )
    )


def amount_outliers(
    purchases: DataFrame, iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return purchases whose amount is more than ``iqr_multiplier`` IQRs outside the exact quartiles of their type.

    Amounts must be finite and positive.
    """
    amounts = purchases.select(
        "uniqueid", "purchasetype", col("totalamount").cast("double")
    )
    quartiles = exact_quantiles(
        amounts,
        "purchasetype",
        "totalamount",
        {"lower_quartile": 25, "upper_quartile": 75},
    )
    amount = col("totalamount")
    lower = col("lower_quartile")
    upper = col("upper_quartile")
    margin = iqr_multiplier * (upper - lower)
    return lookup_join(amounts, quartiles, "purchasetype", null_safe=True).filter(
        (amount > upper + margin) | (amount < lower - margin)
    )


def fill_missing_city(purchases: DataFrame) -> DataFrame:
    """Impute a missing city with the most frequent city for its postcode, and add a ``was_filled`` flag."""
    has_city = col("city").isNotNull()
    top_city_by_zip = (
        purchases.filter(has_city & (col("zip") != ""))
        .groupBy("zip", "city")
        .count()
        .groupBy("zip")
        .agg(F.min(struct(-col("count"), "city"))["city"].alias("usual_city"))
    )
    filled = (
        lookup_join(purchases.filter(~has_city), top_city_by_zip, "zip", "left")
        .withColumns(
            {"city": col("usual_city"), "was_filled": col("usual_city").isNotNull()}
        )
        .drop("usual_city")
    )
    return (
        purchases.filter(has_city)
        .withColumn("was_filled", lit(False))
        .unionByName(filled)
    )
