"""Preflight checks on an export for issues that the retention gate misses because it only counts rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillhouse.functions.amounts import is_finite
from tillhouse.operators.cleaning import (
    clean_purchases,
    keep_positive,
    project_declared,
    split_address,
    parse_complete_records,
)
from tillhouse.operators.quality import null_profile
from tillhouse.operators.skew import lookup_join
from tillhouse.schema import AMOUNT_FIELDS, SILVER_COLUMNS

# A column has drifted if its null rate increases by more than this.
MAX_NULL_SHARE_RISE = 0.05


def null_share_drift(
    stored: DataFrame, raw: DataFrame, max_increase: float = MAX_NULL_SHARE_RISE
) -> DataFrame:
    """Compare each silver column's null rate between the stored layer and the export's parsed complete records.

    If a source switches to decimal commas or moves a field, cleaning drops no rows but the gold
    layer would end up empty. ``drifted`` flags such columns. The rates are null for an empty table.
    """
    incoming = split_address(parse_complete_records(project_declared(raw)))
    profiles = null_profile(stored.select(*SILVER_COLUMNS), "stored").unionByName(
        null_profile(incoming, "export")
    )

    def get_null_rate(stage: str) -> Column:
        return F.max(when(col("stage") == stage, try_divide("null_count", "row_count")))

    return profiles.groupBy("column_name").agg(
        get_null_rate("stored").alias("stored_share"),
        get_null_rate("export").alias("export_share"),
        coalesce(
            get_null_rate("export") - get_null_rate("stored") > max_increase, lit(False)
        ).alias("drifted"),
    )


def unloadable_amounts(raw: DataFrame) -> DataFrame:
    """Return the NaN and infinite amounts this export would write to gold, one row per purchase and column.

    Most SQL databases reject these values, but only after the load has truncated the table. Few IDs
    have such an amount in any of their rows, so only those IDs are cleaned.
    """

    def find_non_finite_amounts(purchases: DataFrame) -> DataFrame:
        amounts = purchases.unpivot(
            "uniqueid", list(AMOUNT_FIELDS), "column_name", "amount"
        )
        return amounts.filter(~is_finite(col("amount")))

    records = project_declared(raw)
    candidate_ids = (
        find_non_finite_amounts(parse_complete_records(records))
        .select("uniqueid")
        .distinct()
    )
    return find_non_finite_amounts(
        keep_positive(
            clean_purchases(
                lookup_join(records, candidate_ids, "uniqueid", "left_semi")
            )
        )
    )
