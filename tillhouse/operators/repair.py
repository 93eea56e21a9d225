"""An optional step before cleaning that normalizes values in non-standard formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.repair import (
    standard_address,
    standard_amount,
    standard_date,
    standard_quantity,
    standard_rate,
)
from tillhouse.operators.cleaning import clean_purchases, keep_finite_positive
from tillhouse.operators.sales import compare_views, view_totals
from tillhouse.schema import AMOUNT_FIELDS

_REPAIRS = {
    **dict.fromkeys(AMOUNT_FIELDS, standard_amount),
    "salestax": standard_rate,
    "stuckzahl": standard_quantity,
    "birthday": standard_date,
    "addresszipcity": standard_address,
}


def repair_notation(raw: DataFrame) -> DataFrame:
    """Normalize decimal commas, units, day-first dates and similar formats in raw records. Values remain strings."""
    return raw.withColumns(
        {name: repair(col(name)) for name, repair in _REPAIRS.items()}
    )


def sales_after_repair(raw: DataFrame) -> DataFrame:
    """Compare ``sales_as_delivered`` with ``sales_repaired`` per view and group.

    An amount such as ``12,50`` excludes a purchase from gold, and an address such as
    ``D-10115 Berlin`` leaves it without a city. This measures the impact on sales totals. NaN and
    infinite amounts are excluded, since a single one would propagate to the whole group's sum.
    """

    def compute_totals(records: DataFrame) -> DataFrame:
        return view_totals(keep_finite_positive(clean_purchases(records)))

    return compare_views(
        sales_as_delivered=compute_totals(raw),
        sales_repaired=compute_totals(repair_notation(raw)),
    )
