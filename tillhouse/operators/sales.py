"""Sales totals and their breakdowns.

``sales_by_type`` and ``sales_by_city`` sum their input unfiltered, as the serving views do. The
reports with shares, ranks or means expect finite amounts (see ``keep_finite_positive``). Strings are
grouped by exact match and nulls form their own group, unless a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    desc,
    first,
    floor,
    grouping,
    grouping_id,
    lit,
    row_number,
    rtrim,
    upper,
    when,
    year,
)

from tillhouse.functions.amounts import finite_sum
from tillhouse.functions.parsing import parse_amount
from tillhouse.operators.cleaning import (
    DEDUPE_ORDER_FIELDS,
    ascending_nulls_last,
    dedupe_by_key,
    keep_positive,
    project_declared,
    split_address,
    parse_complete_records,
)
from tillhouse.operators.skew import lookup_join, materialize_if_large
from tillhouse.schema import SALES_VIEWS

BASIS_POINTS = 10_000


def _total_sales() -> Column:
    return F.sum("totalamount").alias("totalsales")


def _purchase_count() -> Column:
    return count("*").alias("purchase_count")


def _sales_by(purchases: DataFrame, column: str, collation: str | None) -> DataFrame:
    group_key = (
        col(column) if collation is None else collate(column, collation).alias(column)
    )
    return purchases.groupBy(group_key).agg(_total_sales())


def sales_by_type(purchases: DataFrame, collation: str | None = None) -> DataFrame:
    """Sum sales per purchase type. A collation such as ``UTF8_LCASE_RTRIM`` groups equivalent strings together."""
    return _sales_by(purchases, "purchasetype", collation)


def sales_by_city(purchases: DataFrame, collation: str | None = None) -> DataFrame:
    """Sum sales per city, across its postcodes. ``collation`` works as in ``sales_by_type``."""
    return _sales_by(purchases, "city", collation)


def explode_by_view(df: DataFrame, *measures: str) -> DataFrame:
    """Unpivot each row into a ``view_name`` and ``group_value`` row per sales view, so one scan serves both views."""
    group_cols = [col(column).alias(view) for view, column in SALES_VIEWS.items()]
    return df.select(*measures, *group_cols).unpivot(
        list(measures), list(SALES_VIEWS), "view_name", "group_value"
    )


def view_totals(purchases: DataFrame) -> DataFrame:
    """Compute the totals for both sales views in a single scan."""
    return (
        explode_by_view(purchases, "totalamount")
        .groupBy("view_name", "group_value")
        .agg(_total_sales())
    )


def compare_views(**versions: DataFrame) -> DataFrame:
    """Combine several versions of ``view_totals`` into one column per version, with null for missing groups."""
    renamed_dfs = (
        totals.withColumnRenamed("totalsales", name)
        for name, totals in versions.items()
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), renamed_dfs
    )
    return unioned.groupBy("view_name", "group_value").agg(
        *(F.max(name).alias(name) for name in versions)
    )


def sales_ignoring_case(purchases: DataFrame) -> DataFrame:
    """Compute both views as grouped by a database that ignores case and trailing spaces."""
    totals_by_spelling = view_totals(purchases)
    return totals_by_spelling.groupBy(
        "view_name", rtrim(upper("group_value")).alias("group_value")
    ).agg(
        count("group_value").alias("spelling_count"),
        F.sum("totalsales").alias("totalsales"),
    )


def sales_exact_cents(raw_df: DataFrame) -> DataFrame:
    """Compute both views exact to the cent, parsing raw amounts as decimals because 32-bit floats lose precision."""
    records = parse_complete_records(
        project_declared(raw_df).withColumn(
            "exact_amount", parse_amount(col("totalamount"), "decimal(18,2)")
        )
    )
    deduped = dedupe_by_key(
        records,
        ["uniqueid"],
        ascending_nulls_last(["exact_amount", *DEDUPE_ORDER_FIELDS[1:]]),
    )
    return (
        explode_by_view(
            split_address(keep_positive(deduped, "exact_amount")), "exact_amount"
        )
        .groupBy("view_name", "group_value")
        .agg(F.sum(col("exact_amount").cast("decimal(38,2)")).alias("totalsales"))
    )


def sales_type_city_totals(purchases: DataFrame) -> DataFrame:
    """Sum sales per type and city, with subtotals and a grand total; ``grain`` identifies the aggregation level."""
    # Pre-aggregate first, because the cube expands every input row into four.
    type_city_totals = purchases.groupBy("purchasetype", "city").agg(
        _purchase_count(), _total_sales()
    )
    grain = lit(["type_city", "type", "city", "all"])[grouping_id().cast("int")]
    return (
        type_city_totals.cube("purchasetype", "city")
        .agg(
            grain.alias("grain"),
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("totalsales").alias("totalsales"),
        )
        .select("grain", "purchasetype", "city", "purchase_count", "totalsales")
    )


def sales_by_postcode(purchases: DataFrame) -> DataFrame:
    """Sum sales per city and postcode, with each postcode's share of its city's sales."""
    totals = purchases.groupBy("city", "zip").agg(_purchase_count(), _total_sales())
    postcode_totals = materialize_if_large(totals, "postcode-sales")
    # A window would be skewed: all unparsed addresses have a null city, with any number of postcodes.
    city_totals = postcode_totals.groupBy("city").agg(
        F.sum("totalsales").alias("city_sales")
    )
    return lookup_join(postcode_totals, city_totals, "city", null_safe=True).select(
        *postcode_totals.columns,
        (col("totalsales") / col("city_sales")).alias("city_share"),
    )


def _top_n_by_sales(
    purchases: DataFrame,
    group_col: str,
    member_cols: Sequence[str],
    top: int,
    eligible: Column | None = None,
) -> DataFrame:
    """Return the ``top`` members of each group by sales, with ``sales_rank`` and their ``share`` of the group.

    The group total is included as an extra row that sorts first. Spark applies the rank limit in
    each task before the shuffle, so no join is needed and no task processes a whole group.
    """
    sales = purchases.groupingSets(
        [[group_col, *member_cols], [group_col]], group_col, *member_cols
    ).agg(_total_sales(), (grouping(member_cols[0]) == 1).alias("is_total"))
    if eligible is not None:
        sales = sales.filter(col("is_total") | eligible)
    rank_window = Window.partitionBy(group_col).orderBy(
        desc("is_total"), desc("totalsales"), *ascending_nulls_last(member_cols)
    )
    top_rows = sales.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top + 1
    )
    with_shares = top_rows.withColumn(
        "share", col("totalsales") / first("totalsales").over(rank_window)
    )
    return with_shares.filter(~col("is_total")).withColumn(
        "sales_rank", col("place") - 1
    )


def top_cities_per_type(purchases: DataFrame, top: int = 10) -> DataFrame:
    """Return the top cities by sales per type. Sales with a null city count toward the total but are not ranked."""
    ranked = _top_n_by_sales(
        purchases, "purchasetype", ["city"], top, eligible=col("city").isNotNull()
    )
    return ranked.select(
        "purchasetype",
        "sales_rank",
        "city",
        "totalsales",
        col("share").alias("type_share"),
    )


def top_buyers_per_city(purchases: DataFrame, top: int = 3) -> DataFrame:
    """Return the top buyers by sales in each non-null city, with their share of its sales."""
    with_city = purchases.filter(col("city").isNotNull())
    ranked = _top_n_by_sales(
        with_city, "city", ["lastname", "firstname", "birthday"], top
    )
    return ranked.select(
        "city",
        "sales_rank",
        "firstname",
        "lastname",
        "birthday",
        "totalsales",
        col("share").alias("city_share"),
    )


def sales_by_birth_decade(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by purchase type and the buyer's decade of birth."""
    decade = (floor(year("birthday") / 10) * 10).cast("int").alias("birth_decade")
    totals = purchases.groupBy(decade, "purchasetype").agg(
        _purchase_count(), _total_sales()
    )
    return totals.withColumn("mean_amount", col("totalsales") / col("purchase_count"))


def tax_by_rate(purchases: DataFrame) -> DataFrame:
    """Sum the stored units, net sales, tax and gross sales per tax rate. Rates outside [0, 1] are treated as null."""
    rate = col("salestax").cast("double")
    basis_points = when(
        rate.between(0, 1), floor(rate * BASIS_POINTS + 0.5).cast("int")
    )
    return purchases.groupBy(basis_points.alias("rate_basis_points")).agg(
        _purchase_count(),
        coalesce(F.sum("stuckzahl"), lit(0)).alias("unit_count"),
        finite_sum(col("totalprice")).alias("net_sales"),
        finite_sum(col("taxamount")).alias("tax_total"),
        _total_sales(),
    )
