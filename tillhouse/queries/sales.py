"""Sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sales
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import finite_sales, gold_purchases, raw_purchases


def sales_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per purchase type, matching the serving view."""
    return sales.sales_by_type(gold_purchases(spark, data_dir))


SALES_BY_TYPE_SQL = (
    f"SELECT purchasetype, sum(totalamount) AS totalsales FROM {sql.GOLD} GROUP BY ALL"
)


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per city, matching the serving view."""
    return sales.sales_by_city(gold_purchases(spark, data_dir))


SALES_BY_CITY_SQL = (
    f"SELECT city, sum(totalamount) AS totalsales FROM {sql.GOLD} GROUP BY ALL"
)


def sales_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sales views, ignoring case and trailing spaces in the grouping keys."""
    return sales.sales_ignoring_case(gold_purchases(spark, data_dir))


SALES_IGNORING_CASE_SQL = f"""
    SELECT view_name, rtrim({sql.upper("spelt.group_value")}, ' ') AS group_value,
           count(DISTINCT spelt.group_value) AS spelling_count, sum(totalamount) AS totalsales
    FROM {sql.explode_by_view(sql.GOLD)} spelt GROUP BY 1, 2
"""


def sales_exact_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both sales views from the raw export, exact to the cent."""
    return sales.sales_exact_cents(raw_purchases(spark, data_dir))


SALES_EXACT_CENTS_SQL = f"""
    WITH kept AS (
        SELECT * FROM (
            SELECT {sql.TYPED_COLUMNS}, TRY_CAST(
                regexp_extract(totalamount, '^{sql.SPACE}*({sql.NUMBER}){sql.SPACE}*$', 1) AS DECIMAL(18, 2)
            ) AS cents
            FROM raw_purchases WHERE {sql.IS_COMPLETE}
        )
        QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY cents, {sql.VALUE_COLUMNS.replace("totalamount, ", "")}) = 1
    )
    SELECT view_name, group_value, sum(cents) AS totalsales FROM {sql.explode_by_view("kept")} WHERE cents > 0 GROUP BY ALL
"""


def sales_type_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by purchase type and city, with subtotals for each and a grand total."""
    return sales.sales_type_city_totals(finite_sales(spark, data_dir))


SALES_TYPE_CITY_TOTALS_SQL = f"""
    SELECT ['type_city', 'type', 'city', 'all'][grouping(purchasetype, city) + 1] AS grain, purchasetype, city,
           count(*) AS purchase_count, sum(totalamount) AS totalsales
    FROM {sql.FINITE_SALES} GROUP BY CUBE (purchasetype, city) HAVING count(*) > 0
"""


def sales_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's sales broken down by postcode."""
    return sales.sales_by_postcode(finite_sales(spark, data_dir))


SALES_BY_POSTCODE_SQL = f"""
    SELECT city, zip, count(*) AS purchase_count, sum(totalamount) AS totalsales,
           totalsales / sum(totalsales) OVER (PARTITION BY city) AS city_share
    FROM {sql.FINITE_SALES} GROUP BY city, zip
"""


def top_cities_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by sales for each purchase type."""
    return sales.top_cities_per_type(finite_sales(spark, data_dir))


TOP_CITIES_PER_TYPE_SQL = f"""
    SELECT purchasetype,
           (row_number() OVER (PARTITION BY purchasetype ORDER BY totalsales DESC, city))::INTEGER AS sales_rank,
           city, totalsales, type_share
    FROM (
        SELECT purchasetype, city, sum(totalamount) AS totalsales,
               totalsales / sum(totalsales) OVER (PARTITION BY purchasetype) AS type_share
        FROM {sql.FINITE_SALES} GROUP BY purchasetype, city
    )
    WHERE city IS NOT NULL QUALIFY sales_rank <= 10
"""


def top_buyers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three buyers by sales in each city."""
    return sales.top_buyers_per_city(finite_sales(spark, data_dir))


TOP_BUYERS_PER_CITY_SQL = f"""
    SELECT city,
           (row_number() OVER (PARTITION BY city ORDER BY totalsales DESC, lastname, firstname, birthday))::INTEGER
               AS sales_rank,
           firstname, lastname, birthday, totalsales,
           totalsales / sum(totalsales) OVER (PARTITION BY city) AS city_share
    FROM (
        SELECT city, firstname, lastname, birthday, sum(totalamount) AS totalsales FROM {sql.FINITE_SALES} GROUP BY ALL
    )
    WHERE city IS NOT NULL QUALIFY sales_rank <= 3
"""


def sales_by_birth_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by purchase type and buyer birth decade."""
    return sales.sales_by_birth_decade(finite_sales(spark, data_dir))


SALES_BY_BIRTH_DECADE_SQL = f"""
    SELECT (floor(year(birthday) / 10) * 10)::INTEGER AS birth_decade, purchasetype, count(*) AS purchase_count,
           sum(totalamount) AS totalsales, avg(totalamount) AS mean_amount
    FROM {sql.FINITE_SALES} GROUP BY ALL
"""


def tax_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, net sales, tax and gross sales per tax rate."""
    return sales.tax_by_rate(finite_sales(spark, data_dir))


TAX_BY_RATE_SQL = f"""
    SELECT CASE WHEN salestax BETWEEN 0 AND 1 THEN round(salestax::DOUBLE * 10000)::INTEGER END AS rate_basis_points,
           count(*) AS purchase_count, coalesce(sum(stuckzahl), 0)::BIGINT AS unit_count,
           coalesce(sum(totalprice) FILTER (isfinite(totalprice)), 0) AS net_sales,
           coalesce(sum(taxamount) FILTER (isfinite(taxamount)), 0) AS tax_total, sum(totalamount) AS totalsales
    FROM {sql.FINITE_SALES} GROUP BY ALL
"""
