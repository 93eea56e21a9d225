"""Data quality reports for an export and the silver layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators import losses, plausibility, preflight, quality, repair
from tillhouse.plans import stages
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import finite_sales, raw_purchases, silver_purchases
from tillhouse.schema import (
    AMOUNT_FIELDS,
    DECLARED_FIELDS,
    SILVER_COLUMNS,
    VALUE_FIELDS,
)
from tillhouse.sources.layers import read_layer, write_layer
from tillhouse.sources.workspace import new_temp_path

STRICT_RETENTION_PERCENT = 99


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row and null counts before and after cleaning."""
    return quality.stage_metrics(raw_purchases(spark, data_dir))


STAGE_METRICS_SQL = (
    f"WITH bronze AS (SELECT {sql.RAW_TEXT_COLUMNS} FROM raw_purchases), silver AS MATERIALIZED {sql.CLEANED_EXPORT}"
    + " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS row_count,
                   count(*) FILTER ({name} IS NULL) AS null_count FROM {stage}"""
        for stage, names in (("Bronze", DECLARED_FIELDS), ("Silver", SILVER_COLUMNS))
        for name in names
    )
)


def retention_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to overwrite a copy of silver with the export, at the default and strict retention thresholds."""

    def run_retention_check(min_percent: int) -> DataFrame:
        silver_path = new_temp_path(spark, "silver")
        write_layer(silver_purchases(spark, data_dir), silver_path)
        try:
            report, passed = (
                stages.replace_silver(
                    raw_purchases(spark, data_dir), silver_path, min_percent
                ),
                True,
            )
        except stages.RetentionError as error:
            report, passed = error.report, False
        return quality.row_count(read_layer(spark, silver_path), "Silver").select(
            lit(min_percent).alias("min_percent"),
            lit(report.bronze.row_count).cast("bigint").alias("bronze_count"),
            lit(report.silver.row_count).cast("bigint").alias("silver_count"),
            lit(passed).alias("passed"),
            col("row_count").alias("layer_count"),
        )

    return reduce(
        DataFrame.union,
        map(
            run_retention_check,
            (quality.MIN_RETENTION_PERCENT, STRICT_RETENTION_PERCENT),
        ),
    )


RETENTION_GATE_SQL = f"""
    SELECT *, 100 * silver_count >= min_percent * bronze_count AS passed,
           CASE WHEN passed THEN silver_count ELSE (SELECT count(*) FROM silver_purchases) END AS layer_count
    FROM (
        SELECT unnest([90, 99]) AS min_percent, count(*) AS bronze_count,
               count(DISTINCT uniqueid) FILTER ({sql.IS_COMPLETE}) AS silver_count
        FROM raw_purchases
    )
"""


def quarantine_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows dropped before gold to a quarantine directory and return them."""
    quarantine_path = new_temp_path(spark, "quarantine")
    stages.quarantine_lost_rows(raw_purchases(spark, data_dir), quarantine_path)
    return read_layer(spark, quarantine_path)


QUARANTINE_LOST_ROWS_SQL = f"""
    SELECT {sql.DECLARED_COLUMNS},
           CASE WHEN uniqueid IS NULL THEN 'missing_id'
                WHEN NOT {sql.IS_COMPLETE} THEN 'missing_name'
                WHEN row_number() OVER (
                    PARTITION BY uniqueid, {sql.IS_COMPLETE}
                    ORDER BY amount, {", ".join(sql.TYPED_EXPRESSIONS[name] for name in VALUE_FIELDS)}, {sql.VALUE_COLUMNS}
                ) > 1 THEN 'duplicate'
                WHEN totalamount IS NULL THEN 'missing_amount'
                WHEN amount IS NULL THEN 'unreadable_amount'
                WHEN amount <= 0 THEN 'not_positive' END AS reason
    FROM (SELECT {sql.RAW_TEXT_COLUMNS}, {sql.PARSE_EXPRESSIONS["totalamount"]} AS amount FROM raw_purchases)
    QUALIFY reason IS NOT NULL
"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and total amounts at each stage from bronze to gold."""
    return losses.reconcile_layers(raw_purchases(spark, data_dir))


RECONCILE_LAYERS_SQL = f"""
    WITH typed AS (SELECT {sql.TYPED_COLUMNS} FROM raw_purchases), amounts AS (
        SELECT 1 AS step, totalamount FROM typed
        UNION ALL SELECT 2, totalamount FROM typed WHERE {sql.IS_COMPLETE}
        UNION ALL SELECT 3, totalamount FROM {sql.CLEANED_EXPORT}
        UNION ALL SELECT 4, totalamount FROM {sql.CLEANED_EXPORT} WHERE totalamount > 0
    )
    SELECT stage, count(amounts.step) AS row_count,
           coalesce(lag(row_count) OVER (ORDER BY stages.step) - row_count, 0) AS rows_lost,
           coalesce(sum(totalamount) FILTER (isfinite(totalamount)), 0) AS amount
    FROM (VALUES (1, 'bronze'), (2, 'complete'), (3, 'silver'), (4, 'gold')) stages(step, stage)
    LEFT JOIN amounts ON amounts.step = stages.step
    GROUP BY stages.step, stage
"""


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and successfully parsed values for each parsed column of the export."""
    return losses.parse_failure_report(raw_purchases(spark, data_dir))


PARSE_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing_count,
           coalesce(sum(n) FILTER (failed), 0)::BIGINT AS failed_count,
           coalesce(sum(n) FILTER (text IS NOT NULL AND NOT failed), 0)::BIGINT AS parsed_count,
           first(text ORDER BY n DESC, text) FILTER (failed) AS top_failure,
           coalesce(max(n) FILTER (failed), 0) AS top_failure_count
    FROM (
        SELECT nullif({name}, '') AS text, coalesce({name} <> '', false) AND ({parse_expr}) IS NULL AS failed, count(*) AS n
        FROM raw_purchases GROUP BY ALL
    )
    """
    for name, parse_expr in {
        **sql.PARSE_EXPRESSIONS,
        "addresszipcity": sql.CITY,
    }.items()
)


def null_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-column null rates between the export and the silver layer."""
    return preflight.null_share_drift(
        silver_purchases(spark, data_dir), raw_purchases(spark, data_dir)
    )


_NULL_SHARES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, *, coalesce(export_share - stored_share > 0.05, false) AS drifted
    FROM (
        SELECT (SELECT avg(({name} IS NULL)::INTEGER) FROM silver_purchases) AS stored_share,
               (SELECT avg(({name} IS NULL)::INTEGER) FROM typed) AS export_share
    )
    """ for name in SILVER_COLUMNS)
NULL_SHARE_DRIFT_SQL = f"WITH typed AS (SELECT {sql.TYPED_COLUMNS} FROM raw_purchases WHERE {sql.IS_COMPLETE}) {_NULL_SHARES}"


def unloadable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's NaN and infinite amounts that would reach gold and fail a database load."""
    return preflight.unloadable_amounts(raw_purchases(spark, data_dir))


UNLOADABLE_AMOUNTS_SQL = f"""
    SELECT uniqueid, column_name, amount
    FROM (FROM {sql.CLEANED_EXPORT} WHERE totalamount > 0)
    UNPIVOT (amount FOR column_name IN ({", ".join(AMOUNT_FIELDS)}))
    WHERE NOT isfinite(amount)
"""


def sales_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both sales views of the export before and after repairing malformed values."""
    return repair.sales_after_repair(raw_purchases(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's duplicate IDs and their conflicting columns."""
    return losses.duplicate_conflicts(raw_purchases(spark, data_dir))


_CONFLICTS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in VALUE_FIELDS
)
DUPLICATE_CONFLICTS_SQL = f"""
    SELECT uniqueid, count(*) AS copy_count, count(DISTINCT [{sql.VALUE_COLUMNS}]) AS version_count,
           concat_ws(',', {_CONFLICTS}) AS conflict_columns
    FROM (SELECT {sql.RAW_TEXT_COLUMNS} FROM raw_purchases)
    WHERE uniqueid IS NOT NULL GROUP BY uniqueid HAVING count(*) > 1
"""


def check_amount_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver purchases whose price, quantity, tax and totals are inconsistent."""
    return plausibility.check_amount_arithmetic(silver_purchases(spark, data_dir))


CHECK_AMOUNT_ARITHMETIC_SQL = f"""
    WITH wide AS (SELECT {sql.SERVING_COLUMNS} FROM silver_purchases)
    SELECT * FROM (
        SELECT uniqueid, 'totalprice', totalprice, price * stuckzahl FROM wide
        UNION ALL SELECT uniqueid, 'taxamount', taxamount, totalprice * salestax FROM wide
        UNION ALL SELECT uniqueid, 'totalamount', totalamount, totalprice + taxamount FROM wide
    ) checks(uniqueid, column_name, stored_value, expected_value)
    WHERE isfinite(stored_value) AND isfinite(expected_value)
      AND abs(stored_value - expected_value) > 0.015 + 1e-6 * abs(expected_value)
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount is an outlier for their type, based on the interquartile range."""
    return plausibility.amount_outliers(finite_sales(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""
    WITH ranked AS (
        SELECT uniqueid, purchasetype, totalamount::DOUBLE AS totalamount,
               row_number() OVER (PARTITION BY purchasetype ORDER BY totalamount) AS place,
               count(*) OVER (PARTITION BY purchasetype) AS n
        FROM {sql.FINITE_SALES}
    )
    SELECT uniqueid, purchasetype, totalamount,
           max(totalamount) FILTER (place = ceil(n / 4)) OVER (PARTITION BY purchasetype) AS lower_quartile,
           max(totalamount) FILTER (place = ceil(3 * n / 4)) OVER (PARTITION BY purchasetype) AS upper_quartile
    FROM ranked
    QUALIFY totalamount > upper_quartile + 3 * (upper_quartile - lower_quartile)
         OR totalamount < lower_quartile - 3 * (upper_quartile - lower_quartile)
"""


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver purchase's city, imputing missing values from the postcode."""
    return plausibility.fill_missing_city(
        silver_purchases(spark, data_dir).select("uniqueid", "zip", "city")
    )


FILL_MISSING_CITY_SQL = """
    WITH usual AS (
        SELECT zip, city AS usual_city FROM silver_purchases WHERE zip <> '' AND city IS NOT NULL GROUP BY zip, city
        QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) = 1
    )
    SELECT uniqueid, zip, coalesce(stored.city, usual_city) AS city,
           stored.city IS NULL AND usual_city IS NOT NULL AS was_filled
    FROM silver_purchases stored LEFT JOIN usual USING (zip)
"""
