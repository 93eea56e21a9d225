"""Jobs and reports for incremental deliveries received after the silver layer was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import changes
from tillhouse.plans import deliveries
from tillhouse.plans.totals import (
    read_sales_totals,
    init_sales_totals,
    update_sales_totals,
)
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import purchase_feed, silver_purchases
from tillhouse.schema import VALUE_FIELDS
from tillhouse.sources.layers import read_layer, write_layer
from tillhouse.sources.merges import MergedLayer
from tillhouse.sources.workspace import new_temp_path


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the silver layer and return the result."""
    silver_path = new_temp_path(spark, "silver")
    write_layer(silver_purchases(spark, data_dir), silver_path)
    deliveries.upsert_silver(purchase_feed(spark, data_dir), silver_path)
    return MergedLayer(spark, silver_path).read_with_record_id()


UPSERT_SILVER_SQL = f"SELECT * FROM {sql.MERGED_SILVER}"


def maintain_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize sales totals from silver, apply the feed incrementally and return the result."""
    totals_path = new_temp_path(spark, "totals")
    init_sales_totals(silver_purchases(spark, data_dir), totals_path)
    update_sales_totals(purchase_feed(spark, data_dir), totals_path)
    return read_sales_totals(spark, totals_path)


MAINTAIN_SALES_TOTALS_SQL = sql.view_totals_with_counts(sql.MERGED_SILVER)


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which purchases and columns the feed would change in the silver layer."""
    return changes.build_change_report(
        silver_purchases(spark, data_dir), purchase_feed(spark, data_dir)
    )


_DIFFERENCES = ", ".join(
    f"CASE WHEN fed.{name} IS DISTINCT FROM kept.{name} THEN '{name}' END"
    for name in VALUE_FIELDS
)
CHANGE_REPORT_SQL = f"""
    SELECT uniqueid, record_id,
           CASE WHEN changed_columns IS NULL THEN 'new' WHEN changed_columns = '' THEN 'unchanged' ELSE 'changed' END
               AS change_kind,
           changed_columns
    FROM (
        SELECT fed.uniqueid, record_id,
               CASE WHEN kept.uniqueid IS NOT NULL THEN concat_ws(',', {_DIFFERENCES}) END AS changed_columns
        FROM {sql.LATEST_RECORDS} fed LEFT JOIN silver_purchases kept ON fed.uniqueid = kept.uniqueid
    )
"""


def purchase_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history table from the feed and return it."""
    history_path = new_temp_path(spark, "history")
    deliveries.write_version_history(purchase_feed(spark, data_dir), history_path)
    return read_layer(spark, history_path)


PURCHASE_VERSION_HISTORY_SQL = f"""
    SELECT uniqueid, (row_number() OVER in_order)::INTEGER AS version_no, record_id, record_time AS valid_from,
           lead(record_time) OVER in_order AS valid_to, {sql.VALUE_COLUMNS}, zip, city
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM {sql.FEED_RECORDS})
        QUALIFY row({sql.VALUE_COLUMNS}) IS DISTINCT FROM
            lag(row({sql.VALUE_COLUMNS})) OVER (PARTITION BY uniqueid ORDER BY record_time, record_id)
    )
    WINDOW in_order AS (PARTITION BY uniqueid ORDER BY record_time, record_id)
"""


def gate_each_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each delivery in the feed and return its retention check result."""
    root = new_temp_path(spark, "deliveries")
    return deliveries.gate_deliveries(
        purchase_feed(spark, data_dir), f"{root}/accepted", f"{root}/held"
    )


GATE_EACH_DELIVERY_SQL = f"""
    SELECT delivery_id, count(*) AS bronze_count, count(DISTINCT uniqueid) FILTER ({sql.IS_COMPLETE}) AS silver_count,
           10 * silver_count >= 9 * bronze_count AS passed
    FROM purchase_feed GROUP BY delivery_id
"""
