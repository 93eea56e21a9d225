"""Queries that apply individual cleaning steps to a full export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import raw_purchases


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw record's address into postcode and city."""
    records = cleaning.nullify_empty_fields(raw_purchases(spark, data_dir))
    return cleaning.split_address(records.select("uniqueid", "addresszipcity"))


SPLIT_ADDRESS_SQL = f"""
    SELECT uniqueid, addresszipcity, {sql.ZIP} AS zip, {sql.CITY} AS city
    FROM (SELECT {sql.RAW_TEXT_COLUMNS} FROM raw_purchases)
"""


def type_purchase_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's birthday, quantity and amounts to their target types."""
    typed = cleaning.cast_fields(
        cleaning.nullify_empty_fields(raw_purchases(spark, data_dir))
    )
    return typed.select(
        "uniqueid", *(name for name in typed.columns if name in cleaning.PARSERS)
    )


TYPE_PURCHASE_FIELDS_SQL = f"""
    SELECT uniqueid, birthday, price, stuckzahl, salestax, taxamount, totalprice, totalamount
    FROM (SELECT {sql.TYPED_COLUMNS} FROM raw_purchases)
"""


def dedupe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records, keeping an arbitrary one per purchase ID."""
    return cleaning.dedupe_by_key(
        cleaning.project_declared(raw_purchases(spark, data_dir)), ["uniqueid"]
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the declared columns and drop raw records missing an ID, first name or last name."""
    return cleaning.drop_incomplete(
        cleaning.project_declared(raw_purchases(spark, data_dir))
    )


DROP_INCOMPLETE_SQL = (
    f"SELECT {sql.DECLARED_COLUMNS} FROM raw_purchases WHERE {sql.IS_COMPLETE}"
)
