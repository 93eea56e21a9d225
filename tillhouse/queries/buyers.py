"""Reports on buyers and their purchasing patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import buyers, identity, segments, type_model
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import finite_sales, raw_purchases, silver_purchases


def buyer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases into one summary row per buyer."""
    return buyers.aggregate_buyer_totals(finite_sales(spark, data_dir))


BUYER_TOTALS_SQL = f"""
    SELECT firstname, lastname, birthday, count(*) AS purchase_count, sum(totalamount) AS totalsales,
           max(totalamount)::DOUBLE AS largest_amount, count(DISTINCT city) AS city_count,
           first(purchasetype ORDER BY of_type DESC, purchasetype) FILTER (purchasetype IS NOT NULL) AS usual_type
    FROM (
        SELECT *, count(*) OVER (PARTITION BY firstname, lastname, birthday, purchasetype) AS of_type
        FROM {sql.FINITE_SALES}
    )
    GROUP BY firstname, lastname, birthday
"""


def link_buyer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the export's email addresses into households by shared phone numbers."""
    return buyers.link_buyer_contacts(raw_purchases(spark, data_dir))


LINK_BUYER_CONTACTS_SQL = """
    WITH RECURSIVE contacts AS (
        SELECT DISTINCT lower(trim(email, ' ')) AS email, regexp_replace(telephone, '[^0-9]', '', 'g') AS digits
        FROM raw_purchases WHERE contains(email, '@')
    ), links AS (
        SELECT DISTINCT one.email, other.email AS peer
        FROM contacts one JOIN contacts other USING (digits) WHERE length(digits) >= 6
    ), reached(email, member) AS (
        SELECT email, email FROM contacts
        UNION
        SELECT reached.email, peer FROM reached JOIN links ON links.email = member
    )
    SELECT email, min(member) AS household, count(*) AS household_size FROM reached GROUP BY email
"""


def match_misspelt_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's buyer details with the ID assigned by entity resolution."""
    buyer_details = raw_purchases(spark, data_dir).select(
        "uniqueid",
        "firstname",
        "lastname",
        "birthday",
        "addresszipcity",
        "telephone",
        "email",
    )
    return identity.match_misspelt_buyers(buyer_details)


def predict_purchase_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted type of each silver purchase, with its label where available."""
    predictions = type_model.predict_purchase_type(silver_purchases(spark, data_dir))
    return predictions.select("uniqueid", "row_role", "label", "predicted_type")


def segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by purchase frequency and mean amount."""
    return segments.segment_buyers(finite_sales(spark, data_dir))
