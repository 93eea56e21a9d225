"""Buyer aggregates and household linkage. A buyer is keyed by first name, last name and birthday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, struct, when

from tillhouse.functions.text import normalize_email, normalize_telephone
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.schema import BUYER_FIELDS
from tillhouse.sources.workspace import materialize


def aggregate_buyer_totals(purchases: DataFrame) -> DataFrame:
    """Return each buyer's purchase count, total sales, largest amount, distinct city count and most frequent type.

    A single scan computes subtotals per buyer by type and by city. A second aggregation combines the
    subtotals, so even a buyer with very many purchases is never collected into an array or a map.
    """
    subtotals = purchases.groupingSets(
        [[*BUYER_FIELDS, "purchasetype"], [*BUYER_FIELDS, "city"]],
        *BUYER_FIELDS,
        "purchasetype",
        "city",
    ).agg(
        (grouping("city") == 1).alias("per_type"),
        count("*").alias("purchases"),
        F.sum("totalamount").alias("sales"),
        F.max("totalamount").alias("largest"),
    )
    is_type_subtotal = col("per_type")
    purchase_type = col("purchasetype")
    most_frequent = F.min(
        when(purchase_type.isNotNull(), struct(-col("purchases"), purchase_type))
    )
    return subtotals.groupBy(*BUYER_FIELDS).agg(
        F.sum(when(is_type_subtotal, col("purchases"))).alias("purchase_count"),
        F.sum(when(is_type_subtotal, col("sales"))).alias("totalsales"),
        F.max("largest").cast("double").alias("largest_amount"),
        count("city").alias("city_count"),
        most_frequent["purchasetype"].alias("usual_type"),
    )


def link_buyer_contacts(raw: DataFrame) -> DataFrame:
    """Group e-mail addresses that are transitively linked by shared telephone numbers into households.

    Returns each address with its ``household``, identified by the household's minimum address, and the
    ``household_size``.
    """
    contacts = materialize(
        raw.select(
            normalize_email(col("email")).alias("email"),
            normalize_telephone(col("telephone")).alias("telephone"),
        )
        .filter(col("email").isNotNull())
        .distinct(),
        "contacts",
    )
    # Link all addresses that share a number to one representative, which needs only one edge per address.
    phone_contacts = contacts.filter(col("telephone").isNotNull())
    phone_groups = phone_contacts.groupBy("telephone").agg(
        F.min("email").alias("peer"), count("*").alias("users")
    )
    edges = lookup_join(
        phone_contacts, phone_groups.filter(col("users") > 1), "telephone"
    )
    members = materialize(
        connected_components(edges.select(col("email").alias("node"), "peer")),
        "members",
    )
    households = members.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    email_households = lookup_join(members, households, "component").withColumnRenamed(
        "node", "email"
    )
    return (
        contacts.select("email")
        .distinct()
        .join(email_households, "email", "left")
        .select(
            "email",
            coalesce("lowest", "email").alias("household"),
            coalesce("size", lit(1)).alias("household_size"),
        )
    )
