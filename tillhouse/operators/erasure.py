"""Identify and remove the raw records covered by a buyer's erasure request."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, trim, upper, when

from tillhouse.functions.text import normalize_email
from tillhouse.operators.skew import lookup_join


class Buyer(NamedTuple):
    """A buyer's identifying fields, as they appear in a raw export."""

    firstname: str
    lastname: str
    birthday: str

    def matches(self) -> Column:
        """Match raw records on the exact birthday string and on both names, ignoring case and surrounding spaces."""

        def matches_name(column: str, name: str) -> Column:
            return upper(trim(column)) == upper(trim(lit(name)))

        names_match = matches_name("firstname", self.firstname) & matches_name(
            "lastname", self.lastname
        )
        return coalesce((col("birthday") == self.birthday) & names_match, lit(False))


def count_buyer_records(records: DataFrame, buyer: Buyer) -> DataFrame:
    """Count records by ``is_own`` and e-mail ``address``, which is empty for records that do not match the buyer."""
    buyer_email = coalesce(when(col("is_own"), normalize_email(col("email"))), lit(""))
    return (
        records.withColumn("is_own", buyer.matches())
        .groupBy("is_own", buyer_email.alias("address"))
        .count()
    )


def drop_buyer_records(
    records: DataFrame,
    buyer: Buyer,
    *,
    tally: DataFrame | None = None,
    dropped: Observation | None = None,
) -> DataFrame:
    """Drop the buyer's records and any records that share an e-mail address with them.

    Matching on e-mail catches records with a misspelt name or birthday. Purchase IDs are not used, because
    unrelated records share placeholder IDs. Nulls never match, and duplicates of other records are preserved.

    Pass a materialised ``count_buyer_records(records, buyer)`` as ``tally`` to avoid an extra scan.
    The ``dropped`` observation reports the number of removed ``records`` once the result has been computed.
    """
    if tally is None:
        tally = count_buyer_records(records, buyer)
    buyer_emails = tally.filter("address != ''").select(
        col("address").alias("_address"), lit(True).alias("_covered")
    )
    flagged = lookup_join(
        records.withColumn("_address", normalize_email(col("email"))),
        buyer_emails,
        "_address",
        "left",
    )
    flagged = flagged.withColumn("_covered", coalesce("_covered", buyer.matches()))
    if dropped is not None:
        flagged = flagged.observe(dropped, count_if("_covered").alias("records"))
    return flagged.filter(~col("_covered")).drop("_address", "_covered")
