"""Purchase lookups and lookup quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import lookups, suggestions
from tillhouse.queries import shared_sql as sql
from tillhouse.queries.inputs import gold_purchases, lookup_requests, served_purchases

EXAMPLE_ID = "7d3f9a52-c4e1-1b86-9e07-5a2c8f61d4b3"
EXAMPLE_LAST_NAME = "zwellhorm"


def lookup_by_id(
    spark: SparkSession, data_dir: str, unique_id: str = EXAMPLE_ID
) -> DataFrame:
    """Return the served purchase with the given ID, if any."""
    return lookups.lookup_by_id(served_purchases(spark, data_dir), unique_id)


LOOKUP_BY_ID_SQL = (
    f"SELECT * FROM {sql.SERVED_PURCHASES} WHERE uniqueid = '{EXAMPLE_ID}'"
)


def lookup_by_last_name(
    spark: SparkSession, data_dir: str, lastname: str = EXAMPLE_LAST_NAME
) -> DataFrame:
    """Return all served purchases with the given last name (case-insensitive)."""
    return lookups.lookup_by_last_name(served_purchases(spark, data_dir), lastname)


LOOKUP_BY_LAST_NAME_SQL = f"""
    SELECT * FROM {sql.SERVED_PURCHASES} WHERE {sql.upper("lastname")} = upper('{EXAMPLE_LAST_NAME}')
"""


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route or rejection reason for each logged request."""
    classified = lookups.classify_requests(lookup_requests(spark, data_dir))
    return classified.select("request_id", "id_valid", "name_valid", "route")


CLASSIFY_REQUESTS_SQL = (
    f"SELECT request_id, id_valid, name_valid, route FROM {sql.CLASSIFIED_REQUESTS}"
)


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, outcome and matching purchases for each logged request."""
    return lookups.resolve_requests(
        served_purchases(spark, data_dir), lookup_requests(spark, data_dir)
    )


RESOLVE_REQUESTS_SQL = f"""
    WITH asked AS {sql.CLASSIFIED_REQUESTS}, served AS {sql.SERVED_PURCHASES}, matches AS (
        SELECT request_id, served.* FROM asked JOIN served ON unique_id = uniqueid WHERE route = 'by_id'
        UNION ALL
        SELECT request_id, served.*
        FROM asked JOIN served ON {sql.upper("asked.lastname")} = {sql.upper("served.lastname")}
        WHERE route = 'by_name'
    )
    SELECT request_id,
           CASE WHEN uniqueid IS NOT NULL THEN 200 WHEN route LIKE 'by%' THEN 404 ELSE 400 END AS status,
           CASE status WHEN 200 THEN 'found' WHEN 404 THEN route[4:] || '_not_found' ELSE route END AS outcome,
           matches.* EXCLUDE (request_id)
    FROM asked LEFT JOIN matches USING (request_id)
"""


def request_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, not-found and rejected lookups per day."""
    return lookups.request_outcomes_by_day(
        gold_purchases(spark, data_dir), lookup_requests(spark, data_dir)
    )


REQUEST_OUTCOMES_BY_DAY_SQL = f"""
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, outcome,
           count(DISTINCT request_id) AS request_count, count(uniqueid) AS match_count,
           request_count / sum(request_count) OVER (PARTITION BY request_day) AS day_share
    FROM ({RESOLVE_REQUESTS_SQL}) JOIN lookup_requests USING (request_id) GROUP BY request_day, outcome
"""


def lookup_by_canonical_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged ID lookups to purchases on the normalized UUID instead of the raw string."""
    return lookups.lookup_by_canonical_id(
        gold_purchases(spark, data_dir), lookup_requests(spark, data_dir)
    )


LOOKUP_BY_CANONICAL_ID_SQL = f"""
    SELECT request_id, canonical_id, uniqueid, coalesce(unique_id = uniqueid, false) AS exact_match
    FROM (SELECT request_id, unique_id, {sql.canonical_uuid("unique_id")} AS canonical_id FROM lookup_requests)
    LEFT JOIN (SELECT uniqueid, {sql.canonical_uuid("uniqueid")} AS canonical_id FROM {sql.GOLD}) USING (canonical_id)
    WHERE canonical_id IS NOT NULL
"""


def unreachable_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return served purchases whose ID or last name would fail lookup validation."""
    return lookups.unreachable_purchases(gold_purchases(spark, data_dir))


UNREACHABLE_PURCHASES_SQL = f"""
    SELECT uniqueid, lastname, {sql.canonical_uuid("uniqueid")} IS NOT NULL AS id_valid, {sql.NAME_VALID} AS name_valid
    FROM {sql.GOLD} WHERE NOT id_valid OR NOT name_valid
"""


def ambiguous_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return served IDs that differ from another ID only in case or trailing spaces."""
    return lookups.ambiguous_ids(gold_purchases(spark, data_dir))


AMBIGUOUS_IDS_SQL = f"""
    SELECT folded_id, uniqueid, count(*) OVER (PARTITION BY folded_id) AS purchase_count
    FROM (SELECT rtrim({sql.upper("uniqueid")}, ' ') AS folded_id, uniqueid FROM {sql.GOLD})
    QUALIFY purchase_count > 1
"""


def suggest_last_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a served last name at edit distance 1 for each requested name that was not found."""
    return suggestions.suggest_last_names(
        gold_purchases(spark, data_dir), lookup_requests(spark, data_dir)
    )


# DuckDB's levenshtein counts bytes, so check explicitly for a single code point edit.
SUGGEST_LAST_NAMES_SQL = f"""
    WITH served AS (SELECT {sql.upper("lastname")} AS name, count(*) AS purchases FROM {sql.GOLD} GROUP BY ALL),
    unknown AS (
        SELECT {sql.upper("lastname")} AS asked_name, count(*) AS request_count FROM {sql.CLASSIFIED_REQUESTS}
        WHERE route = 'by_name' AND asked_name NOT IN (SELECT name FROM served) GROUP BY ALL
    ), candidates AS (
        SELECT asked_name, name, purchases FROM unknown JOIN served ON levenshtein(asked_name, name) <= 4
        WHERE list_bool_or(list_transform(range(length(asked_name) + 1), lambda i:
            left(asked_name, i) = left(name, i) AND (
                asked_name[i + 2:] = name[i + 2:] OR asked_name[i + 1:] = name[i + 2:]
                OR asked_name[i + 2:] = name[i + 1:])))
    )
    SELECT asked_name, request_count, name AS suggested_name, coalesce(purchases, 0) AS purchase_count
    FROM unknown LEFT JOIN candidates USING (asked_name)
    QUALIFY row_number() OVER (PARTITION BY asked_name ORDER BY purchases DESC, name) = 1
"""
