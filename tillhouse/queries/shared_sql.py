"""Shared DuckDB SQL fragments for the cleaning and lookup rules, used to build each query's SQL."""

from __future__ import annotations

from tillhouse.schema import (
    AMOUNT_FIELDS,
    DECLARED_FIELDS,
    SILVER_COLUMNS,
    VALUE_FIELDS,
)

DECLARED_COLUMNS = ", ".join(DECLARED_FIELDS)
VALUE_COLUMNS = ", ".join(VALUE_FIELDS)
PURCHASE_COLUMNS = ", ".join(SILVER_COLUMNS)
SERVING_COLUMNS = ", ".join(
    f"{name}::DOUBLE AS {name}" if name in AMOUNT_FIELDS else name
    for name in SILVER_COLUMNS
)

IS_COMPLETE = "coalesce(uniqueid <> '' AND firstname <> '' AND lastname <> '', false)"
IS_FINITE_SALE = "totalamount > 0 AND isfinite(totalamount)"

SPACE = r"[ \t\n\x0b\f\r]"
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LINE_BREAKS = r"\n\r\x{85}\x{2028}\x{2029}"
_CITY_PATTERN = rf"^[0-9]+{SPACE}+([^{_LINE_BREAKS}]+)(?:\r\n|[{_LINE_BREAKS}])?$"

ZIP = "regexp_extract(nullif(addresszipcity, ''), '^[0-9]+')"
CITY = f"nullif(regexp_extract(addresszipcity, '{_CITY_PATTERN}', 1), '')"


def _parse_float(column: str) -> str:
    number_text = f"regexp_extract({column}, '(?i)^{SPACE}*({NUMBER}|nan|[+-]?inf|[+-]?infinity){SPACE}*$', 1)"
    return f"coalesce(TRY_CAST({number_text} AS FLOAT), sign(TRY_CAST({number_text} AS DOUBLE)) * 'inf'::FLOAT)"


PARSE_EXPRESSIONS = {
    "birthday": """CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthday >= '0001'
                   THEN TRY_CAST(birthday AS DATE) END""",
    "stuckzahl": rf"TRY_CAST(regexp_extract(stuckzahl, '^{SPACE}*([+-]?[0-9]+)(\.[0-9]*)?{SPACE}*$', 1) AS INTEGER)",
    **{name: _parse_float(name) for name in AMOUNT_FIELDS},
}

RAW_TEXT_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}" for name in DECLARED_FIELDS
)
TYPED_EXPRESSIONS = {
    name: PARSE_EXPRESSIONS.get(name, f"nullif({name}, '')") for name in DECLARED_FIELDS
} | {"zip": ZIP, "city": CITY}
TYPED_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in TYPED_EXPRESSIONS.items()
)


def clean_records(records: str) -> str:
    """Build SQL that cleans and deduplicates raw ``records`` into silver rows."""
    return f"""(
        SELECT * FROM (SELECT {TYPED_COLUMNS} FROM {records} WHERE {IS_COMPLETE})
        QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY totalamount, {VALUE_COLUMNS}) = 1
    )"""


CLEANED_EXPORT = clean_records("raw_purchases")
EXPORT_PASSES_GATE = f"""(
    SELECT 100 * count(DISTINCT uniqueid) FILTER ({IS_COMPLETE}) >= 90 * count(*) FROM raw_purchases
)"""

GOLD = "(SELECT * FROM silver_purchases WHERE totalamount > 0)"
SERVED_PURCHASES = f"(SELECT {SERVING_COLUMNS} FROM {GOLD})"
FINITE_SALES = f"(SELECT * FROM silver_purchases WHERE {IS_FINITE_SALE})"

FEED_RECORDS = f"""(
    SELECT {TYPED_COLUMNS}, record_id, coalesce(changed_at, received_at) AS record_time FROM purchase_feed WHERE {IS_COMPLETE}
)"""
LATEST_RECORDS = f"""(
    SELECT {PURCHASE_COLUMNS}, record_id FROM {FEED_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY record_time DESC, record_id DESC) = 1
)"""
MERGED_SILVER = f"""(
    WITH newest AS {LATEST_RECORDS}
    SELECT * FROM newest
    UNION ALL
    SELECT {PURCHASE_COLUMNS}, NULL FROM silver_purchases ANTI JOIN newest USING (uniqueid)
)"""


def canonical_uuid(column: str) -> str:
    """Build SQL that normalizes a UUID to 32 lowercase hex digits, or null if it is invalid."""
    digits = f"replace(trim(replace(replace({column}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9a-fA-F]{{32}}') THEN lower({digits}) END"


def upper(expr: str) -> str:
    """Build SQL that converts ``expr`` to Unicode uppercase, expanding a sharp s to ``SS``."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


def explode_by_view(purchases: str) -> str:
    """Build SQL that emits each row of ``purchases`` once per sales view."""
    return f"""(
        SELECT 'sales_by_type' AS view_name, purchasetype AS group_value, * FROM {purchases}
        UNION ALL
        SELECT 'sales_by_city', city, * FROM {purchases}
    )"""


def view_totals(purchases: str) -> str:
    """Build SQL that aggregates ``purchases`` into the rows of both sales views."""
    return f"(SELECT view_name, group_value, sum(totalamount) AS totalsales FROM {explode_by_view(purchases)} GROUP BY ALL)"


def view_totals_with_counts(purchases: str) -> str:
    """Build SQL that counts and sums the finite sales in ``purchases`` per view and group."""
    return f"""
        SELECT view_name, group_value, count(*) AS purchase_count, sum(totalamount) AS totalsales
        FROM {explode_by_view(purchases)} WHERE {IS_FINITE_SALE} GROUP BY ALL
    """


NAME_VALID = r"coalesce(regexp_full_match(lastname, '[A-Za-z\-\t-\r\x1c-\x1f\x{85}\pZ]{1,50}\n?'), false)"
CLASSIFIED_REQUESTS = f"""(
    SELECT *, {canonical_uuid("unique_id")} IS NOT NULL AS id_valid, {NAME_VALID} AS name_valid,
           CASE WHEN unique_id <> '' AND NOT id_valid THEN 'invalid_id'
                WHEN lastname <> '' AND NOT name_valid THEN 'invalid_name'
                WHEN unique_id <> '' THEN 'by_id'
                WHEN lastname <> '' THEN 'by_name'
                ELSE 'missing_argument' END AS route
    FROM lookup_requests
)"""
