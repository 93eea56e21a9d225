"""Single and batch lookups of purchases in the serving layer, by ID or last name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collate,
    create_map,
    explode,
    lit,
    rtrim,
    upper,
    when,
)

from tillhouse.functions.times import to_utc_date
from tillhouse.functions.validation import normalize_uuid, is_uuid, is_valid_name
from tillhouse.operators.skew import (
    Key,
    skew_left_join,
    fits_broadcast,
    find_heavy_hitters,
    lookup_join,
    materialize_if_large,
    prefilter,
)
from tillhouse.sources.workspace import materialize

BY_ID = "by_id"
BY_NAME = "by_name"

# Error messages for a single lookup that finds nothing or is invalid. Clients match on these strings.
MESSAGES = {
    "id_not_found": "Purchase not found",
    "name_not_found": "No purchases found for this last name",
    "invalid_id": "Invalid unique_id format",
    "invalid_name": "Invalid lastname format",
    "missing_argument": "Please provide unique_id or lastname",
}


class InvalidLookup(ValueError):
    """A lookup failed validation. The message is ``invalid_id``, ``invalid_name`` or ``missing_argument``."""


@dataclass(frozen=True)
class LookupResponse:
    """Lookup result: all matching purchases (200), or an error message if not found (404) or invalid (400)."""

    status: HTTPStatus
    message: str | None = None
    match_count: int = 0
    purchases: DataFrame | None = None


def first_match(
    matches: DataFrame, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Return at most one matching row. Pass ``order_by`` for a deterministic result."""
    return (matches if order_by is None else matches.orderBy(*order_by)).limit(1)


def validate_and_route(
    spark: SparkSession, unique_id: str | None, lastname: str | None
) -> str:
    """Return a request's route using ``classify_requests``, or raise ``InvalidLookup``. Triggers no Spark job."""
    arguments = {
        "unique_id": lit(unique_id).cast("string"),
        "lastname": lit(lastname).cast("string"),
    }
    route = (
        classify_requests(spark.sql("VALUES (1)").withColumns(arguments)).first().route
    )
    if route not in (BY_ID, BY_NAME):
        raise InvalidLookup(route)
    return route


def find_purchases(
    purchases: DataFrame, unique_id: str | None = None, lastname: str | None = None
) -> DataFrame:
    """Look up purchases by ID if given, otherwise by last name. Raises ``InvalidLookup`` for an invalid request."""
    if validate_and_route(purchases.sparkSession, unique_id, lastname) == BY_ID:
        return lookup_by_id(purchases, unique_id)
    return lookup_by_last_name(purchases, lastname)


def answer_lookup(
    purchases: DataFrame, unique_id: str | None = None, lastname: str | None = None
) -> LookupResponse:
    """Run ``find_purchases`` and return a ``LookupResponse``. The table is scanned once; read errors propagate."""
    try:
        matches = find_purchases(purchases, unique_id, lastname)
    except InvalidLookup as error:
        return LookupResponse(HTTPStatus.BAD_REQUEST, MESSAGES[str(error)])
    results = materialize(matches, "found")
    if count := results.count():
        return LookupResponse(HTTPStatus.OK, match_count=count, purchases=results)
    return LookupResponse(
        HTTPStatus.NOT_FOUND,
        MESSAGES["id_not_found" if unique_id else "name_not_found"],
    )


def lookup_by_id(
    purchases: DataFrame, unique_id: str, collation: str | None = None
) -> DataFrame:
    """Return the purchase whose ID matches ``unique_id`` exactly, or under ``collation`` if given.

    Raises ``InvalidLookup`` if ``unique_id`` is not a UUID.
    """
    validate_and_route(purchases.sparkSession, unique_id, None)
    stored_id = col("uniqueid") if collation is None else collate("uniqueid", collation)
    # Ordering scans all files in one job; a plain limit would scan them incrementally over several jobs.
    return first_match(purchases.filter(stored_id == unique_id), [asc("uniqueid")])


def lookup_by_last_name(purchases: DataFrame, lastname: str) -> DataFrame:
    """Return all purchases that match the full last name, case-insensitively. The name is not validated."""
    return purchases.filter(upper("lastname") == upper(lit(lastname)))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``id_valid``, ``name_valid`` and ``route`` to requests with ``unique_id`` and ``lastname``.

    An empty argument is treated as missing. A malformed argument invalidates the request even if
    the other is valid (``invalid_id``, ``invalid_name``). Otherwise the ID takes precedence over the
    name (``by_id``, ``by_name``), and a request with neither is a ``missing_argument``.
    """
    unique_id = col("unique_id")
    lastname = col("lastname")
    route = (
        when((unique_id != "") & ~col("id_valid"), "invalid_id")
        .when((lastname != "") & ~col("name_valid"), "invalid_name")
        .when(col("id_valid"), BY_ID)
        .when(col("name_valid"), BY_NAME)
        .otherwise("missing_argument")
    )
    validated = requests.withColumns(
        {"id_valid": is_uuid(unique_id), "name_valid": is_valid_name(lastname)}
    )
    return validated.withColumn("route", route)


def _with_request_keys(requests: DataFrame) -> DataFrame:
    """Add ``route`` and the join key ``search_key``, which is null for invalid requests."""
    route = col("route")
    key = when(route == BY_ID, col("unique_id")).when(
        route == BY_NAME, upper("lastname")
    )
    return classify_requests(requests).withColumn("search_key", key)


def _with_purchase_keys(purchases: DataFrame, route: str) -> DataFrame:
    """Add the join key ``search_key`` for the given ``route``."""
    return purchases.withColumn(
        "search_key", col("uniqueid") if route == BY_ID else upper("lastname")
    )


def _outcome(is_found: Column) -> Column:
    route = col("route")
    return (
        when(is_found, "found")
        .when(route == BY_ID, "id_not_found")
        .when(route == BY_NAME, "name_not_found")
        .otherwise(route)
    )


def top_last_name_counts(purchases: DataFrame) -> dict[Key, int]:
    """Return purchase counts for the most frequent last names, for reuse across ``resolve_requests`` calls."""
    return (
        {}
        if fits_broadcast(purchases)
        else find_heavy_hitters(_with_purchase_keys(purchases, BY_NAME), "search_key")
    )


def resolve_requests(
    purchases: DataFrame,
    requests: DataFrame,
    name_counts: Mapping[Key, int] | None = None,
) -> DataFrame:
    """Resolve a batch of lookups, returning ``request_id``, ``status``, ``outcome`` and the purchase columns.

    Each match produces a row with status 200. An unmatched (404) or invalid (400) request produces
    one row with null purchase columns. Results are never truncated: matches for a very common name
    and requests for a hot key are distributed across many tasks.

    Each route first filters the purchases to its distinct requested keys. IDs are joined unmodified, so a
    table bucketed by ID is not shuffled. ``name_counts`` accepts the result of ``top_last_name_counts``.
    """
    # The joins read the requests several times, so materialize them to validate only once.
    keyed_requests = materialize_if_large(
        _with_request_keys(requests).select("request_id", "route", "search_key"),
        "requests",
    )
    id_requests, name_requests = (
        keyed_requests.filter(col("route") == route) for route in (BY_ID, BY_NAME)
    )
    purchases_by_id = _with_purchase_keys(purchases, BY_ID)
    if not fits_broadcast(purchases_by_id):
        ids = materialize_if_large(
            id_requests.select("search_key").distinct(), "asked-ids"
        )
        purchases_by_id = prefilter(purchases_by_id, ids, "search_key").join(
            ids, "search_key", "left_semi"
        )
    purchases_by_name = _with_purchase_keys(purchases, BY_NAME)
    results = (
        lookup_join(id_requests, purchases_by_id, "search_key", "left")
        .unionByName(
            skew_left_join(
                name_requests, purchases_by_name, "search_key", right_counts=name_counts
            )
        )
        .unionByName(
            keyed_requests.filter(col("search_key").isNull()), allowMissingColumns=True
        )
    )
    is_found = col("uniqueid").isNotNull()
    is_invalid = col("search_key").isNull()
    status = (
        when(is_found, HTTPStatus.OK.value)
        .when(is_invalid, HTTPStatus.BAD_REQUEST.value)
        .otherwise(HTTPStatus.NOT_FOUND.value)
    )
    return results.select(
        "request_id",
        status.alias("status"),
        _outcome(is_found).alias("outcome"),
        *purchases.columns,
    )


def request_outcomes_by_day(purchases: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the request count, share of daily requests and match count per UTC day and outcome.

    Both sides are pre-aggregated by key before the join, so individual matches are never expanded into rows.
    """
    routed = _with_request_keys(requests).withColumn(
        "request_day", to_utc_date(col("requested_at"))
    )
    request_counts = routed.groupBy("request_day", "route", "search_key").agg(
        F.count("*").alias("requests")
    )
    keys = create_map(lit(BY_ID), col("uniqueid"), lit(BY_NAME), upper("lastname"))
    match_counts = (
        prefilter(
            purchases.select(explode(keys).alias("route", "search_key")),
            routed,
            "search_key",
        )
        .groupBy("route", "search_key")
        .agg(F.count("*").alias("matches"))
    )
    outcomes = (
        request_counts.join(match_counts, ["route", "search_key"], "left")
        .groupBy("request_day", _outcome(col("matches").isNotNull()).alias("outcome"))
        .agg(
            F.sum("requests").alias("request_count"),
            coalesce(F.sum(col("requests") * col("matches")), lit(0)).alias(
                "match_count"
            ),
        )
    )
    day_total = F.sum("request_count").over(Window.partitionBy("request_day"))
    return outcomes.withColumn("day_share", col("request_count") / day_total)


def lookup_by_canonical_id(purchases: DataFrame, requests: DataFrame) -> DataFrame:
    """Join requests to purchases on normalized UUIDs to find matches that exact lookups miss due to formatting.

    Requests whose ID is not a UUID are dropped. Unmatched requests have a null ``uniqueid``.
    """
    normalized = requests.select(
        "request_id",
        "unique_id",
        normalize_uuid(col("unique_id")).alias("canonical_id"),
    )
    valid_requests = materialize_if_large(
        normalized.filter(col("unique_id") != ""), "requests"
    ).dropna(subset="canonical_id")
    stored_ids = purchases.select(
        "uniqueid", normalize_uuid(col("uniqueid")).alias("canonical_id")
    )
    exact_match = col("unique_id").eqNullSafe(col("uniqueid"))
    return skew_left_join(valid_requests, stored_ids, "canonical_id").select(
        "request_id", "canonical_id", "uniqueid", exact_match.alias("exact_match")
    )


def unreachable_purchases(purchases: DataFrame) -> DataFrame:
    """Return purchases whose ID or last name would fail lookup validation."""
    validated = purchases.select(
        "uniqueid",
        "lastname",
        is_uuid(col("uniqueid")).alias("id_valid"),
        is_valid_name(col("lastname")).alias("name_valid"),
    )
    return validated.filter(~(col("id_valid") & col("name_valid")))


def ambiguous_ids(purchases: DataFrame) -> DataFrame:
    """Return IDs that collide in a database that ignores case and trailing spaces.

    Cleaning keeps them as distinct purchases, so a lookup in such a database returns an arbitrary one.
    The result has one row per colliding ``uniqueid``, with its group's ``folded_id`` and ``purchase_count``.
    """
    ids = purchases.select(rtrim(upper("uniqueid")).alias("folded_id"), "uniqueid")
    id_counts = ids.groupBy("folded_id").agg(F.count("*").alias("purchase_count"))
    return lookup_join(ids, id_counts.filter(col("purchase_count") > 1), "folded_id")
