"""Report tests for ties, nulls and boundary values, with hand-computed results. All personal data is fictional."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    SOME_UUID,
    timestamp_at,
    feed,
    make_raw_df,
    record,
    requests,
    rows,
    silver,
    table,
)
from tillhouse.queries import buyers, deliveries, lookups, quality, sales
from tillhouse.schema import REQUEST_SCHEMA

# None of these rows is a valid sale. The non-finite ones count only in reports that explicitly include NaN and infinity.
NON_POSITIVE_ROWS = [{"totalamount": amount} for amount in (0.0, -1.0, None)]
NON_FINITE_ROWS = [{"totalamount": amount} for amount in (math.nan, math.inf)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables to a temporary directory and runs a query on it."""

    def run_query(query, **tables):
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_exact_cents_rounds_half_up_and_deduplicates_to_lowest_amount(spark, run):
    valid_amounts = ["473274.17", " 0.005\t", "1e2", "9999999999999999"]
    invalid_amounts = ["0.004", "1e16", "NaN", "12,50", None, "-3"]
    duplicates = [
        {"uniqueid": "twice", "totalamount": amount, "purchasetype": ""}
        for amount in ("9", "2.5", "n/a")
    ]
    raw_df = make_raw_df(
        spark,
        *({"totalamount": text} for text in valid_amounts + invalid_amounts),
        *duplicates,
        {"lastname": ""},
    )
    assert rows(run(sales.sales_exact_cents, raw_purchases=raw_df)) == [
        ("sales_by_city", "Aue", Decimal("10000000000473375.68")),
        ("sales_by_type", None, Decimal("2.50")),
        ("sales_by_type", "Online", Decimal("10000000000473373.18")),
    ]


def test_grouping_ignores_only_case_and_trailing_spaces(spark, run):
    cities = ["Aue", "Aue", "AUE  ", " Aue", "Aue\t", "Aué", "", " ", None]
    silver_df = silver(spark, *({"city": city} for city in cities), *NON_POSITIVE_ROWS)
    assert rows(run(sales.sales_ignoring_case, silver_purchases=silver_df)) == [
        ("sales_by_city", None, 0, 12.5),
        ("sales_by_city", "", 2, 25.0),
        ("sales_by_city", " AUE", 1, 12.5),
        ("sales_by_city", "AUE", 2, 37.5),
        ("sales_by_city", "AUE\t", 1, 12.5),
        ("sales_by_city", "AUÉ", 1, 12.5),
        ("sales_by_type", "ONLINE", 1, 112.5),
    ]


def test_sales_by_postcode_treats_postcodes_as_strings_and_includes_null_city(
    spark, run
):
    locations = [{"zip": postcode} for postcode in ("01067", "01067", "1067", "1067")]
    locations += [
        {"city": None, "zip": ""},
        {"city": None, "zip": None, "totalamount": 37.5},
    ]
    assert rows(
        run(
            sales.sales_by_postcode,
            silver_purchases=silver(
                spark, *locations, *NON_POSITIVE_ROWS, *NON_FINITE_ROWS
            ),
        )
    ) == [
        (None, None, 1, 37.5, 0.75),
        (None, "", 1, 12.5, 0.25),
        ("Aue", "01067", 2, 25.0, 0.5),
        ("Aue", "1067", 2, 25.0, 0.5),
    ]


def test_sales_by_birth_decade_handles_boundaries_and_implausible_dates(spark, run):
    birthdays = [
        date(1989, 12, 31),
        date(1990, 1, 1),
        date(9, 1, 1),
        date(2999, 1, 1),
        None,
    ]
    purchases = [
        *({"birthday": birthday} for birthday in birthdays),
        {"birthday": date(1999, 12, 31), "totalamount": 7.5},
    ]
    silver_df = silver(
        spark, *purchases, {"purchasetype": None}, *NON_POSITIVE_ROWS, *NON_FINITE_ROWS
    )
    assert rows(run(sales.sales_by_birth_decade, silver_purchases=silver_df)) == [
        (None, "Online", 1, 12.5, 12.5),
        (0, "Online", 1, 12.5, 12.5),
        (1980, "Online", 1, 12.5, 12.5),
        (1990, None, 1, 12.5, 12.5),
        (1990, "Online", 2, 20.0, 10.0),
        (2990, "Online", 1, 12.5, 12.5),
    ]


def test_tax_by_rate_groups_invalid_rates_as_null_and_sums_only_finite_values(
    spark, run
):
    invalid_values = {"stuckzahl": None, "totalprice": math.nan, "taxamount": math.inf}
    purchases = [
        {"salestax": rate} for rate in (0.19, 0.0, 1.0, 19.0, -0.01, math.nan, None)
    ]
    silver_df = silver(
        spark,
        *purchases,
        {"salestax": 1 / 32, **invalid_values},
        *NON_POSITIVE_ROWS,
        *NON_FINITE_ROWS,
    )
    assert rows(run(sales.tax_by_rate, silver_purchases=silver_df)) == [
        (None, 4, 8, 40.0, 10.0, 50.0),
        (0, 1, 2, 10.0, 2.5, 12.5),
        (313, 1, 0, 0.0, 0.0, 12.5),
        (1900, 1, 2, 10.0, 2.5, 12.5),
        (10_000, 1, 2, 10.0, 2.5, 12.5),
    ]


def test_most_frequent_type_per_buyer_ignores_nulls_and_breaks_ties_by_lowest_value(
    spark, run
):
    purchases = [
        {"purchasetype": purchase_type, "city": city}
        for purchase_type, city in (("a", "Aue"), ("B", "aue"), (None, None))
    ]
    purchases.append({"purchasetype": None, "totalamount": 20.0})
    silver_df = silver(
        spark,
        *purchases,
        {"birthday": None, "purchasetype": None, "city": None},
        *NON_POSITIVE_ROWS,
        *NON_FINITE_ROWS,
    )
    assert rows(run(buyers.buyer_totals, silver_purchases=silver_df)) == [
        ("Ada", "Lindner", None, 1, 12.5, 12.5, 0, None),
        ("Ada", "Lindner", date(1990, 2, 3), 4, 57.5, 20.0, 2, "B"),
    ]


def test_top_buyers_breaks_ties_by_name_then_birthday_with_nulls_last(spark, run):
    tied_buyers = [
        {"birthday": None},
        {},
        {"firstname": "Bea"},
        {"firstname": "Zoe", "lastname": "Abel"},
    ]
    silver_df = silver(
        spark,
        *tied_buyers,
        {"city": "Ulm"},
        {"city": "Ulm"},
        {"city": None},
        *NON_POSITIVE_ROWS,
        *NON_FINITE_ROWS,
    )
    assert rows(run(sales.top_buyers_per_city, silver_purchases=silver_df)) == [
        ("Aue", 1, "Zoe", "Abel", date(1990, 2, 3), 12.5, 0.25),
        ("Aue", 2, "Ada", "Lindner", date(1990, 2, 3), 12.5, 0.25),
        ("Aue", 3, "Ada", "Lindner", None, 12.5, 0.25),
        ("Ulm", 1, "Ada", "Lindner", date(1990, 2, 3), 25.0, 1.0),
    ]


def test_households_link_transitively_by_phone_numbers_with_at_least_six_digits(
    spark, run
):
    linked = [
        (" C@x ", "12-34-56"),
        ("b@x", "123456"),
        ("B@x", "+999 111"),
        ("a@x", "999111"),
    ]
    unlinked = [("d@x", "12345"), ("e@x", "12345"), ("e@x", None), ("f@x", "777777")]
    invalid_emails = [("nobody", "777777"), ("nobody", "123456"), (None, "123456")]
    raw_df = make_raw_df(
        spark,
        *(
            {"email": email, "telephone": phone}
            for email, phone in linked + unlinked + invalid_emails
        ),
    )
    assert rows(run(buyers.link_buyer_contacts, raw_purchases=raw_df)) == [
        *((f"{name}@x", "a@x", 3) for name in "abc"),
        *((f"{name}@x", f"{name}@x", 1) for name in "def"),
    ]


def test_stage_metrics_count_empty_strings_as_null_but_not_spaces_nan_or_empty_postcodes(
    spark, run
):
    dirty_row = {
        "uniqueid": "twice",
        "purchasetype": " ",
        "price": "NaN",
        "addresszipcity": "Aue",
        "birthday": "soon",
    }
    raw_df = make_raw_df(
        spark, dirty_row, dirty_row, {"purchasetype": ""}, {"lastname": ""}
    )
    metrics = rows(run(quality.stage_metrics, raw_purchases=raw_df))
    assert [row[2] for row in metrics] == [4] * 12 + [2] * 14
    assert [
        (stage, column, null_count)
        for stage, column, _, null_count in metrics
        if null_count != 0
    ] == [
        ("Bronze", "lastname", 1),
        ("Bronze", "purchasetype", 1),
        ("Silver", "birthday", 1),
        ("Silver", "city", 1),
        ("Silver", "purchasetype", 1),
    ]


def test_most_frequent_parse_failure_is_untrimmed_and_breaks_ties_by_lowest_value(
    spark, run
):
    prices = ["n/a", "n/a", "1,5", "1,5", " n/a", "NaN", "", None]
    raw_df = make_raw_df(
        spark, *({"price": price} for price in prices), {"addresszipcity": "01067"}
    )
    report = {
        row[0]: row[1:]
        for row in rows(run(quality.parse_failure_report, raw_purchases=raw_df))
    }
    assert report.pop("price") == (2, 5, 2, "1,5", 2)
    assert report.pop("addresszipcity") == (0, 1, 8, "01067", 1)
    assert list(report.values()) == [(0, 0, 9, None, 0)] * 6


def test_duplicate_conflicts_compares_raw_strings_and_treats_empty_as_null(spark, run):
    equivalent = [
        {"uniqueid": "same", "price": "", "email": "a@x"},
        {"uniqueid": "same", "price": None},
    ]
    conflicting = [
        {"uniqueid": "x"},
        {"uniqueid": "x"},
        {"uniqueid": "x", "price": "5.0", "firstname": None},
    ]
    unrelated = [{"uniqueid": key} for key in ("X", "", "", None, None)]
    assert rows(
        run(
            quality.duplicate_conflicts,
            raw_purchases=make_raw_df(spark, *equivalent, *conflicting, *unrelated),
        )
    ) == [
        ("same", 2, 1, ""),
        ("x", 3, 2, "firstname,price"),
    ]


def test_fill_missing_city_imputes_mode_per_postcode_and_breaks_ties_by_lowest_value(
    spark, run
):
    known_locations = [
        ("1", "b"),
        ("1", "B"),
        ("2", "a"),
        ("2", "z"),
        ("2", "z"),
        ("2", " "),
        ("", "Ulm"),
        (None, "Ulm"),
    ]
    expected_cities = {"1": "B", "2": "z", "01": None, "": None, None: None}
    locations = known_locations + [(postcode, None) for postcode in expected_cities]
    purchases = [
        {"uniqueid": f"{i:02}", "zip": postcode, "city": city}
        for i, (postcode, city) in enumerate(locations)
    ]
    silver_df = silver(
        spark, *({**purchase, "totalamount": None} for purchase in purchases)
    )
    assert [
        row[1:]
        for row in rows(run(quality.fill_missing_city, silver_purchases=silver_df))
    ] == [
        *((postcode, city, False) for postcode, city in known_locations),
        *(
            (postcode, city, city is not None)
            for postcode, city in expected_cities.items()
        ),
    ]


def test_sales_after_repair_excludes_nan_from_totals(spark, run):
    raw_df = make_raw_df(spark, {}, {"totalamount": "7,50"}, {"totalamount": "NaN"})
    assert [
        row[2:] for row in rows(run(quality.sales_after_repair, raw_purchases=raw_df))
    ] == [(12.5, 20.0)] * 2


def test_change_report_compares_parsed_values_of_latest_complete_record(spark, run):
    records = [
        record(1, "p0", 1, price="NaN", birthday="", totalamount="12.50"),
        record(3, "p1", 2, purchasetype="online", addresszipcity=""),
        record(2, "p1", 2),
        record(4, "p1", 1),
        record(5, "p1", 9, lastname=""),
        record(6, "P1", None),
    ]
    silver_df = silver(spark, {"price": math.nan, "birthday": None}, {}, {})
    assert rows(
        run(
            deliveries.change_report,
            silver_purchases=silver_df,
            purchase_feed=feed(spark, *records),
        )
    ) == [
        ("P1", 6, "new", None),
        ("p0", 1, "unchanged", ""),
        ("p1", 3, "changed", "addresszipcity,purchasetype"),
    ]


def test_request_outcomes_group_by_utc_day_and_count_each_request_once(spark, run):
    request_rows = [
        (0, None, "lindner"),
        (23.999, "", "LINDNER"),
        (5, "x", "Lindner"),
        (5, None, None),
        (24, None, "Abel"),
    ]
    requests_df = table(
        spark,
        REQUEST_SCHEMA,
        (
            (i, timestamp_at(hour), *arguments)
            for i, (hour, *arguments) in enumerate(request_rows)
        ),
    )
    silver_df = silver(spark, {}, *NON_POSITIVE_ROWS, *NON_FINITE_ROWS)
    assert rows(
        run(
            lookups.request_outcomes_by_day,
            silver_purchases=silver_df,
            lookup_requests=requests_df,
        )
    ) == [
        (date(2025, 3, 3), "found", 2, 6, 0.5),
        (date(2025, 3, 3), "invalid_id", 1, 0, 0.25),
        (date(2025, 3, 3), "missing_argument", 1, 0, 0.25),
        (date(2025, 3, 4), "name_not_found", 1, 0, 1.0),
    ]


def test_canonical_id_lookup_matches_all_uuid_formats_without_trimming(spark, run):
    canonical_id = SOME_UUID.replace("-", "")
    braced_id = f"{{urn:uuid:{SOME_UUID.upper()}}}"
    purchases = [{"uniqueid": key} for key in (SOME_UUID, braced_id, f"{SOME_UUID} ")]
    purchases.append({"uniqueid": "0" * 32, "totalamount": 0.0})
    requests_df = requests(
        spark,
        (SOME_UUID, "O'Neil"),
        ("0" * 32, None),
        (f" {SOME_UUID}", None),
        (None, "Lindner"),
    )
    result_df = run(
        lookups.lookup_by_canonical_id,
        silver_purchases=silver(spark, *purchases),
        lookup_requests=requests_df,
    )
    assert rows(result_df) == [
        (0, canonical_id, SOME_UUID, True),
        (0, canonical_id, braced_id, False),
        (1, "0" * 32, None, False),
    ]


def test_purchase_is_unreachable_when_id_or_name_length_is_invalid(spark, run):
    reachable = [
        ("a" * 32, "x" * 50),
        ("B" * 32, "x" * 50 + "\n"),
        ("c" * 32, "de la-Rue"),
    ]
    unreachable = [
        ("d" * 32, "x" * 51, True, False),
        ("e" * 32, "", True, False),
        ("f" * 33, "Abel", False, True),
    ]
    silver_df = silver(
        spark,
        *({"uniqueid": row[0], "lastname": row[1]} for row in reachable + unreachable),
        *NON_POSITIVE_ROWS,
    )
    assert (
        rows(run(lookups.unreachable_purchases, silver_purchases=silver_df))
        == unreachable
    )


def test_ambiguous_ids_lists_every_variant(spark, run):
    variants = ["AB", "Ab", "ab", "ab "]
    silver_df = silver(
        spark,
        *({"uniqueid": key} for key in [*variants, " ab", "c"]),
        {"uniqueid": "C", **NON_POSITIVE_ROWS[0]},
    )
    assert rows(run(lookups.ambiguous_ids, silver_purchases=silver_df)) == [
        ("AB", key, 4) for key in variants
    ]
