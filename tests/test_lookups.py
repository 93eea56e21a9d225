"""Tests for lookups by ID and last name."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests.builders import SOME_UUID, requests, rows, silver, values
from tillhouse.operators import lookups
from tillhouse.operators.suggestions import suggest_last_names

UNKNOWN_UUID = "00000000-0000-0000-0000-000000000000"

EXPECTED_RESPONSES = {
    (SOME_UUID, None): (200, "found", [SOME_UUID]),
    (SOME_UUID, "Nobody"): (200, "found", [SOME_UUID]),
    (SOME_UUID, "O'Neil"): (400, "invalid_name", []),
    (f"{{{SOME_UUID}}}", None): (404, "id_not_found", []),
    (UNKNOWN_UUID, "Lindner"): (404, "id_not_found", []),
    ("not-a-uuid", "O'Neil"): (400, "invalid_id", []),
    ("", "lindner"): (200, "found", [SOME_UUID, "p1"]),
    (None, "gross"): (200, "found", ["p3"]),
    (None, "Groß"): (400, "invalid_name", []),
    (None, " "): (404, "name_not_found", []),
    (None, ""): (400, "missing_argument", []),
}


@pytest.fixture
def purchases(spark):
    return silver(
        spark,
        {"uniqueid": SOME_UUID},
        *({"lastname": name} for name in ("LINDNER", "Lindner ", "Groß")),
    )


def test_batch_lookup_resolves_every_request(spark, at_any_size, purchases):
    responses_df = lookups.resolve_requests(
        purchases, requests(spark, *EXPECTED_RESPONSES)
    )
    assert rows(responses_df, "request_id", "status", "outcome", "uniqueid") == [
        (request_id, status, outcome, match)
        for request_id, (status, outcome, matches) in enumerate(
            EXPECTED_RESPONSES.values()
        )
        for match in matches or [None]
    ]


def test_id_and_name_lookup_keys_do_not_collide(spark):
    unique_id, lastname = "A" * 32, "B" * 32
    purchases_df = silver(spark, {"uniqueid": unique_id, "lastname": lastname})
    responses_df = lookups.resolve_requests(
        purchases_df, requests(spark, (lastname, None), (None, unique_id))
    )
    assert values(responses_df, "outcome") == ["id_not_found", "name_not_found"]


@pytest.mark.parametrize("arguments", EXPECTED_RESPONSES, ids=str)
def test_single_lookup_matches_batch_lookup(purchases, arguments):
    status, outcome, matches = EXPECTED_RESPONSES[arguments]
    if status == 400:
        with pytest.raises(lookups.InvalidLookup, match=outcome):
            lookups.find_purchases(purchases, *arguments)
    else:
        assert (
            values(lookups.find_purchases(purchases, *arguments), "uniqueid") == matches
        )


def test_id_lookup_matches_exactly_unless_collation_is_specified(purchases):
    assert lookups.lookup_by_id(purchases, SOME_UUID.upper()).isEmpty()
    assert values(
        lookups.lookup_by_id(purchases, SOME_UUID.upper(), "UTF8_LCASE_RTRIM"),
        "uniqueid",
    ) == [SOME_UUID]
    with pytest.raises(lookups.InvalidLookup):
        lookups.lookup_by_id(purchases, "p1")


def test_first_match_respects_sort_order(purchases):
    assert lookups.first_match(purchases).count() == 1
    assert values(lookups.first_match(purchases, [desc("uniqueid")]), "uniqueid") == [
        "p3"
    ]


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_suggestions_match_brute_force_reference(spark):
    def generate_words(alphabet, lengths):
        return [
            "".join(word)
            for length in lengths
            for word in itertools.product(alphabet, repeat=length)
        ]

    name_counts = Counter(
        random.Random(3).choices(generate_words("AB É😀", range(4)), k=40) + [""]
    )
    requested_names = generate_words("AB ", range(1, 5))
    expected = []
    for name in sorted(set(requested_names) - set(name_counts)):
        candidates = sorted(
            (-count, candidate)
            for candidate, count in name_counts.items()
            if edit_distance(name, candidate) == 1
        )
        negated_count, suggestion = candidates[0] if candidates else (0, None)
        expected.append((name, 2, suggestion, -negated_count))
    suggestions_df = suggest_last_names(
        silver(spark, *({"lastname": name.lower()} for name in name_counts.elements())),
        requests(
            spark,
            *(
                (None, spelling)
                for name in requested_names
                for spelling in (name, name.lower())
            ),
        ),
    )
    assert rows(suggestions_df) == expected
