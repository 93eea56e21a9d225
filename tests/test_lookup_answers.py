"""Tests for the response returned by a single lookup."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import SOME_UUID, silver, values
from tillhouse.operators.lookups import LookupResponse, answer_lookup
from tillhouse.schema import SILVER_SCHEMA


def test_successful_lookup_returns_all_matches_and_no_message(spark):
    response = answer_lookup(
        silver(spark, {}, {"lastname": "LINDNER"}, {"lastname": "Lind"}), "", "lindner"
    )
    assert (response.status, response.message, response.match_count) == (200, None, 2)
    assert values(response.purchases, "uniqueid") == ["p0", "p1"]


@pytest.mark.parametrize(
    ("unique_id", "lastname", "status", "message"),
    [
        (SOME_UUID, "Lindner", 404, "Purchase not found"),
        ("", "Nobody", 404, "No purchases found for this last name"),
        ("p0", "Lindner", 400, "Invalid unique_id format"),
        (SOME_UUID, "x2", 400, "Invalid lastname format"),
        ("", None, 400, "Please provide unique_id or lastname"),
    ],
)
def test_unmatched_or_invalid_lookup_returns_error_response(
    spark, unique_id, lastname, status, message
):
    assert answer_lookup(silver(spark, {}), unique_id, lastname) == LookupResponse(
        status, message
    )


def test_unreadable_table_raises_instead_of_returning_not_found(spark, tmp_path):
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "part.parquet").write_text("not a Parquet file")
    with pytest.raises(Py4JJavaError):
        answer_lookup(
            spark.read.schema(SILVER_SCHEMA).parquet(str(tmp_path)), SOME_UUID
        )
