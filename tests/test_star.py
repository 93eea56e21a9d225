"""Tests for the star schema: stable surrogate keys, exact dimension matching and referential integrity."""

from __future__ import annotations

import pytest

from tests.builders import rows, silver, values
from tillhouse.plans import star as star_module
from tillhouse.plans.star import StarSchema


@pytest.fixture
def star(spark, tmp_path):
    return StarSchema(spark, str(tmp_path / "star"))


def test_load_retains_unreferenced_dimension_rows_and_is_idempotent(spark, star):
    star.load(silver(spark, {"city": "Aue"}))
    updated_df = silver(
        spark,
        {"city": None},
        {"city": ""},
        {"city": "-"},
        {"zip": "0106", "city": "7Aue"},
        {"city": None},
    )
    star.load(updated_df)
    snapshot = rows(star.facts()), rows(star.dimension("place"))
    assert snapshot[1][0] == (1, "01067", "Aue") and values(
        star.dimension("place"), "place_key"
    ) == [1, 2, 3, 4, 5]
    assert rows(star.with_members(star.facts()), "uniqueid", "zip", "city") == rows(
        updated_df, "uniqueid", "zip", "city"
    )

    star.load(updated_df)
    assert (rows(star.facts()), rows(star.dimension("place"))) == snapshot


def test_interrupted_load_preserves_existing_facts(spark, star, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    star.load(silver(spark, {"firstname": "Ada"}))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(star_module, "write_layer", raise_interrupted)
        star.load(silver(spark, {"firstname": "Bo"}))
    assert rows(star.with_members(star.facts()), "buyer_key", "firstname") == [
        (1, "Ada")
    ]

    star.load(silver(spark, {"firstname": "Bo"}))
    assert rows(star.with_members(star.facts()), "buyer_key", "firstname") == [
        (2, "Bo")
    ]
