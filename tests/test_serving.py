"""Tests for the serving table (catalog and embedded database) and the JSON export."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import rows, silver, values
from tests.comparison import assert_same_rows
from tillhouse.operators.lookups import lookup_by_id
from tillhouse.operators.serving_types import conform_types
from tillhouse.schema import SILVER_COLUMNS
from tillhouse.session import session_settings
from tillhouse.sources.catalog import create_scratch_store
from tillhouse.sources.database import (
    DatabaseStore,
    configured_connection,
    embedded_connection,
)
from tillhouse.sources.json_records import to_json_records


@pytest.fixture(params=["catalog", "database"])
def store(request, spark):
    if request.param == "catalog":
        return create_scratch_store(spark)
    return DatabaseStore(spark, embedded_connection(spark), batch_size=3)


def test_database_store_requires_connection_settings_and_valid_table_name(spark):
    with pytest.raises(ValueError, match="url"):
        DatabaseStore(spark, configured_connection(spark))
    # The JDBC URL and user are dummy values.
    with session_settings(
        spark,
        {
            "spark.tillhouse.jdbc.url": "jdbc:none:db",
            "spark.tillhouse.jdbc.user": "ada",
        },
    ):
        assert configured_connection(spark) == {"url": "jdbc:none:db", "user": "ada"}
        with pytest.raises(ValueError, match="table name"):
            DatabaseStore(
                spark, configured_connection(spark), "purchases; DROP TABLE x"
            )


def test_conform_types_casts_any_schema_to_serving_types(spark, in_any_mode):
    mixed_types_df = spark.sql("""
        SELECT 1Y AS tiny, 3000000000L AS big, float(0.5) AS `a.b`, timestamp'2025-03-03 10:00:00.000001+02:00' AS at,
               CAST(0 AS decimal(20, 10)) AS fee, map('ü', NULL) AS tags, array(named_struct('a', NULL)) AS items,
               CAST(NULL AS array<int>) AS absent, x'00ff' AS code, NULL AS nothing, parse_json('[1]') AS anything
    """)
    conformed_df = conform_types(mixed_types_df)
    assert conformed_df.first().asDict() == {
        "tiny": 1,
        "big": 3_000_000_000,
        "a.b": 0.5,
        "at": datetime(2025, 3, 3, 8, 0, 0, 1),
        "fee": "0.0000000000",
        "tags": '{"ü":null}',
        "items": '[{"a":null}]',
        "absent": None,
        "code": "00FF",
        "nothing": None,
        "anything": "[1]",
    }
    assert [dtype for _, dtype in conformed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "timestamp_ntz",
        *["string"] * 7,
    ]
    assert_same_rows(conform_types(conformed_df), conformed_df)


def test_json_records_include_all_fields(spark):
    purchase = silver(spark, {"city": None, "price": math.nan, "lastname": 'Ü "x"\\\n'})
    line = to_json_records(conform_types(purchase)).first().json_record
    fields = json.loads(line)
    assert "\n" not in line and tuple(fields) == SILVER_COLUMNS
    assert [
        fields[name]
        for name in ("city", "price", "lastname", "birthday", "totalamount")
    ] == [
        None,
        "NaN",
        'Ü "x"\\\n',
        "1990-02-03",
        12.5,
    ]
