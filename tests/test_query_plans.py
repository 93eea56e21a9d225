"""Tests for physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from tests.builders import physical_plan, requests
from tillhouse.operators.cleaning import clean_purchases
from tillhouse.operators.lookups import resolve_requests
from tillhouse.operators.skew import FILTER_KEYS_SETTING
from tillhouse.queries import (
    buyers,
    cleaning,
    deliveries,
    estimates,
    lookups,
    quality,
    sales,
)
from tillhouse.queries.inputs import raw_purchases, served_purchases
from tillhouse.session import session_settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, sample_dir):
    plan = physical_plan(clean_purchases(raw_purchases(spark, sample_dir)))
    assert count_shuffles(plan) == 1 and "telephone" not in plan
    assert re.search(r"Exchange .*WindowGroupLimit [^\n]*Partial", plan, re.DOTALL)


def test_dedupe_by_id_partially_deduplicates_before_single_shuffle(spark, sample_dir):
    plan = physical_plan(cleaning.dedupe_by_id(spark, sample_dir))
    assert count_shuffles(plan) == 1 and re.search(
        r"Exchange .*WindowGroupLimit [^\n]*Partial", plan, re.DOTALL
    )


def test_sales_view_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(sales.sales_by_city(spark, sample_dir))
    assert count_shuffles(plan) == 1 and "partial_sum" in plan
    assert (
        "ReadSchema: struct<totalamount:float,city:string>" in plan
        and "GreaterThan(totalamount,0.0)" in plan
    )


def test_id_lookup_pushes_filter_down_to_parquet(spark, sample_dir):
    plan = physical_plan(lookups.lookup_by_id(spark, sample_dir))
    assert (
        count_shuffles(plan) == 0 and f"EqualTo(uniqueid,{lookups.EXAMPLE_ID})" in plan
    )


@pytest.mark.parametrize(
    "query",
    [sales.top_buyers_per_city, sales.top_cities_per_type],
    ids=lambda q: q.__name__,
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert count_shuffles(plan) == 2 and re.search(
        r"WindowGroupLimit [^\n]*Partial", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        buyers.buyer_totals,
        estimates.approx_retention_check,
        estimates.frequent_last_names,
        quality.parse_failure_report,
        quality.reconcile_layers,
        sales.sales_exact_cents,
        sales.sales_ignoring_case,
        sales.sales_type_city_totals,
        sales.top_buyers_per_city,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_scan_source_table_once(spark, sample_dir, query):
    assert physical_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_batch_lookup_with_few_keys_filters_purchases_before_shuffle(
    spark, as_if_large, sample_dir
):
    requests_df = requests(
        spark,
        *[(lookups.EXAMPLE_ID, None), (None, "Zwellhorm"), ("refused", None)] * 50,
    )
    with session_settings(spark, {FILTER_KEYS_SETTING: "1"}):
        plan = physical_plan(
            resolve_requests(served_purchases(spark, sample_dir), requests_df)
        )
    # Purchases matching a requested ID are already materialized, so only the scan for names remains.
    assert "Expand" not in plan and plan.count("silver_purchases.parquet") == 1
    assert re.search(
        r"BroadcastHashJoin [^\n]*LeftSemi(?:(?!Exchange).)*silver_purchases.parquet",
        plan,
        re.DOTALL,
    )


def test_large_request_log_is_validated_only_once(spark, as_if_large, odd_dir):
    for query in (lookups.resolve_requests, lookups.lookup_by_canonical_id):
        assert not any(
            "lookup_requests" in path for path in query(spark, odd_dir).inputFiles()
        )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.change_report,
        lookups.lookup_by_canonical_id,
        lookups.request_outcomes_by_day,
        lookups.resolve_requests,
        lookups.suggest_last_names,
        quality.amount_outliers,
        quality.fill_missing_city,
        sales.sales_by_postcode,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, at_any_size, odd_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python", physical_plan(query(spark, odd_dir))
    )
