"""Tests for sales reports and amount validation, using small inputs with hand-computed results."""

from __future__ import annotations

import math

import numpy as np

from tests.builders import rows, silver, table, values
from tillhouse.operators import plausibility, sales
from tillhouse.operators.quantiles import exact_quantiles


def test_grouping_uses_exact_match_unless_collation_is_given(spark):
    purchases = silver(
        spark, *({"city": city, "purchasetype": city} for city in ("Aue", "AUE ", None))
    )
    assert rows(sales.sales_by_city(purchases)) == [
        (None, 12.5),
        ("AUE ", 12.5),
        ("Aue", 12.5),
    ]
    assert values(sales.sales_by_type(purchases, "UTF8_LCASE_RTRIM"), "totalsales") == [
        12.5,
        25.0,
    ]


def test_null_group_is_distinct_from_subtotal(spark):
    totals = sales.sales_type_city_totals(silver(spark, {"city": None}, {}))
    assert rows(totals, "grain", "purchasetype", "city", "purchase_count") == [
        ("all", None, None, 2),
        ("city", None, None, 1),
        ("city", None, "Aue", 1),
        ("type", "Online", None, 2),
        ("type_city", "Online", None, 1),
        ("type_city", "Online", "Aue", 1),
    ]


def test_top_cities_computes_share_of_all_sales_and_breaks_ties_by_name(spark):
    amounts = {"B": 2.0, "A": 2.0, "C": 1.0, None: 5.0}
    purchases = silver(
        spark,
        *({"city": city, "totalamount": amount} for city, amount in amounts.items()),
    )
    assert rows(sales.top_cities_per_type(purchases, top=2)) == [
        ("Online", 1, "A", 2.0, 0.2),
        ("Online", 2, "B", 2.0, 0.2),
    ]


def test_arithmetic_checks_skip_null_and_non_finite_values(spark):
    purchases = silver(
        spark,
        {"totalamount": 12.51},
        {"totalamount": 1250.0},
        {"price": math.inf},
        {"taxamount": None},
    )
    assert rows(plausibility.check_amount_arithmetic(purchases)) == [
        ("p1", "totalamount", 1250.0, 12.5)
    ]


def test_amount_equal_to_iqr_bound_is_not_an_outlier(spark):
    amounts = [6.5, 7.0, *[10.0] * 6, *[11.0] * 6, 14.0, 14.5]
    purchases = silver(
        spark, *({"totalamount": amount, "purchasetype": None} for amount in amounts)
    )
    assert rows(
        plausibility.amount_outliers(purchases),
        "totalamount",
        "lower_quartile",
        "upper_quartile",
    ) == [
        (6.5, 10.0, 11.0),
        (14.5, 10.0, 11.0),
    ]


def test_exact_quantiles_match_nearest_rank_method(spark, at_any_size):
    rng = np.random.default_rng(5)
    groups = {
        None: rng.lognormal(3, 8, 501),
        "narrow": 100 + rng.integers(0, 40, 300) / 1000,
        "single": np.array([7.0]),
    }
    groups = {
        name: sorted(amounts.astype(np.float32).tolist())
        for name, amounts in groups.items()
    }
    percentiles = {f"p{pct}": pct for pct in (1, 25, 50, 99, 100)}
    df = table(
        spark,
        "kind string, amount float",
        ((name, x) for name, amounts in groups.items() for x in amounts),
    )
    assert rows(exact_quantiles(df, "kind", "amount", percentiles)) == [
        (
            name,
            *(
                amounts[math.ceil(len(amounts) * pct / 100) - 1]
                for pct in percentiles.values()
            ),
        )
        for name, amounts in groups.items()
    ]
