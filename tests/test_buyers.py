"""Tests for households, buyer matching, segmentation and the purchase type model. All personal data is synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, mode, substring, when

from tests.builders import make_raw_df, rows, silver, table, values
from tests.comparison import assert_same_rows
from tillhouse.functions.text import normalize_email
from tillhouse.operators import components, identity, segments, type_model
from tillhouse.queries import buyers as queries
from tillhouse.queries.inputs import finite_sales, raw_purchases, silver_purchases
from tillhouse.schema import BUYER_FIELDS
from tillhouse.session import session_settings


def group_members(pairs) -> set[frozenset]:
    members = {}
    for member, group in pairs:
        members.setdefault(group, set()).add(member)
    return set(map(frozenset, members.values()))


def test_connected_components_match_set_merging_reference(spark, at_any_size):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    edges += [(1050, leaf) for leaf in range(1000, 1100)] + [
        (2000, 2000),
        (2001, None),
        edges[0],
    ]
    expected = set()
    for edge in (
        frozenset(edge) for edge in edges if None not in edge and edge[0] != edge[1]
    ):
        overlapping = {component for component in expected if component & edge}
        expected = expected - overlapping | {edge.union(*overlapping)}
    labels = rows(
        components.connected_components(table(spark, "node bigint, peer bigint", edges))
    )
    assert group_members(labels) == expected and len(labels) == sum(map(len, expected))


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    call_counts = Counter()
    materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, label: call_counts.update([label]) or materialize(df, label),
    )
    # Disable partition coalescing: a single task holding all edges would resolve the chain in one pass.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels_df = components.connected_components(
            spark.range(1000).selectExpr("id AS node", "id + 1 AS peer")
        )
    assert values(labels_df.groupBy("component").count(), "count") == [1001]
    assert call_counts["leaders"] <= 2 * math.log2(1000)


def test_matching_links_same_person_and_separates_relatives(spark, at_any_size):
    household = {"lastname": "Lindner", "telephone": "+999 100 200"}
    mother = {
        **household,
        "firstname": "Marta",
        "birthday": "1960-05-06",
        "email": "marta@shop.example",
    }
    no_shared_contact = {
        "telephone": None,
        "email": None,
        "addresszipcity": "99999 Elsewhere",
    }
    spelling_variant = {
        "firstname": ' MÁRTA "Mimi"',
        "lastname": "Lindner-Roth",
        "birthday": "06.05.1960",
    }
    people = {
        "mother": [
            mother,
            {**mother, **no_shared_contact, "lastname": "Lidnner"},
            {**mother, **no_shared_contact, "firstname": "Martha"},
            {**mother, **no_shared_contact, "firstname": "M."},
            {**mother, **no_shared_contact, **spelling_variant},
            {**mother, "birthday": "unbekannt", "email": None, "addresszipcity": None},
            {
                **mother,
                "birthday": "1900-01-01",
                "email": None,
                "telephone": "0",
                "addresszipcity": "D-1067 Aue",
            },
            {**mother, "firstname": None, "lastname": None},
        ],
        "son": [{**household, "firstname": "Moritz", "birthday": "1990-01-02"}],
        "his twin": [{**household, "firstname": "Magnus", "birthday": "1990-01-02"}],
        "either twin": [{**household, "firstname": "M.", "birthday": "1990-01-02"}],
        "namesake": [{**mother, **no_shared_contact, "birthday": "1985-07-08"}],
        "nameless": [dict.fromkeys(BUYER_FIELDS)],
        "also nameless": [dict.fromkeys(BUYER_FIELDS)],
    }
    records = [
        {**row, "uniqueid": f"{name}/{i}"}
        for name, variants in people.items()
        for i, row in enumerate(variants)
    ]
    matched_df = identity.match_misspelt_buyers(make_raw_df(spark, *records))
    assert group_members(rows(matched_df, "uniqueid", "buyer_id")) == group_members(
        (row["uniqueid"], row["uniqueid"].split("/")[0]) for row in records
    )


def test_similar_names_with_different_contact_details_do_not_match(spark):
    names = [("Anna", last) for last in ("Meier", "Meyer", "Beyer", "Bayer", "Bauer")]
    names += [
        ("Mario", "Rossi"),
        ("Maria", "Rossi"),
        ("Omar", "Al-Hassan"),
        ("Omar", "Al-Rashid"),
        ("A.", "Bauer"),
    ]
    people = [
        {
            "firstname": first,
            "lastname": last,
            "telephone": f"+999 10{i}",
            "email": f"{i}@shop.example",
        }
        for i, (first, last) in enumerate(names)
    ]
    people[-1]["addresszipcity"] = "99999 Ulm"
    twins = [
        {"firstname": first, "telephone": "+999 555", "email": f"{first}@x"}
        for first in ("Jana", "Jena")
    ]
    without_contact = [
        {"firstname": "Anna", "lastname": "Meiyer"},
        {"firstname": "Omar", "lastname": "Al-Farouk"},
    ]
    matched_df = identity.match_misspelt_buyers(
        make_raw_df(spark, *people, *twins, *without_contact)
    )
    assert len(set(values(matched_df, "buyer_id"))) == len(people) + 4


def test_matching_has_high_pairwise_precision_and_recall_on_similar_names(spark):
    rng = random.Random(5)
    first_names = [
        "Mario",
        "Maria",
        "Marie",
        "Marta",
        "Karla",
        "Karlo",
        "Jonas",
        "Jonah",
        "Heike",
        "Heiko",
    ]
    last_names = [
        prefix + suffix
        for prefix in ("Me", "Ma", "Be", "Ba")
        for suffix in ("ier", "yer", "uer")
    ]
    birthdays = [
        f"19{year}-0{month}-11" for year in range(60, 80) for month in range(1, 4)
    ]
    records = []
    for person_id, (first, last, birthday) in enumerate(
        rng.sample([*itertools.product(first_names, last_names, birthdays)], 1500)
    ):
        base_record = {
            "firstname": first,
            "lastname": last,
            "birthday": birthday,
            "uniqueid": str(person_id),
        }
        base_record |= {
            "addresszipcity": f"{10000 + person_id} Aue",
            "telephone": f"999{person_id:04}",
            "email": f"{person_id}@x",
        }
        changes = [
            {"lastname": last + "s"},
            {"firstname": first[:-1], "telephone": None},
            {"lastname": last[1:], "email": f"new{person_id}@x"},
            {"firstname": first + "h", "email": None, "telephone": None},
            {"firstname": first[0] + ".", "email": None},
            {"birthday": "unknown", "addresszipcity": "99999 Ulm"},
        ]
        records += [
            base_record,
            *(base_record | change for change in rng.sample(changes, 2)),
        ]
    # Records with the same name and birthday are one buyer by definition, so drop collisions between different people.
    person_by_key = {itemgetter(*BUYER_FIELDS)(row): row["uniqueid"] for row in records}
    records = [
        row
        for row in records
        if person_by_key[itemgetter(*BUYER_FIELDS)(row)] == row["uniqueid"]
    ]
    matched = rows(
        identity.match_misspelt_buyers(make_raw_df(spark, *records)),
        "uniqueid",
        "buyer_id",
    )

    def count_pairs(keys):
        return sum(math.comb(count, 2) for count in Counter(keys).values())

    assert (
        count_pairs(matched) / count_pairs(buyer_id for _, buyer_id in matched) > 0.99
    )
    assert (
        count_pairs(matched) / count_pairs(person_id for person_id, _ in matched) > 0.99
    )


def test_matching_preserves_all_records(spark, odd_dir, empty_dir):
    for input_dir in (odd_dir, empty_dir):
        matched_df = queries.match_misspelt_buyers(spark, input_dir)
        records_df = matched_df.where(col("buyer_id").isNotNull()).drop("buyer_id")
        assert_same_rows(
            records_df, raw_purchases(spark, input_dir).select(records_df.columns)
        )


def test_matching_agrees_with_held_out_email_addresses(spark, sample_dir):
    raw_df = raw_purchases(spark, sample_dir).withColumn(
        "held_out", normalize_email(col("email"))
    )
    matched_df = identity.match_misspelt_buyers(
        raw_df.withColumn("email", lit(None).cast("string"))
    )
    pairs = rows(matched_df.where(col("held_out").isNotNull()), "held_out", "buyer_id")

    def compute_purity(pairs):
        majority_counts = {}
        for (group, _), count in Counter(pairs).items():
            majority_counts[group] = max(majority_counts.get(group, 0), count)
        return sum(majority_counts.values()) / len(pairs)

    assert compute_purity(pairs) > 0.99
    # Compare prefixes: a person's email addresses vary, but all start with their initial and last name.
    assert compute_purity([(buyer_id, email[:6]) for email, buyer_id in pairs]) > 0.999


def assert_valid_segments(segmented_df):
    buyers = segmented_df.toArrow().to_pandas()
    points = np.log(buyers[["purchase_count", "mean_amount"]].to_numpy(float))
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), 1
    )
    assert sorted(set(buyers.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[buyers.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), buyers.segment].sum()
        <= 0.4 * (points**2).sum()
    )


def test_segments_are_compact_and_cover_all_buyers(spark, sample_dir):
    segmented_df = queries.segment_buyers(spark, sample_dir)
    assert_valid_segments(segmented_df)
    agg_exprs = [
        F.count("*").alias("purchase_count"),
        avg("totalamount").alias("mean_amount"),
    ]
    assert_same_rows(
        segmented_df.drop("segment"),
        finite_sales(spark, sample_dir).groupBy(*BUYER_FIELDS).agg(*agg_exprs),
    )


def test_edge_case_buyers_are_segmented_and_identical_points_share_a_segment(
    spark, odd_dir
):
    segmented_df = queries.segment_buyers(spark, odd_dir)
    assert rows(segmented_df, *BUYER_FIELDS) == rows(
        finite_sales(spark, odd_dir).select(*BUYER_FIELDS).distinct()
    )
    assignments = set(rows(segmented_df, "purchase_count", "mean_amount", "segment"))
    assert len(assignments) == len({row[:2] for row in assignments}) and {
        row[2] for row in assignments
    } == {0, 1, 2, 3, 4}


def test_all_segments_are_used_despite_extreme_outlier(spark):
    amounts = [1e30, *(100 + i / 100 for i in range(150))]
    purchases_df = silver(
        spark,
        *({"firstname": str(amount), "totalamount": amount} for amount in amounts),
    )
    assert_valid_segments(segments.segment_buyers(purchases_df))


@pytest.mark.parametrize("amounts", [[], [1.0], [1.0, 1.0], [1.0, 2.0, 1.0]], ids=str)
def test_small_input_gets_one_segment_per_distinct_point(spark, amounts):
    purchases_df = silver(
        spark,
        *(
            {"firstname": str(i), "totalamount": amount}
            for i, amount in enumerate(amounts)
        ),
    )
    segment_ids = values(segments.segment_buyers(purchases_df), "segment")
    assert len(segment_ids) == len(amounts) and set(segment_ids) == set(
        range(len(set(amounts)))
    )


def test_type_model_beats_quantity_baseline_on_held_out_rows(spark, sample_dir):
    predictions_df = type_model.predict_purchase_type(
        silver_purchases(spark, sample_dir)
    )
    baseline_df = (
        predictions_df.where("row_role = 'train'")
        .groupBy("stuckzahl")
        .agg(mode("label", deterministic=True))
    )
    baseline_by_quantity = dict(baseline_df.collect())
    held_out_rows = predictions_df.where("row_role = 'test'").collect()
    accuracy = np.mean([row.predicted_type == row.label for row in held_out_rows])
    assert len(held_out_rows) > 500
    assert (
        accuracy
        > np.mean(
            [
                baseline_by_quantity.get(row.stuckzahl) == row.label
                for row in held_out_rows
            ]
        )
        + 0.1
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir):
    predictions_df = queries.predict_purchase_type(spark, data_dir)
    is_held_out = substring("uniqueid", -1, 1).isin("0", "1", "2")
    relabelled_df = silver_purchases(spark, data_dir).withColumn(
        "purchasetype", when(is_held_out, "Other").otherwise(col("purchasetype"))
    )
    columns = ("uniqueid", "predicted_type")
    assert rows(type_model.predict_purchase_type(relabelled_df), *columns) == rows(
        predictions_df, *columns
    )
    assert set(values(predictions_df, "predicted_type")) <= set(
        values(predictions_df.where("row_role = 'train'"), "label")
    )


def test_predictions_are_null_without_training_rows(spark):
    purchases_df = silver(
        spark, {"purchasetype": " store "}, {"uniqueid": "p9", "purchasetype": " "}
    )
    assert rows(
        type_model.predict_purchase_type(purchases_df),
        "row_role",
        "label",
        "predicted_type",
    ) == [
        ("test", "STORE", None),
        ("unlabelled", None, None),
    ]


def test_type_model_learns_labels_separable_only_by_exact_quantity(spark, at_any_size):
    quantities = [None, *range(1000, 1120)]
    purchases_df = silver(
        spark,
        *(
            {"uniqueid": f"{n}-{suffix}", "stuckzahl": n, "purchasetype": f"T{n}"}
            for n in quantities
            for suffix in "09"
        ),
    )
    predictions = rows(
        type_model.predict_purchase_type(purchases_df), "label", "predicted_type"
    )
    assert predictions == [(label, label) for label, _ in predictions] and len(
        predictions
    ) == 2 * len(quantities)


def test_type_model_separates_many_labels_by_price_and_tax_rate(spark, at_any_size):
    feature_grid = list(itertools.product(range(10), range(15)))
    purchases = [
        {
            "uniqueid": f"{i}-{suffix}",
            "price": 2.0**exponent,
            "salestax": percent / 100,
            "purchasetype": f"T{i}",
        }
        for i, (exponent, percent) in enumerate(feature_grid)
        for suffix in "089"
    ]
    predictions = rows(
        type_model.predict_purchase_type(silver(spark, *purchases)),
        "label",
        "predicted_type",
    )
    assert (
        predictions == [(label, label) for label, _ in predictions]
        and len(predictions) == 450
    )
