"""Tests that salted joins return the same rows as plain joins and distribute hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import physical_plan, rows, table, values
from tillhouse.operators import skew
from tillhouse.session import session_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_keyed_df(spark, value_col, key_counts):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    random.Random(1).shuffle(keys)
    return table(
        spark,
        f"key string, {value_col} int",
        ((key, i % 50) for i, key in enumerate(keys)),
    )


def largest_partition_fraction(df):
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how, null_safe):
    facts = make_keyed_df(
        spark,
        "fact",
        {"hot": 90, "hot and unknown": 60, None: 40, "cold": 2, "unknown": 1},
    )
    lookup = make_keyed_df(spark, "detail", {"hot": 1, None: 1, "cold": 1, "unused": 1})
    expected_df = facts.join(
        lookup,
        facts.key.eqNullSafe(lookup.key) if null_safe else facts.key == lookup.key,
        how,
    )
    assert rows(
        skew.lookup_join(facts, lookup, "key", how, null_safe=null_safe)
    ) == rows(expected_df.drop(lookup.key))


@pytest.mark.parametrize("filter_keys", ["0", "1000"])
def test_skew_left_join_matches_plain_join(spark, filter_keys):
    left = make_keyed_df(
        spark,
        "asked",
        {
            "left": 70,
            "right": 2,
            "both": 30,
            "few": 3,
            "unmatched": 50,
            None: 20,
            "cold": 1,
        },
    )
    right = make_keyed_df(
        spark,
        "stored",
        {"left": 2, "right": 70, "both": 31, "few": 4, "unasked": 50, None: 60},
    )
    with session_settings(spark, {skew.FILTER_KEYS_SETTING: filter_keys}):
        assert rows(skew.skew_left_join(left, right, "key")) == rows(
            left.join(right, "key", "left")
        )


def test_hot_key_output_is_distributed_across_partitions(spark):
    skewed_df = make_keyed_df(spark, "many", {"hot": 4000})
    single_row_df = make_keyed_df(spark, "one", {"hot": 1})
    assert largest_partition_fraction(skewed_df.join(single_row_df, "key")) == 1
    assert (
        largest_partition_fraction(skew.lookup_join(skewed_df, single_row_df, "key"))
        < 0.3
    )
    assert (
        largest_partition_fraction(skew.skew_left_join(single_row_df, skewed_df, "key"))
        < 0.3
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    facts = spark.range(100_000).toDF("key")
    lookup = spark.range(0, 100_000, 2).toDF("key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "Broadcast" not in physical_plan(skew.lookup_join(facts, lookup, "key"))
        assert "BroadcastHashJoin" in physical_plan(
            skew.lookup_join(facts, lookup.filter("key < 9"), "key")
        )


def test_key_filter_is_broadcast_only_within_key_limit(spark):
    df = make_keyed_df(spark, "stored", {"a": 2, "b": 1})
    keys_df = make_keyed_df(spark, "wanted", {"a": 1, "c": 1})
    assert [values(part, "key") for part in skew.split_by_keys(df, keys_df, "key")] == [
        ["a", "a"],
        ["b"],
    ]
    with session_settings(spark, {skew.FILTER_KEYS_SETTING: "1"}):
        assert [
            values(part, "key") for part in skew.split_by_keys(df, keys_df, "key")
        ] == [["a", "a", "b"], []]


def test_key_filter_limit_defaults_to_session_broadcast_threshold(spark):
    spark.conf.unset(skew.FILTER_KEYS_SETTING)
    df = spark.range(1000).toDF("key")
    keys_df = spark.range(100).toDF("key")
    for threshold, expected_count in (("800", 100), ("799", 1000), ("-1", 1000)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert skew.prefilter(df, keys_df, "key").count() == expected_count
