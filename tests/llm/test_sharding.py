"""Tests for shuffling into shards: exact shard sizes, row integrity and uniform randomness."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.builders import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tillhouse.llm import queries, sharding


def assert_balanced_and_contiguous(assignments, num_shards):
    base_size, remainder = divmod(len(assignments), num_shards)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


def test_communication_matrix_distribution_matches_uniform_permutation():
    sent = [3, 2, 2]
    received = [4, 3]
    rng = np.random.default_rng(0)
    num_draws = 6000
    observed = Counter(
        tuple(sharding.sample_communication_matrix(sent, received, rng)[:, 0])
        for _ in range(num_draws)
    )
    for first_column, count in observed.items():
        probability = math.prod(map(math.comb, sent, first_column)) / math.comb(7, 4)
        assert sum(first_column) == 4 and abs(
            count - probability * num_draws
        ) < 4 * math.sqrt(probability * num_draws)
    assert len(observed) == 8


def test_communication_matrix_totals_are_exact_for_a_trillion_rows():
    sent = [0, 1, 10**12 - 1, 5 * 10**11]
    received = [15 * 10**10] * 10
    matrix = sharding.sample_communication_matrix(
        sent, received, np.random.default_rng(0)
    )
    assert (
        matrix.min() >= 0
        and list(matrix.sum(axis=1)) == sent
        and list(matrix.sum(axis=0)) == received
    )


@pytest.mark.parametrize(
    "max_entries", [sharding.MAX_ENTRIES, 14], ids=["own-senders", "pooled-senders"]
)
def test_skewed_partitions_are_shuffled_uniformly(
    spark, as_if_large, monkeypatch, max_entries
):
    monkeypatch.setattr(sharding, "MAX_ENTRIES", max_entries)
    skewed_df = spark.range(0, 4000, numPartitions=1).union(
        spark.range(4000, 5003, numPartitions=5)
    )
    ids, shards, slots = np.array(rows(sharding.shuffle_into_shards(skewed_df, 7))).T
    assert list(ids) == list(range(5003))
    assert_balanced_and_contiguous(list(zip(shards, slots)), 7)
    for x, y in (
        (ids, shards),
        (ids, slots),
        (shards[1:], shards[:-1]),
        (slots[1:], slots[:-1]),
    ):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.06


def test_shuffle_is_determined_by_seed(spark):
    baseline, same_seed, other_seed = (
        rows(sharding.shuffle_into_shards(spark.range(50), 3, seed=seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_preserves_edge_case_rows_with_fewer_rows_than_shards(spark):
    sharded_df = sharding.shuffle_into_shards(
        make_documents_df(spark, EDGE_CASE_ROWS), 16
    )
    assert Counter(rows(sharded_df, "doc_id", "text", "rank")) == Counter(
        (*row, "mine") for row in EDGE_CASE_ROWS
    )
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 16)
    assert sharding.shuffle_into_shards(make_documents_df(spark, []), 16).isEmpty()


def test_sample_manifest_covers_all_documents_without_python_udfs(spark, sample_dir):
    manifest_df = queries.shuffled_shards(spark, sample_dir)
    documents = [
        (doc_id, text.encode())
        for doc_id, text in rows(
            queries.read_documents(spark, sample_dir), "doc_id", "text"
        )
    ]
    assert rows(manifest_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in documents
    ]
    assert_balanced_and_contiguous(rows(manifest_df, "shard", "slot"), 16)
    assert not re.search(
        "Python|Arrow|ExistingRDD|SinglePartition", physical_plan(manifest_df)
    )
