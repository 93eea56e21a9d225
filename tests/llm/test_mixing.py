"""Tests for source mixing, checked against a slot-by-slot simulation of the schedule."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import physical_plan, rows, table, values
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, records
from tillhouse.llm import mixing, queries


def make_source_docs(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return table(spark, "doc_id long, source string", enumerate(sources))


def simulate_schedule(weights: list[int], num_slots: int) -> list[int]:
    """Return the source index for each slot, using brute-force earliest-deadline-first scheduling."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    counts = [0] * len(weights)
    schedule = []
    for slot in range(num_slots):
        released = [
            n for n, share in enumerate(shares) if math.floor(counts[n] / share) <= slot
        ]
        schedule.append(
            min(released, key=lambda n: math.ceil((counts[n] + 1) / shares[n]))
        )
        counts[schedule[-1]] += 1
        assert all(
            abs(count - share * (slot + 1)) < 1 for count, share in zip(counts, shares)
        )
    return schedule


@given(st.lists(st.integers(1, 25), min_size=1, max_size=6))
def test_repeated_period_matches_earliest_deadline_first_schedule(weights):
    period = sorted(
        (slot, source)
        for source, slots in enumerate(mixing.pfair_period(weights))
        for slot in slots
    )
    assert [source for _, source in period] * 2 == simulate_schedule(
        weights, 2 * sum(weights)
    )


def test_integer_weights_are_exact_for_any_period_length():
    assert mixing.to_integer_weights([0.7, 0.2, 0.1]) == [7, 2, 1]
    assert mixing.to_integer_weights([math.pi, 1, 1e-9]) == [
        3_141_592_653_589_793,
        10**15,
        10**6,
    ]


def test_long_mixture_stays_within_one_block_of_requested_shares(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SEGMENT_SLOTS", 11_000, raising=False)
    sizes = {"hot": 20_011, "middle": 9_973, "small": 4}
    total = sum(sizes.values())
    mixture = records(
        mixing.mix_sources(make_source_docs(spark, sizes), sizes).orderBy("position")
    )
    assert Counter(row["source"] for row in mixture) == sizes
    for slot, (row, source_index) in enumerate(
        zip(mixture, simulate_schedule(list(sizes.values()), total))
    ):
        share = Fraction(sizes[row["source"]], total)
        assert (row["slot"], row["source"], row["weight"]) == (
            slot,
            list(sizes)[source_index],
            float(share),
        )
        assert (row["release"], row["deadline"]) == (
            row["block"] // share,
            math.ceil((row["block"] + 1) / share),
        )


def test_mixture_can_end_before_period_completes(spark):
    mixture = mixing.mix_sources(
        make_source_docs(spark, {"a": 90, "b": 20}), {"a": math.pi, "b": 1}
    )
    schedule = [
        "ab"[n] for n in simulate_schedule([3_141_592_653_589_793, 10**15], 130)
    ]
    last_slot = [slot for slot, source in enumerate(schedule) if source == "a"][89]
    assert rows(mixture, "position", "source") == list(
        enumerate(schedule[: last_slot + 1])
    )


def test_blocks_match_simulation_and_fall_between_release_and_deadline(
    spark, at_any_size
):
    docs = make_source_docs(spark, {"hot": 900, "small": 25, None: 60, "unwanted": 30})
    weights = {None: 2, "hot": 7, "small": 4, "unwanted": 0}
    mixture = records(
        mixing.mix_sources(docs, weights, slots=100, block_size=3).orderBy("position")
    )
    assert [row["position"] for row in mixture] == list(range(300))
    assert [row["source"] for row in mixture] == [
        list(weights)[n] for n in simulate_schedule([2, 7, 4], 100) for _ in range(3)
    ]
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mixture)
    small_doc_ids = [row["doc_id"] for row in mixture if row["source"] == "small"]
    assert (
        len(set(small_doc_ids[:25])) == 25
        and small_doc_ids[25:50] == small_doc_ids[:25]
    )
    assert (
        max(
            Counter(row["doc_id"] for row in mixture if row["source"] == "hot").values()
        )
        == 1
    )


def test_sources_can_be_weighted_by_length(spark):
    lengths = (
        [("short", 1 + n % 9) for n in range(900)]
        + [("long", 50 + n % 50) for n in range(60)]
        + [("long", None)]
    )
    docs = table(
        spark,
        "doc_id long, source string, tokens int",
        ((n, *row) for n, row in enumerate(lengths)),
    )
    mixture = mixing.mix_sources(
        docs, {"short": 1, "long": 3}, slots=60, block_size=100, length="tokens"
    )
    token_counts = Counter()
    for _, source, tokens in rows(mixture, "position", "source", "tokens"):
        token_counts[source] += tokens or 1
        assert abs(token_counts["short"] - token_counts.total() / 4) < 100
    assert 6000 <= token_counts.total() < 6200 and mixing.source_sizes(
        docs, "tokens"
    ) == {"short": 4500, "long": 4271}


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_source_docs(spark, {"a": 60, "b": 40})
    weights = {"a": 3, "b": 2}
    order = rows(mixing.mix_sources(docs, weights), "position", "doc_id")
    assert order == rows(
        mixing.mix_sources(docs.repartition(3), weights), "position", "doc_id"
    )
    assert order != rows(
        mixing.mix_sources(docs, weights, seed=1), "position", "doc_id"
    )


def test_exhausted_or_missing_source_leaves_its_slots_empty(spark):
    mixture = mixing.mix_sources(
        make_source_docs(spark, {"a": 1, "b": 4}),
        {"a": 1, "b": 1, "c": 1},
        max_epochs=2,
    )
    assert rows(mixture, "position", "source") == [
        (0, "a"),
        (1, "b"),
        (3, "a"),
        (4, "b"),
        (7, "b"),
        (10, "b"),
    ]


def test_schedules_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", lit(None).cast("string")
    )
    mixture = mixing.mix_sources(docs, {None: 1})
    assert Counter(rows(mixture, "doc_id", "text")) == Counter(EDGE_CASE_ROWS)
    assert rows(mixture, "slot", "rank", "`a.b`") == [
        (slot, "mine", "mine") for slot in range(len(EDGE_CASE_ROWS))
    ]
    assert (
        mixing.mix_sources(docs.limit(0), {None: 1}).isEmpty()
        and mixing.mix_sources(docs, {}).isEmpty()
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mixing.mix_sources(make_source_docs(spark, {"a": 1}), {"a": -1})


@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(1, 3)), min_size=1, max_size=4)
)
def test_grouping_equal_weight_sources_does_not_change_schedule(weight_groups):
    weights = [
        weight for weight, num_sources in weight_groups for _ in range(num_sources)
    ]
    assert [
        source for _, source, *_ in mixing.pfair_slots(*zip(*weight_groups))
    ] == simulate_schedule(weights, sum(weights))


def test_each_long_tail_source_gets_its_own_share(spark, tmp_path, as_if_large):
    sizes = {"hot": 36, None: 9} | {f"site{n}": (1, 4)[n % 2] for n in range(1_300)}
    quotas = {
        source: {36: 36, 9: 18, 4: 12, 1: 4}[size] for source, size in sizes.items()
    }
    total, counts = sum(quotas.values()), Counter()
    make_source_docs(spark, sizes).write.parquet(f"{tmp_path}/documents.parquet")
    mixture = rows(
        queries.source_mixture(spark, str(tmp_path)),
        "position",
        "source",
        "weight",
        "doc_id",
    )
    for slot, (position, source, weight, _) in enumerate(mixture):
        share = Fraction(quotas[source], total)
        assert (position, weight) == (slot, float(share))
        assert share * slot - 1 < counts[source] < share * (slot + 1)
        counts[source] += 1
    assert all(
        abs(counts[source] - Fraction(quota * len(mixture), total)) < 1
        for source, quota in quotas.items()
    )
    assert {doc_id for *_, doc_id in mixture} == set(range(sum(sizes.values())))


def test_long_tail_sources_can_be_pooled(spark):
    docs = make_source_docs(spark, {"a": 20, None: 10, **dict.fromkeys("bcdef", 2)})
    assert mixing.source_sizes(docs) == {"a": 20, None: 10, **dict.fromkeys("bcdef", 2)}
    sizes = {"a": 20, None: 10, mixing.SourcePool.OTHERS: 10}
    assert values(mixing.mix_sources(docs, sizes), "doc_id") == list(range(40))
    assert values(
        mixing.mix_sources(docs, {"a": 0, mixing.SourcePool.OTHERS: 1}), "doc_id"
    ) == list(range(20, 40))


def test_sample_mixture_includes_every_document_without_python_udfs(spark, sample_dir):
    mixture = queries.source_mixture(spark, sample_dir)
    assert set(values(mixture, "doc_id")) == set(
        values(queries.read_documents(spark, sample_dir), "doc_id")
    )
    assert not re.search(
        "Python|Arrow|ExistingRDD|SinglePartition", physical_plan(mixture)
    )
