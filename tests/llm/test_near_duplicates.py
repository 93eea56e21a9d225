"""Tests that check SuperMinHash against the published algorithm and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tillhouse.llm import near_duplicates, queries, superminhash
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillhouse.llm.superminhash import (
    NUM_SLOTS,
    compute_shingle_sets,
    compute_signatures,
)
from tillhouse.llm.words import splitmix64

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force_components(
    labelled_sets: list[tuple[int, set]], threshold_percent: int
) -> dict:
    roots = {label: label for label, _ in labelled_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(labelled_sets, 2):
        overlap = len(left_set & right_set)
        if (
            overlap
            and 100 * overlap
            >= threshold_percent * (len(left_set) + len(right_set) - overlap)
            and roots[left_id] != roots[right_id]
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                label: min_root if root == max_root else root
                for label, root in roots.items()
            }
    return roots


def brute_force_groups(texts, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, similarity.words))
        for doc_id, text in texts
        if doc_id is not None
    ]
    roots = brute_force_components(shingle_sets, similarity.percent)
    sizes = dict(
        sorted((doc_id, len(shingle_set)) for doc_id, shingle_set in shingle_sets)
    )
    return [
        (doc_id, size, roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, size in sizes.items()
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def reference_superminhash(elements: np.ndarray) -> list[int]:
    """Compute SuperMinHash without early stopping, using the same random numbers as the code under test."""
    signature = [NUM_SLOTS << 40] * NUM_SLOTS
    for element in elements:
        draws = splitmix64(
            element
            + np.arange(1, NUM_SLOTS + 1, dtype=np.uint64)
            * np.uint64(0x9E3779B97F4A7C15)
        ).tolist()
        slots = list(range(NUM_SLOTS))
        for rank, draw in enumerate(draws):
            swap_index = rank + (draw >> 40) * (NUM_SLOTS - rank) // 2**24
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], (rank << 40) + draw % 2**40
            )
    return signature


def test_early_stopping_and_batching_do_not_change_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 100)
    sets = [
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        for size in (700, 0, 1, 30, 2)
    ]
    assert compute_signatures(sets).tolist() == [
        reference_superminhash(elements) for elements in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(0).integers(2**64, size=(600, 40), dtype=np.uint64)
    estimates = (
        compute_signatures(list(hashes[:, :30]))
        == compute_signatures(list(hashes[:, 10:]))
    ).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.25 / NUM_SLOTS
    )


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("union", [20, 400])
def test_pairs_at_threshold_share_an_lsh_band(percent, union):
    hashes = np.random.default_rng(1).integers(
        2**64, size=(1000, union), dtype=np.uint64
    )
    band_width = superminhash.slots_per_band(percent / 100)
    subsets = hashes[:, : union * percent // 100]
    superset_keys, subset_keys = (
        superminhash.compute_band_keys(compute_signatures(list(sets)), band_width)
        for sets in (hashes, subsets)
    )
    assert (superset_keys == subset_keys).any(axis=1).all()


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÄä \t\x0b\x1c ", max_size=14), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashing_shingles_preserves_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(texts), shingle_size)
    ]
    raw_sets = [shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 8), st.sets(st.integers(0, 5))),
        min_size=1,
        max_size=12,
    )
)
def test_union_find_within_tile_matches_brute_force(labelled_sets):
    labels, sets = zip(*labelled_sets)
    roots = near_duplicates.union_similar_sets(
        [np.array(sorted(elements), np.uint64) for elements in sets],
        np.array(labels),
        75,
    )
    assert roots.tolist() == [
        brute_force_components(labelled_sets, 75)[label] for label in labels
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build duplicates, near-duplicates above and below the threshold, a transitive chain and shared boilerplate."""
    base_text = generate_text(1, 100)
    boilerplate = generate_text(2, 60)
    chain_words = generate_text(3, 400).split()
    texts = [base_text.upper() if i % 2 else base_text for i in range(150)]
    texts += [
        apply_random_edits(generate_text(4, 100), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{boilerplate} {generate_text(100 + seed, 2 + seed % 25)}"
        for seed in range(60)
    ]
    texts += [generate_text(500 + seed, 50) for seed in range(40)] + [
        "a b",
        "A\tb ",
        "a b c",
        "b a",
    ]
    random.Random(0).shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        (20, generate_text(500, 50)),
        (20, generate_text(501, 50)),
        *enumerate(texts, 100),
    ]


@pytest.mark.parametrize(
    ("similarity", "block_shingles", "size"),
    [
        (SimilarityConfig(), 1_000_000, "spark"),
        (SimilarityConfig(3, 85), 12_000, "as_if_large"),
    ],
    ids=["one-block", "many-blocks"],
)
def test_groups_match_brute_force(request, spark, similarity, block_shingles, size):
    request.getfixturevalue(size)
    groups = group_near_duplicates(
        make_documents_df(spark, make_near_duplicate_corpus()),
        similarity,
        block_shingles=block_shingles,
    )
    assert rows(groups, *COLUMNS) == brute_force_groups(
        make_near_duplicate_corpus(), similarity
    )


def test_pair_exactly_at_threshold_is_grouped(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aabb", (100, 85, 100, 84))
    ]
    groups = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(1, 85)
    )
    assert rows(groups, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, at_any_size):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(rows(deduplicated_df, "doc_id", "text")) == Counter(
        {row for row in EDGE_CASE_ROWS if row[0] != 9}
    )


def test_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    assert rows(queries.near_duplicate_groups(spark, sample_dir)) == brute_force_groups(
        texts, SimilarityConfig(3, 85)
    )
