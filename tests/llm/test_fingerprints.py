"""Tests for Lempel-Ziv fingerprints, checked against the exact Jaccard similarity of the full phrase sets."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.builders import rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tillhouse.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint_documents,
    estimate_jaccard,
    extract_lz_phrases,
    signature,
)


def jaccard(left: str, right: str) -> float:
    return len(extract_lz_phrases(left) & extract_lz_phrases(right)) / len(
        extract_lz_phrases(left) | extract_lz_phrases(right)
    )


def estimate_similarities(spark, pairs) -> list[float]:
    signature_rows = (
        (pair_id, *map(signature, pair)) for pair_id, pair in enumerate(pairs)
    )
    signatures_df = table(spark, "id long, one string, other string", signature_rows)
    return [
        value
        for _, value in rows(
            signatures_df.select("id", estimate_jaccard(col("one"), col("other")))
        )
    ]


def test_each_phrase_is_the_shortest_unseen_prefix():
    assert extract_lz_phrases("aababbab😀a") == {"a", "ab", "abb", "ab😀"}


def test_estimate_is_exact_for_small_sets(spark, in_any_mode):
    pairs = [
        ("abcabc", "abcabd"),
        ("a", "b"),
        ("", "a"),
        (generate_text(1, 15), generate_text(1, 20)),
    ]
    assert estimate_similarities(spark, [*pairs, ("", "")]) == [
        *(jaccard(*pair) for pair in pairs),
        1.0,
    ]


def test_estimate_is_within_standard_error_for_large_sets(spark):
    text = generate_text(1, 2000)
    pairs = [
        (
            text,
            text[: len(text) * shared_quarters // 4]
            + generate_text(2, 500 * (4 - shared_quarters)),
        )
        for shared_quarters in range(5)
    ]
    estimates = estimate_similarities(spark, pairs)
    assert estimates == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.12)
    assert (
        estimates == sorted(estimates)
        and estimates[-1] == 1
        and len(signature(text).split()) == SIGNATURE_SIZE
    )


def test_edge_case_rows_are_fingerprinted_on_full_text(spark):
    actual = rows(fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS)))
    assert Counter(actual) == Counter(
        (doc_id, signature(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
