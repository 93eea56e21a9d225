"""Lempel-Ziv phrase fingerprints for approximating compression-based similarity.

Text is parsed left to right into phrases, each the shortest string not yet in the dictionary.
Texts that would compress well together share many phrases. A fingerprint is a bottom-k MinHash sketch
of the phrase set, used to estimate the Jaccard similarity of two sets. See Raff and
Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance" (2017).
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_size,
    array_union,
    arrow_udf,
    col,
    sort_array,
    split,
    when,
)

from tillhouse.llm.frames import select_id_and_text
from tillhouse.llm.tasks import repartition_if_small
from tillhouse.llm.words import hash_words

# The standard error of a similarity estimate is at most 0.5 / sqrt(SIGNATURE_SIZE).
SIGNATURE_SIZE = 128


def extract_lz_phrases(text: str) -> set[str]:
    """Build the Lempel-Ziv dictionary of ``text``. An incomplete trailing phrase is already in the dictionary."""
    phrases: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def signature(text: str, size: int = SIGNATURE_SIZE) -> str:
    """Return the ``size`` smallest 32-bit phrase hashes as space-separated hex values in ascending order."""
    hashes = np.sort(
        hash_words(pa.array(list(extract_lz_phrases(text)), pa.large_string()))[
            0
        ].astype(np.uint32)
    )
    return (
        hashes[np.diff(hashes, prepend=-1) > 0][:size]
        .astype(">u4")
        .tobytes()
        .hex(" ", 4)
    )


def compute_fingerprints(*text_cols: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with the ``signature`` of each column's full text. Null or empty text has an empty signature.

    Signatures are cached per batch, so text repeated across its rows or columns is parsed only once.
    """

    @arrow_udf("array<string>")
    def lempel_ziv_signatures(*columns: pa.Array) -> pa.Array:
        cached_signature = cache(lambda text: signature(text or "", size))
        return pa.array(
            [[cached_signature(text.as_py()) for text in row] for row in zip(*columns)],
            pa.list_(pa.string()),
        )

    return lempel_ziv_signatures(*text_cols)


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null IDs, without a shuffle."""
    return repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", compute_fingerprints(col("text"), size=size)[0].alias("fingerprint")
    )


def estimate_jaccard(left: Column, right: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from fingerprints of the given ``size``.

    The estimate is the fraction of the union's smallest hashes present in both, and is exact when the
    union has at most ``size`` phrases. Two empty texts have similarity 1; a null fingerprint returns null.
    """
    left_hashes, right_hashes = (
        array_remove(split(fingerprint, " "), "") for fingerprint in (left, right)
    )
    union_sketch = F.slice(sort_array(array_union(left_hashes, right_hashes)), 1, size)
    shared_hashes = array_intersect(
        union_sketch, array_intersect(left_hashes, right_hashes)
    )
    return when(left == right, 1.0).otherwise(
        array_size(shared_hashes) / array_size(union_sketch)
    )
