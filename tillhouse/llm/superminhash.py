"""Shingling, SuperMinHash signatures and locality-sensitive hashing (LSH) band keys for finding similar sets.

Standard MinHash draws an independent value per element and slot. SuperMinHash instead gives each element
a random permutation of the slots and assigns the slot at rank ``j`` a value between ``j`` and ``j + 1``.
Two sets still match in a slot with probability equal to their Jaccard similarity, but the estimate has
lower variance, and an element can be skipped once its next rank exceeds every slot's minimum.
See Ertl, "SuperMinHash" (2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import hash_words, splitmix64, split_words

NUM_SLOTS = 256
# Maximum probability that a pair exactly at the threshold shares no band. The rate drops sharply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# Signature values store the rank above this many fraction bits. The remaining random bits select the slot.
_FRACTION_BITS = 40
_CHOICE_BITS = 64 - _FRACTION_BITS
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Number of elements permuted per batch. Each element needs one byte per slot.
_ELEMENTS_AT_ONCE = 1 << 15


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.vocabulary)[0][words.ids]
    ngram_hashes = [word_hashes]
    for offset in range(1, width):
        ngram_hashes.append(
            splitmix64(
                ngram_hashes[-1][:-1] * np.uint64(_GOLDEN_RATIO) + word_hashes[offset:]
            )
        )
    shingle_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        length = max(1, min(width, end - start))
        shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the SuperMinHash signature of each set as a row of ``NUM_SLOTS`` minima."""
    signatures = np.full(
        (len(shingle_sets), NUM_SLOTS), NUM_SLOTS << _FRACTION_BITS, np.int64
    )
    # Batch sets of similar size together, since small sets iterate over many more ranks than large ones.
    order = sorted(range(len(shingle_sets)), key=lambda i: len(shingle_sets[i]))
    elements = np.concatenate([shingle_sets[i] for i in order])
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_sets[i]) for i in order]
    )
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        batch_ids = set_ids[start : start + _ELEMENTS_AT_ONCE]
        _update_minima(
            signatures[batch_ids[0] : batch_ids[-1] + 1],
            elements[start : start + _ELEMENTS_AT_ONCE],
            batch_ids - batch_ids[0],
        )
    return signatures[np.argsort(order)]


def _update_minima(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place with vectorized Fisher-Yates shuffles, rank by rank, until no minimum can decrease."""
    permutations = np.tile(np.arange(NUM_SLOTS, dtype=np.uint8), len(elements))
    offsets = np.arange(len(elements)) * NUM_SLOTS
    for rank in range(NUM_SLOTS):
        random_bits = splitmix64(
            elements + np.uint64((rank + 1) * _GOLDEN_RATIO % 2**64)
        )
        choices = (random_bits >> np.uint64(_FRACTION_BITS)).view(np.int64)
        swap_indices = offsets + rank + (choices * (NUM_SLOTS - rank) >> _CHOICE_BITS)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        values = (
            random_bits.view(np.int64) & (1 << _FRACTION_BITS) - 1
            | rank << _FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), set_ids * NUM_SLOTS + slots, values)

        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
        if not is_active.any():
            return
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]


def slots_per_band(threshold: float) -> int:
    """Return the largest band width whose false negative rate at ``threshold`` is at most ``MAX_FALSE_NEGATIVE_RATE``."""
    valid_widths = (
        width
        for width in range(1, NUM_SLOTS + 1)
        if (1 - threshold**width) ** (NUM_SLOTS // width) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each signature to one 64-bit key per band of ``width`` slots. Different bands get different keys."""
    num_bands = NUM_SLOTS // width
    slot_hashes = splitmix64(
        (signatures * NUM_SLOTS + np.arange(NUM_SLOTS)).view(np.uint64)
    )
    return (
        slot_hashes[:, : num_bands * width]
        .reshape(len(signatures), num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )
