"""Vectorised tokenisation with dictionary encoding, so that expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of ``to_utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )


def is_not_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


def is_alphanumeric(content: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters, digits, and non-ASCII characters other than common punctuation."""
    lowercased = content | 0x20
    mask = (
        (content >= 0x80)
        | ((lowercased >= ord("a")) & (lowercased <= ord("z")))
        | ((content >= 0x30) & (content <= 0x39))
    )
    # Exclude U+0080 to U+00BF (Latin-1 symbols) and U+2000 to U+2FFF (spaces, dashes, quotes and symbols).
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(content == lead_byte)[:, None] + np.arange(width)] = False
    return mask


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in reading order."""

    vocabulary: pa.Array
    """The distinct words."""
    ids: np.ndarray
    """The vocabulary index of each word."""
    bounds: np.ndarray
    """The offsets into ``ids`` that delimit each text."""
    starts: np.ndarray
    ends: np.ndarray
    """The start and end byte offsets of each word in the concatenated texts."""


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
) -> Words:
    """Tokenise texts into maximal sequences of bytes that satisfy ``is_word_byte``."""
    content, text_offsets = to_utf8_bytes(texts)
    in_word = is_word_byte(content)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_utf8_bytes(
        content[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


def hash_words(words: pa.Array, prefix_lengths: tuple[int, ...] = ()) -> np.ndarray:
    """Return 64-bit hashes: one row for the full words, then one row per byte length in ``prefix_lengths``.

    Each hash sums a pseudorandom value per (position, byte) pair, so one cumulative sum covers all prefixes.
    """
    content, offsets = to_utf8_bytes(words)
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(
        splitmix64(
            ((offsets_to_positions(offsets) + 1 << 8) | content).view(np.uint64)
        ),
        out=sums[1:],
    )
    starts, ends = offsets[:-1], offsets[1:]
    return splitmix64(
        sums[
            np.stack(
                [
                    ends,
                    *(np.minimum(ends, starts + length) for length in prefix_lengths),
                ]
            )
        ]
        - sums[starts]
    )
