"""Tokenize texts and split long documents into pieces that fit in a sequence."""

from __future__ import annotations

import os
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.words import (
    lengths_to_offsets,
    hash_words,
    is_not_space,
    offsets_to_segment_ids,
    offsets_to_positions,
    from_utf8_bytes,
    to_utf8_bytes,
)

# Per-worker token cache limits: number of words and characters per word. The cache typically uses 40 MB.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 128
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3))
_ENDS_WORD = np.isin(np.arange(256), list(b'.,;:!?)"#$%&*'))
_PROBE_TEXT = "It's  a probe:\n\n12345 of the Über-words (e.g.\tthese),\r\n'll do.\nΣΑΣ \u0301e \xa0x  \n y... a.com b!? "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes full texts with a Hugging Face ``tokenizers`` file and appends ``end_id`` to each.

    Most tokenizers never merge across the space before a word or the punctuation after it. For those,
    each distinct word is tokenized once and the results are concatenated, which produces the same IDs
    several times faster. Tokenizers that fail this check on a probe text fall back to whole-text encoding.

    If ``literal_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, path: str, end_id: int, *, literal_specials: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._literal_specials = literal_specials
        self._remembered = _WordTokenCache()
        self.end_id = end_id
        self.largest_id = max(end_id, self._tokenizer.get_vocab_size() - 1)
        probe = " ".join(
            [
                _PROBE_TEXT,
                *map(str, self._tokenizer.get_added_tokens_decoder().values()),
            ]
        )
        words, _ = _pretokenize(pa.array([probe]))
        self._by_word = (
            b"".join(self._tokenize(words.to_pylist())) == self._tokenize([probe])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token IDs of all texts and the offsets delimiting each text."""
        words, word_offsets = (
            _pretokenize(texts) if self._by_word else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.dictionary_encode()
        end_token = pa.array([array("I", [self.end_id]).tobytes()], pa.large_binary())
        token_lookup = pa.concat_arrays(
            [self._look_up(dict_encoded.dictionary.cast(pa.large_string())), end_token]
        )
        indices = np.insert(
            dict_encoded.indices.to_numpy(), word_offsets[1:], len(token_lookup) - 1
        )
        token_bytes, byte_offsets = to_utf8_bytes(token_lookup.take(indices))
        return (
            token_bytes.view(np.uint32),
            byte_offsets[word_offsets + np.arange(len(word_offsets))] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached_ids = self._remembered.get(words)
        uncached_words = words.filter(cached_ids.is_null())
        word_list = uncached_words.to_numpy(zero_copy_only=False).tolist()
        batch_size = _WORDS_PER_CALL if self._by_word else 1
        tokenized = [
            ids
            for start in range(0, len(word_list), batch_size)
            for ids in self._tokenize(word_list[start : start + batch_size])
        ]
        new_ids = pa.array(tokenized, pa.large_binary())
        self._remembered.add(uncached_words, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _tokenize(self, words: list[str]) -> list[bytes]:
        """Tokenize each word independently. One batched call is twice as fast as one call per word."""
        # Reapply this setting because it is lost when the tokenizer is pickled.
        self._tokenizer.encode_special_tokens = self._literal_specials
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_bytes = array("I", encoding.ids).tobytes()
        offsets = (
            4
            * np.searchsorted(array("q", encoding.word_ids), np.arange(len(words) + 1))
        ).tolist()
        return [token_bytes[start:end] for start, end in zip(offsets, offsets[1:])]


class _WordTokenCache:
    """Cache of token IDs by word, backed by flat arrays that use far less memory than a dict."""

    def __init__(self) -> None:
        # Hashes are kept sorted. The maximum uint64 is a sentinel that keeps binary search results in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)
        self._words = pa.nulls(1, pa.large_string())
        self._ids = pa.nulls(1, pa.large_binary())

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, or null on a cache miss. Words are compared directly, so hash collisions are safe."""
        hashes = hash_words(pc.utf8_slice_codeunits(words, 0, _MAX_CACHED_WORD_LENGTH))[
            0
        ]
        entries = self._entries[np.searchsorted(self._hashes, hashes)]
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(entries), words), entries, 0)
        )

    def add(self, words: pa.Array, token_ids: pa.Array) -> None:
        """Cache new words that are within the length limit, until the cache is full."""
        remaining_capacity = _MAX_CACHED_WORDS + 1 - len(self._words)
        cacheable_indices = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )[:remaining_capacity]
        if not len(cacheable_indices):
            return
        hashes = hash_words(words.take(cacheable_indices))[0]
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._entries = np.insert(
            self._entries, insert_positions, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words.take(cacheable_indices)])
        self._ids = pa.concat_arrays([self._ids, token_ids.take(cacheable_indices)])


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the last whitespace character preceding a word, and between an ASCII letter and punctuation.

    Returns the parts and the offsets delimiting each text's parts.
    """
    text_bytes, text_offsets = to_utf8_bytes(texts)
    non_space_mask = is_not_space(text_bytes)
    letter_mask = (text_bytes | 0x20) - np.uint8(ord("a")) < 26
    space_positions = np.flatnonzero(~non_space_mask[:-1] & non_space_mask[1:])
    letter_run_ends = np.flatnonzero(letter_mask[:-1] & ~letter_mask[1:]) + 1
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[letter_run_ends] = _ENDS_WORD[text_bytes[letter_run_ends]]
    is_boundary[space_positions] = ~_MAY_START_SPACE[text_bytes[space_positions + 1]]
    # Do not split before a text's last byte: any word that follows belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return from_utf8_bytes(text_bytes, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


@dataclass(frozen=True)
class Pieces:
    """Documents split into pieces of bounded length. Pieces are contiguous in the concatenated token IDs."""

    document: np.ndarray
    """The index of each piece's document."""
    number: np.ndarray
    """The index of each piece within its document."""
    length: np.ndarray

    @classmethod
    def cut(cls, document_lengths: np.ndarray, capacity: int) -> Pieces:
        """Split documents longer than ``capacity`` into full-length pieces and a remainder, leaving others intact."""
        offsets = lengths_to_offsets(-(-document_lengths // capacity))
        doc_indices = offsets_to_segment_ids(offsets)
        piece_indices = offsets_to_positions(offsets)
        return cls(
            doc_indices,
            piece_indices,
            np.minimum(
                capacity, document_lengths[doc_indices] - piece_indices * capacity
            ),
        )

    def checksums(self, token_ids: np.ndarray) -> list[int]:
        """Compute the CRC-32 of each piece's token IDs, serialized as little-endian uint32."""
        token_ids, offsets = (
            token_ids.astype("<u4", copy=False),
            lengths_to_offsets(self.length).tolist(),
        )
        return [
            zlib.crc32(token_ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
