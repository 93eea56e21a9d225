"""Tests for tokenization, packing and token files against the tokenizer and a reference best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, records
from tillhouse.llm import packing, queries, token_files
from tillhouse.llm.token_files import TokenShard, write_token_files
from tillhouse.llm.tokens import Encoder, tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
ROWS = EDGE_CASE_ROWS + [
    (100 + i, generate_text(i % 150, 1 + i % 150 * 7 % 90)) for i in range(300)
]

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [*" \n\t\r\x0b\x1c\x85  　́.'Σßİ😀7", "  ", "s", "ll", "Word", "<|endoftext|>"]
    )
).map("".join)
LENGTHS = st.lists(st.integers(1, 20), max_size=80)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_path(name), end_id=0)


def encode_text(text: str | None, name: str = WORDS) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def expected_pieces(documents, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in documents:
        ids = np.array(encode_text(text), "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            pieces[doc_id, piece_index, start, len(piece), zlib.crc32(piece)] += 1
    return pieces


def best_fit_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def contiguous_sequence_loads(placements) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=4))
def test_per_word_encoding_matches_tokenizer(name, texts):
    ids, bounds = encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        encode_text(text, name) for text in texts
    ]


def test_encodes_full_text_when_normalizer_crosses_word_boundaries(tmp_path):
    space_stripping_tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    space_stripping_tokenizer.normalizer = normalizers.Replace(" ", "")
    space_stripping_tokenizer.save(str(tmp_path / "joining.json"))
    ids, _ = Encoder(str(tmp_path / "joining.json"), end_id=0).encode(
        pa.array(["to get her"])
    )
    assert ids.tolist() == encode_text("together", BYTES)


@given(LENGTHS)
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            run.first_sequence + i // run.each,
            run.first_offset + i % run.each * run.length,
            run.length,
        )
        for run in packing.plan_runs(Counter(lengths), 20)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert contiguous_sequence_loads(placements) == best_fit_loads(lengths, 20)


def test_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    runs = packing.plan_runs(dict(enumerate(counts, 1)), 2048)
    assert len(runs) < 10_000 and sum(
        run.end_rank - run.first_rank for run in runs
    ) == sum(counts)


@given(LENGTHS, st.integers(20, 33))
def test_segment_tree_packing_matches_best_fit_decreasing(lengths, capacity):
    sequence_ids, offsets = token_files.best_fit_decreasing(
        np.array(lengths, np.int64), capacity
    )
    assert contiguous_sequence_loads(
        zip(sequence_ids, offsets, lengths)
    ) == best_fit_loads(lengths, capacity)


def test_packs_each_piece_once_with_deterministic_best_fit(spark, at_any_size):
    packed_df = packing.pack_documents(
        make_documents_df(spark, ROWS), encoder(WORDS), 128
    )
    actual = rows(packed_df)
    assert Counter(row[:5] for row in actual) == expected_pieces(ROWS, 128)
    assert contiguous_sequence_loads(
        (*row[5:], row[3]) for row in actual
    ) == best_fit_loads([row[3] for row in actual], 128)
    assert actual == rows(
        packing.pack_documents(
            make_documents_df(spark, ROWS[::-1]).repartition(3), encoder(WORDS), 128
        )
    )


def test_assembled_sequences_contain_pieces_at_their_offsets(spark):
    packed_df = packing.pack_documents(
        make_documents_df(spark, ROWS), encoder(WORDS), 128, keep_ids=True
    )
    sequences = dict(rows(packing.assemble_sequences(packed_df)))
    for sequence_id, offset, length, checksum in rows(
        packed_df, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(
                np.array(sequences[sequence_id][offset : offset + length], "<u4")
            )
            == checksum
        )


def test_sample_packing_is_within_one_sequence_of_optimal(spark, sample_dir):
    packed_rows = rows(queries.packed_sequences(spark, sample_dir))
    documents = rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(documents, 2048)
    loads = contiguous_sequence_loads((*row[5:], row[3]) for row in packed_rows)
    assert max(loads) <= 2048 and len(loads) <= sum(loads) / 2048 + 2


def read_token_ids(index, shard_dir: str) -> dict:
    """Read each document's token IDs from the shard files."""
    read_shard = cache(lambda name: TokenShard.read(shard_dir, name))
    pieces = {
        (row["doc_id"], row["piece"]): row
        for row in sorted(index, key=lambda row: row["piece"])
    }
    ids_by_doc = defaultdict(list)
    for (doc_id, _), row in pieces.items():
        ids_by_doc[doc_id] += (
            read_shard(row["shard"])
            .ids[row["row"], row["offset"] : row["offset"] + row["length"]]
            .tolist()
        )
    return ids_by_doc


def test_token_files_store_all_tokens_with_segments_and_positions(spark, tmp_path):
    shard_dir = str(tmp_path / "token shards")
    index = records(
        write_token_files(
            make_documents_df(spark, ROWS),
            encoder(BYTES),
            shard_dir,
            capacity=100,
            window_tokens=1,
        )
    )
    assert read_token_ids(index, shard_dir) == {
        doc_id: encode_text(text, BYTES) for doc_id, text in ROWS
    }
    assert sum(row["length"] for row in index) == sum(
        len(encode_text(text, BYTES)) for _, text in ROWS
    )
    for name in {row["shard"] for row in index}:
        shard = TokenShard.read(shard_dir, name)
        assert shard.ids.dtype == np.uint16 and shard.ids.shape[1] == 100
        spans = [
            (row["row"] * 100 + row["offset"], row["length"])
            for row in index
            if row["shard"] == name
        ]
        bounds = sorted(
            {bound for start, length in spans for bound in (start, start + length)}
            | {shard.ids.size}
        )
        assert shard.cu_seqlens.tolist() == bounds
        assert shard.position_ids().ravel().tolist() == [
            pos for size in np.diff(bounds) for pos in range(size)
        ]


def test_write_token_files_is_deterministic_and_rejects_non_empty_directory(
    spark, tmp_path
):
    for name in ("first", "again"):
        write_token_files(
            make_documents_df(spark, ROWS[-40:]), encoder(BYTES), str(tmp_path / name)
        )
    first, rerun = (
        {path.name: path.read_bytes() for path in tmp_path.glob(f"{n}/*.npy")}
        for n in ("first", "again")
    )
    assert first and first == rerun
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, ROWS), encoder(BYTES), str(tmp_path / "first")
        )


def test_empty_input_produces_no_pieces(spark, tmp_path):
    assert packing.pack_documents(
        make_documents_df(spark, []), encoder(WORDS)
    ).isEmpty()
    assert write_token_files(
        make_documents_df(spark, []), encoder(BYTES), str(tmp_path)
    ).isEmpty()


def test_sample_round_trips_through_token_files(spark, sample_dir):
    index = records(queries.token_shards(spark, sample_dir))
    ids_by_doc = read_token_ids(index, index[0]["folder"])
    decoded = {
        doc_id: tokenizer(BYTES).decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    }
    assert decoded == dict(
        rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    )
