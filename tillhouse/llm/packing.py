"""Best-fit sequence packing of a whole corpus, planned from its length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing needs only their counts and can
fill a whole range of equivalent sequences in one step. The plan's size depends on the capacity, not on
the corpus. Each piece is then assigned to a sequence by joining the plan on its length and rank.
See Krell et al., "Efficient sequence packing without cross-contamination" (2021).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    flatten,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import (
    select_id_and_text,
    literal_table,
    integer_divide,
    rank_within,
)
from tillhouse.llm.tasks import (
    broadcast_model,
    repartition_if_small,
    slice_text_batches,
)
from tillhouse.llm.tokens import Encoder, Pieces
from tillhouse.sources.workspace import materialize

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)


class PackingRun(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned to consecutive sequences in groups of ``each``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, *, keep_ids: bool = False
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. Returns one row per piece: ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (contiguous from 0), plus the token ``ids`` if ``keep_ids`` is set.

    A null or empty text encodes to just the end token. Every row is packed, including duplicates and rows
    with a null ID. Other columns are ignored. The result does not depend on how the input is partitioned.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = materialize(
        _tokenize_into_pieces(docs, encoder, capacity, keep_ids), "pieces"
    )
    # Safe to collect: the histogram has at most one row per length.
    runs = plan_runs(dict(pieces.groupBy("length").count().collect()), capacity)
    plan = literal_table(
        docs.sparkSession, runs, **dict.fromkeys(PackingRun._fields, "long")
    )

    piece_key = [col("doc_id"), col("piece"), col("ids_crc32")]
    index_in_run = col("rank") - col("first_rank")
    return (
        rank_within(pieces, "length", xxhash64(*piece_key), piece_key)
        .join(broadcast(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .select(
            *PIECE_SCHEMA.names,
            (col("first_sequence") + integer_divide(index_in_run, col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + index_in_run % col("each") * col("length")).alias(
                "offset"
            ),
            *(["ids"] if keep_ids else []),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed with ``keep_ids`` into one ``ids`` array per ``sequence_id``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(flatten(sorted_pieces["ids"]).alias("ids"))


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Build a packing plan by running best-fit decreasing on a length histogram.

    Open sequences are tracked as ranges of consecutive IDs with the same free space. Each length adds
    at most two ranges, so there are never more than ``2 * capacity``, and a range has one run per
    distinct length in its sequences. This bounds the plan size regardless of the counts.
    """
    runs: list[PackingRun] = []
    open_ranges: list[tuple[int, int, int]] = []
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        assigned = 0
        while remaining := count - assigned:
            best_fit = bisect_left(open_ranges, (length,))
            if best_fit < len(open_ranges):
                free_space, first_id, num_sequences = open_ranges.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                num_sequences = max(1, remaining // (capacity // length))
                next_id += num_sequences
            per_seq = min(free_space // length, remaining)
            filled = min(num_sequences, remaining // per_seq)
            runs.append(
                PackingRun(
                    length,
                    assigned,
                    assigned + filled * per_seq,
                    first_id,
                    per_seq,
                    capacity - free_space,
                )
            )
            assigned += filled * per_seq
            insort(open_ranges, (free_space - per_seq * length, first_id, filled))
            if filled < num_sequences:
                insort(
                    open_ranges, (free_space, first_id + filled, num_sequences - filled)
                )
    return runs


def _tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, keep_ids: bool
) -> DataFrame:
    encoder_broadcast = broadcast_model(docs.sparkSession, encoder)
    schema = (
        PIECE_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if keep_ids
        else PIECE_SCHEMA
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, offsets = encoder_broadcast.value.encode(batch["text"])
            pieces = Pieces.cut(np.diff(offsets), capacity)
            columns = build_piece_columns(pieces, batch["doc_id"], token_ids, capacity)
            if keep_ids:
                columns.append(
                    pa.ListArray.from_arrays(
                        np.append(0, pieces.length.cumsum()), token_ids.view(np.int32)
                    )
                )
            yield pa.record_batch(columns, schema=schema)

    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        tokenize, from_arrow_schema(schema)
    )


def build_piece_columns(
    pieces: Pieces, doc_ids: pa.Array, token_ids: np.ndarray, capacity: int
) -> list:
    """Build the column arrays for ``pieces`` in ``PIECE_SCHEMA`` order."""
    starts = pieces.number * capacity
    return [
        doc_ids.take(pieces.document),
        pieces.number,
        starts,
        pieces.length,
        pieces.checksums(token_ids),
    ]
