"""Write packed token IDs to binary files that can be memory-mapped for training.

Each task packs its documents with best-fit decreasing, in windows of several million tokens.
A segment tree over the remaining capacity of open sequences finds the best fit in logarithmic time.
See Ding et al., "Fewer truncations improve language modeling" (2024). Tokens never go through a shuffle.

Each window is written as a shard of three NumPy files:

``<shard>.ids.npy``
    One row per sequence, with 16-bit IDs if the vocabulary fits and 32-bit IDs otherwise.
``<shard>.cu_seqlens.npy``
    The cumulative lengths of the segments in the flattened matrix, from 0 to its size. A segment is
    a piece of a document, or the padding at the end of a row.
``<shard>.position_resets.npy``
    One bit per token, packed row by row, set wherever the position IDs reset to 0.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import select_id_and_text
from tillhouse.llm.packing import PIECE_SCHEMA, build_piece_columns
from tillhouse.llm.tasks import (
    broadcast_model,
    repartition_if_small,
    slice_text_batches,
)
from tillhouse.llm.tokens import Encoder, Pieces
from tillhouse.llm.words import lengths_to_offsets
from tillhouse.sources.files import StoragePath

INDEX_FOLDER = "index"
_INDEX_SCHEMA = pa.schema(
    [*PIECE_SCHEMA, ("shard", pa.string()), ("row", pa.int64()), ("offset", pa.int64())]
)


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    output_dir: str,
    *,
    capacity: int = 2048,
    window_tokens: int = 1 << 23,
) -> DataFrame:
    """Write documents as packed shards to ``output_dir``, which must be new or empty, and return their index.

    Documents longer than ``capacity`` are split into pieces without truncation. Rows are padded with the
    end-of-document token. The index, stored as Parquet in ``<output_dir>/index``, has one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``shard``, ``row`` and ``offset``.

    Files become visible only when complete and are named by content hash, so task retries are
    idempotent. The index is committed last; read only the shards it references.

    Null or empty text is encoded as just the end-of-document token. All rows are written, including duplicates
    and rows with a null ID. Other columns are ignored, and empty input produces an empty index.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    output_path = StoragePath(spark, output_dir)
    if output_path.holds_data():
        raise FileExistsError(f"{output_dir} is not empty")
    output_path.make_folder()
    output_uri = str(output_path)
    broadcast_encoder = broadcast_model(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, lengths in _iter_token_windows(
            batches, broadcast_encoder.value, window_tokens
        ):
            pieces = Pieces.cut(lengths, capacity)
            rows, offsets = best_fit_decreasing(pieces.length, capacity)
            shard = TokenShard.fill(
                token_ids,
                pieces.length,
                rows * capacity + offsets,
                capacity,
                broadcast_encoder.value.end_id,
            )
            shard_name = shard.digest(repr(doc_ids.to_pylist()))
            shard.write(output_uri, shard_name)
            columns = [
                *build_piece_columns(pieces, doc_ids, token_ids, capacity),
                [shard_name] * len(rows),
                rows,
                offsets,
            ]
            yield pa.record_batch(columns, schema=_INDEX_SCHEMA)

    index = repartition_if_small(select_id_and_text(docs)).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{output_uri}/{INDEX_FOLDER}")
    return spark.read.schema(index.schema).parquet(f"{output_uri}/{INDEX_FOLDER}")


def _iter_token_windows(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, window_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(doc_ids, token_ids, lengths)`` for windows of whole documents, about ``window_tokens`` tokens each."""
    dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    slices = slice_text_batches(batches)
    while True:
        doc_ids, token_arrays, lengths = [], [], []
        for batch in slices:
            token_ids, offsets = encoder.encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            token_arrays.append(token_ids.astype(dtype))
            lengths.append(np.diff(offsets))
            if sum(map(len, token_arrays)) >= window_tokens:
                break
        if not doc_ids:
            return
        yield pa.array(doc_ids, pa.int64()), np.concatenate(
            token_arrays
        ), np.concatenate(lengths)


class CapacitySegmentTree:
    """Segment tree of open sequences keyed by free space. Each node stores the maximum free space in its range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as ``(sequence_id, free_space)``, or return None if no sequence fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free_space = free_space if self._sequences[free_space] else 0
        while node and self._largest[node] != max_free_space:
            self._largest[node] = max_free_space
            node, max_free_space = node // 2, max(
                max_free_space, self._largest[node ^ 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the pieces and return their sequence IDs and offsets. Equal-length pieces are placed in input order."""
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    tree = CapacitySegmentTree(capacity)
    num_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, free_space = tree.pop_tightest(length) or (num_sequences, capacity)
        num_sequences = max(num_sequences, sequence_id + 1)
        rows[piece], offsets[piece] = sequence_id, capacity - free_space
        tree.add(sequence_id, free_space - length)
    return rows, offsets


@dataclass(frozen=True)
class TokenShard:
    """A shard's token ID matrix, cumulative segment lengths and position reset bitmask."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray

    @classmethod
    def fill(
        cls,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        dst_offsets: np.ndarray,
        capacity: int,
        pad_id: int,
    ) -> TokenShard:
        """Build a shard by copying consecutive pieces of ``token_ids`` to ``dst_offsets`` in the flattened matrix."""
        flat_ids = np.full(
            (dst_offsets.max() // capacity + 1) * capacity, pad_id, token_ids.dtype
        )
        for src, dst, length in zip(
            lengths_to_offsets(lengths).tolist(), dst_offsets.tolist(), lengths.tolist()
        ):
            flat_ids[dst : dst + length] = token_ids[src : src + length]
        is_boundary = np.zeros(len(flat_ids) + 1, bool)
        is_boundary[dst_offsets] = is_boundary[dst_offsets + lengths] = is_boundary[
            -1
        ] = True
        resets = np.packbits(is_boundary[:-1].reshape(-1, capacity), axis=1)
        return cls(flat_ids.reshape(-1, capacity), np.flatnonzero(is_boundary), resets)

    @classmethod
    def read(cls, directory: str, name: str) -> TokenShard:
        fs, path = _resolve_file_system(directory)

        def load_array(field_name: str) -> np.ndarray:
            with fs.open_input_file(f"{path}/{name}.{field_name}.npy") as file:
                return np.load(file)

        return cls(*(load_array(field.name) for field in fields(cls)))

    def write(self, directory: str, name: str) -> None:
        fs, path = _resolve_file_system(directory)
        for field_name, values in vars(self).items():
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                np.save(file, values)
            fs.move(temp_path, f"{path}/{name}.{field_name}.npy")

    def digest(self, salt: str) -> str:
        """Return a hash of ``salt`` and the shard's content, for use as the shard name."""
        digest = hashlib.sha256(salt.encode())
        digest.update(self.ids)
        digest.update(self.cu_seqlens)
        return digest.hexdigest()[:32]

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment, with the same shape as ``ids``."""
        columns = np.arange(self.ids.shape[1])
        resets = np.unpackbits(self.position_resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(resets * columns, axis=1)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
