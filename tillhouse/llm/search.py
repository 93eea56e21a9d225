"""Exact top-k maximum inner product search over a forest of M-trees.

Each vector is augmented with one coordinate so that its norm equals the maximum norm, ``R``. Its distance
to a query ``q`` is then ``sqrt(|q|^2 + R^2 - 2 <q, x>)``, which reduces the problem to nearest-neighbor
search in a metric space. An M-tree indexes that space in pages whose entries store a covering radius
and the distance to the page's routing vector. The triangle inequality turns those into bounds that
prune entries without scoring them. See Ciaccia, Patella and Zezula, "M-tree" (1997).

Vectors are hash-partitioned by ID into trees of bounded size, and queries into bounded blocks. Each
(tree, block) tile is searched independently, so neither dataset has to fit in memory on one node.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.words import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
)
from tillhouse.sources.workspace import materialize

# Squared norms below this limit guarantee that every inner product fits in a signed 64-bit integer.
_MAX_SQUARED_LENGTH = 9.2e18
# Pruning bounds are relaxed by this fraction of the maximum distance, which far exceeds their rounding error.
_BOUND_TOLERANCE = 1e-6

_PAGE_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "page": pa.int32(),
        "squared_length": pa.float64(),
        "is_leaf": pa.bool_(),
        "targets": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "parent_distances": pa.list_(pa.float64()),
        "radii": pa.list_(pa.float64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class Page(NamedTuple):
    """An M-tree node. ``targets`` holds vector IDs in a leaf and child page IDs in an internal node."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Multiply each component by ``scale`` and floor it. Return null if any is null, non-finite or would overflow."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) < 2.0**63),
        transform(scaled, lambda x: floor(x)),
    )


def build_index(
    vectors: DataFrame, *, tree_size: int = 32_768, page_size: int = 512
) -> DataFrame:
    """Index the integer vectors ``(vec_id, vector)`` as M-trees of about ``tree_size`` vectors, one row per page.

    A row is dropped if its ID, its vector or any component is null, or if its squared norm
    would overflow 64 bits. Rows are deduplicated by ID, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded, and other columns are ignored.
    """
    if page_size < 2 or tree_size < 1:
        raise ValueError("a page needs room for two entries, and a tree for one")
    valid_df = _clean_vectors(vectors)
    num_trees = max(1, math.ceil(vectors.count() / tree_size))

    def build_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        pages, max_squared_norm = bulk_load(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"]), page_size
        )
        tree_metadata = {
            "tree": table["tree"][0].as_py(),
            "squared_length": max_squared_norm,
        }
        page_rows = (
            page._replace(vectors=page.vectors.ravel())._asdict() for page in pages
        )
        return pa.Table.from_pylist(
            [{**tree_metadata, "page": i, **page} for i, page in enumerate(page_rows)],
            _PAGE_SCHEMA,
        )

    assigned_df = valid_df.withColumn("tree", pmod(xxhash64("vec_id"), lit(num_trees)))
    return materialize(
        assigned_df.groupBy("tree").applyInArrow(
            build_tree, from_arrow_schema(_PAGE_SCHEMA)
        ),
        "m-tree",
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 10, *, block_size: int = 4096
) -> DataFrame:
    """Find the ``k`` indexed vectors with the highest inner product for each query ``(vec_id, vector)``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller ID, and the
    vector with the query's own ID is excluded. Queries are validated and deduplicated like indexed rows.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be positive")
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_trees = 1 + (index.agg(F.max("tree")).first()[0] or 0)
    num_blocks = max(
        math.ceil(queries.count() / block_size), math.ceil(parallelism / num_trees)
    )

    def search_tile(page_table: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = [_MATCH_SCHEMA.empty_table()]
        if page_table.num_rows and query_block.num_rows:
            pages = _read_pages(page_table)
            max_squared_norm = page_table["squared_length"][0].as_py()
            for query_id, query in zip(
                query_block["vec_id"].to_numpy(),
                _to_matrix(query_block["vector"], pages[0].vectors.shape[1]),
            ):
                ids, scores, _ = best_first_search(
                    pages, max_squared_norm, query, k, query_id
                )
                matches.append(
                    pa.table(
                        [np.full(len(ids), query_id), ids, scores], schema=_MATCH_SCHEMA
                    )
                )
        return pa.concat_tables(matches).combine_chunks()

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, num_tiles: int, step: int
    ) -> DataFrame:
        tile = explode(
            sequence(first_tile, first_tile + (num_tiles - 1) * step, lit(step))
        )
        num_partitions = max(
            parallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        # Pin the partition count so AQE does not coalesce it: tiles are small in bytes but expensive to search.
        return df.withColumn("tile", tile).repartition(num_partitions, "tile")

    tiled_pages = replicate_to_tiles(index, col("tree") * num_blocks, num_blocks, 1)
    tiled_queries = replicate_to_tiles(
        _clean_vectors(queries),
        pmod(xxhash64("vec_id"), lit(num_blocks)),
        num_trees,
        num_blocks,
    )
    tiles = tiled_pages.groupBy("tile").cogroup(tiled_queries.groupBy("tile"))
    matches = tiles.applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> tuple[list[Page], float]:
    """Build an M-tree top-down from sampled routing vectors. Return its pages (root first) and ``R^2``."""
    squared_norms = (vectors * vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    pages: list[Page] = []
    nodes = [(np.arange(len(ids)), np.zeros(len(ids)))]
    while len(pages) < len(nodes):
        members, parent_distances = nodes[len(pages)]
        if len(members) <= page_size:
            pages.append(
                Page(
                    True,
                    ids[members],
                    vectors[members],
                    parent_distances,
                    np.zeros(len(members)),
                )
            )
            continue
        fan_out = min(page_size, math.ceil(2 * len(members) / page_size))
        pivots = rng.choice(len(members), fan_out, replace=False)
        assignments = (points[members] @ points[members[pivots]].T).argmax(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(members):
            # Duplicate vectors all map to the same pivot, so fall back to round-robin when the split is skewed.
            assignments = np.arange(len(members)) % fan_out
        used_pivots, first_child = np.unique(assignments), len(nodes)
        for pivot in used_pivots:
            cluster = members[assignments == pivot]
            nodes.append(
                (
                    cluster,
                    np.linalg.norm(
                        points[cluster] - points[members[pivots[pivot]]], axis=1
                    ),
                )
            )
        radii = np.array([distances.max() for _, distances in nodes[first_child:]])
        children = np.arange(first_child, len(nodes))
        pages.append(
            Page(
                False,
                children,
                vectors[members[pivots[used_pivots]]],
                parent_distances[pivots[used_pivots]],
                radii,
            )
        )
    return pages, float(squared_norms.max())


def best_first_search(
    pages: list[Page], max_squared_norm: float, query: np.ndarray, k: int, query_id: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Search one tree and return the query's top ``k`` IDs, their scores and the number of vectors scored."""
    squared_norm_sum = max_squared_norm + float(query @ query)
    tolerance = _BOUND_TOLERANCE * math.sqrt(squared_norm_sum)

    def scores_to_distances(scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0))

    best_ids, best_scores = np.zeros((2, 0), np.int64)
    search_radius = math.inf
    kth_score = np.iinfo(np.int64).min
    num_scored = 0
    # Min-heap of (lower bound on the distance to the subtree, page ID, distance to the page's routing vector).
    queue = [(0.0, 0, 0.0)]
    while queue and queue[0][0] <= search_radius:
        _, page_id, parent_distance = heapq.heappop(queue)
        page = pages[page_id]
        candidates = np.flatnonzero(
            np.abs(page.parent_distances - parent_distance)
            <= page.radii + search_radius
        )
        scores = page.vectors[candidates] @ query
        num_scored += len(candidates)
        if not page.is_leaf:
            pivot_distances = scores_to_distances(scores)
            lower_bounds = pivot_distances - page.radii[candidates]
            for child in zip(
                lower_bounds.tolist(),
                page.targets[candidates].tolist(),
                pivot_distances.tolist(),
            ):
                heapq.heappush(queue, child)
        elif len(scores) and scores.max() >= kth_score:
            ids = page.targets[candidates]
            is_eligible = (scores >= kth_score) & (ids != query_id)
            ids, scores = np.append(best_ids, ids[is_eligible]), np.append(
                best_scores, scores[is_eligible]
            )
            order = np.lexsort((ids, -scores))[:k]
            best_ids, best_scores = ids[order], scores[order]
            if len(order) == k:
                kth_score = best_scores[-1]
                search_radius = float(scores_to_distances(kth_score)) + tolerance
    return best_ids, best_scores, num_scored


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the largest dimension)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[
        offsets_to_segment_ids(lengths_to_offsets(lengths)),
        offsets_to_positions(lengths_to_offsets(lengths)),
    ] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _read_pages(page_table: pa.Table) -> list[Page]:
    pages = []
    for is_leaf, *list_cells in zip(
        *page_table.sort_by("page").select(Page._fields).columns
    ):
        targets, vectors, parent_distances, radii = (
            cell.values.to_numpy() for cell in list_cells
        )
        pages.append(
            Page(
                is_leaf.as_py(),
                targets,
                vectors.reshape(len(targets), -1),
                parent_distances,
                radii,
            )
        )
    return pages
