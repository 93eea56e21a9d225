"""Near-duplicate detection: SuperMinHash LSH candidates, exact Jaccard verification and union-find clustering.

No step enumerates all pairs in a bucket, and no task holds more than two blocks of documents:

1. Documents with identical shingle sets are linked to the one with the smallest ID, which represents them.
2. Each LSH bucket is keyed by its smallest document ID, the pivot. Buckets with the same pivot form a
   candidate group, so a text is shuffled to a few pivots instead of to dozens of buckets.
3. Each candidate group is verified in blocks of bounded size that all include the pivot. A task clusters
   a block's documents with union-find and emits one edge per document. This resolves single-block
   groups, as well as larger groups in which all documents end up connected.
4. In the remaining large groups, documents with too many unique shingles are pruned. The rest are
   compared in block pairs, skipping pairs where both blocks belong to the largest component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.frames import (
    nest_row,
    select_id_and_text,
    prefilter_by_bitmap,
    unnest_row,
)
from tillhouse.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
    slots_per_band,
)
from tillhouse.llm.tasks import map_texts, slice_text_batches
from tillhouse.llm.words import lengths_to_offsets, offsets_to_segment_ids
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.workspace import materialize

# Overhead added to each document's shingle count when sizing blocks. This also bounds the documents per block.
_DOCUMENT_WEIGHT = 1_000
# A block compared with only a few documents can be smaller at little cost, which balances the load across tasks.
_SMALL_BLOCK_SHARE = 0.2

_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.string(), "bands": pa.list_(pa.int64())}
)
_SHINGLE_FREQUENCY_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "version", "size", "shingle", "holders"], pa.int64())
)
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "peer": pa.int64()})
_TILE_KEYS = ("pivot", "low", "high")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be between 1 and 100"
            )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the smallest ID in the connected component, and that document is marked ``kept``.
    Every edge is verified on the full shingle sets. A pair exactly at the threshold is missed with probability at
    most ``superminhash.MAX_FALSE_NEGATIVE_RATE``. ``block_shingles`` bounds task memory without affecting the result.

    A text that is null or has no words never matches. Rows that share an ID are treated as one document,
    which can match on any of its texts and reports the largest shingle count. Rows with a null ID are
    excluded. Other columns are ignored.
    """
    docs = select_id_and_text(docs).where(col("doc_id").isNotNull())
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    representatives, exact_edges = _split_exact_duplicates(
        sketches.where("n_shingles > 0")
    )

    candidates = _build_candidate_groups(
        representatives, block_shingles * _SMALL_BLOCK_SHARE
    )
    edges = _verify_candidates(
        _build_pivot_tiles(candidates),
        prefilter_by_bitmap(docs, candidates, "doc_id"),
        similarity,
    )
    components = _compute_components(exact_edges.union(edges))

    large_groups = candidates.where("blocks > 1")
    if not large_groups.isEmpty():
        ids = large_groups.select("doc_id").distinct()
        texts = materialize(
            prefilter_by_bitmap(docs, large_groups, "doc_id").join(
                ids, "doc_id", "left_semi"
            ),
            "crowded-texts",
        )
        large_groups = _attach_component_ids(
            _prune_candidates(large_groups, texts, similarity), components
        )
        tiles = _build_block_pair_tiles(
            materialize(large_groups, "crowded"), block_shingles
        )
        components = _merge_components(
            components,
            _compute_components(_verify_candidates(tiles, texts, similarity)),
        )

    doc_stats = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    is_kept = (col("doc_id") == col("component_id")).alias("kept")
    return _attach_component_ids(doc_stats, components).select(
        "doc_id", "n_shingles", "component_id", is_kept, "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ID in each group and breaking ties by longest text.

    Rows with a null ID or no words are retained.
    """
    groups = group_near_duplicates(docs, similarity)
    affected = materialize(
        groups.where("NOT kept OR n_rows > 1").select("doc_id", "kept"), "affected"
    )
    rows = nest_row(docs).withColumn("doc_id", col("row.doc_id").cast("long"))
    candidates = prefilter_by_bitmap(
        rows.where("doc_id IS NOT NULL"), affected, "doc_id"
    )
    unaffected = prefilter_by_bitmap(
        rows.where("doc_id IS NOT NULL"), affected, "doc_id", negate=True
    )
    deduped = (
        rows.where("doc_id IS NULL")
        .union(unaffected)
        .unionByName(candidates.join(affected, "doc_id", "left_anti"))
    )
    duplicate_ids = affected.where("kept")
    if not duplicate_ids.isEmpty():
        longest_row = max_by("row", struct(length("row.text"), col("row.text"))).alias(
            "row"
        )
        deduped = deduped.unionByName(
            candidates.groupBy("doc_id")
            .agg(longest_row)
            .join(duplicate_ids, "doc_id", "left_semi")
        )
    return unnest_row(deduped)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_width = slots_per_band(similarity.percent / 100)

    def sketch_batch(texts: pa.Array) -> list:
        sets = compute_shingle_sets(texts, similarity.words)
        band_keys = compute_band_keys(compute_signatures(sets), band_width)
        bands = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * band_keys.shape[1], band_keys.ravel()
        )
        return [
            [len(shingles) for shingles in sets],
            [hashlib.sha256(shingles).hexdigest()[:32] for shingles in sets],
            bands,
        ]

    return map_texts(docs, sketch_batch, _SKETCH_SCHEMA)


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-ID sketch for each distinct shingle set, and ``(node, peer)`` edges to it from its duplicates."""
    representative = F.min(struct("doc_id", "n_shingles", "bands")).alias("first")
    distinct_sets = materialize(
        sketches.groupBy("digest").agg(representative, count("*").alias("holders")),
        "distinct-sets",
    )
    duplicate_sets = distinct_sets.where("holders > 1").select(
        "digest", col("first.doc_id").alias("peer")
    )
    edges = lookup_join(
        sketches.select("digest", col("doc_id").alias("node")), duplicate_sets, "digest"
    )
    return distinct_sets.select("first.*"), edges.select("node", "peer")


def _build_candidate_groups(sketches: DataFrame, block_shingles: float) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``n_shingles`` per candidate, with the number of ``blocks`` its group needs.

    For multi-block groups, ``smallest`` is the size of the group's smallest shingle set.
    """
    band_entries = sketches.select(
        explode("bands").alias("band"), "doc_id", "n_shingles"
    )
    buckets = band_entries.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    collisions = lookup_join(
        band_entries, buckets.where("size > 1").drop("size"), "band"
    )
    candidates = materialize(
        collisions.select("pivot", "doc_id", "n_shingles").distinct(), "members"
    )
    num_blocks = ceil(_total_weight() / block_shingles).alias("blocks")
    large_groups = (
        candidates.groupBy("pivot")
        .agg(num_blocks, F.min("n_shingles").alias("smallest"))
        .where("blocks > 1")
    )
    return lookup_join(candidates, large_groups, "pivot", "left").fillna({"blocks": 1})


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + _DOCUMENT_WEIGHT)


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Build single-block tiles that each include the pivot. Every document starts in its own component."""
    non_pivots = candidates.where("doc_id != pivot").select(
        "pivot", "doc_id", _hash_block_id(col("blocks")).alias("low")
    )
    tiles = non_pivots.union(non_pivots.withColumn("doc_id", col("pivot")).distinct())
    return tiles.withColumns({"high": col("low"), "component_id": col("doc_id")})


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidates with too many unique shingles to reach the similarity threshold with any other candidate.

    Shingles unique to one text add to every union but to no intersection. Pruning shrinks the
    candidate groups caused by widely quoted passages or shared templates.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], similarity.words)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            shingles, first_indices, doc_freqs = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(sizes))[
                first_indices
            ]
            columns = [
                batch["doc_id"].take(doc_indices),
                batch["version"].take(doc_indices),
                sizes[doc_indices],
            ]
            yield pa.record_batch(
                [*columns, shingles.view(np.int64), doc_freqs],
                schema=_SHINGLE_FREQUENCY_SCHEMA,
            )

    versions = texts.withColumn("version", xxhash64("text"))
    unique_counts = (
        versions.mapInArrow(
            count_doc_frequencies, from_arrow_schema(_SHINGLE_FREQUENCY_SCHEMA)
        )
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "version", "size")),
            F.sum("holders").alias("holders"),
        )
        .where("holders = 1")
        .groupBy("doc_id", "version", "size")
        .count()
    )
    size, unique = col("size"), col("count")
    can_match = unique.isNull() | (
        100 * (size - unique)
        >= similarity.percent * greatest(size, col("smallest") + unique)
    )
    # An ID with multiple texts is only dropped if all of them are pruned.
    version_counts = versions.select("doc_id", "version").join(
        unique_counts, ["doc_id", "version"], "left"
    )
    version_counts = version_counts.withColumnRenamed("doc_id", "counted_id")
    return candidates.join(
        version_counts, [col("doc_id") == col("counted_id"), can_match], "left_semi"
    )


def _build_block_pair_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair each candidate outside its group's largest component with every other group member."""
    weights = candidates.groupBy("pivot", "component_id").agg(
        _total_weight().alias("weight")
    )
    outer_weight = F.sum("weight") - F.max("weight")
    inner_block_size = least(
        greatest(outer_weight, lit(block_shingles * _SMALL_BLOCK_SHARE)),
        lit(block_shingles),
    )
    layouts = weights.groupBy("pivot").agg(
        max_by("component_id", struct("weight", "component_id")).alias("largest"),
        ceil(F.max("weight") / inner_block_size).alias("inner_blocks"),
        ceil(outer_weight / block_shingles).alias("outer_blocks"),
    )
    is_inner = col("component_id") == col("largest")
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    block_id = when(is_inner, num_outer + _hash_block_id(num_inner)).otherwise(
        _hash_block_id(num_outer)
    )
    paired_block_ids = sequence(
        lit(0), when(is_inner, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        lookup_join(candidates, layouts.where(num_outer > 0), "pivot")
        .withColumn("partner", explode(paired_block_ids))
        .withColumns(
            {"low": least(block_id, "partner"), "high": greatest(block_id, "partner")}
        )
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the shingle sets in each tile and return ``(node, peer)`` edges between the components they connect."""

    def iter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
            yield from zip(
                tile_keys,
                batch["component_id"].to_pylist(),
                compute_shingle_sets(batch["text"], similarity.words),
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int]] = set()
        for _, tile in groupby(
            iter_candidates(batches), key=lambda candidate: candidate[0]
        ):
            _, labels, sets = zip(*tile)
            roots = union_similar_sets(
                sets, np.array(labels), similarity.percent
            ).tolist()
            edges.update(pair for pair in zip(labels, roots) if pair[0] != pair[1])
            if len(edges) >= 10_000:
                yield pa.record_batch(list(zip(*edges)), schema=_EDGE_SCHEMA)
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), schema=_EDGE_SCHEMA)

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = tiles.select(*_TILE_KEYS, "doc_id", "component_id").join(texts, "doc_id")
    return (
        joined.repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(find_edges, "node long, peer long")
    )


def union_similar_sets(
    sets: tuple[np.ndarray, ...], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Run union-find over one tile and return the smallest label in each set's connected component.

    Sets with equal labels start in the same component, and sets in the same component are never compared.
    """
    _, groups, group_sizes = np.unique(labels, return_inverse=True, return_counts=True)
    # Each set is only compared with later ones, so sorting the largest group last lets its members skip probing.
    order = np.lexsort((labels, group_sizes[groups]))
    roots = labels[order]
    sizes = np.array([len(sets[i]) for i in order])
    _, shingles, doc_freqs = np.unique(
        np.concatenate([sets[i] for i in order]),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = doc_freqs[shingles] > 1
    shingles = shingles[is_shared]
    set_indices = offsets_to_segment_ids(lengths_to_offsets(sizes))[is_shared]
    offsets = np.searchsorted(set_indices, np.arange(len(sets) + 1))
    candidates = np.flatnonzero(
        (sizes > 0) & (100 * np.diff(offsets) >= percent * sizes)
    )

    for position, probe in enumerate(candidates):
        others = candidates[position + 1 :]
        others = others[roots[others] != roots[probe]]
        if not len(others):
            continue
        in_probe = np.zeros(len(doc_freqs), bool)
        in_probe[shingles[offsets[probe] : offsets[probe + 1]]] = True
        start = offsets[others[0]]
        cumulative_hits = lengths_to_offsets(
            in_probe[shingles[start : offsets[others[-1] + 1]]]
        )
        overlap = (
            cumulative_hits[offsets[others + 1] - start]
            - cumulative_hits[offsets[others] - start]
        )
        matches = others[
            100 * overlap >= percent * (sizes[others] + sizes[probe] - overlap)
        ]
        if len(matches):
            merge_mask = np.isin(roots, np.append(roots[matches], roots[probe]))
            roots[merge_mask] = roots[merge_mask].min()
    return roots[np.argsort(order)]


def _compute_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every document in ``edges``."""
    labels = materialize(connected_components(edges), "labels")
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, min_ids, "component").select(
        col("node").alias("doc_id"), "component_id"
    )


def _attach_component_ids(docs: DataFrame, components: DataFrame) -> DataFrame:
    joined = docs.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Update ``components`` with ``merges``, which maps newly connected components and singletons to their new IDs."""
    joined = lookup_join(
        components, merges.toDF("component_id", "merged_id"), "component_id", "left"
    )
    remapped = joined.select(
        "doc_id", coalesce("merged_id", "component_id").alias("component_id")
    )
    return remapped.union(merges).distinct()
