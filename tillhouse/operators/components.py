"""Connected components by randomised contraction.

In each step, every node picks the node with the lowest hash among itself and its neighbours as its leader,
and the graph contracts to the edges between leaders. Reseeding the hash per step removes a constant fraction
of the nodes on average, so even a long path takes logarithmically many steps, each on a smaller
graph. See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).

Before each step, every task runs union-find on its partition's edges and emits only star graphs.
A component contained in one partition is therefore resolved in that step and excluded from later ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.skew import fits_broadcast, find_heavy_hitters, lookup_join
from tillhouse.sources.workspace import materialize

# Approximate maximum number of edges that a task buffers for one union-find pass.
EDGE_BATCH_SIZE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph given by the ``(node, peer)`` rows of ``edges``.

    Returns ``(node, component)`` for every node with an edge to another node. The label is an
    arbitrary member of the component. Each step is materialised to shared storage, so losing an
    executor requires recomputing at most part of one step.
    """
    active_edges, has_edges = _symmetrize_edges(edges)
    steps: list[DataFrame] = []
    while has_edges:
        steps.append(
            materialize(_choose_leaders(active_edges, step=len(steps)), "leaders")
        )
        active_edges, has_edges = _symmetrize_edges(
            _contract_edges(active_edges, steps[-1])
        )
    return (_resolve_final_leaders(steps) if steps else active_edges).toDF(
        "node", "component"
    )


def _symmetrize_edges(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return materialised, bidirectional edges with the same connectivity as ``edges``, and whether any exist."""
    node = col("node")
    peer = col("peer")
    observation = Observation()
    canonical_edges = edges.filter(node != peer).select(
        least(node, peer).alias("node"), greatest(node, peer).alias("peer")
    )
    star_edges = materialize(
        _to_local_stars(canonical_edges.distinct()).observe(
            observation, count("*").alias("links")
        ),
        "links",
    )
    return (
        star_edges.union(star_edges.select("peer", "node")),
        observation.get["links"] > 0,
    )


def _to_local_stars(edges: DataFrame) -> DataFrame:
    """Replace each partition-local component with a star graph centred on its minimum node."""

    def build_stars(edge_table: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            edge_table["node"].chunks + edge_table["peer"].chunks
        )
        nodes = endpoints.unique().sort()
        pairs = pc.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)
        parents = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(parents, parents[parents]):
                parents = parents[parents]
            pairs = parents[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        leaves = np.flatnonzero(parents != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(parents[leaves]), nodes.take(leaves)], schema=edge_table.schema
        )

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
                yield build_stars(pa.Table.from_batches(buffer))
                buffer.clear()
        if buffer:
            yield build_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        # The first step orders by node ID, which contracts a star centred on its minimum node immediately.
        priority = xxhash64(lit(step), column) if step else lit(0)
        return struct(priority.alias("draw"), col(column).alias("holder"))

    return edges.groupBy("node").agg(
        least(F.min(build_sort_key("peer")), build_sort_key("node"))["holder"].alias(
            "leader"
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    degrees = {} if fits_broadcast(leaders) else find_heavy_hitters(edges, "node")
    pairs = edges.filter(col("node") < col("peer"))
    for endpoint in ("node", "peer"):
        pairs = lookup_join(
            pairs,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            key_counts=degrees,
        )
    return pairs.select(
        col("node_leader").alias("node"), col("peer_leader").alias("peer")
    )


def _resolve_final_leaders(steps: list[DataFrame]) -> DataFrame:
    """Compose the per-step leader mappings to find the final leader of each node in the first step."""
    labels, *later_steps = steps
    if later_steps and not fits_broadcast(later_steps[0]):
        # Join the smaller mappings first so that the largest one is shuffled only once.
        later_steps = [_resolve_final_leaders(later_steps)]
    for step in later_steps:
        joined = lookup_join(
            labels, step.toDF("leader", "next_leader"), "leader", "left"
        )
        labels = joined.select(
            "node", coalesce("next_leader", "leader").alias("leader")
        )
    return labels
