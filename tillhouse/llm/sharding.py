"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts that each partition sends to each shard follow
a multivariate hypergeometric distribution. Sampling that matrix, permuting each partition, splitting it
by its row of the matrix and then permuting each shard therefore makes every permutation equally
likely, with a single exchange. See Gustedt, "Efficient sampling of random permutations" (2008).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    rand,
    shiftright,
    xxhash64,
)

from tillhouse.llm.frames import nest_row, literal_table, rank_within, unnest_row
from tillhouse.sources.workspace import materialize

# monotonically_increasing_id stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33
# Maximum number of communication matrix entries, which bounds the data collected and broadcast.
MAX_ENTRIES = 1 << 20


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, *, seed: int = 0
) -> DataFrame:
    """Add 0-based ``shard`` and ``slot`` (contiguous within each shard), replacing columns of those names.

    Shard row counts differ by at most one. Assignment depends only on a row's input position, not
    its values, so nulls, duplicates and hot keys cause no skew. The result is deterministic for
    a given seed and input partitioning. The permuted partitions are materialized to shared
    storage so that the row counts remain valid if an executor is lost.
    """
    if not 1 <= num_shards <= MAX_ENTRIES:
        raise ValueError(f"shards must be between 1 and {MAX_ENTRIES}")
    permuted_df = (
        nest_row(rows)
        .sortWithinPartitions(rand(seed))
        .withColumn("ticket", monotonically_increasing_id())
    )
    permuted_df, sender_sizes = _assign_senders(
        materialize(permuted_df, "permuted"), MAX_ENTRIES // num_shards, seed
    )

    base_size, remainder = divmod(sum(sender_sizes.values()), num_shards)
    shard_sizes = [base_size + (shard < remainder) for shard in range(num_shards)]
    matrix = sample_communication_matrix(
        list(sender_sizes.values()), shard_sizes, np.random.default_rng(seed)
    )
    end_offsets = matrix.cumsum(axis=1)
    shard_ranges = [
        (
            sender,
            int(shard),
            int(end_offsets[i, shard] - matrix[i, shard]),
            int(end_offsets[i, shard]),
        )
        for i, sender in enumerate(sender_sizes)
        for shard in np.flatnonzero(matrix[i])
    ]
    shard_ranges = literal_table(
        rows.sparkSession,
        shard_ranges,
        sender="long",
        shard="int",
        first="long",
        end="long",
    )

    assigned_df = permuted_df.join(broadcast(shard_ranges), "sender").filter(
        "place >= first AND place < end"
    )
    ranked_df = rank_within(
        assigned_df, "shard", xxhash64(lit(seed), "ticket"), [col("ticket")]
    )
    return unnest_row(ranked_df.withColumnRenamed("rank", "slot"), "shard", "slot")


def _assign_senders(
    permuted_df: DataFrame, max_senders: int, seed: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign each row a ``sender`` and a random position (``place``) within it, and count rows per sender.

    A sender is an input partition. If there are more than ``max_senders``, partitions are merged,
    which costs an extra exchange but keeps the shuffle uniform.
    """
    partition_id = shiftright("ticket", _POSITION_BITS)
    assigned_df = permuted_df.withColumns(
        {"sender": partition_id, "place": col("ticket") % (1 << _POSITION_BITS)}
    )
    sender_sizes = (
        assigned_df.groupBy("sender").count().orderBy("sender").take(max_senders + 1)
    )
    if len(sender_sizes) > max_senders:
        merged_df = permuted_df.withColumn("sender", partition_id % max_senders)
        sender_sizes = (
            merged_df.groupBy("sender").count().orderBy("sender").take(max_senders)
        )
        sort_key = xxhash64(lit(seed), "sender", "ticket")
        assigned_df = rank_within(
            merged_df, "sender", sort_key, [col("ticket")]
        ).withColumnRenamed("rank", "place")
    return assigned_df, dict(sender_sizes)


def sample_communication_matrix(
    sender_sizes: Sequence[int], shard_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each sender sends to each shard, given the sender and shard totals."""
    remaining_capacity = np.array(shard_sizes, np.int64)
    matrix = np.zeros((len(sender_sizes), len(remaining_capacity)), np.int64)
    for sender, count in enumerate(sender_sizes):
        matrix[sender] = sample_without_replacement(remaining_capacity, count, rng)
        remaining_capacity -= matrix[sender]
    return matrix


def sample_without_replacement(
    population: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's limit of one billion items.

    Each iteration selects every item with equal probability. If too many are selected, sampling continues among
    them; otherwise they are accepted and sampling continues among the rest. Any size takes only a few iterations.
    """
    sample = np.zeros_like(population)
    while count:
        selected = rng.binomial(population, count / population.sum())
        if selected.sum() > count:
            population = selected
        else:
            sample = sample + selected
            population = population - selected
            count = count - selected.sum()
    return sample
