"""Interleave sources in target proportions using Pfair scheduling.

The mixture is a sequence of slots, each holding one block of documents. Block ``k`` (zero-based) of a
source with weight ``w`` is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline, so after any number of slots each
source is less than one block away from its target share. See Baruah, Cohen, Plaxton and Varvel,
"Proportionate progress" (1996).

Weights are never rounded. The schedule is computed up to the end of the mixture, or until it repeats,
and written to the shared workspace in consecutive segments. This takes one step per slot, including
empty slots. Each document is then joined to its slot using its rank within its source.

Sources of equal weight have identical scheduling windows, so they can be scheduled as one group (the
``team`` column) and served round-robin. Integer quotas that sum to ``n`` have fewer than ``sqrt(2 * n)``
distinct values, which keeps the scheduler state small regardless of the number of sources.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from enum import Enum
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    rint,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.llm.frames import (
    nest_row,
    literal_table,
    integer_divide,
    rank_within,
    unnest_row,
)
from tillhouse.sources.workspace import materialize, materialize_parts

# The first N sources of a quota table, by name, each get their own group. Only affects ties between equal deadlines.
MAX_NAME_TIEBREAK_SOURCES = 1_000
# Number of schedule slots held in memory at a time. Does not affect the result.
SEGMENT_SLOTS = 100_000

_EXCLUDED = -1


class SourcePool(Enum):
    """``SourcePool.OTHERS`` treats all sources without an explicit weight as a single source."""

    OTHERS = "others"


Source = str | None | SourcePool


def compute_source_sizes(docs: DataFrame, length: str | None = None) -> DataFrame:
    """Return the ``size`` of each ``source``, as measured by ``mix_sources``."""
    source = col("row.source").cast("string").alias("source")
    size = F.sum(_document_length(length)).alias("size")
    return materialize(nest_row(docs).groupBy(source).agg(size), "sources")


def source_sizes(docs: DataFrame, length: str | None = None) -> dict[Source, int]:
    """Collect ``compute_source_sizes`` to the driver as a dict, for choosing weights manually."""
    return dict(compute_source_sizes(docs, length).collect())


def compute_temperature_quotas(
    sizes: DataFrame, anchor: Column, *, exponent: float = 0.5, max_epochs: int = 4
) -> DataFrame:
    """Return a sampling ``quota`` for each ``source``, proportional to its ``size`` raised to ``exponent``.

    A source whose size equals ``anchor`` (a constant or an aggregate over ``sizes``) is used once. Larger
    sources are downsampled, and smaller ones are upsampled for at most ``max_epochs`` epochs.
    """
    size = col("size")
    anchor_size = float(sizes.agg(anchor).first()[0] or 1)
    scaled_size = rint(anchor_size * F.pow(size / anchor_size, exponent)).cast("long")
    return sizes.select("source", least(size * max_epochs, scaled_size).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | DataFrame,
    *,
    slots: int | None = None,
    block_size: int = 1,
    length: str | None = None,
    max_epochs: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of ``slots`` blocks, each holding ``block_size`` documents from one ``source``.

    ``weights`` is a mapping, or a DataFrame of any size with one integer ``quota`` per ``source``.

    By default the mixture is just long enough to use every document. Each source is read in a
    seeded random order and restarts when exhausted. If it has no documents, or has been read
    ``max_epochs`` times, its remaining positions stay empty; otherwise positions are contiguous.

    To weight sources by tokens or characters, pass that column's name as ``length``. Blocks and positions
    then use that unit, and each document counts as at least 1 and belongs to the block where it starts.

    Returns the input columns plus ``weight`` (the source's normalized weight), ``epoch``, ``block``
    (within the source), ``release``, ``deadline``, ``slot`` and ``position``, replacing any columns of the
    same name. Null is a valid source. A source is excluded unless it has a positive weight, either
    its own or that of ``SourcePool.OTHERS``. Duplicate rows count as separate documents, and the text is
    only used to break ties between equal IDs.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("block_size and max_epochs must be positive")
    spark = docs.sparkSession
    rows, groups = _index_sources(docs, weights)
    turns = to_integer_weights([weight for weight, _ in groups])
    group_sizes = [count for _, count in groups]
    period = sum(
        source_turns * count for source_turns, count in zip(turns, group_sizes)
    )

    sizes = materialize(
        rows.groupBy("team", "number").agg(
            F.sum(_document_length(length)).alias("size")
        ),
        "source-sizes",
    )
    last_block = integer_divide(col("size") - 1, block_size)
    horizon = slots
    if horizon is None:
        last_blocks = sizes.groupBy("team").agg(F.max(last_block)).collect()
        horizon = max(
            (_deadline(block, turns[group], period) for group, block in last_blocks),
            default=0,
        )

    # A cycle is one full period, or else long enough that a second cycle would start after the mixture ends.
    cycle_slots = max(1, min(period, horizon))
    schedule = _build_schedule_table(
        spark, pfair_slots(turns, group_sizes), min(period, cycle_slots)
    )
    shares = [
        (group, min(source_turns, cycle_slots), source_turns / period)
        for group, source_turns in enumerate(turns)
    ]
    shares = broadcast(
        literal_table(spark, shares, team="int", turns="long", weight="double")
    )

    def assign_slots(blocks: DataFrame) -> DataFrame:
        with_turn = blocks.withColumn("turn", col("block") % col("turns"))
        cycle_start = integer_divide(col("block"), col("turns")) * cycle_slots
        scheduled = with_turn.join(schedule.hint("shuffle_hash"), ["number", "turn"])
        return scheduled.withColumns(
            {name: cycle_start + col(name) for name in ("release", "deadline", "slot")}
        )

    if slots is None:
        last_slots = assign_slots(
            sizes.join(shares, "team").withColumn("block", last_block)
        )
        slots = last_slots.agg(F.max(col("slot") + 1)).first()[0] or 0

    num_cycles = math.ceil(Fraction(slots, cycle_slots))
    sample_limit = least(
        col("turns") * num_cycles * block_size, col("size") * max_epochs
    )
    tiebreakers = [xxhash64("row.text")] if "text" in docs.columns else []
    source_offset = col("epoch") * col("size") + col("rank")
    blocks = (
        rank_within(
            rows,
            "number",
            xxhash64(lit(seed), "row.doc_id"),
            tiebreakers,
            width=_document_length(length),
        )
        .join(sizes.select("number", "size"), "number")
        .join(shares, "team")
        .withColumn("reach", sample_limit)
        .filter(col("rank") < col("reach"))
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("(reach - 1 - rank) div size")))
        )
        .withColumn("block", integer_divide(source_offset, block_size))
    )
    position = col("slot") * block_size + source_offset % block_size
    mixture = (
        assign_slots(blocks)
        .filter(col("slot") < slots)
        .withColumn("position", position)
    )
    return unnest_row(
        mixture, "weight", "epoch", "block", "release", "deadline", "slot", "position"
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same ratios as the positive ``weights``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def pfair_period(turns: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period. Deadline ties go to the lower source index."""
    schedule: list[list[int]] = [[] for _ in turns]
    for slot, source, *_ in pfair_slots(turns, [1] * len(turns)):
        schedule[source].append(slot)
    return schedule


def pfair_slots(
    turns: Sequence[int], group_sizes: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield ``(slot, source, turn, release, deadline)`` for each slot of one period.

    Group ``n`` has ``group_sizes[n]`` sources with ``turns[n]`` turns each. Sources are numbered in group order.
    """
    period = sum(
        source_turns * count for source_turns, count in zip(turns, group_sizes)
    )
    group_offsets = list(accumulate(group_sizes, initial=0))
    next_member = [0] * len(turns)
    waiting = [(0, group, 0) for group in range(len(turns))]
    ready: list[tuple[int, ...]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            release, group, turn = heapq.heappop(waiting)
            heapq.heappush(
                ready, (_deadline(turn, turns[group], period), group, turn, release)
            )
        deadline, group, turn, release = ready[0]
        yield slot, group_offsets[group] + next_member[group], turn, release, deadline
        next_member[group] = (next_member[group] + 1) % group_sizes[group]
        if not next_member[group]:
            heapq.heappop(ready)
            heapq.heappush(
                waiting, ((turn + 1) * period // turns[group], group, turn + 1)
            )


def _deadline(block: int, turns: int, period: int) -> int:
    return ((block + 1) * period + turns - 1) // turns


def _build_schedule_table(
    spark: SparkSession, schedule: Iterator[tuple[int, ...]], slots: int
) -> DataFrame:
    """Materialize the first ``slots`` entries of ``schedule``, one segment at a time."""
    column_names = ["slot", "number", "turn", "release", "deadline"]

    def build_segment(start: int) -> DataFrame:
        entries = np.fromiter(
            schedule,
            np.dtype((np.int64, len(column_names))),
            min(SEGMENT_SLOTS, slots - start),
        )
        return spark.createDataFrame(pa.table(dict(zip(column_names, entries.T))))

    return materialize_parts(
        build_segment(0),
        map(build_segment, range(SEGMENT_SLOTS, slots, SEGMENT_SLOTS)),
        "schedule",
    )


def _index_sources(
    docs: DataFrame, weights: Mapping[Source, float] | DataFrame
) -> tuple[DataFrame, list[tuple]]:
    """Return the included documents as nested rows with ``team`` and ``number``, and each group's weight and size."""
    spark, quota_groups = docs.sparkSession, []
    if isinstance(weights, DataFrame):
        quotas = weights.select(col("source").cast("string").alias("name"), "quota")
        if not isinstance(quotas.schema["quota"].dataType, IntegralType):
            raise ValueError("quotas must be whole numbers")
        weights = dict(quotas.orderBy("name").take(MAX_NAME_TIEBREAK_SOURCES))
        singletons = literal_table(spark, ([name] for name in weights), alone="string")
        remaining = quotas.join(
            broadcast(singletons), col("name").eqNullSafe(col("alone")), "left_anti"
        )
        quota_groups = sorted(
            remaining.filter(col("quota") != 0).groupBy("quota").count().collect()
        )
    sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda name: (name is not None, repr(name)),
    )
    groups = [(weights[source], 1) for source in sources] + quota_groups
    if not all(0 < weight < math.inf for weight, _ in groups):
        raise ValueError("weights must be finite and not negative")

    source_indices = dict.fromkeys(weights, _EXCLUDED) | {
        name: index for index, name in enumerate(sources)
    }
    default_index = source_indices.pop(SourcePool.OTHERS, _EXCLUDED)
    lookup_rows = ((name, index, index) for name, index in source_indices.items())
    lookup = literal_table(spark, lookup_rows, name="string", team="int", number="long")
    if quota_groups:
        group_offsets = list(accumulate((count for _, count in groups), initial=0))
        group_starts = [
            (quota, group, group_offsets[group])
            for group, (quota, _) in enumerate(quota_groups, len(sources))
        ]
        group_starts = broadcast(
            literal_table(spark, group_starts, quota="long", team="int", start="long")
        )
        ranked = rank_within(
            remaining.join(group_starts, "quota"),
            "team",
            xxhash64("name"),
            [col("name")],
        )
        lookup = materialize(
            lookup.union(ranked.select("name", "team", col("start") + col("rank"))),
            "teams",
        )
    else:
        lookup = broadcast(lookup)
    rows = nest_row(docs).join(
        lookup, col("row.source").cast("string").eqNullSafe(col("name")), "left"
    )
    return (
        rows.fillna({"team": default_index, "number": default_index}).filter(
            col("number") != _EXCLUDED
        ),
        groups,
    )


def _document_length(column: str | None) -> Column:
    return (
        lit(1) if column is None else greatest(col("row")[column].cast("long"), lit(1))
    )
