"""Incrementally update the gold table and sales totals from a stream of purchases.

Both use the latest record for each ID, so replayed batches and late records need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    create_map,
    current_timestamp,
    explode,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.changes import parse_feed_records, get_latest_purchases
from tillhouse.operators.cleaning import is_positive, split_address
from tillhouse.operators.running_totals import (
    merge_balances,
    to_balance_deltas,
    sale_struct,
)
from tillhouse.plans.totals import get_balance_table
from tillhouse.schema import SILVER_SCHEMA
from tillhouse.sources.layers import ensure_layer
from tillhouse.sources.merges import MergedLayer
from tillhouse.streaming.common import start


def start_gold_upserts(
    feed: DataFrame, gold: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each ID into ``gold``, or delete the row if that record has no positive amount.

    Every batch that changes a row rewrites the whole table so that plain Parquet readers see the change.
    Records queue in the input directory in the meantime, so use a longer ``interval`` for larger tables.
    """
    ensure_layer(feed.sparkSession, gold, SILVER_SCHEMA)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changes_df = get_latest_purchases(batch_df).withColumn(
            "deleted", ~coalesce(is_positive(), lit(False))
        )
        MergedLayer(batch_df.sparkSession, gold).merge(changes_df)

    return start(
        feed.sparkSession,
        feed.writeStream.foreachBatch(upsert_batch),
        checkpoint,
        interval,
    )


def start_sales_totals(
    feed: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running sales totals by type and city in ``folder``. Read them with ``read_sales_totals``.

    Record versions are kept in state keyed by ID, and a batch reads only the state for its own IDs. Each batch
    writes a new version of the totals by adding its deltas to the previous version, so replays are idempotent.
    """

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> None:
        balances = get_balance_table(deltas_df.sparkSession, folder)
        balances.write(
            merge_balances(
                balances.read(batch_id - 1), to_balance_deltas(deltas_df, col("sign"))
            ),
            batch_id,
        )

    writer = (
        _compute_sale_deltas(feed)
        .writeStream.outputMode("update")
        .foreachBatch(apply_deltas)
    )
    return start(feed.sparkSession, writer, checkpoint, interval)


def _compute_sale_deltas(feed: DataFrame) -> DataFrame:
    """Emit the previous sale (``sign`` -1) and the current sale (``sign`` 1) for each ID whose sale a batch changes.

    State is kept by built-in aggregates, because a Python state function costs one call per ID. Aggregates emit
    only their updated value, so each version is tagged with its batch timestamp to identify the superseded one.
    """

    def keep_latest_per_id(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Deduplicate map-side, or all versions of a hot ID would go to one task and into its state. The latest
        # row of a repeated ID is carried over to the next Arrow batch, so each task emits a hot ID only once.
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            combined = pa.Table.from_batches([*carryover, batch])
            sorted_rows = combined.sort_by(
                [("micros", "descending"), ("record_id", "descending")]
            )
            ids, counts = sorted_rows["uniqueid"].value_counts().flatten()
            latest_rows = sorted_rows.take(
                pc.index_in(ids, value_set=sorted_rows["uniqueid"])
            )
            carryover = latest_rows.filter(pc.greater(counts, 1)).to_batches()
            yield from latest_rows.filter(pc.equal(counts, 1)).to_batches()
        yield from carryover

    batch_time = unix_micros(current_timestamp())
    records_df = split_address(parse_feed_records(feed)).select(
        "uniqueid",
        unix_micros("record_time").alias("micros"),
        "record_id",
        sale_struct().alias("sale"),
    )
    # Negate the batch time so that a redelivered record ranks below the original.
    history_df = (
        records_df.mapInArrow(keep_latest_per_id, records_df.schema)
        .select(
            "uniqueid",
            struct("micros", "record_id", (-batch_time).alias("batch"), "sale").alias(
                "version"
            ),
        )
        .groupBy("uniqueid")
        .agg(collect_list("version").alias("versions"))
        .withColumn("batch", -batch_time)
    )
    prior_versions = F.filter(
        "versions", lambda version: version["batch"] != col("batch")
    )
    return (
        history_df.select(
            array_max(prior_versions)["sale"].alias("was"),
            array_max("versions")["sale"].alias("now"),
        )
        .filter(~col("was").eqNullSafe(col("now")))
        .select(
            explode(create_map(lit(-1), "was", lit(1), "now")).alias("sign", "sale")
        )
        .select("sign", "sale.*")
    )
