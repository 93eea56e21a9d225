"""Schema evolution: add fields that cleaning previously dropped to the stored layers and the serving table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import clean_purchases
from tillhouse.plans.refresh import LayerFolders
from tillhouse.plans.stages import build_gold, publish
from tillhouse.schema import SILVER_COLUMNS
from tillhouse.sources.layers import get_extra_columns
from tillhouse.sources.merges import MergedLayer
from tillhouse.sources.serving import ServingStore


def add_fields(
    raw_df: DataFrame, fields: Sequence[str], folders: LayerFolders, store: ServingStore
) -> None:
    """Add ``fields`` as string columns to silver, gold and the serving table, and load an export containing them.

    Each cleaned purchase in ``raw_df`` is upserted by ID, replacing the entire stored row. Other stored
    purchases are kept, with nulls in the new columns. A single merge evolves the silver schema and loads
    the data, and the job is idempotent across reruns and restarts. Previously added fields are populated too.

    Raises ``ValueError`` before any write if a field is missing from the export or collides with a built-in column.
    """
    spark = raw_df.sparkSession
    if invalid_fields := [
        name
        for name in fields
        if name not in raw_df.columns or name in (*SILVER_COLUMNS, "record_id")
    ]:
        raise ValueError(
            f"not among the export's undeclared fields: {', '.join(invalid_fields)}"
        )
    extra_fields = [
        name
        for name in dict.fromkeys([*get_extra_columns(spark, folders.silver), *fields])
        if name in raw_df.columns
    ]

    serving_columns = store.read().columns
    store.add_text_columns(
        [name for name in extra_fields if name not in serving_columns]
    )
    MergedLayer(spark, folders.silver).put(clean_purchases(raw_df, extra_fields))
    build_gold(spark, folders.silver, folders.gold)
    publish(spark, folders.gold, store)
