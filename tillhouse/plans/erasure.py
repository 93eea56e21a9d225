"""Apply a buyer's erasure request to every layer.

The records are deleted from bronze, so that rebuilding the downstream layers cannot restore them. Those
layers are then rebuilt rather than filtered, because deduplication may have kept an erased record over
another buyer's record with the same ID. Spark cannot overwrite a folder that it is reading, so the
remaining lines are staged in ``<bronze>.remaining`` first.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if

from tillhouse.operators.cleaning import clean_purchases, is_positive
from tillhouse.operators.erasure import Buyer, count_buyer_records, drop_buyer_records
from tillhouse.plans.refresh import (
    LayerFolders,
    read_lineage_marker,
    get_bronze_read_options,
    write_lineage_marker,
)
from tillhouse.plans.stages import build_gold, publish
from tillhouse.schema import EXPORT_SCHEMA
from tillhouse.sources.csv_files import (
    LINE_COLUMNS,
    Binding,
    scan_csv,
    scan_lines_with_fields,
    write_pieces,
)
from tillhouse.sources.files import StoragePath, is_written, require_written
from tillhouse.sources.layers import get_extra_columns, read_layer, write_layer
from tillhouse.sources.merges import MergedLayer
from tillhouse.sources.serving import ServingStore
from tillhouse.sources.workspace import intermediate_tables, materialize

log = logging.getLogger(__name__)


class LayerCount(NamedTuple):
    """A layer's row counts before and after erasure. ``rows_before`` is None if an interrupted run left it unwritten."""

    layer: str
    rows_before: int | None
    rows_after: int


def erase_buyer(
    spark: SparkSession,
    buyer: Buyer,
    folders: LayerFolders,
    store: ServingStore,
    *,
    bind: Binding = "position",
    multiline: bool = False,
    drop_merges: bool = False,
) -> list[LayerCount]:
    """Apply ``drop_buyer_records`` to bronze and rebuild the downstream layers without a quality gate.

    Bronze is read with the options of the refresh that ingested it, falling back to ``bind`` and ``multiline``.
    The job is idempotent, and rerunning it completes an interrupted erasure.

    Records merged into a layer are not in bronze and would be lost, so a layer with merges raises ``ValueError``
    before any write. With ``drop_merges`` it is rebuilt anyway, and the feed can be merged again without the buyer.

    The source export is not modified. The layers keep their lineage markers, so a refresh re-ingests the export
    only if it changes or ``rebuild`` is requested.
    """
    if not drop_merges and any(
        MergedLayer(spark, folder).has_merges()
        for folder in (folders.silver, folders.gold)
    ):
        raise ValueError(
            "nothing was erased: rebuilding from bronze would drop the merges into silver or gold"
        )
    staged = f"{folders.bronze.rstrip('/')}.remaining"
    if is_written(spark, staged) and not is_written(spark, folders.bronze):
        _publish_lines(spark, staged, folders.bronze)
    require_written(spark, folders.bronze)
    read_options = {"bind": bind, "multiline": multiline} | get_bronze_read_options(
        spark, folders.bronze
    )
    lineage_markers = {
        folder: read_lineage_marker(spark, folder)
        for folder in (folders.silver, folders.gold)
    }

    def read_bronze() -> DataFrame:
        return scan_csv(spark, folders.bronze, EXPORT_SCHEMA, **read_options)

    # All three are observed in the final stage of a write, where Spark counts a retried task only once.
    bronze_metrics = Observation()
    erased_metrics = Observation()
    rebuild_metrics = Observation()
    with intermediate_tables(spark):
        bronze_aggs = F.sum("count").alias("records"), bool_or("is_own").alias(
            "has_buyer"
        )
        record_counts = materialize(
            count_buyer_records(read_bronze(), buyer).observe(
                bronze_metrics, *bronze_aggs
            ),
            "buyer-tally",
        )
        bronze_count = bronze_metrics.get["records"] or 0
        counts_before = _row_counts(spark, bronze_count, folders, store)
        if StoragePath(spark, staged).exists() or bronze_metrics.get["has_buyer"]:
            lines = scan_lines_with_fields(
                spark, folders.bronze, EXPORT_SCHEMA, **read_options
            )
            remaining = drop_buyer_records(
                lines, buyer, tally=record_counts, dropped=erased_metrics
            )
            remaining.select(*LINE_COLUMNS).write.parquet(staged, mode="overwrite")
            bronze_count -= erased_metrics.get["records"]
            write_lineage_marker(
                spark, staged, read_lineage_marker(spark, folders.bronze)
            )
            _publish_lines(spark, staged, folders.bronze)
            StoragePath(spark, staged).remove()
        silver_df = clean_purchases(read_bronze(), _detect_extra_fields(spark, folders))
        rebuild_aggs = F.count("*").alias("silver"), count_if(is_positive()).alias(
            "gold"
        )
        write_layer(silver_df.observe(rebuild_metrics, *rebuild_aggs), folders.silver)
        build_gold(spark, folders.silver, folders.gold)
        for folder, marker in lineage_markers.items():
            MergedLayer(spark, folder).refresh_staged_copy()
            write_lineage_marker(spark, folder, marker)
        publish(spark, folders.gold, store)
        counts_after = {
            "bronze": bronze_count,
            **rebuild_metrics.get,
            "serving": store.read().count(),
        }

    counts = [
        LayerCount(layer, counts_before[layer], counts_after[layer])
        for layer in counts_before
    ]
    for count in counts:
        log.info("%s: %s rows before the erasure, %s after", *count)
    return counts


def _publish_lines(spark: SparkSession, staged: str, bronze: str) -> None:
    write_pieces(spark.read.parquet(staged), bronze, regroup=True)
    write_lineage_marker(spark, bronze, read_lineage_marker(spark, staged))


def _detect_extra_fields(spark: SparkSession, folders: LayerFolders) -> list[str]:
    """Return the export fields added by schema evolution. An interrupted run leaves silver or gold readable."""
    written_folders = [
        folder for folder in (folders.silver, folders.gold) if is_written(spark, folder)
    ]
    return [
        name
        for folder in written_folders[:1]
        for name in get_extra_columns(spark, folder)
        if name in EXPORT_SCHEMA.names
    ]


def _row_counts(
    spark: SparkSession, bronze: int, folders: LayerFolders, store: ServingStore
) -> dict[str, int | None]:
    layer_counts = {
        name: read_layer(spark, folder).count() if is_written(spark, folder) else None
        for name, folder in (("silver", folders.silver), ("gold", folders.gold))
    }
    return {"bronze": bronze, **layer_counts, "serving": store.read().count()}
