"""Jobs for the incremental deliveries that arrive between full refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.changes import get_latest_purchases
from tillhouse.operators.history import version_history
from tillhouse.operators.quality import MIN_RETENTION_PERCENT, check_delivery_retention
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.files import require_disjoint_paths
from tillhouse.sources.layers import write_layer
from tillhouse.sources.merges import MergedLayer
from tillhouse.sources.workspace import materialize


def gate_deliveries(
    feed: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    min_percent: float = MIN_RETENTION_PERCENT,
) -> DataFrame:
    """Route whole deliveries to ``accepted_path`` or ``quarantine_path`` and return their retention check results.

    Both paths are overwritten. A failing delivery is quarantined without blocking the others.
    """
    require_disjoint_paths(feed.sparkSession, accepted_path, quarantine_path)
    check_results = materialize(
        check_delivery_retention(feed, min_percent), "delivery-verdicts"
    )
    for path, condition in (
        (accepted_path, col("passed")),
        (quarantine_path, ~col("passed")),
    ):
        write_layer(
            lookup_join(
                feed,
                check_results.filter(condition).select("delivery_id"),
                "delivery_id",
                "left_semi",
            ),
            path,
        )
    return check_results


def upsert_silver(feed: DataFrame, silver_path: str) -> None:
    """Upsert the latest record for each ID in ``feed`` into the silver layer.

    Merges are idempotent and order-independent, and a feed with no changes writes nothing.
    """
    MergedLayer(feed.sparkSession, silver_path).merge(get_latest_purchases(feed))


def write_version_history(feed: DataFrame, output_path: str) -> None:
    """Overwrite the history table with every version of every purchase in ``feed``."""
    write_layer(version_history(feed), output_path)
