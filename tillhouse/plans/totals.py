"""Sales totals maintained incrementally from changed purchases.

A directory holds the totals and a ledger of each purchase's contribution. An update shuffles the
incoming records to match the ledger's buckets, retracts their previous contributions and adds the
new ones. The ledger is never shuffled or rewritten; only actual changes are appended.

An update is committed once its totals are written. Uncommitted ledger entries are ignored and later
overwritten, so each record is applied exactly once regardless of where a previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct

from tillhouse.operators.changes import get_latest_purchases
from tillhouse.operators.running_totals import (
    BALANCE_SCHEMA,
    SALE_SCHEMA,
    merge_balances,
    to_balance_deltas,
    sale_struct,
    sales_totals,
)
from tillhouse.sources.batches import VersionedTable
from tillhouse.sources.ledger import BucketedLedger
from tillhouse.sources.workspace import intermediate_tables, materialize

_VERSION_TYPE = "struct<record_time: timestamp, record_id: bigint>"
_LEDGER_SCHEMA = (
    f"uniqueid string, version {_VERSION_TYPE}, sale {SALE_SCHEMA}, update_no int"
)


def get_balance_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the balance table under ``folder``, versioned by update number."""
    return VersionedTable(spark, f"{folder}/balances", BALANCE_SCHEMA)


def get_ledger(spark: SparkSession, folder: str) -> BucketedLedger:
    """Return the bucketed ledger under ``folder``."""
    return BucketedLedger(spark, f"{folder}/ledger", _LEDGER_SCHEMA)


def init_sales_totals(purchases: DataFrame, folder: str) -> None:
    """Initialize the totals from ``purchases`` (one row per ID). ``folder`` must not already contain totals."""
    balances = get_balance_table(purchases.sparkSession, folder)
    if balances.newest() is not None:
        raise FileExistsError(f"{folder} holds sales totals already")
    entries = purchases.select(
        "uniqueid",
        lit(None).cast(_VERSION_TYPE).alias("version"),
        sale_struct().alias("sale"),
    )
    get_ledger(purchases.sparkSession, folder).write(
        entries.withColumn("update_no", lit(0)), 0
    )
    balances.write(merge_balances(to_balance_deltas(purchases, lit(1))), 0)


def update_sales_totals(feed: DataFrame, folder: str) -> None:
    """Apply the latest record per ID to the totals as an upsert, ignoring replayed and stale records."""
    spark = feed.sparkSession
    balances = get_balance_table(spark, folder)
    ledger = get_ledger(spark, folder)
    last_update = _last_update(balances, folder)
    with intermediate_tables(spark):
        changes = materialize(
            changed_sales(ledger.read().filter(col("update_no") <= last_update), feed),
            "changed-sales",
        )
        if changes.isEmpty():
            return
        ledger.write(
            changes.drop("earlier_sale").withColumn("update_no", lit(last_update + 1)),
            last_update + 1,
        )
        retracted = changes.select("earlier_sale.*")
        added = changes.select("sale.*")
        updated = merge_balances(
            balances.read(last_update),
            to_balance_deltas(retracted, lit(-1)),
            to_balance_deltas(added, lit(1)),
        )
        balances.write(updated, last_update + 1)


def changed_sales(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``version``, ``sale`` and the ledger's ``earlier_sale`` for each new or updated ID in ``feed``."""
    version = struct("record_time", "record_id").alias("version")
    latest_records = get_latest_purchases(feed).select(
        "uniqueid", version, sale_struct().alias("sale")
    )
    entries = ledger.select("uniqueid", struct("version", "sale").alias("entry"))
    # Materializing discards the records' partitioning, so Spark cannot shuffle the ledger to match it.
    # The shuffle hash join avoids sorting the ledger.
    return (
        materialize(latest_records, "records")
        .hint("shuffle_hash")
        .join(entries, "uniqueid", "left")
        .groupBy("uniqueid")
        .agg(
            first("version").alias("version"),
            first("sale").alias("sale"),
            F.max("entry").alias("earlier"),
        )
        .filter(
            col("earlier.version").isNull() | (col("version") > col("earlier.version"))
        )
        .select(
            "uniqueid", "version", "sale", col("earlier.sale").alias("earlier_sale")
        )
    )


def read_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest totals: ``purchase_count`` and ``totalsales`` per view and group."""
    balances = get_balance_table(spark, folder)
    return sales_totals(balances.read(_last_update(balances, folder)))


def _last_update(balances: VersionedTable, folder: str) -> int:
    last_update = balances.newest()
    if last_update is None:
        raise FileNotFoundError(f"no sales totals are stored in {folder}")
    return last_update
