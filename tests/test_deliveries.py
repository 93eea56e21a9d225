"""Tests for merging incremental deliveries into stored layers, totals and version history."""

from __future__ import annotations

import itertools
import random
import re
from pathlib import Path

import pytest

from tests.builders import (
    timestamp_at,
    feed,
    physical_plan,
    record,
    rows,
    silver,
    values,
)
from tests.comparison import assert_same_rows
from tillhouse.operators.changes import get_latest_purchases
from tillhouse.operators.history import version_history
from tillhouse.operators.skew import FILTER_KEYS_SETTING
from tillhouse.plans import totals
from tillhouse.plans.deliveries import gate_deliveries, upsert_silver
from tillhouse.plans.totals import (
    read_sales_totals,
    init_sales_totals,
    update_sales_totals,
)
from tillhouse.session import session_settings
from tillhouse.sources.batches import VersionedTable
from tillhouse.sources.layers import read_layer, write_layer
from tillhouse.sources.merges import MergedLayer

DELIVERIES = (
    [
        record(1, "p0", 5, totalamount="50", addresszipcity=""),
        record(2, "new", 1, totalamount="1"),
    ],
    [record(3, "p0", 2, totalamount="20"), record(4, "p1", 9, lastname=None)],
    [record(5, "new", 1, totalamount="0")],
)


@pytest.fixture
def layer(spark, tmp_path):
    write_layer(silver(spark, {}, {}), str(tmp_path / "silver"))
    return MergedLayer(spark, str(tmp_path / "silver"))


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 0, 1, 0)], ids=["in-order", "shuffled-and-repeated"]
)
def test_upsert_keeps_latest_record_regardless_of_delivery_order(
    spark, at_any_size, layer, order
):
    for index in order:
        upsert_silver(feed(spark, *DELIVERIES[index]), layer.path)
    assert rows(
        layer.read_with_record_id(), "uniqueid", "totalamount", "city", "record_id"
    ) == [
        ("new", 0.0, "Aue", 5),
        ("p0", 50.0, None, 1),
        ("p1", 12.5, "Aue", None),
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def stop(*_):
    raise InterruptedError


def test_merged_layer_is_readable_as_plain_parquet_without_shuffle(
    spark, as_if_large, layer, tmp_path
):
    with session_settings(spark, {FILTER_KEYS_SETTING: "0"}):
        upsert_silver(feed(spark, *DELIVERIES[0]), layer.path)
        assert "Exchange" not in physical_plan(read_layer(spark, layer.path))
    assert values(spark.read.parquet(layer.path), "totalamount") == [1.0, 12.5, 50.0]
    assert not (tmp_path / "silver.merges/staged").exists()


def test_merge_without_changes_writes_nothing(spark, layer, tmp_path):
    upsert_silver(feed(spark, *DELIVERIES[0]), layer.path)
    mtimes_before = get_file_mtimes(tmp_path)
    for delivery in DELIVERIES[:2]:
        upsert_silver(feed(spark, *delivery), layer.path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_interrupted_during_staging_is_not_visible_and_is_overwritten(
    spark, layer, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", stop)
        upsert_silver(feed(spark, record(1, "half-written", 1)), layer.path)
    assert values(layer.read(), "uniqueid") == ["p0", "p1"]
    upsert_silver(feed(spark, record(2, "whole", 1)), layer.path)
    assert values(layer.read(), "uniqueid") == ["p0", "p1", "whole"]


@pytest.fixture
def emptied_by_a_crash(spark, layer, monkeypatch):
    """Return the path of a layer left empty by a merge that was interrupted while publishing."""
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergedLayer, "_publish", stop)
        upsert_silver(feed(spark, *DELIVERIES[0]), layer.path)
    silver(spark).write.parquet(layer.path, mode="overwrite")
    return layer.path


def test_merge_interrupted_during_publish_loses_no_rows(spark, emptied_by_a_crash):
    assert values(read_layer(spark, emptied_by_a_crash), "totalamount") == [
        1.0,
        12.5,
        50.0,
    ]
    upsert_silver(feed(spark, *DELIVERIES[1]), emptied_by_a_crash)
    assert values(spark.read.parquet(emptied_by_a_crash), "totalamount") == [
        1.0,
        12.5,
        50.0,
    ]


def test_interrupted_merge_does_not_revert_later_refresh(spark, emptied_by_a_crash):
    write_layer(silver(spark, {"uniqueid": "fresh"}), emptied_by_a_crash)
    upsert_silver(feed(spark, *DELIVERIES[1]), emptied_by_a_crash)
    assert rows(spark.read.parquet(emptied_by_a_crash), "uniqueid", "totalamount") == [
        ("fresh", 12.5),
        ("p0", 20.0),
    ]


@pytest.fixture
def stored_totals(spark, tmp_path):
    init_sales_totals(silver(spark, {}, {}), str(tmp_path / "the totals"))
    return str(tmp_path / "the totals")


def test_totals_update_applies_corrections_and_ignores_replays(
    spark, at_any_size, stored_totals, tmp_path
):
    for delivery in DELIVERIES:
        update_sales_totals(feed(spark, *delivery), stored_totals)
    mtimes_before = get_file_mtimes(tmp_path)
    update_sales_totals(feed(spark, *DELIVERIES[0]), stored_totals)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert rows(read_sales_totals(spark, stored_totals)) == [
        ("sales_by_city", None, 1, 50.0),
        ("sales_by_city", "Aue", 1, 12.5),
        ("sales_by_type", "Online", 2, 62.5),
    ]


def test_interrupted_totals_update_is_applied_on_retry(
    spark, stored_totals, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", stop)
        update_sales_totals(feed(spark, *DELIVERIES[0]), stored_totals)
    update_sales_totals(feed(spark, *DELIVERIES[0]), stored_totals)
    assert rows(read_sales_totals(spark, stored_totals))[-1] == (
        "sales_by_type",
        "Online",
        3,
        63.5,
    )


def test_totals_update_shuffles_incoming_records_but_not_bucketed_ledger(
    spark, as_if_large, stored_totals
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        ledger_df = totals.get_ledger(spark, stored_totals).read()
        plan = physical_plan(
            totals.changed_sales(ledger_df, feed(spark, *DELIVERIES[0]))
        )
    assert "Bucketed: true" in plan and len(re.findall(r"\bExchange ", plan)) == 1


def test_retracting_large_amount_preserves_precision_of_totals(spark, stored_totals):
    for i, amount in enumerate(["3e38", "NaN", "1e20", "0"]):
        update_sales_totals(
            feed(spark, record(i, "typo", i, totalamount=amount)), stored_totals
        )
    assert (
        rows(read_sales_totals(spark, stored_totals), "purchase_count", "totalsales")
        == [(2, 25.0)] * 2
    )


def test_version_history_matches_python_reference(spark, at_any_size):
    rng = random.Random(11)
    records = [
        record(
            record_id,
            rng.choice(["hot", "hot", "warm", f"p{record_id % 40}"]),
            record_id // 25,
            price=price,
        )
        for record_id, price in enumerate(
            rng.choices(["1", "1.0", "NaN", "n/a"], [12, 12, 1, 1], k=400)
        )
    ]
    records += [record(1000 + i, "steady", 3) for i in range(60)] + [records[7]] * 100
    expected = []
    sorted_records = sorted(
        records, key=lambda row: (row["uniqueid"], row["changed_at"], row["record_id"])
    )
    for uniqueid, group in itertools.groupby(
        sorted_records, lambda row: row["uniqueid"]
    ):
        versions = [
            next(run)
            for _, run in itertools.groupby(
                group, lambda row: row["price"].removesuffix(".0")
            )
        ]
        end_times = [row["changed_at"] for row in versions[1:]] + [None]
        expected += [
            (uniqueid, i + 1, row["record_id"], row["changed_at"], end_times[i])
            for i, row in enumerate(versions)
        ]
    rng.shuffle(records)
    history = (
        version_history(feed(spark, *records)).toArrow().select(range(5)).to_pylist()
    )
    assert sorted(tuple(row.values()) for row in history) == expected


def test_null_changed_at_falls_back_to_received_at(spark):
    records_df = feed(
        spark,
        record(1, "a", None, received_at=timestamp_at(6)),
        record(2, "a", 5),
        record(3, "a", 4),
    )
    assert values(get_latest_purchases(records_df), "record_id") == [1]


def test_delivery_failing_quality_gate_is_fully_quarantined(
    spark, at_any_size, tmp_path
):
    passing_records = [record(i, f"p{i}", 1) for i in range(9)] + [record(9, None, 1)]
    failing_records = [
        record(20, "p0", 1, delivery_id=2),
        record(21, "p0", 1, delivery_id=2),
    ]
    results_df = gate_deliveries(
        feed(spark, *passing_records, *failing_records),
        str(tmp_path / "accepted"),
        str(tmp_path / "held"),
    )
    assert rows(results_df) == [(1, 10, 9, True), (2, 2, 1, False)]
    assert_same_rows(
        read_layer(spark, str(tmp_path / "accepted")), feed(spark, *passing_records)
    )
    assert_same_rows(
        read_layer(spark, str(tmp_path / "held")), feed(spark, *failing_records)
    )
