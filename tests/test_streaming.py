"""Tests for streaming queries, including restarts between inputs and micro-batch replay."""

from __future__ import annotations

import os

import pytest

from tests.builders import (
    HEADER,
    SOME_UUID,
    timestamp_at,
    csv_line,
    feed,
    record,
    requests,
    rows,
    silver,
    values,
    write_file,
)
from tests.comparison import assert_same_rows
from tillhouse.operators.lookups import resolve_requests
from tillhouse.plans.totals import read_sales_totals
from tillhouse.session import session_settings
from tillhouse.sources.layers import write_layer
from tillhouse.streaming import ingest, lookups, quality, upserts
from tillhouse.streaming.common import read_feed_stream, read_request_stream


class StreamHarness:
    def __init__(self, root):
        self.root = root
        self.inbox, self.dest, self.checkpoint = (
            str(root / name) for name in ("inbox", "dest", "checkpoint")
        )

    def arrive(self, df):
        df.coalesce(1).write.parquet(self.inbox, mode="append")

    def run(self, start_query):
        """Run the query, then replay its last batch to simulate a crash between the write and the checkpoint commit."""
        start_query(self.dest, self.checkpoint).awaitTermination()
        last_commit = max(
            (self.root / "checkpoint/commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            path.unlink()
        start_query(self.dest, self.checkpoint).awaitTermination()

    def run_feed(self, spark, start_query, *records):
        self.arrive(feed(spark, *records))
        self.run(
            lambda *sink_args: start_query(
                read_feed_stream(spark, self.inbox), *sink_args
            )
        )


@pytest.fixture
def folders(tmp_path):
    return StreamHarness(tmp_path)


def test_each_file_is_ingested_once(spark, folders):
    for name, lines in {
        "a.csv": [csv_line("a")] * 2,
        "late/b.csv": ["", 'b,"x,y"'],
    }.items():
        write_file(folders.root / "inbox" / name, HEADER, *lines)
        folders.run(
            lambda *sink_args: ingest.start_file_ingest(
                spark, folders.inbox, *sink_args
            )
        )
    assert rows(
        spark.read.parquet(folders.dest),
        "source_file",
        "uniqueid",
        "firstname",
        "price",
    ) == [
        ("a.csv", "a", "Ada", "5"),
        ("a.csv", "a", "Ada", "5"),
        ("late/b.csv", "b", "x,y", None),
    ]


def test_file_with_old_modification_time_is_still_ingested(spark, folders):
    for name, modified_at in (
        ("recent", timestamp_at(24 * 365)),
        ("old", timestamp_at(0)),
    ):
        path = folders.root / f"inbox/{name}.csv"
        write_file(path, HEADER, csv_line(name))
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        query = ingest.start_file_ingest(
            spark, folders.inbox, folders.dest, folders.checkpoint, "100 milliseconds"
        )
        query.processAllAvailable()
        query.stop()
    assert values(spark.read.parquet(folders.dest), "uniqueid") == ["old", "recent"]


def test_each_id_is_appended_to_silver_once(spark, folders):
    start_query = ingest.start_silver_appends
    folders.run_feed(
        spark,
        start_query,
        record(1, "a", 900),
        record(1, "a", 900),
        record(2, "b", 900, lastname=""),
    )
    folders.run_feed(
        spark, start_query, record(3, "a", 1, price="7"), record(4, "b", 1)
    )
    assert rows(
        spark.read.parquet(folders.dest), "uniqueid", "record_id", "price", "city"
    ) == [
        ("a", 1, 5.0, "Aue"),
        ("b", 4, 5.0, "Aue"),
    ]


def test_incomplete_records_are_quarantined(spark, folders):
    records = [
        record(1, None, 1),
        record(2, "a", 1, firstname=""),
        record(3, "b", 1, firstname=" "),
    ]
    folders.run_feed(spark, ingest.start_quarantine, *records)
    assert_same_rows(spark.read.parquet(folders.dest), feed(spark, *records[:2]))


def test_late_record_does_not_overwrite_newer_version_or_undo_delete(spark, folders):
    write_layer(silver(spark, {}, {}, {}, {}), folders.dest)
    start_query = upserts.start_gold_upserts
    folders.run_feed(
        spark,
        start_query,
        record(1, "p0", 5, totalamount="0"),
        record(2, "p1", 5),
        record(3, "p2", 5, totalamount="n/a"),
    )
    folders.run_feed(
        spark,
        start_query,
        record(4, "p0", 1),
        record(5, "p1", 1),
        record(6, "p2", 6),
        record(7, "new", 1),
    )
    gold_df = spark.read.parquet(folders.dest)
    assert rows(gold_df, "uniqueid", "record_id") == [
        ("new", 7),
        ("p1", 2),
        ("p2", 6),
        ("p3", None),
    ]


def test_running_totals_retract_corrected_purchases(spark, folders):
    start_query = upserts.start_sales_totals
    folders.run_feed(
        spark,
        start_query,
        record(1, "a", 5, purchasetype="Store"),
        record(2, "b", 5),
        record(3, "c", 5),
    )
    folders.run_feed(
        spark,
        start_query,
        record(4, "a", 6, totalamount="1", addresszipcity=None),
        record(5, "b", 1, totalamount="99"),
        record(6, "c", 5, totalamount="0"),
    )
    assert rows(read_sales_totals(spark, folders.dest)) == [
        ("sales_by_city", None, 1, 1.0),
        ("sales_by_city", "Aue", 1, 12.5),
        ("sales_by_type", "Online", 2, 13.5),
    ]


def test_running_totals_do_not_accumulate_output_directories(spark, folders):
    for i in range(10):
        folders.arrive(feed(spark, record(i, f"p{i % 3}", i, totalamount=str(i))))
    stream = read_feed_stream(spark, folders.inbox, maxFilesPerTrigger="1")
    upserts.start_sales_totals(
        stream, folders.dest, folders.checkpoint
    ).awaitTermination()
    assert sorted(path.name for path in folders.root.glob("dest/*/*")) == ["0", "1"]
    assert (
        values(read_sales_totals(spark, folders.dest), "totalsales")
        == [7.0 + 8.0 + 9.0] * 2
    )


def test_running_totals_use_native_state_operator_and_update_only_incoming_ids(
    spark, folders
):
    for records in (
        [record(i, f"p{i}", 1) for i in range(50)],
        [record(50, "p7", 2, totalamount="1")],
    ):
        folders.arrive(feed(spark, *records))
        query = upserts.start_sales_totals(
            read_feed_stream(spark, folders.inbox), folders.dest, folders.checkpoint
        )
        query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (
        state_metrics.operatorName,
        state_metrics.numRowsTotal,
        state_metrics.numRowsUpdated,
    ) == ("stateStoreSave", 50, 1)
    assert (
        rows(read_sales_totals(spark, folders.dest), "purchase_count", "totalsales")
        == [(50, 49 * 12.5 + 1)] * 2
    )


def test_hot_key_adds_one_version_per_task_to_totals_state(spark, folders):
    hot_records = [record(i, "hot", i * 7 % 40, totalamount=str(i)) for i in range(40)]
    other_records = [record(40 + i, f"p{i}", 1) for i in range(40)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}):
        folders.run_feed(
            spark,
            upserts.start_sales_totals,
            *(row for pair in zip(hot_records, other_records) for row in pair),
        )
    state_df = spark.read.format("statestore").load(folders.checkpoint)
    assert len({len(row.value[0]) for row in state_df.collect()}) == 1
    assert (
        rows(read_sales_totals(spark, folders.dest), "purchase_count", "totalsales")
        == [(41, 40 * 12.5 + 17)] * 2
    )


def test_running_totals_retract_current_version_regardless_of_arrival_order(
    spark, folders
):
    events = [
        (1, 5, "2"),
        (2, 1, "4"),
        (3, 6, "8"),
        (1, 5, "2"),
        (3, 6, "8"),
        (4, 6, "NaN"),
        (5, 7, "16"),
    ]
    totals = []
    for record_id, hour, amount in events:
        folders.arrive(feed(spark, record(record_id, "a", hour, totalamount=amount)))
        stream = read_feed_stream(spark, folders.inbox)
        upserts.start_sales_totals(
            stream, folders.dest, folders.checkpoint
        ).awaitTermination()
        totals.append(
            set(
                rows(
                    read_sales_totals(spark, folders.dest),
                    "purchase_count",
                    "totalsales",
                )
            )
        )
    assert totals == [{(1, 2.0)}] * 2 + [{(1, 8.0)}] * 3 + [set(), {(1, 16.0)}]


def test_late_and_duplicate_records_count_once_in_their_event_time_window(
    spark, folders
):
    assert quality.read_hourly_quality(spark, folders.dest).isEmpty()
    on_time = [record(i, "a", 0.5, received_at=timestamp_at(24.5)) for i in range(9)]
    folders.run_feed(
        spark,
        quality.start_hourly_quality,
        *on_time,
        record(20, None, None, received_at=timestamp_at(300)),
    )
    late = record(
        21, "b", 0.9, received_at=timestamp_at(400), lastname="", totalamount="1,5"
    )
    folders.run_feed(spark, quality.start_hourly_quality, on_time[0], late, late)
    report = quality.read_hourly_quality(spark, folders.dest).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in report) == [
        (timestamp_at(0), 10, 1, 1, 1, False),
        (timestamp_at(300), 1, 1, 0, 0, True),
    ]


def test_each_request_is_answered_once(spark, at_any_size, folders):
    purchases = silver(spark, {"uniqueid": SOME_UUID}, {})
    first_batch = requests(spark, (SOME_UUID, None), (None, "lindner"))
    second_batch = requests(spark, (None, None), (None, "lindner"), first_id=2)
    for batch in (first_batch, second_batch):
        folders.arrive(batch)
        stream = read_request_stream(spark, folders.inbox)
        folders.run(
            lambda *sink_args: lookups.start_lookup_stream(
                purchases, stream, *sink_args
            )
        )
    responses = lookups.read_responses(spark, folders.dest, purchases.schema)
    assert_same_rows(
        responses, resolve_requests(purchases, first_batch.union(second_batch))
    )


def test_stream_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, folders
):
    original_conf = spark.conf.getAll
    folders.arrive(feed(spark, record(1, "a", 1)))
    stream = read_feed_stream(spark, folders.inbox)
    query = ingest.start_silver_appends(
        stream, folders.dest, folders.checkpoint, interval="100 milliseconds"
    )
    try:
        folders.arrive(feed(spark, record(2, "b", 1)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(spark.read.parquet(folders.dest), "uniqueid") == ["a", "b"]
    assert spark.conf.getAll == original_conf
