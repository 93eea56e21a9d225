"""Tests for the pipeline stages from CSV export to serving table, individually and end to end."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    HEADER,
    measure_bytes_read,
    csv_line,
    feed,
    record,
    rows,
    values,
    write_file,
)
from tillhouse.plans import refresh
from tillhouse.plans.deliveries import upsert_silver
from tillhouse.plans.refresh import LayerFolders, StageFailed, run_pipeline
from tillhouse.session import session_settings
from tillhouse.sources.catalog import create_scratch_store
from tillhouse.sources.layers import read_layer

ALL_LAYERS = ("bronze", "silver", "gold")


class PipelineHarness:
    """Test harness that manages a CSV export, the layer directories and a serving table."""

    def __init__(self, spark, root):
        self.spark = spark
        self.export = root / "sent/export.csv"
        self.folders = LayerFolders.under(str(root / "layers"))
        self.store = create_scratch_store(spark)

    def deliver(self, *lines):
        write_file(self.export, HEADER + ",Telephone", *lines)

    def refresh(self, **options):
        return run_pipeline(
            self.spark, str(self.export.parent), self.folders, self.store, **options
        )

    def ids(self):
        layer_dfs = (
            read_layer(self.spark, path)
            for path in (self.folders.silver, self.folders.gold)
        )
        return [values(df, "uniqueid") for df in (*layer_dfs, self.store.read())]


@pytest.fixture
def site(spark, tmp_path):
    harness = PipelineHarness(spark, tmp_path)
    harness.deliver(csv_line("old"))
    harness.refresh()
    return harness


def test_refresh_overwrites_all_layers_and_reports_metrics(site):
    site.deliver(
        csv_line("a"),
        csv_line("b", addresszipcity="Aue", price=""),
        csv_line("c", totalamount="n/a"),
    )
    report = site.refresh()
    assert site.ids() == [["a", "b", "c"], ["a", "b"], ["a", "b"]]
    assert rows(site.store.read("sales_by_city")) == [(None, 12.5), ("Aue", 12.5)]
    bronze_metrics = report.cleaning.bronze
    silver_metrics = report.cleaning.silver
    assert (
        bronze_metrics.row_count,
        len(bronze_metrics.null_counts),
        silver_metrics.row_count,
        len(silver_metrics.null_counts),
    ) == (3, 12, 3, 14)
    assert {
        name for name, null_count in bronze_metrics.null_counts.items() if null_count
    } == {"price"}
    assert {
        name for name, null_count in silver_metrics.null_counts.items() if null_count
    } == {"price", "totalamount", "city"}


def test_completed_layers_are_reused_until_invalidated(spark, site):
    assert site.refresh().rebuilt == ()
    assert site.refresh(rebuild=True).rebuilt == ALL_LAYERS
    assert site.refresh(bind="name").rebuilt == ALL_LAYERS
    upsert_silver(feed(spark, record(1, "later", 1)), site.folders.silver)
    assert site.refresh(bind="name").rebuilt == ("silver", "gold")
    assert site.ids() == [["old"]] * 3


@pytest.mark.parametrize("mark", ["", "\ufeff"], ids=["plain", "marked"])
def test_large_export_is_scanned_once_each_for_ingestion_validation_and_cleaning(
    spark, tmp_path, mark
):
    harness = PipelineHarness(spark, tmp_path)
    # Pad the export with an extra field so that bytes read from downstream layers are negligible.
    write_file(
        harness.export,
        mark + HEADER,
        *(f"{csv_line(f'p{i}')},{'x' * 10_000}" for i in range(500)),
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        assert (
            round(
                measure_bytes_read(spark, harness.refresh)
                / harness.export.stat().st_size
            )
            == 3
        )


def test_refresh_fails_when_export_is_missing(spark, site, tmp_path):
    with pytest.raises(StageFailed):
        run_pipeline(spark, str(tmp_path / "absent"), site.folders, site.store)
    assert site.ids() == [["old"]] * 3


@pytest.mark.parametrize(
    ("step", "stage", "left_to_build"),
    [
        ("land_raw", "bronze", ALL_LAYERS),
        ("publish", "serving", ()),
    ],
)
def test_refresh_resumes_from_failed_stage(
    site, monkeypatch, step, stage, left_to_build
):
    def simulate_failure(*args, **kwargs):
        raise OSError("the cluster went away")

    site.deliver(csv_line("a"), csv_line("b"))
    with monkeypatch.context() as patch, pytest.raises(StageFailed) as exc_info:
        patch.setattr(refresh, step, simulate_failure)
        site.refresh()
    assert exc_info.value.stage == stage
    assert site.refresh().rebuilt == left_to_build
    assert site.ids() == [["a", "b"]] * 3
    assert rows(site.store.read("sales_by_type")) == [("Online", 25.0)]


def test_refresh_repairs_partially_loaded_serving_table(site, monkeypatch):
    reload_table = site.store.reload_table

    def fail_after_partial_load(df):
        reload_table(df.filter("uniqueid = 'a'"))
        raise OSError("the cluster went away")

    site.deliver(csv_line("a"), csv_line("b"))
    with monkeypatch.context() as patch, pytest.raises(StageFailed):
        patch.setattr(site.store, "reload_table", fail_after_partial_load)
        site.refresh()
    site.refresh()
    assert site.ids() == [["a", "b"]] * 3


def test_header_only_export_succeeds_and_empties_layers(site):
    site.deliver()
    assert site.refresh().cleaning.silver.row_count == 0
    assert site.ids() == [[], [], []]
