"""Full refresh pipeline: CSV export to bronze, silver, gold, the serving table and its views.

Each completed layer gets a lineage marker with the export's fingerprint and the build settings,
so a rerun resumes at the first layer without a matching marker.
Overwriting a layer removes its marker, so a partially written layer is never treated as complete.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from tillhouse.operators.quality import MIN_RETENTION_PERCENT
from tillhouse.plans.stages import CleaningReport, build_gold, build_silver, publish
from tillhouse.schema import EXPORT_SCHEMA
from tillhouse.sources.csv_files import Binding, land_raw, scan_csv
from tillhouse.sources.files import StoragePath, require_disjoint_paths
from tillhouse.sources.serving import ServingStore

log = logging.getLogger(__name__)

_LINEAGE_MARKER = "_BUILT_FROM"


@dataclass(frozen=True)
class LayerFolders:
    """Storage paths of the bronze, silver and gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> LayerFolders:
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


@dataclass(frozen=True)
class RefreshReport:
    """Names of the rebuilt layers, plus cleaning metrics if silver was rebuilt."""

    rebuilt: tuple[str, ...]
    cleaning: CleaningReport | None


class StageFailed(Exception):
    """Raised when a stage fails, aborting downstream stages. ``__cause__`` holds the original error."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def run_pipeline(
    spark: SparkSession,
    src: str,
    folders: LayerFolders,
    store: ServingStore,
    min_percent: float = MIN_RETENTION_PERCENT,
    *,
    bind: Binding = "position",
    multiline: bool = False,
    extra_fields: Sequence[str] = (),
    rebuild: bool = False,
) -> RefreshReport:
    """Refresh every layer from the CSV file or directory ``src``, raising ``StageFailed`` on error.

    To resume an interrupted run, call it again with the same arguments.
    ``rebuild`` ignores the lineage markers, for example after the cleaning rules have changed.
    ``extra_fields`` lists undeclared columns to keep, such as those that were added to the layers.
    """
    read_options = {"bind": bind, "multiline": multiline}
    cleaning_options = {
        "min_percent": float(min_percent),
        "extra_fields": list(extra_fields),
    }
    stages = {
        "bronze": (
            folders.bronze,
            lambda: land_raw(spark, src, folders.bronze, multiline=multiline),
        ),
        "silver": (
            folders.silver,
            lambda: build_silver(
                spark,
                folders.bronze,
                folders.silver,
                **cleaning_options,
                **read_options,
            ),
        ),
        "gold": (folders.gold, lambda: build_gold(spark, folders.silver, folders.gold)),
    }
    with _wrap_stage_errors("source"):
        for folder, _ in stages.values():
            require_disjoint_paths(spark, src, folder)
        lineage = json.dumps(
            {
                "export": _fingerprint(spark, src),
                **cleaning_options,
                "reader": read_options,
            }
        )

    results = {}
    for name, (folder, build) in stages.items():
        with _wrap_stage_errors(name):
            if (
                not (rebuild or results)
                and read_lineage_marker(spark, folder) == lineage
            ):
                log.info("%s is up to date", name)
                continue
            results[name] = build()
            write_lineage_marker(spark, folder, lineage)
    with _wrap_stage_errors("serving"):
        publish(spark, folders.gold, store)
    return RefreshReport(tuple(results), results.get("silver"))


def read_bronze_export(spark: SparkSession, folders: LayerFolders) -> DataFrame:
    """Read the bronze records, including contact details, with the CSV options used at ingestion."""
    return scan_csv(
        spark,
        folders.bronze,
        EXPORT_SCHEMA,
        **get_bronze_read_options(spark, folders.bronze),
    ).drop("source_file")


def read_lineage_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the contents of the layer's lineage marker, or ``None`` if it has none."""
    marker = StoragePath(spark, f"{folder}/{_LINEAGE_MARKER}")
    return marker.read_text() if marker.exists() else None


def write_lineage_marker(spark: SparkSession, folder: str, stamp: str | None) -> None:
    """Write ``stamp`` to a completed layer's lineage marker. No-op if ``stamp`` is ``None``."""
    if stamp is not None:
        StoragePath(spark, f"{folder}/{_LINEAGE_MARKER}").write_text(stamp)


def get_bronze_read_options(spark: SparkSession, bronze: str) -> dict[str, str | bool]:
    """Return the ``scan_csv`` options from the bronze lineage marker, or an empty dict if there is no marker."""
    lineage = read_lineage_marker(spark, bronze)
    return json.loads(lineage)["reader"] if lineage else {}


@contextmanager
def _wrap_stage_errors(stage: str) -> Iterator[None]:
    log.info("stage %s", stage)
    try:
        yield
    except Exception as error:
        raise StageFailed(stage, error) from error


def _fingerprint(spark: SparkSession, src: str) -> str:
    """Hash the paths, sizes and modification times of the source files without reading their contents."""
    files = spark.read.load(src, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"files={count} digest={digest}"
