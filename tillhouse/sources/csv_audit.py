"""Detect source files that positional column binding would silently misread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    greatest,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.csv_text import field_count, parse_header, is_blank
from tillhouse.schema import RAW_SCHEMA
from tillhouse.sources.csv_files import list_source_files, first_line, scan_lines


def audit_csv_layouts(
    spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Compare each file's header with ``schema`` and count its records with too few or too many fields.

    ``layout`` is the first match among ``empty``, ``missing_fields``, ``shifted``,
    ``extra_fields`` and ``declared``; only the last two are safe to read by position. The files
    are scanned once, and only the counts per file and number of fields are shuffled.
    """
    lines = scan_lines(spark, path)
    line = col("line_text")
    num_fields = col("width")
    line_counts = (
        lines.groupBy(
            "source_file", when(~is_blank(line), field_count(line)).alias("width")
        )
        .agg(count("*").alias("lines"), first_line().alias("first"))
        .unionByName(list_source_files(lines, path), allowMissingColumns=True)
        .withColumn(
            "header",
            F.min(when(num_fields.isNotNull(), col("first"))).over(
                Window.partitionBy("source_file")
            ),
        )
        .withColumn(
            "header_fields", coalesce(field_count(col("header.line_text")), lit(0))
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("lines"))), lit(0))

    layout = _classify_layout(
        parse_header(col("header.line_text")), [name.lower() for name in schema.names]
    )
    return line_counts.groupBy(
        "source_file", layout.alias("layout"), "header_fields"
    ).agg(
        greatest(count_lines_where(num_fields.isNotNull()) - 1, lit(0)).alias(
            "record_count"
        ),
        count_lines_where(num_fields < col("header_fields")).alias("short_count"),
        count_lines_where(num_fields > col("header_fields")).alias("long_count"),
    )


def _classify_layout(header_names: Column, expected_names: list[str]) -> Column:
    return (
        when(header_names.isNull(), "empty")
        .when(
            size(array_except(lit(expected_names), header_names)) > 0, "missing_fields"
        )
        .when(
            F.slice(header_names, 1, len(expected_names)) != lit(expected_names),
            "shifted",
        )
        .when(size(header_names) > len(expected_names), "extra_fields")
        .otherwise("declared")
    )
