"""Reports on the data that cleaning drops from an export, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.amounts import finite_sum
from tillhouse.functions.parsing import empty_to_null, extract_city, parse_amount
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.cleaning import (
    PARSERS,
    DEDUPE_ORDER_FIELDS,
    ascending_nulls_last,
    is_complete,
    is_positive,
    nullify_empty_fields,
    project_declared,
)
from tillhouse.operators.skew import find_hot_keys, null_safe_isin, lookup_join
from tillhouse.schema import DECLARED_FIELDS, VALUE_FIELDS


def find_dropped_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row that does not reach gold, unparsed, with the first ``reason`` that applies.

    The reasons are ``missing_id``, ``missing_name``, ``duplicate``, ``missing_amount``,
    ``unreadable_amount`` and ``not_positive``. These rows and the gold rows add up to the input.
    """
    raw = project_declared(raw)
    incomplete = nullify_empty_fields(raw.filter(~is_complete())).withColumn(
        "reason", when(col("uniqueid").isNull(), "missing_id").otherwise("missing_name")
    )
    complete = nullify_empty_fields(raw.filter(is_complete())).withColumns(
        {f"typed_{name}": parse(col(name)) for name, parse in PARSERS.items()}
    )
    typed_order = [
        f"typed_{name}" if name in PARSERS else name for name in DEDUPE_ORDER_FIELDS
    ]
    text_order = [name for name in VALUE_FIELDS if name in PARSERS]
    reason = (
        when(~col("survives"), "duplicate")
        .when(col("totalamount").isNull(), "missing_amount")
        .when(col("typed_totalamount").isNull(), "unreadable_amount")
        .when(~is_positive("typed_totalamount"), "not_positive")
    )
    classified = _flag_first_per_id(
        complete, ascending_nulls_last(typed_order + text_order)
    ).select(*DECLARED_FIELDS, reason.alias("reason"))
    return classified.filter(col("reason").isNotNull()).unionByName(incomplete)


def _flag_first_per_id(records: DataFrame, order_by: list[Column]) -> DataFrame:
    """Add a ``survives`` flag that is true for the first row of each ID, without dropping any rows.

    Hot IDs are salted to avoid skew: rows are ranked within each salt bucket, and then the top rows
    of the buckets are ranked against each other.
    """

    def is_first_row(*partition_cols: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            == 1
        )

    hot_keys = find_hot_keys(records, "uniqueid")
    if not hot_keys:
        return records.withColumn("survives", is_first_row("uniqueid"))
    is_hot = null_safe_isin(col("uniqueid"), hot_keys)
    salt = pmod(
        xxhash64(spark_partition_id(), *DECLARED_FIELDS), lit(max(hot_keys.values()))
    )
    salted = (
        records.filter(is_hot)
        .withColumn("heat", salt)
        .withColumn("survives", is_first_row("uniqueid", "heat"))
    )
    # Known duplicates keep their salt so they stay distributed in the second window, where their rank is ignored.
    reranked = salted.withColumn(
        "heat", when(~col("survives"), col("heat"))
    ).withColumn("survives", col("survives") & is_first_row("uniqueid", "heat"))
    return (
        records.filter(~is_hot)
        .withColumn("survives", is_first_row("uniqueid"))
        .unionByName(reranked.drop("heat"))
    )


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Return row counts and amount totals for bronze, complete, silver and gold in one scan of four columns."""
    amount = col("amount")
    min_amount = col("lowest")
    # Incomplete records are grouped under a null ID, so they count towards bronze only.
    per_id = (
        raw.select(
            when(is_complete(), col("uniqueid")).alias("uniqueid"),
            parse_amount(col("totalamount")).alias("amount"),
        )
        .groupBy("uniqueid")
        .agg(
            F.count("*").alias("copies"),
            finite_sum(amount).alias("amount"),
            F.min(amount).alias("lowest"),
        )
    )
    has_id = col("uniqueid").isNotNull()
    stages = {
        "bronze": (lit(True), col("copies"), amount),
        "complete": (has_id, col("copies"), amount),
        "silver": (has_id, lit(1), min_amount),
        "gold": (has_id & is_positive("lowest"), lit(1), min_amount),
    }
    report_rows, previous_count = [], None
    for stage, (in_stage, row_count, stage_amount) in stages.items():
        count = coalesce(F.sum(when(in_stage, row_count)), lit(0))
        report_rows.append(
            struct(
                lit(stage).alias("stage"),
                count.alias("row_count"),
                ((count if previous_count is None else previous_count) - count).alias(
                    "rows_lost"
                ),
                finite_sum(when(in_stage, stage_amount)).alias("amount"),
            )
        )
        previous_count = count
    return per_id.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def parse_failure_report(raw: DataFrame) -> DataFrame:
    """Return missing, failed and parsed counts per parsed field, with the most frequent unparseable value."""
    parsers = {
        **PARSERS,
        "addresszipcity": lambda text: empty_to_null(extract_city(text)),
    }
    # Map missing values to '' and parseable values to null; keep unparseable values unchanged.
    outcomes = raw.select(
        *(
            when(parse(col(name)).isNull(), coalesce(name, lit(""))).alias(name)
            for name, parse in parsers.items()
        )
    )
    value_counts = (
        outcomes.unpivot([], list(parsers), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("rows"))
    )
    # Placeholder rows with no count keep every field in the report when the export is empty.
    placeholder_rows = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(parsers))).alias("column_name")
    )
    text, row_count = col("text"), col("rows")
    top_failure = F.min(
        when(text != "", struct((-row_count).alias("rank"), text, row_count))
    )

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_count)), lit(0))

    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_where(text == "").alias("missing_count"),
            count_where(text != "").alias("failed_count"),
            count_where(text.isNull()).alias("parsed_count"),
            top_failure["text"].alias("top_failure"),
            coalesce(top_failure["rows"], lit(0)).alias("top_failure_count"),
        )
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return duplicate IDs and the fields whose raw values differ between their rows."""
    records = nullify_empty_fields(project_declared(raw).filter(col("uniqueid") != ""))
    # Duplicates are rare, so find them by key first to avoid comparing the values of every other row.
    duplicate_ids = (
        records.groupBy("uniqueid").count().filter(col("count") > 1).select("uniqueid")
    )
    versions = (
        lookup_join(records, duplicate_ids, "uniqueid", "left_semi")
        .groupBy(*DECLARED_FIELDS)
        .count()
    )

    def has_conflict(name: str) -> Column:
        text = coalesce(name, lit(""))
        return F.min(text) != F.max(text)

    return versions.groupBy("uniqueid").agg(
        F.sum("count").alias("copy_count"),
        F.count("*").alias("version_count"),
        concat_matching_names(
            {name: has_conflict(name) for name in VALUE_FIELDS}
        ).alias("conflict_columns"),
    )
