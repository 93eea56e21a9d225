"""Spelling suggestions for last names that lookups failed to find.

Two distinct names have edit distance 1 if and only if they share a *pattern*: the text remaining
around a one-character gap, together with the gap's position. Names are matched by an equi-join on
their patterns, so only true candidates are compared and none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    struct,
    upper,
    when,
)

from tillhouse.functions.text import remove_char_at
from tillhouse.functions.validation import MAX_NAME_LENGTH
from tillhouse.operators.lookups import BY_NAME, classify_requests

# A valid name plus a trailing newline and one insertion; longer names cannot be within edit distance 1.
_LONGEST_CANDIDATE = MAX_NAME_LENGTH + 2
_NO_GAP = 0


def _with_stored_patterns(names: DataFrame) -> DataFrame:
    """Explode each name into its patterns: the full name and every single-character deletion."""
    name, gap = col("name"), col("gap")
    with_gaps = names.withColumn("gap", explode(sequence(lit(_NO_GAP), length(name))))
    return with_gaps.withColumn(
        "rest", when(gap == _NO_GAP, name).otherwise(remove_char_at(name, gap))
    )


def _with_query_patterns(names: DataFrame) -> DataFrame:
    """Explode each name into the patterns of stored names one substitution, deletion or insertion away."""
    name, position = col("name"), col("at")

    def make_pattern(gap: Column, remainder: Column) -> Column:
        return struct(gap.alias("gap"), remainder.alias("rest"))

    substitution = make_pattern(position, remove_char_at(name, position))
    deletion = make_pattern(position, name)
    insertion = make_pattern(lit(_NO_GAP), remove_char_at(name, position))
    with_positions = names.withColumn("at", explode(sequence(lit(1), length(name) + 1)))
    return with_positions.select(
        *names.columns, inline(array(substitution, deletion, insertion))
    )


def suggest_last_names(purchases: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested name with no match, suggest the stored name at edit distance 1 with the most purchases.

    Names are compared in upper case. If there is no candidate, ``suggested_name`` is null.
    """
    stored_names = (
        purchases.groupBy(upper("lastname").alias("name"))
        .agg(count("*").alias("purchases"))
        .filter(length("name") <= _LONGEST_CANDIDATE)
    )
    unmatched_names = (
        classify_requests(requests)
        .filter(col("route") == BY_NAME)
        .groupBy(upper("lastname").alias("name"))
        .agg(count("*").alias("request_count"))
        # The optimizer would push an anti join below the aggregation, where frequent names are still skewed.
        .join(stored_names, "name", "left")
        .filter(col("purchases").isNull())
    )
    best_per_pattern = (
        _with_stored_patterns(stored_names)
        # Only names that differ in one character share a pattern, so map-side aggregation would not help.
        .repartition("gap", "rest")
        .groupBy("gap", "rest")
        .agg(
            F.min(struct((-col("purchases")).alias("rank"), "name", "purchases")).alias(
                "offer"
            )
        )
    )
    best_match = F.min("offer")
    return (
        _with_query_patterns(unmatched_names.select("name", "request_count"))
        # Force a sort-merge join: size estimates ignore the pattern fan-out and could trigger a broadcast.
        .join(best_per_pattern.hint("merge"), ["gap", "rest"], "left")
        # Every name has a pattern with gap 1, so keeping those rows preserves names with no candidate.
        .filter(col("offer").isNotNull() | (col("gap") == 1))
        .groupBy(col("name").alias("asked_name"), "request_count")
        .agg(
            best_match["name"].alias("suggested_name"),
            coalesce(best_match["purchases"], lit(0)).alias("purchase_count"),
        )
    )
