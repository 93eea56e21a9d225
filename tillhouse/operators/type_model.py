"""Purchase type classifier, used to attribute sales that have no type.

The model is naive Bayes over binned quantity, unit price, tax rate and year of birth. It is
compared with a baseline that predicts the most frequent label for each exact quantity, and the
baseline overrides it for quantities where the baseline is more accurate. Training scans the
purchases once to count distinct examples. The model is held in DataFrames, so it scales to any number
of labels, and each distinct combination of bins is scored only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    rint,
    struct,
    substring,
    trim,
    try_divide,
    upper,
    when,
    year,
)

from tillhouse.functions.amounts import is_finite
from tillhouse.functions.parsing import empty_to_null
from tillhouse.operators.skew import skew_left_join, lookup_join, materialize_if_large
from tillhouse.sources.workspace import materialize

# Labelled purchases whose ID ends in one of these are held out as the test set.
TEST_ID_ENDINGS = ("0", "1", "2")

_SMOOTHING = 0.1
# Log scores are summed as integer multiples of this unit, so that summation order cannot affect ties.
_LOG_UNIT = 1e-9
# Bin range of each scaled feature. Out-of-range values are clamped to the first or last bin, and
# missing values get an extra bin.
_BINS = {
    "quantity_bin": range(0, 41),
    "price_bin": range(-8, 57),
    "tax_bin": range(0, 31),
    "birth_bin": range(380, 411),
}


@dataclass(frozen=True)
class NaiveBayes:
    """Classifier that scores a label as its ``base`` plus a ``gain`` for each of a row's bins seen with that label.

    ``gains`` has one row per observed pair of label and cell (a feature's bin). ``stranger`` is the
    fallback: the highest base score and its label, the only label that can win with no matching cell.
    """

    gains: DataFrame
    stranger: Column

    @classmethod
    def fit(cls, examples: DataFrame) -> NaiveBayes:
        counts = (
            examples.select("label", "rows", _explode_feature_cells())
            .groupBy("label", "cell")
            .agg(F.sum("rows").alias("rows"))
        )
        # A label has at most one row per cell, and every purchase is counted once per feature.
        class_size = F.sum("rows").over(Window.partitionBy("label")) / len(_BINS)
        unseen_log_probs = (
            log(_SMOOTHING / (class_size + _SMOOTHING * (len(bins) + 1)))
            for bins in _BINS.values()
        )
        log_scores = {
            "base": sum(unseen_log_probs, log(class_size)),
            "gain": log1p(col("rows") / _SMOOTHING),
        }
        fixed_point_cols = (
            F.round(value / _LOG_UNIT).cast("long").alias(name)
            for name, value in log_scores.items()
        )
        gains = materialize(
            counts.select("label", "cell", *fixed_point_cols), "label-gains"
        )
        base, label = gains.agg(F.max(struct("base", "label"))).first()[0] or (0, None)
        return cls(
            gains,
            struct(
                lit(base).cast("long").alias("score"),
                lit(label).cast("string").alias("label"),
            ),
        )

    def likeliest(self, df: DataFrame) -> DataFrame:
        """Return the highest-scoring label, as ``likeliest``, for each distinct ``combination`` in ``df``."""
        combinations = materialize_if_large(
            df.select("combination", *_BINS).distinct(), "combinations"
        )
        scores = (
            skew_left_join(
                combinations.select("combination", _explode_feature_cells()),
                self.gains,
                "cell",
            )
            .groupBy("combination", "label")
            .agg((F.max("base") + F.sum("gain")).alias("score"))
        )
        best = greatest(F.max(struct("score", "label")), self.stranger)
        return scores.groupBy("combination").agg(best["label"].alias("likeliest"))


@dataclass(frozen=True)
class PurchaseTypeModel:
    """Classifier that predicts with ``bayes``, except for the quantities listed in ``overrides``."""

    bayes: NaiveBayes
    overrides: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> PurchaseTypeModel:
        """Train the model on purchases with a ``label`` column."""
        grouped = _with_bins(train_df).groupBy(
            "label", "stuckzahl", "combination", *_BINS
        )
        examples = materialize(grouped.agg(count("*").alias("rows")), "training-cases")
        bayes = NaiveBayes.fit(examples)
        return cls(
            bayes,
            _find_quantity_overrides(
                lookup_join(examples, bayes.likeliest(examples), "combination")
            ),
        )

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add ``predicted_type``, which is null if the training data had no labels."""
        binned = _with_bins(purchases)
        with_overrides = lookup_join(
            binned, self.overrides, "stuckzahl", "left", null_safe=True
        )
        scored = lookup_join(
            with_overrides, self.bayes.likeliest(binned), "combination"
        )
        return scored.select(
            *purchases.columns,
            coalesce("usual_label", "likeliest").alias("predicted_type"),
        )


def predict_purchase_type(purchases: DataFrame) -> DataFrame:
    """Add ``label``, ``row_role`` and ``predicted_type`` to every purchase.

    The label is the trimmed, upper-cased purchase type. The role is ``train``, ``test`` or
    ``unlabelled``, and the model is fitted on the training rows only.
    """
    role = (
        when(col("label").isNull(), "unlabelled")
        .when(substring("uniqueid", -1, 1).isin(*TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    dataset = purchases.withColumn(
        "label", empty_to_null(trim(upper("purchasetype")))
    ).withColumn("row_role", role)
    return PurchaseTypeModel.fit(dataset.filter(col("row_role") == "train")).predict(
        dataset
    )


def _explode_feature_cells() -> Column:
    """Explode into one row per feature, with a ``cell`` ID unique to the (feature, bin) pair."""
    return explode(
        array(*(col(name) * len(_BINS) + index for index, name in enumerate(_BINS)))
    ).alias("cell")


def _find_quantity_overrides(examples: DataFrame) -> DataFrame:
    """Return the quantities whose most frequent label (``usual_label``) beats naive Bayes on training accuracy."""
    num_correct = when(col("likeliest") == col("label"), col("rows")).otherwise(0)
    per_label = examples.groupBy("stuckzahl", "label").agg(
        F.sum("rows").alias("rows"), F.sum(num_correct).alias("hits")
    )
    per_quantity = per_label.groupBy("stuckzahl").agg(
        F.min(struct(-col("rows"), "label"))["label"].alias("usual_label"),
        (F.max("rows") > F.sum("hits")).alias("is_better"),
    )
    return per_quantity.filter("is_better").drop("is_better")


def _first_finite(*candidates: Column) -> Column:
    return coalesce(
        *(when(is_finite(value), value.cast("double")) for value in candidates)
    )


def _with_bins(purchases: DataFrame) -> DataFrame:
    """Add a zero-based bin index for each feature and a ``combination`` ID that encodes them all.

    The totals are derived from price, quantity and tax rate. As features they would double-count
    the same evidence, so they are only used to impute missing values.
    """
    net_amount = col("totalprice")
    quantity = _first_finite(
        col("stuckzahl").cast("double"), rint(try_divide(net_amount, "price"))
    )
    price = _first_finite(col("price"), try_divide(net_amount, "stuckzahl"))
    rate = _first_finite(
        when(col("salestax").between(0, 1), col("salestax")),
        try_divide("taxamount", net_amount),
    )
    scaled_features = {
        "quantity_bin": log2(F.abs(quantity)) * 4,
        "price_bin": log2(price) * 4,
        "tax_bin": rate * 100,
        "birth_bin": year("birthday") / 5,
    }

    def to_bin_index(value: Column, bins: range) -> Column:
        nearest_bin = rint(least(greatest(value, lit(bins[0])), lit(bins[-1]))).cast(
            "int"
        )
        return when(value.isNotNull(), nearest_bin - bins[0]).otherwise(len(bins))

    bin_indices = {name: to_bin_index(col(name), bins) for name, bins in _BINS.items()}
    combination = reduce(
        lambda acc, name: acc * (len(_BINS[name]) + 1) + col(name), _BINS, lit(0)
    )
    return (
        purchases.withColumns(scaled_features)
        .withColumns(bin_indices)
        .withColumn("combination", combination)
    )
