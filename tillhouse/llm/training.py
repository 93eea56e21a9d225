"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillhouse.llm.frames import select_id_and_text
from tillhouse.llm.tasks import slice_text_batches


@dataclass(frozen=True)
class TrainingExamples:
    """Untruncated texts and their binary labels (0 or 1), in random order."""

    texts: pa.Array
    labels: np.ndarray

    def slices(self) -> list[pa.Array]:
        return [
            batch["text"]
            for batch in slice_text_batches([pa.record_batch({"text": self.texts})])
        ]

    def prior_log_odds(self, usual_share: float) -> float:
        """Return the log odds of label 1, smoothed by one pseudo-example with positive rate ``usual_share``."""
        return float(
            np.log(
                (self.labels.sum() + usual_share)
                / ((1 - self.labels).sum() + 1 - usual_share)
            )
        )

    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 4_000,
    max_bytes: int = 10_000_000,
) -> TrainingExamples:
    """Sample up to ``max_documents`` untruncated texts, totalling at most ``max_bytes``, for each label.

    ``labels`` has the columns ``doc_id`` and ``label``. Labels other than 0 or 1 and documents with conflicting
    labels are ignored. Texts are deduplicated within each label. Sampling orders by a hash of the ID, so it is
    deterministic. The corpus is scanned once, and only the sampled texts are shuffled.
    """
    label = col("label").try_cast("double")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    id_hash = xxhash64("doc_id")
    negatives, positives = (
        consistent_labels.filter(col("label") == value)
        .orderBy(id_hash)
        .limit(max_documents)
        for value in (0, 1)
    )
    size_bytes = octet_length("text")
    texts = (
        select_id_and_text(docs)
        .join(broadcast(negatives.union(positives)), "doc_id")
        .filter(size_bytes <= max_bytes)
        .groupBy("label", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(
            "bytes",
            F.sum(size_bytes).over(Window.partitionBy("label").orderBy(id_hash)),
        )
        .filter(col("bytes") <= max_bytes)
        .select("text", "label", xxhash64("text", "label").alias("order"))
    )
    sample = texts.toArrow().sort_by("order")
    return TrainingExamples(sample["text"].combine_chunks(), sample["label"].to_numpy())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
