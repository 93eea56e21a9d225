"""Corpus operators configured with production parameters, each a function of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels`` and ``embeddings`` tables as ``<name>.parquet`` and is never modified.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from tillhouse.llm import (
    licenses,
    mixing,
    near_duplicates,
    packing,
    search,
    sharding,
    token_files,
)
from tillhouse.llm.quality import QualityModel, score_quality
from tillhouse.llm.tokens import Encoder, tokenizer_path
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity
from tillhouse.llm.training import TrainingExamples, sample_examples
from tillhouse.sources.tables import read_table
from tillhouse.sources.workspace import new_temp_path

SEQUENCE_TOKENS = 2048
SHARDS = 16
# Scores at or above this threshold predict label 1 (high quality or toxic, depending on the model).
THRESHOLD = 0.3


class LabelConfig(NamedTuple):
    """A label column in ``labels`` and the fold of document IDs held out from training."""

    column: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def examples(self, spark: SparkSession, data_dir: str) -> TrainingExamples:
        labels = read_table(spark, data_dir, "labels").filter(~self.is_held_out())
        return sample_examples(
            read_documents(spark, data_dir),
            labels.select("doc_id", col(self.column).alias("label")),
        )

    def report(self, scores: DataFrame) -> DataFrame:
        predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
        return scores.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted,
            *scores.columns[2:],
        )


QUALITY_LABEL = LabelConfig("quality", folds=5, held_out_fold=0)
TOXIC_LABEL = LabelConfig("toxic", folds=4, held_out_fold=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def word_encoder() -> Encoder:
    """Return the encoder used for sequence packing. ID 0 is the end-of-document token."""
    return Encoder(tokenizer_path("word_bpe_49k.json"), end_id=0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and classify how restrictive they are."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training order that covers every document, weighting sources by the square root of their size."""
    docs = read_documents(spark, data_dir).select("doc_id", "source")
    return mixing.mix_sources(
        docs,
        mixing.compute_temperature_quotas(
            mixing.compute_source_sizes(docs), anchor=F.max("size")
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return packing.pack_documents(
        read_documents(spark, data_dir), word_encoder(), SEQUENCE_TOKENS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by fixed-point inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding")).alias("vector")
    )
    return search.search_top_k(
        search.build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 25% of the labels for evaluation."""
    model = ToxicityModel.fit(TOXIC_LABEL.examples(spark, data_dir))
    return TOXIC_LABEL.report(score_toxicity(read_documents(spark, data_dir), model))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents with byte-level BPE, write packed shards to shared storage and return their index."""
    encoder = Encoder(
        tokenizer_path("byte_bpe_50k.json"), end_id=50256, literal_specials=True
    )
    output_dir = new_temp_path(spark, "token-shards")
    index = token_files.write_token_files(
        read_documents(spark, data_dir), encoder, output_dir, capacity=SEQUENCE_TOKENS
    )
    return index.withColumn("folder", lit(output_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and highest-weighted passage, holding out 20% of the labels for evaluation."""
    model = QualityModel.fit(QUALITY_LABEL.examples(spark, data_dir))
    return QUALITY_LABEL.report(score_quality(read_documents(spark, data_dir), model))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into 16 shards with equal row counts and return the manifest."""
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    return sharding.shuffle_into_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 3-word shingles and an 85% similarity threshold."""
    similarity = near_duplicates.SimilarityConfig(words=3, percent=85)
    return near_duplicates.group_near_duplicates(
        read_documents(spark, data_dir), similarity
    ).drop("n_rows")
