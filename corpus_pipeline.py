"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py [--sequences] FOLDER OUT

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` holds
the ``documents`` and ``labels`` tables used to train the classifiers. All stages but the last return documents.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tillhouse.llm import mixing, near_duplicates, packing, quality, queries, toxicity
from tillhouse.llm.frames import nest_row, unnest_row
from tillhouse.session import build_session
from tillhouse.sources.files import StoragePath
from tillhouse.sources.workspace import intermediate_tables, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.QualityModel.fit(queries.QUALITY_LABEL.examples(spark, sf_dir))
    return quality.filter_by_quality(docs, model, queries.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity tagger rejects."""
    model = toxicity.ToxicityModel.fit(queries.TOXIC_LABEL.examples(spark, sf_dir))
    return toxicity.drop_toxic(docs, model, queries.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger-than-average sources with square-root temperature sampling, then interleave all sources.

    No document is repeated, since that would undo the deduplication. Rows are returned in training order.
    """
    quotas = mixing.compute_temperature_quotas(
        mixing.compute_source_sizes(docs), anchor=avg("size"), max_epochs=1
    )
    total_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    nested_df = nest_row(docs).select("row", "row.doc_id", "row.source")
    mixture = mixing.mix_sources(nested_df, quotas, slots=total_slots, max_epochs=1)
    return unnest_row(mixture.orderBy("position"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing.pack_documents(docs, queries.word_encoder(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    return _apply(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``sequence_id`` and unpadded token ``ids`` of each sequence in the layout that ``run`` produces."""
    docs = _apply(spark, sf_dir, STAGES[:-1])
    packed_df = packing.pack_documents(
        docs, queries.word_encoder(), queries.SEQUENCE_TOKENS, keep_ids=True
    )
    return packing.assemble_sequences(packed_df)


def _apply(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("out", help="a new folder for the result")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write token IDs instead of the places of the pieces",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    if StoragePath(spark, args.out).exists():
        parser.error(f"{args.out} exists already")
    job = training_sequences if args.sequences else run
    with intermediate_tables(spark):
        job(spark, args.folder).write.parquet(args.out)


if __name__ == "__main__":
    main()
