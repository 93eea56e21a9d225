"""Tests for the quality and toxicity models: numerical correctness and accuracy on unseen texts.

The toxic and low-quality texts are synthetic.
"""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.builders import rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, records
from tillhouse.llm import quality, queries, toxicity
from tillhouse.llm.chain import forward_backward
from tillhouse.llm.quality import QualityModel, score_quality
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity
from tillhouse.llm.training import TrainingExamples, sample_examples

TOXIC_WORDS = ("grobnik", "snarfle", "yuckwit", "blörgface", "blörgbrain", "blörgnose")


def insulting(seed: int) -> str:
    words = generate_text(seed, 80).split()
    rng = random.Random(seed)
    for index in rng.sample(range(80), 3):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def generate_low_quality_text(seed: int, num_words: int = 64) -> str:
    return " ".join(
        f"{word.upper()}!!" for word in generate_text(seed, num_words).split()
    )


def generate_mixed_quality_text(seed: int) -> str:
    return f"{generate_text(seed, 64 * (seed % 4))} {generate_low_quality_text(seed)} {generate_text(seed + 1, 64 * (3 - seed % 4))}"


def examples(positives: list[str], negatives: list[str]) -> TrainingExamples:
    labelled = [(text, 1.0) for text in positives] + [(text, 0.0) for text in negatives]
    random.Random(0).shuffle(labelled)
    return TrainingExamples(
        pa.array([text for text, _ in labelled], pa.string()),
        np.array([label for _, label in labelled]),
    )


@pytest.fixture(scope="module")
def tagger() -> ToxicityModel:
    near_duplicates = [f"{insulting(0)} {i}" for i in range(30)]
    return ToxicityModel.fit(
        examples(
            [*map(insulting, range(40)), *near_duplicates],
            [generate_text(n, 80) for n in range(100, 500)],
        )
    )


@pytest.fixture(scope="module")
def grader() -> QualityModel:
    good_texts = [generate_text(seed, 256) for seed in range(100)]
    bad_texts = [generate_mixed_quality_text(seed) for seed in range(100, 160)]
    return QualityModel.fit(examples(good_texts, bad_texts), steps=200)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-8, 8), st.booleans()), min_size=1, max_size=8),
    st.floats(-5, 5),
)
def test_forward_backward_marginals_match_brute_force(tokens, transition_weight):
    emissions, has_previous = map(np.array, zip(*tokens))
    has_previous[0] = False
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=len(tokens))))
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    potentials = np.exp(
        tag_sequences @ emissions + transition_weight * tagged_pairs.sum(axis=1)
    )
    marginals = forward_backward(emissions, has_previous, transition_weight)
    assert marginals.tagged == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert marginals.continued == pytest.approx(
        potentials @ tagged_pairs / potentials.sum()
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in quality.initialize_weights(5, 0, rng).items()
    }
    features = rng.normal(size=(8, 5))
    bag_offsets = np.array([0, 1, 4, 8])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = quality.AttentionPass(
            weights | {name: weights[name] + delta}, features, bag_offsets
        ).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in (
        quality.AttentionPass(weights, features, bag_offsets).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_spans_locate_toxic_words_by_code_point_offset(spark, tagger):
    texts = [
        *map(insulting, range(1000, 1010)),
        f"😀 {generate_text(1, 30_000)} „GROBNIK“ and blörgfaces, snarfle yuckwit",
    ]
    scored = records(
        score_toxicity(make_documents_df(spark, enumerate(texts)), tagger).orderBy(
            "doc_id"
        )
    )
    spans = [
        [text[span["start"] : span["end"]] for span in row["spans"]]
        for text, row in zip(texts, scored)
    ]
    assert all(row["score"] > 0.8 for row in scored)
    assert spans.pop() == ["GROBNIK", "blörgfaces, snarfle yuckwit"]
    for text, doc_spans in zip(texts, spans):
        assert " ".join(doc_spans).split() == [
            word for word in text.split() if word in TOXIC_WORDS
        ]


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(tagger):
    scores, spans = tagger.judge(
        pa.array([generate_text(0, 80), generate_text(2000, 30_000)])
    )
    assert scores.max() < 0.1 and spans.to_pylist() == [[], []]


def test_crf_learns_multi_word_spans_from_token_labels():
    toxic_texts = [
        f"{generate_text(seed, 20)} snarfle off {generate_text(seed, 20)}"
        for seed in range(60)
    ]
    labelled = examples(toxic_texts, [f"{generate_text(7, 40)} off we go"] * 60)
    tokens = toxicity.split_tokens(labelled.texts)
    is_toxic = np.array(tokens.vocabulary.take(tokens.ids)) == "snarfle"
    model = ToxicityModel.fit(labelled, is_toxic | np.roll(is_toxic, 1))
    _, spans = model.judge(pa.array(["snarfle off now", "set off now"]))
    assert [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in spans.to_pylist()
    ] == [[(0, 11)], []]


def test_attention_finds_low_quality_passage_in_unseen_documents(spark, grader):
    texts = {n: generate_mixed_quality_text(n) for n in range(1000, 1012)} | {
        n: generate_text(n, 300) for n in range(2000, 2012)
    }
    for row in records(score_quality(make_documents_df(spark, texts.items()), grader)):
        assert (row["score"] > 0.5) == (row["doc_id"] >= 2000)
        assert row["doc_id"] >= 2000 or (row["n_passages"], row["top_passage"]) == (
            4,
            row["doc_id"] % 4,
        )


@pytest.mark.parametrize("trained", [True, False], ids=["trained", "without-examples"])
def test_edge_case_row_scores_depend_only_on_text(spark, tagger, grader, trained):
    for score_fn, model in ((score_toxicity, tagger), (score_quality, grader)):
        model = model if trained else type(model).fit(examples([], []))
        expected = Counter(
            (doc_id, round(model.judge(pa.array([text or ""]))[0][0], 9))
            for doc_id, text in EDGE_CASE_ROWS
        )
        actual = rows(
            score_fn(make_documents_df(spark, EDGE_CASE_ROWS).coalesce(1), model),
            "doc_id",
            "score",
        )
        assert (
            Counter((doc_id, round(score, 9)) for doc_id, score in actual) == expected
        )
        assert (
            all(0 <= score <= 1 for _, score in actual)
            and score_fn(make_documents_df(spark, []), model).isEmpty()
        )


def test_filters_keep_accepted_rows_unchanged(spark, tagger, grader):
    docs = make_documents_df(
        spark,
        enumerate(
            [generate_text(3000, 80), insulting(3001), generate_low_quality_text(3002)]
        ),
    )
    assert rows(toxicity.drop_toxic(docs, tagger, 0.3)) == rows(
        docs.filter("doc_id != 1")
    )
    assert rows(quality.filter_by_quality(docs, grader, 0.3)) == rows(
        docs.filter("doc_id != 2")
    )


def test_sampling_returns_untruncated_texts_with_unambiguous_labels_within_limits(
    spark,
):
    docs = make_documents_df(
        spark,
        enumerate(
            [*(f"text {n:05}" for n in range(100)), None, "x" * 999, "text 00099"]
        ),
    )
    edge_case_labels = [
        (99, 0),
        (102, 0),
        (100, 0),
        (100, 0),
        (101, 0),
        (98, 0),
        (98, 1),
        (97, None),
        (96, 2),
        (None, 0),
        (555, 0),
    ]
    labels = table(
        spark,
        "doc_id long, label int",
        [*((n, 1) for n in range(90)), *edge_case_labels],
    )
    for limits, expected_positives in (
        ({"max_documents": 20, "max_bytes": 900}, 20),
        ({"max_bytes": 55}, 5),
    ):
        sample = sample_examples(docs, labels, **limits)
        assert sample.labels.sum() == expected_positives
        assert sorted(sample.texts.filter(sample.labels == 0).to_pylist()) == [
            "",
            "text 00099",
        ]


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (queries.quality_scores, queries.QUALITY_LABEL),
        (queries.toxicity_scores, queries.TOXIC_LABEL),
    ],
    ids=["quality", "toxic"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label
):
    scored = rows(query(spark, sample_dir), "doc_id", "held_out", "predicted", "score")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % label.folds == label.held_out_fold)
        for doc_id, held_out, *_ in scored
    )
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    true_labels = dict(rows(labels, "doc_id", label.column))
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predicted == value
                    for doc_id, held_out, predicted, _ in scored
                    if held_out and true_labels.get(doc_id) == value
                ]
            )
            >= 0.9
        )

    flipped_label = when(label.is_held_out(), 1 - col(label.column)).otherwise(
        col(label.column)
    )
    labels.withColumn(label.column, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = queries.read_documents(spark, sample_dir).select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rescored = rows(query(spark, str(tmp_path)), "doc_id", "score")
    assert [row[1] for row in rescored] == pytest.approx([row[3] for row in scored])
