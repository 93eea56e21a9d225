"""A quality classifier by attention-based multiple-instance learning.

A document is a bag of passages, of which only the bag has a label. Every passage is encoded, a gated
attention network weighs the passages against each other, and the weighted mean of their encodings is
scored. See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.tasks import filter_by_text, map_texts, broadcast_model
from tillhouse.llm.training import TrainingExamples, sigmoid
from tillhouse.llm.words import (
    lengths_to_offsets,
    hash_words,
    splitmix64,
    offsets_to_segment_ids,
    offsets_to_positions,
    split_words,
    to_utf8_bytes,
)

PASSAGE_WORDS = 64

# A passage is described by histograms over its words, with so many bins each.
_LENGTH_BINS = 16
_CASE_BINS = 4
_EDGE_BINS = 35
_WORD_BINS = 32
# The bins for how many words ago the same two words last occurred in the document; the first is for never.
_REPEAT_DISTANCES = (1, 2, 8, 64)
_ENCODING_SIZE, _ATTENTION_SIZE = 24, 12
_WEIGHT_DECAY = 1e-3

_SCORE_SCHEMA = pa.schema(
    {
        "score": pa.float64(),
        "n_passages": pa.int64(),
        "top_passage": pa.int64(),
        "top_attention": pa.float64(),
    }
)

Weights = dict[str, np.ndarray]


def describe_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the bounds of each text among the passages.

    A text is cut evenly into the fewest passages of at most ``PASSAGE_WORDS`` words, and has at least one.
    The features are shares of a passage's words, and last its length as a share of the longest possible.
    """
    words = split_words(texts)
    owners = offsets_to_segment_ids(words.bounds)
    places = offsets_to_positions(words.bounds)
    lengths = np.diff(words.bounds)
    counts = np.maximum(1, -(-lengths // PASSAGE_WORDS))
    bags = lengths_to_offsets(counts)
    passages = bags[owners] + places * counts[owners] // lengths[owners]

    content, bounds = to_utf8_bytes(words.vocabulary)
    hashes = hash_words(pc.utf8_lower(words.vocabulary))[0]
    cases = [
        np.asarray(test(words.vocabulary))
        for test in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    traits = [
        (
            np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _LENGTH_BINS) - 1,
            _LENGTH_BINS,
        ),
        (np.select(cases, [1, 2, 3]), _CASE_BINS),
        (_classify_boundary_chars(content[bounds[:-1]]), _EDGE_BINS),
        (_classify_boundary_chars(content[bounds[1:] - 1]), _EDGE_BINS),
        ((hashes % np.uint64(_WORD_BINS)).astype(np.int64), _WORD_BINS),
    ]
    repeats = np.searchsorted(
        _REPEAT_DISTANCES, _repeat_distances(hashes[words.ids], owners), side="right"
    )

    def histogram(values: np.ndarray, bins: int) -> np.ndarray:
        return np.bincount(passages * bins + values, minlength=bags[-1] * bins).reshape(
            -1, bins
        )

    histograms = [histogram(trait[words.ids], bins) for trait, bins in traits]
    histograms.append(histogram(repeats, len(_REPEAT_DISTANCES) + 1))
    histograms.append(histogram((words.ids == np.roll(words.ids, 1)) & (places > 0), 2))
    sizes = histograms[0].sum(axis=1, keepdims=True)
    return (
        np.hstack(
            [np.hstack(histograms) / np.maximum(sizes, 1), sizes / PASSAGE_WORDS]
        ),
        bags,
    )


def _classify_boundary_chars(edges: np.ndarray) -> np.ndarray:
    """0 for a letter, 1 for a digit, 2 for a control character, and its own number for each ASCII sign."""
    kinds = np.zeros(256, np.int64)
    kinds[ord("0") : ord("9") + 1], kinds[: ord(" ")] = 1, 2
    signs = [byte for byte in range(ord("!"), ord("~") + 1) if not chr(byte).isalnum()]
    kinds[signs] = np.arange(3, _EDGE_BINS)
    return kinds[edges]


def _repeat_distances(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each word, how far back it last followed the same word in its text; 0 if it never did."""
    before = np.where(
        np.diff(owners, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
    )
    # Sorting the pair's hash with the place in its low bits brings the occurrences of a pair together, in order.
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    pairs = (
        splitmix64(splitmix64(before + owners.astype(np.uint64)) + hashes) & ~low_bits
    )
    ordered = np.sort(pairs | np.arange(len(hashes), dtype=np.uint64))
    places = (ordered & low_bits).view(np.int64)
    again = np.flatnonzero((ordered[1:] ^ ordered[:-1]) <= low_bits)
    distances = np.zeros(len(hashes), np.int64)
    distances[places[again + 1]] = places[again + 1] - places[again]
    return distances


class AttentionPass:
    """The network applied to some bags, with what is needed to differentiate it."""

    def __init__(
        self, weights: Weights, features: np.ndarray, bags: np.ndarray
    ) -> None:
        self._weights = weights
        self._features = features
        self._owners = offsets_to_segment_ids(bags)
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._signal = np.tanh(self._encoded @ weights["signal"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        # Signal and gate are bounded, so this cannot overflow.
        relevance = np.exp((self._signal * self._gate) @ weights["relevance"])
        self.attention = relevance / np.add.reduceat(relevance, bags[:-1])[self._owners]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bags[:-1]
        )
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Of the mean cross-entropy between the scores and ``labels``."""
        weights = self._weights
        encoded = self._encoded
        signal = self._signal
        gate = self._gate
        errors = (self.scores - labels) / len(labels)
        blame = errors[self._owners] * self.attention
        by_relevance = blame * (
            (encoded - self._pooled[self._owners]) @ weights["output"]
        )
        by_product = np.outer(by_relevance, weights["relevance"])
        by_signal = by_product * gate * (1 - signal**2)
        by_gate = by_product * signal * gate * (1 - gate)
        by_encoded = (
            np.outer(blame, weights["output"])
            + by_signal @ weights["signal"].T
            + by_gate @ weights["gate"].T
        )
        by_input = by_encoded * (1 - encoded**2)
        return {
            "encoder": self._features.T @ by_input,
            "encoder_bias": by_input.sum(axis=0),
            "signal": encoded.T @ by_signal,
            "gate": encoded.T @ by_gate,
            "relevance": (signal * gate).T @ by_relevance,
            "output": self._pooled.T @ errors,
            "output_bias": errors.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """The network's weights, and the centre and scale of the features that it was fitted on."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        *,
        steps: int = 600,
        batch_size: int = 96,
        seed: int = 0,
    ) -> QualityModel:
        """Learn from document labels by Adam. Unless both labels occur, all texts score alike: 0.9 if none does."""
        rng = np.random.default_rng(seed)
        if not examples.has_both_labels():
            width = describe_passages(pa.array([""]))[0].shape[1]
            weights = initialize_weights(
                width, examples.prior_log_odds(usual_share=0.9), rng
            )
            return cls(weights, np.zeros(width), np.ones(width))
        described = map(describe_passages, examples.slices())
        features, sizes = map(
            np.concatenate,
            zip(*((np.float32(rows), np.diff(bags)) for rows, bags in described)),
        )
        starts = lengths_to_offsets(sizes)
        # The floor on the scale keeps a rare sign, such as one in an address, from looking extreme.
        model = cls(
            initialize_weights(features.shape[1], 0.0, rng),
            features.mean(axis=0),
            features.std(axis=0) + 0.1,
        )

        means, squares = (
            {name: np.zeros_like(values) for name, values in model.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(sizes), size=batch_size)
            bags = lengths_to_offsets(sizes[batch])
            applied = model._apply(
                features[
                    np.repeat(starts[batch], sizes[batch]) + offsets_to_positions(bags)
                ],
                bags,
            )
            for name, gradient in applied.gradients(examples.labels[batch]).items():
                gradient = gradient + _WEIGHT_DECAY * model.weights[name]
                means[name] += 0.1 * (gradient - means[name])
                squares[name] += 0.01 * (gradient**2 - squares[name])
                direction = (
                    means[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)
                )
                model.weights[name] -= 0.01 * (1 - step / steps) * direction
        return model

    def judge(self, texts: pa.Array) -> list[np.ndarray]:
        """The columns of ``score_quality``, but for the ID."""
        features, bags = describe_passages(texts)
        applied = self._apply(features, bags)
        # Rounding hides the last bits, which depend on a text's place in the matrix products.
        attention = applied.attention.round(12)
        top = np.lexsort((-attention, offsets_to_segment_ids(bags)))[bags[:-1]]
        return [
            applied.scores.round(12),
            np.diff(bags),
            top - bags[:-1],
            attention[top],
        ]

    def _apply(self, features: np.ndarray, bags: np.ndarray) -> AttentionPass:
        # The shares among a few words are mostly chance, so a short passage is drawn towards the centre.
        trust = np.sqrt(features[:, -1:])
        return AttentionPass(
            self.weights, trust * (features - self.centre) / self.scale, bags
        )


def initialize_weights(
    features: int, log_odds: float, rng: np.random.Generator
) -> Weights:
    """A network that gives every bag the same ``log_odds``."""
    return {
        "encoder": rng.normal(0, 0.5 / np.sqrt(features), (features, _ENCODING_SIZE)),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "signal": rng.normal(0, 0.2, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        "gate": rng.normal(0, 0.2, (_ENCODING_SIZE, _ATTENTION_SIZE)),
        "relevance": rng.normal(0, 0.2, _ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.full(1, log_odds),
    }


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """A row per row of ``docs``: ``doc_id``, ``score`` (0 to 1, higher is better) and what it rests on.

    ``n_passages`` counts the text's passages, and ``top_passage`` (from 0, the first of equals) has the
    largest weight, ``top_attention``. Only the text enters the score; a null or empty one is a single
    empty passage. Repeated rows and null IDs are scored like any others. Nothing is shuffled.
    """
    shared = broadcast_model(docs.sparkSession, model)
    return map_texts(docs, lambda texts: shared.value.judge(texts), _SCORE_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``score_quality`` gives at least ``threshold``."""
    return filter_by_text(docs, lambda texts: model.judge(texts)[0] >= threshold)
