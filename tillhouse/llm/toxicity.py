"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each token as toxic or not, using hashed word and prefix features and the tags of adjacent
tokens. Consecutive tokens with a marginal probability of at least 0.5 form a toxic span. A document's score
combines its top marginals with their maximum sliding-window sum, so that clean text cannot dilute a
toxic passage. See Lafferty, McCallum and Pereira, "Conditional random fields" (2001).

The CRF is trained on token-level tags. If only document labels are available, ``tag_by_keywords`` derives the tags.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.chain import forward_backward
from tillhouse.llm.tasks import filter_by_text, map_texts, broadcast_model
from tillhouse.llm.training import TrainingExamples, sigmoid
from tillhouse.llm.words import (
    Words,
    lengths_to_offsets,
    hash_words,
    is_alphanumeric,
    splitmix64,
    offsets_to_segment_ids,
    split_words,
    to_utf8_bytes,
)

# Prefix lengths in bytes. Prefix features generalise to unseen inflections and compounds of a word.
_PREFIXES = (4, 5, 6, 7, 8)
_FEATURE_BITS = 22
_POOLED_MARGINALS = 3
_PASSAGE_WORDS = 128
_WORDS_PER_STEP = 8_192
# Minimum ratio of a keyword's frequency in toxic texts to its frequency in clean texts.
_MIN_KEYWORD_RATIO = 10

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()})
_SCORE_SCHEMA = pa.schema({"score": pa.float64(), "spans": pa.list_(_SPAN)})


def split_tokens(texts: pa.Array) -> Words:
    """Split texts into the alphanumeric tokens that the CRF tags."""
    return split_words(texts, is_alphanumeric)


@dataclass(frozen=True)
class Corpus:
    """The tokenised training texts."""

    forms: np.ndarray
    """Word and prefix hashes, with one column per distinct lower-case word."""
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, examples: TrainingExamples) -> Corpus:
        vocabularies, token_ids, lengths = [], [], []
        for tokens in map(split_tokens, examples.slices()):
            token_ids.append(tokens.ids + sum(map(len, vocabularies)))
            vocabularies.append(pc.utf8_lower(tokens.vocabulary))
            lengths.append(np.diff(tokens.bounds))
        encoded = pa.concat_arrays(vocabularies).dictionary_encode()
        token_ids = encoded.indices.to_numpy()[np.concatenate(token_ids)]
        return cls(
            hash_words(encoded.dictionary, _PREFIXES),
            token_ids,
            lengths_to_offsets(np.concatenate(lengths)),
        )


def tag_by_keywords(corpus: Corpus, labels: np.ndarray) -> np.ndarray:
    """Tag tokens in toxic texts whose word or prefix is significantly overrepresented in those texts.

    Near-duplicate toxic texts are dropped and occurrences are counted by distinct neighbouring token, so
    a frequently copied text or line does not produce keywords. The likelihood-ratio threshold is corrected
    for multiple comparisons: it is the value that one of the tested forms would reach by chance.
    """
    text_ids = offsets_to_segment_ids(corpus.bounds)
    in_toxic_text = labels[text_ids] == 1
    toxic_token_ids, toxic_text_ids = _deduplicate_texts(
        corpus.ids[in_toxic_text], text_ids[in_toxic_text]
    )
    clean_word_counts = np.bincount(
        corpus.ids[~in_toxic_text], minlength=corpus.forms.shape[1]
    )
    base_rate = (len(toxic_token_ids) + 1) / (
        len(toxic_token_ids) + clean_word_counts.sum() + 2
    )
    is_keyword = np.zeros(corpus.forms.shape[1], bool)
    for hashes in corpus.forms:
        unique_hashes, form_ids = np.unique(hashes, return_inverse=True)
        toxic_form_ids, n_forms = form_ids[toxic_token_ids], len(unique_hashes)
        n_toxic = np.minimum(
            *(
                _count_distinct_contexts(
                    toxic_form_ids, np.roll(toxic_token_ids, shift), n_forms
                )
                for shift in (1, -1)
            )
        )
        n_clean = np.bincount(form_ids, clean_word_counts, n_forms)
        toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
        llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        overrepresented = n_toxic / base_rate >= _MIN_KEYWORD_RATIO * n_clean / (
            1 - base_rate
        )
        in_multiple_texts = (
            _count_distinct_contexts(toxic_form_ids, toxic_text_ids, n_forms) > 1
        )
        is_keyword |= (
            overrepresented
            & in_multiple_texts
            & (llr >= np.log(1 + np.count_nonzero(n_toxic + n_clean >= 3)))
        )[form_ids]
    return is_keyword[corpus.ids] & in_toxic_text


def _deduplicate_texts(
    token_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop near-duplicate texts, in which more than half of the word trigrams occur in earlier texts."""
    trigram_hashes = np.zeros(len(token_ids), np.uint64)
    for lag in range(3):
        trigram_hashes = splitmix64(
            trigram_hashes + np.roll(token_ids, lag).astype(np.uint64)
        )
    _, first_indices, trigram_ids = np.unique(
        trigram_hashes, return_index=True, return_inverse=True
    )
    duplicate_counts = np.bincount(
        text_ids, text_ids[first_indices][trigram_ids] != text_ids
    )
    is_original = (2 * duplicate_counts <= np.bincount(text_ids))[text_ids]
    return token_ids[is_original], text_ids[is_original]


def _count_distinct_contexts(
    form_ids: np.ndarray, context_ids: np.ndarray, n_forms: int
) -> np.ndarray:
    """Count the distinct contexts of each of the ``n_forms`` word forms."""
    pairs = np.sort(form_ids.astype(np.int64) << 32 | context_ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=n_forms)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse CRF weights, and the pooling weights that map token marginals to a document score."""

    features: np.ndarray
    values: np.ndarray
    bias: float
    coupling: float
    pooling: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        tags: np.ndarray | None = None,
        *,
        steps: int = 1_200,
    ) -> ToxicityModel:
        """Train on ``tags``, one per token from ``split_tokens``, or on tags derived from the document labels.

        If either class is missing, the model finds no spans and gives a constant score (0.1 with no examples).
        """
        if not examples.has_both_labels():
            pooling = np.append(
                np.zeros(1 + _POOLED_MARGINALS),
                examples.prior_log_odds(usual_share=0.1),
            )
            return cls(np.zeros(0, np.int64), np.zeros(0), -50.0, 0.0, pooling)
        corpus = Corpus.of(examples)
        tags = tag_by_keywords(corpus, examples.labels) if tags is None else tags
        weights, bias, coupling = _fit_crf(corpus, tags, steps)
        crf = cls(
            np.flatnonzero(weights), weights[weights != 0], bias, coupling, np.zeros(0)
        )
        pooled = [
            _pooled(crf.marginals(tokens), tokens.bounds)
            for tokens in map(split_tokens, examples.slices())
        ]
        return replace(
            crf, pooling=_fit_logistic(np.concatenate(pooled), examples.labels)
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[self.features] = self.values
        return weights

    def marginals(self, tokens: Words) -> np.ndarray:
        """Return the marginal probability that each token is toxic, given its full text."""
        features = _features(hash_words(pc.utf8_lower(tokens.vocabulary), _PREFIXES))
        emissions = self._weights[features].sum(axis=0, dtype=np.float64) + self.bias
        return forward_backward(
            emissions[tokens.ids], _continuation_mask(tokens.bounds), self.coupling
        ).tagged

    def judge(self, texts: pa.Array) -> list:
        """Return the ``score`` and ``spans`` columns of ``score_toxicity``."""
        tokens = split_tokens(texts)
        marginals = self.marginals(tokens)
        log_odds = (_pooled(marginals, tokens.bounds) * self.pooling[:-1]).sum(
            axis=1
        ) + self.pooling[-1]
        return [sigmoid(log_odds), _extract_spans(texts, tokens, marginals)]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``spans`` for each row of ``docs``.

    Each span has ``start`` and ``end`` offsets in code points, as in a Python slice, and its maximum token
    ``probability``. The score depends only on the text; null and empty texts score like any text without
    toxic tokens. Duplicate rows and null IDs are scored normally. No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_texts(
        docs, lambda texts: model_broadcast.value.judge(texts), _SCORE_SCHEMA
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``score_toxicity`` score is below ``threshold``."""
    return filter_by_text(docs, lambda texts: model.judge(texts)[0] < threshold)


def _features(form_hashes: np.ndarray) -> np.ndarray:
    """Map hashes to feature indices. A short word equals its own prefix, but the two get different indices."""
    feature_types = np.arange(len(form_hashes), dtype=np.uint64)[:, None]
    return ((form_hashes + feature_types) & np.uint64((1 << _FEATURE_BITS) - 1)).astype(
        np.int32
    )


def _continuation_mask(offsets: np.ndarray) -> np.ndarray:
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1]


def _fit_crf(
    corpus: Corpus, tags: np.ndarray, steps: int
) -> tuple[np.ndarray, float, float]:
    """Maximise the conditional likelihood of the tags with mini-batch AdaGrad."""
    features = _features(corpus.forms)
    has_previous = _continuation_mask(corpus.bounds)
    has_previous[::_WORDS_PER_STEP] = False
    continues_span = tags & np.roll(tags, 1) & has_previous
    # The last two weights are the bias and the coupling (transition weight).
    weights, squared_grad_sums = np.zeros((2, (1 << _FEATURE_BITS) + 2), np.float32)
    weights[-2] = np.log((tags.sum() + 0.1) / (len(tags) + 1))
    batch_starts = np.arange(0, len(tags), _WORDS_PER_STEP)
    for start in np.tile(
        batch_starts, min(30, max(1, steps // max(1, len(batch_starts))))
    ):
        batch = slice(start, start + _WORDS_PER_STEP)
        word_ids, word_inverse = np.unique(corpus.ids[batch], return_inverse=True)
        active_features, feature_inverse = np.unique(
            features[:, word_ids], return_inverse=True
        )
        emissions = (
            weights[features[:, word_ids]].sum(axis=0, dtype=np.float64) + weights[-2]
        )
        expected = forward_backward(
            emissions[word_inverse], has_previous[batch], weights[-1]
        )
        word_grad = np.bincount(word_inverse, tags[batch] - expected.tagged)
        feature_grad = np.bincount(
            feature_inverse.ravel(), np.tile(word_grad, len(features))
        )
        gradient = np.append(
            feature_grad,
            [word_grad.sum(), (continues_span[batch] - expected.continued).sum()],
        )
        active_features = np.append(active_features, [-2, -1])
        squared_grad_sums[active_features] += gradient**2
        weights[active_features] += gradient / np.sqrt(
            1 + squared_grad_sums[active_features]
        )
    return weights[:-2], float(weights[-2]), float(weights[-1])


def _pooled(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pool each text's marginals into their capped maximum sliding-window sum, followed by the top-k values."""
    pooled = np.zeros((len(offsets) - 1, 1 + _POOLED_MARGINALS))
    for text_id, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        window_sums = marginals[start:end].cumsum()
        window_sums[_PASSAGE_WORDS:] -= window_sums[:-_PASSAGE_WORDS].copy()
        pooled[text_id, 0] = min(window_sums.max(initial=0), _POOLED_MARGINALS)
        top_marginals = np.sort(marginals[start:end])[: -_POOLED_MARGINALS - 1 : -1]
        pooled[text_id, 1 : 1 + len(top_marginals)] = top_marginals
    return pooled


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method. The last weight is the intercept."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.diag(np.append(np.full(inputs.shape[1] - 1, 0.1), 1e-3))
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        scores = sigmoid(inputs @ weights)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + ridge
        weights -= np.linalg.solve(
            hessian, inputs.T @ (scores - labels) + ridge @ weights
        )
    return weights


def _extract_spans(
    texts: pa.Array, tokens: Words, marginals: np.ndarray
) -> pa.ListArray:
    is_toxic = marginals >= 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & _continuation_mask(tokens.bounds)
    first_tokens = np.flatnonzero(is_toxic & ~continues_span)
    last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    content, text_offsets = to_utf8_bytes(texts)
    continuation_bytes = np.flatnonzero(content & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    span_offsets = np.searchsorted(first_tokens, tokens.bounds)
    text_starts = to_char_offsets(text_offsets)[offsets_to_segment_ids(span_offsets)]
    starts = to_char_offsets(tokens.starts[first_tokens]) - text_starts
    ends = to_char_offsets(tokens.ends[last_tokens]) - text_starts
    spans = pa.StructArray.from_arrays(
        [starts, ends, np.maximum.reduceat(marginals, first_tokens)], fields=list(_SPAN)
    )
    return pa.ListArray.from_arrays(span_offsets, spans)
