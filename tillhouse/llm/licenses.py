"""License detection by sentence matching, using built-in expressions and no shuffle.

Text is split into fragments at line breaks and sentence punctuation. Since license sentences wrap
across lines and contain abbreviations, every short span of fragments is a candidate sentence. Each
is normalized and looked up among the known sentences. The resulting IDs, in text order, are matched
against ordered rules. See German, Manabe and Inoue, "A sentence-matching method for automatic
license identification of source code files" (2010).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tillhouse.llm.frames import select_id_and_text
from tillhouse.llm.license_rules import (
    CATEGORIES,
    KEYWORD_PATTERN,
    NORMALIZATION_RULES,
    REWRITTEN_LAST_WORDS,
    RULES,
    SENTENCES,
    LicenseRule,
)

_FRAGMENT_END = r"[\n\r]|[.!?:;](?=\s)"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# Upper bound on the length of a known sentence, including any names substituted into it.
_MAX_SENTENCE_CHARS = 600
# Maximum number of fragments, such as list numbers, a title or an address, between a rule's sentences.
_MAX_GAP = 4


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licenses in each document's full text, returning one row with its ``doc_id`` per input row.

    ``sentence_ids`` lists the known sentences in text order and ``licenses`` the distinct licenses
    whose rules they match. ``category`` is the most restrictive among those licenses. If no rule matches,
    it is ``unknown`` when a known sentence was found and ``none`` otherwise, including for null or empty
    text. Duplicate rows and null IDs are scanned as usual, and other columns are ignored.
    """
    sentence_matches = when(
        col("text").rlike(f"(?i){KEYWORD_PATTERN}"),
        _evaluate_once(_split_fragments(col("text")), _match_known_sentences),
    )
    sentences_df = select_id_and_text(docs).select(
        "doc_id", sentence_matches.alias("found")
    )
    licenses = _evaluate_once(
        col("found"),
        lambda matches: when(array_size(matches) > 0, _apply_rules(matches)),
    )
    empty_array = array().cast("array<string>")
    licenses_df = sentences_df.select(
        "doc_id",
        coalesce(licenses, empty_array).alias("licenses"),
        coalesce("found.id", empty_array).alias("sentence_ids"),
    )

    restriction_levels = _literal_map(
        {rule.license: CATEGORIES.index(rule.category) for rule in RULES}
    )
    strictest_category = get(
        lit(list(CATEGORIES)),
        array_max(transform("licenses", lambda name: restriction_levels[name])),
    )
    fallback_category = when(array_size("sentence_ids") > 0, "unknown").otherwise(
        "none"
    )
    return licenses_df.select(
        "doc_id",
        "licenses",
        coalesce(strictest_category, fallback_category).alias("category"),
        "sentence_ids",
    )


def normalise(sentence: str) -> str:
    """Normalize a sentence to its lookup key."""
    return reduce(
        lambda text, rule: re.sub(*rule, text),
        NORMALIZATION_RULES,
        " ".join(_words(sentence)),
    )


def _words(sentence: str) -> list[str]:
    return re.findall(r"[^\W_]+", sentence.lower())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _literal_map(entries: Mapping) -> Column:
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))


def _split_fragments(text: Column) -> Column:
    """Split text into non-empty fragments of lowercase words separated by single spaces."""
    parts = split(lower(text), _FRAGMENT_END)
    return array_remove(
        transform(
            parts, lambda part: trim(regexp_replace(part, _NON_WORD_PATTERN, " "))
        ),
        "",
    )


def _earliest_start(fragments: Column, last_index: Column) -> Column:
    """Return the earliest start index of a span that ends at ``last_index`` and fits in ``_MAX_SENTENCE_CHARS``."""

    def extend_span(span: Column, index: Column) -> Column:
        char_count = span["chars"] + 1 + length(get(fragments, index))
        first_index = when(char_count <= _MAX_SENTENCE_CHARS, index).otherwise(
            span["first"]
        )
        extended_span = struct(first_index.alias("first"), char_count.alias("chars"))
        return when(span["chars"] < _MAX_SENTENCE_CHARS, extended_span).otherwise(span)

    # Each fragment adds at least a character and a space, which bounds the lookback.
    lookback_indices = F.sequence(
        last_index, greatest(last_index - _MAX_SENTENCE_CHARS // 2, lit(0)), lit(-1)
    )
    return aggregate(
        lookback_indices,
        struct(last_index.alias("first"), lit(-1).alias("chars")),
        extend_span,
    )["first"]


def _match_known_sentences(fragments: Column) -> Column:
    """Return ``(first, end, id, core)`` for each known sentence, with positions given as fragment indices.

    When two matches overlap, the longer is kept. A variable prefix, such as a program name, can absorb
    short lines from the previous sentence, so the overlap check uses only the fragments from ``core``
    onward, which are required for the match.
    """
    sentence_lookup = {
        normalise(sentence): sentence_id for sentence_id, sentence in SENTENCES.items()
    }
    last_words = {
        _words(sentence)[-1] for sentence in (*sentence_lookup, *SENTENCES.values())
    } | set(REWRITTEN_LAST_WORDS)

    def lookup_sentence_id(candidate: Column) -> Column:
        normalized = reduce(
            lambda text, rule: regexp_replace(text, *rule),
            NORMALIZATION_RULES,
            candidate,
        )
        return when(
            (length(candidate) <= _MAX_SENTENCE_CHARS)
            & candidate.rlike(KEYWORD_PATTERN),
            _literal_map(sentence_lookup)[normalized],
        )

    def select_longest_match(matches: Column) -> Column:
        longest = get(matches, 0)
        return longest.withField(
            "core",
            array_max(
                F.filter(matches, lambda match: match["id"] == longest["id"])["first"]
            ),
        )

    def find_match_ending_at(fragment: Column, last_index: Column) -> Column:
        def build_span(first_index: Column) -> Column:
            sentence_id = _evaluate_once(
                array_join(
                    F.slice(fragments, first_index + 1, last_index + 1 - first_index),
                    " ",
                ),
                lookup_sentence_id,
            )
            return struct(
                first_index.alias("first"),
                (last_index + 1).alias("end"),
                sentence_id.alias("id"),
            )

        spans = transform(
            F.sequence(_earliest_start(fragments, last_index), last_index), build_span
        )
        can_end_sentence = substring_index(fragment, " ", -1).isin(
            sorted(last_words)
        ) | (right(fragment, lit(1)) <= "9")
        return when(
            can_end_sentence,
            _evaluate_once(
                F.filter(spans, lambda span: span["id"].isNotNull()),
                select_longest_match,
            ),
        )

    def drop_overlapping_matches(matches: Column) -> Column:
        return F.filter(
            matches,
            lambda match, index: coalesce(
                get(matches, index + 1)["core"] >= match["end"], lit(True)
            ),
        )

    return _evaluate_once(
        F.filter(
            transform(fragments, find_match_ending_at), lambda match: match.isNotNull()
        ),
        drop_overlapping_matches,
    )


def _apply_rules(matches: Column) -> Column:
    """Return the distinct licenses whose rules match the sentence sequence.

    Sentence IDs are encoded as ``<a><b> <c>``, where a space marks a gap longer than ``_MAX_GAP``.
    Each rule then replaces the IDs it matches with its license.
    """

    def encode_match(match: Column, index: Column) -> Column:
        gap = match["first"] - get(matches, index - 1)["end"]
        return concat(when(gap > _MAX_GAP, " <").otherwise("<"), match["id"], lit(">"))

    sequence = array_join(transform(matches, encode_match), "")
    for rule in RULES:
        sequence = regexp_replace(
            sequence, _build_rule_pattern(rule), f"[{rule.license}]"
        )
    return array_distinct(regexp_extract_all(sequence, lit(r"\[(.*?)\]"), 1))


def _build_rule_pattern(rule: LicenseRule) -> str:
    def build_term_pattern(term: str) -> str:
        alternatives = "|".join(map(re.escape, term.rstrip("?").split("|")))
        return f"(?:<(?:{alternatives})>){'?' * term.endswith('?')}"

    return "".join(map(build_term_pattern, rule.sentences.split()))
