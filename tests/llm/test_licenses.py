"""Tests for the license scan. All copyright holders are fictional."""

from __future__ import annotations

import re
import textwrap
from collections import Counter

from tests.builders import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tillhouse.llm import queries
from tillhouse.llm.license_rules import KEYWORD_PATTERN, RULES, SENTENCES
from tillhouse.llm.licenses import normalise, scan_licenses


def join_sentences(*sentence_ids: str) -> str:
    return " ".join(SENTENCES[sentence_id] for sentence_id in sentence_ids)


def as_comment(text: str) -> str:
    return (
        "/*\n"
        + textwrap.indent(textwrap.fill(text, 50), " * ")
        + "\n */\nint main() {}"
    )


BSD_CLAUSES = f"{join_sentences('bsd:grant')}\n\n1. {join_sentences('bsd:source')}\n2. {join_sentences('bsd:binary')}\n"

EXAMPLES = {
    "Released under the MIT Licence": (["MIT"], "permissive"),
    "a | b |\nThis project is distributed under the terms of the GPLv3\nmore words": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1-or-later"], "copyleft"),
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": (
        ["CC-BY-NC-SA-4.0"],
        "restricted_use",
    ),
    "Licensed under the GPL, version 2\nor later.": (["GPL-2.0-or-later"], "copyleft"),
    "Copyright (c) 2031 Quill, Inc. All rights reserved.\n"
    + BSD_CLAUSES: (["BSD-2-Clause"], "permissive"),
    BSD_CLAUSES
    + "3. "
    + join_sentences("bsd:no-endorsement").replace(
        "the copyright holder", "Quill, Inc."
    ): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    "© 2031 Quill. All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    f"Licensed under CC BY-NC 4.0.\n{generate_text(1, 20_000)}\nLicense: MIT": (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted_use",
    ),
    join_sentences("bsd:source", "bsd:grant", "bsd:binary"): ([], "unknown"),
    f"{join_sentences('mit:grant')} {generate_text(2, 200)}. {join_sentences('mit:keep-notice')}": (
        [],
        "unknown",
    ),
    "This file is not licensed under the MIT License.": ([], "none"),
    "She studied at MIT and has a driving license. Not all rights are reserved.": (
        [],
        "none",
    ),
}


def test_detects_notice_variants_and_requires_sentence_order(spark):
    actual = rows(
        scan_licenses(make_documents_df(spark, enumerate(EXAMPLES))),
        "doc_id",
        "licenses",
        "category",
    )
    assert [row[1:] for row in actual] == list(EXAMPLES.values())


def test_every_rule_matches_its_sentences_in_a_block_comment(spark):
    ids_per_rule = [
        [step.rstrip("?").split("|")[-1] for step in rule.sentences.split()]
        for rule in RULES
    ]
    scan_df = scan_licenses(
        make_documents_df(
            spark,
            enumerate(
                as_comment(join_sentences(*sentence_ids))
                for sentence_ids in ids_per_rule
            ),
        )
    )
    assert rows(scan_df) == [
        (n, [rule.license], rule.category, ids_per_rule[n])
        for n, rule in enumerate(RULES)
    ]


def test_every_rule_matches_text_wrapped_down_to_one_word_per_line(spark):
    ids_per_rule = [
        [step.rstrip("?").split("|")[-1] for step in rule.sentences.split()]
        for rule in RULES
    ]
    wrappers = [
        textwrap.TextWrapper(width, break_long_words=False) for width in (25, 1)
    ]
    texts = [
        "\n".join(wrapper.fill(SENTENCES[sentence_id]) for sentence_id in sentence_ids)
        for wrapper in wrappers
        for sentence_ids in ids_per_rule
    ]
    expected = [
        ([rule.license], rule.category, sentence_ids)
        for rule, sentence_ids in zip(RULES, ids_per_rule)
    ] * 2
    assert [
        row[1:]
        for row in rows(scan_licenses(make_documents_df(spark, enumerate(texts))))
    ] == expected


def test_known_sentences_are_distinct_and_pass_keyword_prefilter():
    assert len(set(map(normalise, SENTENCES.values()))) == len(SENTENCES)
    assert all(
        re.search(KEYWORD_PATTERN, sentence.lower()) for sentence in SENTENCES.values()
    )


def test_edge_case_rows_and_empty_tables_have_no_license(spark, in_any_mode):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, "under"), (21, "license:\n\n")]
    )
    actual = rows(scan_licenses(docs), "doc_id", "category")
    assert Counter(actual) == Counter(
        (doc_id, "none") for doc_id in [20, 21, *(row[0] for row in EDGE_CASE_ROWS)]
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_detects_all_sample_notices_without_shuffle_or_python_udfs(spark, sample_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    scan_df = queries.license_scan(spark, sample_dir)
    texts = dict(rows(queries.read_documents(spark, sample_dir), "doc_id", "text"))
    expected = {
        doc_id: {name for phrase, name in license_by_phrase.items() if phrase in text}
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: set(names) for doc_id, names in rows(scan_df, "doc_id", "licenses")
    } == expected
    assert any(expected.values()) and not re.search(
        "Exchange|Python|Arrow", physical_plan(scan_df)
    )
