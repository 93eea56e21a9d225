"""Small test corpora. All texts, including the toxic ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "score",
    "count",
    "size",
    "label",
    "length",
    "slot",
    "kept",
    "_lane",
    "a.b",
)

_SYLLABLES = ("ba", "ke", "mi", "no", "ru", "sa", "te", "vi", "lö", "dé", "pa", "zu")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "x"),
    (5, "Ünïcödé 😀 ΣΑΣ   \x00 <|endoftext|> it's"),
    (6, generate_text(6, 30_000)),
    (7, "z" * 20_000),
    (8, generate_text(8, 40)),
    (8, generate_text(8, 40)),
    (9, generate_text(8, 40)),
    (None, generate_text(10, 30)),
    (-(2**63), generate_text(11, 30)),
    (2**63 - 1, generate_text(12, 30)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions in operators."""
    conflicting_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return table(spark, "doc_id long, text string", rows).withColumns(
        conflicting_columns
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
