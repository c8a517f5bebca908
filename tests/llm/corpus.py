"""Helpers for generating small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

# Column names the operators use internally. Input columns with these names must not break them.
CONFLICTING_COLUMN_NAMES = "row row_hash digest block route node label bucket leaks spans kept distance count place _route"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "x",
    "\x00",
    "é😀 한글 words",
    "a b c d e",
]


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate lines of random words."""

    def generate_word() -> str:
        word_rng = Random(rng.randrange(vocabulary))
        return "".join(word_rng.choices("etaoinshrdlué", k=word_rng.randint(2, 8)))

    return "".join(
        generate_word() + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), F.lit("extra"))
    return (
        create_df(spark, "doc_id long, text string", rows)
        .repartition(3)
        .withColumns(extra_columns)
    )
