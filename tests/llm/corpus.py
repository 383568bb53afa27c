"""Helpers for generating small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "wa", "dor", "ei", "naß")

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "given",
    "size",
    "bucket",
    "count",
    "group",
    "draw",
    "digest",
    "kinds",
    "leaf",
    "a.b",
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"])
        for word in words(rng, num_words)
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after `num_edits` random word substitutions."""
    tokens = text.split(" ")
    for word in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )
