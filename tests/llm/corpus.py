"""Synthetic documents shared by the corpus operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, sample_folder

# Covers null, empty and blank text, Unicode whitespace, control strings and long repetitions.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "it's  two  words,　\n\n  isn't it?\r\n",
    "é😀漢字 \x00\x1c \x85 x",
    "a<|endoftext|> <|endoftext|>b <|endoftext",
    "a" * 3000,
    "ab " * 1500,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "count",
    "spans",
    "shared",
    "copies",
    "component_id",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mié", "nu", "ra", "sto", "the", "ven", "wi", "ß"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return create_df(spark, rows, schema).repartition(3).select("*", *extra_columns)


def read_sample_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{sample_folder(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
