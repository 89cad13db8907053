"""Helpers for building small test corpora. All texts are synthetic."""

import random

from mirante.llm.tables import CORPUS_TABLES
from tests.support import create_df

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "score",
    "words",
    "shard",
    "toxic",
    "digest",
    "origins",
    "fold",
    "path",
    "a.b",
]


def generate_text(seed, num_words: int, vocabulary: int = 5000) -> str:
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(num_words))


def table(spark, name: str, rows):
    """Create a corpus DataFrame from tuples, filling omitted trailing columns with nulls and adding the conflicting columns."""
    schema = CORPUS_TABLES[name]
    records = [
        dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        | dict.fromkeys(schema)
        | dict(zip(schema, row))
        for row in rows
    ]
    return create_df(
        spark,
        schema
        | {column: "string" for column in CONFLICTING_COLUMNS if column not in schema},
        records,
    )


def documents(spark, rows):
    return table(spark, "documents", rows)
