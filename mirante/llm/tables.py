"""Schemas and reader for the corpus input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirante.sources.schemas import Schema, to_ddl
from mirante.sources.tables import table_path

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(to_ddl(CORPUS_TABLES[table_name])).parquet(
        table_path(folder, table_name)
    )
