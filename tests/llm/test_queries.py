"""Tests for the built-in queries and the pipeline on the provided tables, edge-case rows and empty tables."""

import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mirante.llm import duckdb_sql, queries
from mirante.llm.__main__ import QUERIES, main
from mirante.llm.tables import CORPUS_TABLES
from mirante.llm.workspace import save_result, workspace
from mirante.sources.tables import table_path
from tests.llm.support import documents, generate_text
from tests.support import (
    arrow_table,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_rows,
)

TABLES = "sf0.01"


def write_corpus(corpus_dir: Path, **rows_by_table) -> str:
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            table_path(str(corpus_dir), name),
        )
    return str(corpus_dir)


@pytest.mark.parametrize("name", ["near_duplicate_groups", "contamination"])
def test_query_matches_duckdb_sql(spark, tables, name):
    connection = connect_duckdb(tables)
    for table in CORPUS_TABLES:
        connection.read_parquet(table_path(tables, table)).create_view(table)
    actual = QUERIES[name](spark, tables).toArrow()
    expected = connection.sql(getattr(duckdb_sql, name.upper())).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_source_mix_meets_word_count_targets(spark, tables):
    mix_rows = queries.source_mix(spark, tables).toArrow().to_pylist()
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in read_rows(tables, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in mix_rows) == sorted(
        word_counts.items()
    )
    assert all(
        row["taken"] <= len(row["places"]) * row["size"] <= 3 * row["size"]
        for row in mix_rows
    )
    targets = {row["source"]: row["target"] for row in mix_rows}
    words_by_source = Counter()
    for row in mix_rows:
        words_by_source[row["source"]] += row["taken"]
    assert dict(words_by_source) == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))


@pytest.mark.parametrize(
    ("name", "predicted", "table", "label"),
    [
        ("languages", "lang_pred", "documents", "lang"),
        ("quality_scores", "predicted", "labels", "quality"),
    ],
)
def test_holdout_accuracy(spark, tables, name, predicted, table, label):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_rows(tables, table)
        if row[label] is not None
    }
    actual = collect_rows(QUERIES[name](spark, tables), "doc_id", "held_out", predicted)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in actual
    )
    assert (
        np.mean(
            [
                true_labels[doc_id] == prediction
                for doc_id, held_out, prediction in actual
                if held_out and doc_id in true_labels
            ]
        )
        > 0.96
    )


def test_recall_against_brute_force(spark, tables):
    rows = [row for row in read_rows(tables, "embeddings") if row["embedding"]]
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (ids[i], neighbour_id)
        for i in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-dot_products[i])[:20]]
    }
    actual = set(
        collect_rows(queries.nearest_neighbours(spark, tables), "query_id", "vec_id")
    )
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)


def test_page_texts_match_article_content(spark, tables, tmp_path):
    def extract_article(page):
        blocks = (
            re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
            if page
            else []
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    main(["page_texts", "--source", tables, "--output", str(tmp_path / "texts")])
    articles = (
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(tables, "pages")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "texts")),
        [(*row, len(row[-1])) for row in articles],
    )


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []


def test_each_stage_drops_expected_rows_and_passes_edge_cases_through(spark, tmp_path):
    # Synthetic toxic examples: the labelled texts that end in "idiot".
    training_docs = [
        {
            "doc_id": doc_id,
            "text": generate_text(doc_id, 20) + " idiot" * (doc_id % 5 == 0),
        }
        for doc_id in range(200)
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(200)]
    benchmark_item = generate_text("item", 12)
    shared_line = generate_text("shared", 60)
    original = generate_text("original", 200)
    corpus_dir = write_corpus(
        tmp_path,
        documents=training_docs,
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    texts = {
        1: f"{shared_line}\n{generate_text('first', 90)}",
        2: "what an Idiot",
        3: f"own line\n{shared_line}",
        4: shared_line,
        5: original,
        6: f"{original} and more",
        7: f"see {benchmark_item}",
        8: None,
        9: "",
        10: generate_text("long", 200_000),
        None: "no id",
    }
    docs_df = documents(spark, [*texts.items(), (5, original)])
    dropped_ids = {
        "toxicity": [2],
        "line_dedup": [4],
        "near_duplicates": [5, 6],
        "decontamination": [7],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = save_result(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert_same_rows(
            collect_rows(output_df, "doc_id") + list(zip(dropped_ids[name])),
            collect_rows(docs_df, "doc_id"),
        )
        docs_df = output_df
    assert collect_rows(docs_df.where("doc_id = 3"), "text", "n_chars", "score") == [
        ("own line", 8, "extra")
    ]

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert_same_rows(
        mixed_df.select("doc_id", "text"),
        [(1, texts[1]), (3, "own line"), (5, original), (10, texts[10])],
    )


def test_workspace_deletes_only_its_own_intermediate_files(spark):
    with workspace(spark) as save:
        intermediate_df = save(spark.range(3))
        result_df = save_result(intermediate_df)
        files = intermediate_df.inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert result_df.count() == 3
