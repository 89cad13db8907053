import math

import numpy as np
import pytest

from mirante.llm import neighbours
from tests.llm.support import table
from tests.support import assert_same_rows, create_df, collect_rows


def nearest_by_brute_force(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: float(
                np.cumsum(np.multiply(vectors[query_id], vector, dtype=float))[-1]
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize(
    "length_spread", [0, 1], ids=["equal lengths", "unequal lengths"]
)
def test_relaxation_of_one_is_exact_and_higher_values_reduce_recall(
    spark, length_spread
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 6))[rng.integers(20, size=2000)] + 0.4 * rng.normal(
        size=(2000, 6)
    )
    points *= np.exp(length_spread * rng.normal(size=(2000, 1))) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[::7] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = table(spark, "embeddings", vectors.items())
    index = neighbours.build_index(embeddings_df, shard_rows=700, leaf_rows=8)
    queries_df = embeddings_df.where("vec_id % 50 = 0")

    expected = list(nearest_by_brute_force(vectors, range(0, 2000, 50), 10))
    assert (
        sorted(
            collect_rows(
                neighbours.search(index, queries_df, k=10, relaxation=1, block_rows=25)
            )
        )
        == expected
    )
    exact_df = create_df(
        spark,
        {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "double"},
        expected,
    )
    default_recall = neighbours.recall(
        neighbours.search(index, queries_df, k=10), exact_df
    )
    assert (
        neighbours.recall(
            neighbours.search(index, queries_df, k=10, relaxation=100), exact_df
        )
        < default_recall
    )
    assert default_recall >= 0.95


def test_search_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1, 0],
        2: [-1, 0],
        3: [1, 0],
        4: [2.0**100, 2.0**-100],
        5: [1, 2, 3],
        6: [0, 0, 1],
        7: [5],
    }
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, -math.inf],
    ]
    embeddings_df = table(
        spark,
        "embeddings",
        [
            *valid_vectors.items(),
            (1, [1, 0]),
            (None, [9, 9]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        neighbours.search(neighbours.build_index(embeddings_df), embeddings_df),
        nearest_by_brute_force(valid_vectors, valid_vectors, 20),
    )
