import random
from fractions import Fraction
from itertools import combinations

import pytest

from mirante.llm import jaccard
from mirante.llm.components import connected_components
from mirante.llm.jaccard import similarity_join
from mirante.llm.workspace import workspace
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, create_df, collect_rows


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def smallest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def groups_by_brute_force(rows, similarity="0.75", width=5):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    threshold = Fraction(similarity)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and n >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in smallest_reachable(shingle_sets, edges).items()
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(40)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize(
    ("similarity", "width", "block_shingles"), [("0.75", 5, 250_000), ("0.6", 2, 300)]
)
def test_components_match_brute_force(
    spark, many_partitions, similarity, width, block_shingles
):
    rng, texts = random.Random(width), []
    for cluster_id in range(25):
        variants = [
            generate_text(
                cluster_id,
                rng.choice([3, 8, 20, 60, 150]),
                vocabulary=rng.choice([6, 5000]),
            )
        ]
        for _ in range(rng.choice([1, 4, 40])):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randrange(5))
            )
        texts += variants[cluster_id % 2 :]
    passage = generate_text("passage", 60)
    texts += [f"{generate_text(seed, seed % 25)} {passage}" for seed in range(100, 160)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))

    result = similarity_join(
        documents(spark, rows), float(similarity), width, block_shingles
    )
    assert_same_rows(
        result.groups.drop("set_id"), groups_by_brute_force(rows, similarity, width)
    )
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    for left, right, score in collect_rows(result.links):
        assert (
            score
            == len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right])
            >= float(similarity)
        )


def test_every_link_option_returns_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(2)
    original = generate_text("original", 70)
    rows = [
        (doc_id, apply_random_edits(original, rng, doc_id % 4)) for doc_id in range(150)
    ]
    result = similarity_join(
        documents(spark, rows), block_shingles=2000, every_link=True
    )
    shingle_sets = {
        set_id: shingle_set(rows[set_id][1], 5)
        for (set_id,) in sorted(collect_rows(result.groups, "set_id"))
    }
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
    )
    assert_same_rows(result.links, [pair for pair in pairs if pair[2] >= 0.75])


def test_similarity_join_handles_edge_cases_and_pair_at_threshold(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \n\t",
                "One two",
                "one\tTWO ",
                "one two three",
                "Été",
                "été",
            ]
        ),
        (10, "a b c d e f g"),
        (11, "a b c d e f g h"),
        (12, "p q r s t u"),
        (13, "p q r s t u v"),
        (14, long_text),
        (15, f"{long_text} more"),
        (16, "x " * 1000),
        (17, "x " * 5),
    ]
    groups_df = similarity_join(
        documents(spark, [*rows, rows[4], rows[10], (None, "one two")])
    ).groups
    assert_same_rows(groups_df.drop("set_id"), groups_by_brute_force(rows))
    duplicates_df = groups_df.where("doc_id <> component_id").select(
        "doc_id", "set_id", "component_id"
    )
    assert_same_rows(
        duplicates_df, [(5, 4, 4), (11, 11, 10), (15, 15, 14), (17, 16, 16)]
    )


def test_large_near_duplicate_cluster_produces_few_edges(spark):
    rng = random.Random(1)
    original = generate_text("original", 200)
    texts = [apply_random_edits(original, rng, 2) for _ in range(3000)]
    result = similarity_join(documents(spark, enumerate(texts)))
    assert set(collect_rows(result.groups, "component_id")) == {(0,)}
    assert result.links.count() < 4 * len(texts)


def test_prefix_is_extended_only_while_shingles_are_rare(spark):
    rare_text = generate_text("rare", 53)
    common_text = generate_text("common", 151)
    texts = (
        [generate_text("pair", 204)] * 2
        + [f"{rare_text} {common_text}"] * 2
        + [f"{common_text} {i}" for i in range(2000)]
    )
    sets_df = create_df(spark, {"set_id": "bigint", "text": "string"}, enumerate(texts))
    with workspace(spark) as save:
        required_matches = dict(
            collect_rows(
                jaccard._ranked_sets(sets_df, 5, jaccard._JaccardThreshold(3, 4), save),
                "set_id",
                "matches",
            )
        )
    assert required_matches[0] == jaccard.MAX_MATCHES
    # Requiring one match needs a prefix of 51 of this set's 200 shingles, and only 53 are rare.
    assert required_matches[2] == 3


def test_connected_components_on_long_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((node, node + 1) for node in range(40)),
        *((700, node) for node in range(200, 900)),
    ]
    with workspace(spark) as save:
        components_df = connected_components(
            create_df(spark, {"left": "bigint", "right": "bigint"}, edges), save
        )
        expected = smallest_reachable({node for edge in edges for node in edge}, edges)
        assert_same_rows(
            components_df,
            [(node, root) for node, root in expected.items() if node != root],
        )
