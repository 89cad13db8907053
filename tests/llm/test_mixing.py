import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from mirante.llm import mixing
from mirante.llm.hypergeometric import hypergeometric, split_quotas
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, create_df, get_executed_plan, collect_rows


@pytest.mark.parametrize(
    ("total", "marked", "draws"), [(10, 4, 5), (9, 8, 7), (3000, 1000, 1500), (5, 0, 3)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    trials = 20_000
    param_cols = (lit(size).cast("long") for size in (total, marked, draws))
    observed_counts = dict(
        collect_rows(
            spark.range(trials).groupBy(hypergeometric(*param_cols, col("id"))).count()
        )
    )
    for outcome in range(draws + 1):
        probability = (
            math.comb(marked, outcome)
            * math.comb(total - marked, draws - outcome)
            / math.comb(total, draws)
        )
        assert abs(
            observed_counts.get(outcome, 0) - trials * probability
        ) <= 4.5 * math.sqrt(trials * probability) + (probability > 0)


def test_shards_cover_each_quota_contiguously_and_are_balanced(spark):
    quotas = [0, 1, 7, 5000, 300, 90_000]
    num_shards = 37
    quotas_df = create_df(
        spark, {"source_no": "bigint", "quota": "bigint"}, enumerate(quotas)
    )
    blocks_by_source, blocks_by_shard, allocations = Counter(), Counter(), []
    for source_no, shard, first_rank, blocks in sorted(
        collect_rows(split_quotas(quotas_df, len(quotas), num_shards, seed=1))
    ):
        assert first_rank == blocks_by_source[source_no]
        blocks_by_source[source_no] += blocks
        blocks_by_shard[shard] += blocks
        allocations += [blocks] * (source_no == 3)
    assert [blocks_by_source[source_no] for source_no in range(len(quotas))] == quotas
    assert sorted(blocks_by_shard) == list(range(num_shards))
    assert max(blocks_by_shard.values()) - min(blocks_by_shard.values()) <= 1
    # An even split would have no variance. A random split has a standard deviation of about sqrt(mean).
    assert (
        0.5
        < sum((blocks - 5000 / num_shards) ** 2 for blocks in allocations) / 5000
        < 1.7
    )


def test_sources_meet_capped_targets_regardless_of_input_order_and_partitioning(spark):
    sources = ["b"] * 300 + ["B"] * 60 + ["é"] * 4 + [None] * 40
    rows = [
        (doc_id, generate_text(doc_id, 10), None, source)
        for doc_id, source in enumerate(sources)
    ]
    mixes = []
    for docs_df in (
        documents(spark, rows),
        documents(spark, rows[::-1]).repartition(5),
    ):
        mix = mixing.plan_mix(
            docs_df,
            mixing.assign_round_robin_weights(docs_df),
            block_words=20,
            least_shards=5,
        )
        mixes.append(
            collect_rows(
                mixing.apply_mix(docs_df, mix),
                "shard",
                "position",
                "doc_id",
                "source",
                "text",
            )
        )
    assert_same_rows(*mixes)
    assert "Python" not in get_executed_plan(mix.placements)

    # "é" has 40 words and is capped at 120. The remaining 3,920 words are split 1 : 2 : 1.
    targets = {"B": 980, "b": 1960, "é": 120, None: 980}
    assert dict(collect_rows(mix.sources, "source", "target")) == targets
    words_by_source = Counter()
    copy_counts = Counter()
    positions_by_shard = defaultdict(list)
    for shard, position, doc_id, source, text in mixes[0]:
        words_by_source[source] += len(text.split())
        copy_counts[source, doc_id] += 1
        positions_by_shard[shard].append(position)
    assert words_by_source == targets
    repeats = {(source, count) for (source, _), count in copy_counts.items()}
    assert repeats == {("B", 1), ("B", 2), ("b", 1), ("é", 3), (None, 2), (None, 3)}
    assert len(positions_by_shard) == 5
    assert all(
        positions == list(range(1, len(positions) + 1)) and len(positions) in (80, 82)
        for positions in positions_by_shard.values()
    )


def test_mix_handles_edge_cases_and_truncates_last_copy_to_target(spark):
    long_text = generate_text("long", 100_000).replace("0 ", "0\n\t")
    rows = [
        (1, None, "blank"),
        (2, " ", "blank"),
        (None, "no id", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
    ]
    rows += [(4, long_text, "long"), (5, "not wanted", "unlisted")]
    docs_df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    weights = [("blank", 1), ("a", None), ("a", 1), ("long", 1), ("absent", 5)]
    mix = mixing.plan_mix(
        docs_df,
        create_df(spark, {"source": "string", "weight": "double"}, weights),
        least_shards=1,
    )
    assert_same_rows(
        mix.documents.select("doc_id", "size"), enumerate([0, 0, 2, 100_000, 2], 1)
    )
    truncated_text = long_text.rsplit(maxsplit=2)[0]
    expected = [(3, 0, "x y"), (3, 1, "x y"), (3, 2, "x y"), (4, 0, truncated_text)]
    mixed_df = mixing.apply_mix(docs_df, mix).select(
        "doc_id", "epoch", "text", "size", "shard"
    )
    assert_same_rows(mixed_df, [(*row, "extra", 0) for row in expected])
