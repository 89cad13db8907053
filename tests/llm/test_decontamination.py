import random
import re

import pytest

from mirante.llm import decontamination
from mirante.llm.decontamination import benchmark_overlap
from tests.llm.support import documents, generate_text, table
from tests.support import collect_rows


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def overlap_by_brute_force(text, items, window_words):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(len(item), window_words)
        windows = [item[i : i + width] for i in range(len(item) - width + 1) if item]
        for start in range(len(words)):
            if words[start : start + width] in windows:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("window_words", "shingle_words", "bitmap_bytes"), [(10, 5, 2**24), (4, 2, 8)]
)
def test_overlap_matches_brute_force(
    spark, monkeypatch, window_words, shingle_words, bitmap_bytes
):
    monkeypatch.setattr(decontamination, "MOST_BITMAP_BYTES", bitmap_bytes)
    rng = random.Random(0)
    items = [
        (
            item_id,
            generate_text(item_id, item_id % 17, vocabulary=4 if item_id % 3 else 50),
        )
        for item_id in range(30)
    ]
    texts = []
    for doc_id in range(120):
        quoted_words = rng.choice(items)[1].upper().split()[rng.randrange(3) :]
        padding = [
            generate_text(
                (doc_id + seed_offset) / 2, rng.choice([0, 3, 40]), vocabulary=4
            )
            for seed_offset in (0, 0.5)
        ]
        texts.append(
            f"{padding[0]} {rng.choice([' ', ', ', '\n-']).join(quoted_words)}. {padding[1]}"
        )

    docs_df = documents(spark, enumerate(texts))
    benchmark_df = table(spark, "benchmark", items)
    actual = sorted(
        collect_rows(
            benchmark_overlap(docs_df, benchmark_df, window_words, shingle_words)
        )
    )
    for text, (_, n_words, spans, item_ids) in zip(texts, actual, strict=True):
        matched_positions = [
            position for span in spans for position in range(span["start"], span["end"])
        ]
        assert (n_words, matched_positions, item_ids) == overlap_by_brute_force(
            text, items, window_words
        )


def test_overlap_handles_edge_cases(spark):
    item = generate_text("item", 12)
    items = [(1, item), (1, item), (2, item), (3, None), (4, "?!"), (None, "Été chaud")]
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "été chaud"),
        (None, "Été chaud"),
    ]
    rows.append((4, f"{generate_text('long', 300_000)} {item}"))
    actual = collect_rows(
        benchmark_overlap(documents(spark, rows), table(spark, "benchmark", items))
    )
    assert sorted(actual, key=lambda row: (row[0] or 0, row[1])) == [
        (None, 2, [{"start": 0, "end": 2}], []),
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 2, [], []),
        *[(3, 12, [{"start": 0, "end": 12}], [1, 2])] * 2,
        (4, 300_012, [{"start": 300_000, "end": 300_012}], [1, 2]),
    ]


def test_empty_benchmark_has_no_overlap(spark):
    overlap_df = benchmark_overlap(
        documents(spark, [(1, "a b")]), table(spark, "benchmark", [])
    )
    assert collect_rows(overlap_df) == [(1, 2, [], [])]
