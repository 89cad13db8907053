import random

import pytest

from mirante.llm import line_dedup
from mirante.llm.line_dedup import remove_repeated_lines
from tests.llm.support import CONFLICTING_COLUMNS, documents, generate_text
from tests.support import assert_same_rows, collect_rows


def lines(pattern: str) -> str:
    """Build a text from a pattern: a long line per letter, a blank line per space and a short line per digit."""
    return "\n".join(
        generate_text(char, 8) if char.isalpha() else char.strip() for char in pattern
    )


def deduplicate_texts(spark, texts: list[str], **options) -> list[str]:
    """Return each text after line deduplication, assigning document IDs in list order."""
    docs_df = documents(spark, enumerate(texts)).select("doc_id", "text")
    return [
        text
        for _, text in sorted(
            collect_rows(remove_repeated_lines(docs_df, **options), "doc_id", "text")
        )
    ]


@pytest.mark.parametrize(
    ("rare_copies", "lopsided"),
    [(1000, 8), (1000, 0), (1, 8)],
    ids=["sent whole", "looked up", "on shared lines"],
)
def test_removes_duplicate_blocks_from_later_document(
    spark, monkeypatch, rare_copies, lopsided
):
    monkeypatch.setattr(line_dedup, "LOPSIDED", lopsided)
    cases = [
        ("ab1c de", "ab1c de"),
        ("ab1c de", ""),
        ("fb1cg", "fg"),
        ("dehab", "h"),
        ("i1j", "i1j"),
        ("k k", "k k"),
        (" f l g ", "l "),
        *((f"{letter}a", letter) for letter in "mnopqrstuvwxyz"),
        ("BABA", "BABA"),
        ("ABCAB", "C"),
    ]
    docs_df = documents(
        spark,
        reversed(
            [(doc_id, lines(pattern)) for doc_id, (pattern, _) in enumerate(cases)]
        ),
    )
    deduped_df = remove_repeated_lines(docs_df, rare_copies=rare_copies)
    actual = sorted(
        collect_rows(deduped_df, "doc_id", "text", "removed_lines", "copied_from")
    )
    assert [row[1:3] for row in actual] == [
        (lines(after), len(before) - len(after)) for before, after in cases
    ]
    assert [row[3] for row in actual[:7]] == [[], [0], [0], [0], [], [], [2]]


def test_handles_source_with_each_line_copied_by_a_different_document(spark):
    quotes = [f"this is the saying with number {i}" for i in range(20_000)]
    # The short line first occurs in another document, and is removed only as part of a block shared with the source.
    source_text = "\n".join([*quotes, "Anon."])
    quoting_rows = [
        (2 + i, f"own {i}\n{quote}\nAnon.") for i, quote in enumerate(quotes)
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, [(0, "Anon."), (1, source_text), *quoting_rows]).select(
            "doc_id", "text"
        )
    )
    expected = [
        (0, "Anon."),
        (1, source_text),
        *((doc_id, text.partition("\n")[0]) for doc_id, text in quoting_rows),
    ]
    assert sorted(collect_rows(deduped_df, "doc_id", "text")) == expected


def test_removes_duplicate_passages_regardless_of_order(spark):
    passages = [generate_text(f"passage {i}", 60) for i in range(11)]
    mixed_lines = [generate_text(i, 8) if i % 3 else f"v{i}" for i in range(1000)]
    shuffled = random.Random(0).sample(mixed_lines, len(mixed_lines))
    originals = ["\n".join(passages), "\n".join(mixed_lines), lines("1a2b3c")]
    duplicates = [
        *["\n".join(passages[::-1])] * 2,
        "\n".join([*shuffled[:500], "own", *shuffled[500:]]),
        lines("3b1c2a"),
    ]
    assert deduplicate_texts(spark, originals + duplicates) == [
        *originals,
        "",
        "",
        "own",
        "",
    ]


@pytest.mark.parametrize("copies", [999, 1001])
def test_empties_duplicates_regardless_of_count(spark, copies):
    # The original's short lines first occur in another document. The last copy omits the blank line, forcing a lookup.
    originals = [lines("1x2"), lines("1a 2b")]
    assert (
        deduplicate_texts(
            spark, [*originals, *[originals[1]] * (copies - 1), lines("1a2b")]
        )
        == originals + [""] * copies
    )


def test_empties_duplicate_when_all_lines_of_original_occur_earlier(spark):
    texts = [lines(pattern) for pattern in ("a", "x1", "a1", "a1")]
    assert deduplicate_texts(spark, texts) == [*texts[:2], "1", ""]


def test_removes_short_multiword_block_shared_by_many_documents(spark):
    def build_pages(block: str, count: int) -> list[str]:
        return [f"{generate_text(f'{block} {i}', 8)}\n{block}" for i in range(count)]

    boilerplate_groups = [
        build_pages("Read more.", 50),
        build_pages("Log in", 5),
        build_pages("Home\nContact", 5),
    ]
    # Not removed: a single word, a block in too few documents, and a line that is frequent within one document only.
    unchanged = [
        *build_pages("Yes.", 50),
        *build_pages("I agree.", 4),
        "\n".join(["Oh no."] * 50),
        *build_pages("Oh no.", 1),
    ]
    deduped = [
        text.partition("\n")[0] if i else text
        for group in boilerplate_groups
        for i, text in enumerate(group)
    ]
    assert (
        deduplicate_texts(
            spark,
            [*unchanged, *(text for group in boilerplate_groups for text in group)],
        )
        == unchanged + deduped
    )


def test_line_dedup_handles_edge_cases(spark):
    long_text = "\n".join(generate_text(seed, 6) for seed in range(30_000))
    repetitive_text = "\n".join([lines("r")] * 30_000)
    unchanged = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "\n\n"),
        (None, lines("a")),
        *[(5, lines("ab"))] * 2,
    ]
    unchanged += [(7, long_text), (9, repetitive_text)]
    changed = [
        *[(6, f" {lines('a')}\r\n{lines('c')}")] * 2,
        (8, f"own\n{long_text}"),
        (10, repetitive_text),
    ]
    docs_df = documents(spark, unchanged + changed).withColumnRenamed(
        "lang", "removed_lines"
    )
    deduped_df = remove_repeated_lines(docs_df)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [*unchanged, *[(6, lines("c"))] * 2, (8, "own"), (10, "")],
    )
    assert deduped_df.columns == [*docs_df.columns, "copied_from"]
    assert set(
        collect_rows(deduped_df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {("extra",) * len(CONFLICTING_COLUMNS)}
