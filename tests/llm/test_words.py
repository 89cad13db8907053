import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mirante.llm.alignment import longest_common_subsequence, patience_diff
from mirante.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    RaggedArray,
    batch_by_bytes,
    find_words,
    shingles,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    ",",
    " ",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "longerthaneight",
]
TOKENIZATION_RULES = {
    r"[^\x20\x09-\x0D]+": WHITESPACE_TRANSLATION,
    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+": ALPHANUMERIC_TRANSLATION,
}

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
lines = st.lists(st.integers(0, 5), max_size=14)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=6
    ),
    st.sampled_from(list(TOKENIZATION_RULES)),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, word_pattern, width):
    sliced = pa.array(["not part of the batch", *texts], pa.string())[1:]
    shingle_hashes = shingles(
        find_words(sliced, TOKENIZATION_RULES[word_pattern]).hashes, width
    )
    expected_shingles = []
    for text in texts:
        words = re.findall(word_pattern, text.encode().lower().decode())
        expected_shingles.append(
            [
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            ]
        )

    assert shingle_hashes.sizes.tolist() == list(map(len, expected_shingles))
    assert shingle_hashes.distinct().sizes.tolist() == [
        len(set(text_shingles)) for text_shingles in expected_shingles
    ]
    pairs = set(
        zip(sum(expected_shingles, []), shingle_hashes.values.tolist(), strict=True)
    )
    assert len(pairs) == len(dict(pairs)) == len(set(shingle_hashes.values.tolist()))


@hypothesis_settings
@given(st.lists(lines, max_size=4), st.integers(1, 8))
def test_clustered_finds_frequent_values_in_any_window_of_each_text(texts, window_size):
    actual = RaggedArray.from_arrow(pa.array(texts, pa.list_(pa.int64()))).clustered(
        0.5, window_size
    )
    assert actual.to_arrow().to_pylist() == [
        sorted(
            {
                value
                for i, value in enumerate(text)
                if text[i : i + window_size].count(value) >= window_size / 2
            }
        )
        for text in texts
    ]


def test_batches_are_balanced_by_bytes():
    batches = batch_by_bytes(
        pa.array(["x" * 9] * 30 + ["x" * 999] + ["x" * 49] * 4), 100
    )
    assert [len(batch) for batch in batches] == [9, 10, 10, 1, 2, 2, 1]


def is_subsequence(items, sequence):
    remaining = iter(sequence)
    return all(item in remaining for item in items)


@hypothesis_settings
@given(lines, lines)
def test_longest_common_subsequence_has_maximum_length(left, right):
    lcs_lengths = [0] * (len(right) + 1)
    for left_line in left:
        previous_row = lcs_lengths[:]
        for i, right_line in enumerate(right):
            lcs_lengths[i + 1] = max(
                lcs_lengths[i],
                previous_row[i + 1],
                previous_row[i] + (left_line == right_line),
            )
    indices = longest_common_subsequence(left, right)
    assert len(set(indices)) == len(indices) == lcs_lengths[-1]
    assert is_subsequence([left[index] for index in indices], right)


@hypothesis_settings
@given(lines, lines)
def test_patience_diff_preserves_order_of_both_sequences(left, right):
    indices = patience_diff(left, right)
    assert len(set(indices)) == len(indices)
    assert is_subsequence([left[index] for index in indices], right)


def test_patience_diff_prefers_unique_lines_over_longer_match_of_repeated_lines():
    left = [0, 0, 0, 1, 2, 7]
    right = [1, 2, 0, 0, 0, 8]
    assert patience_diff(left, right) == [3, 4]
    assert longest_common_subsequence(left, right) == [0, 1, 2]
