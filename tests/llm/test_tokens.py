import json
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mirante.llm import tokens
from tests.llm.support import documents, generate_text
from tests.support import get_executed_plan, collect_rows

TEXT_FRAGMENTS = [
    *"aZ1.'é中▁\n\t\r\0\x1c\x7f\x85\xa0́  　﻿😀",
    *" " * 12,
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


def reference_token_counts(path: str, texts) -> list[int]:
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 50_000)
    rng = random.Random(name)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(6000)
    ]
    texts += [generate_text("long", 100_000), "x" * 20_000, None, "", " ", "a b", "a b"]
    counts_df = tokens.count_tokens(
        documents(spark, [(None, text) for text in texts]), path, batch_bytes=4000
    )
    non_null_texts = [text or "" for text in texts]
    expected = [
        (len(text.encode()), count)
        for text, count in zip(
            non_null_texts, reference_token_counts(path, non_null_texts), strict=True
        )
    ]
    assert collect_rows(counts_df, "n_bytes", "n_tokens") == expected
    assert "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunking_at_every_word_end_preserves_token_counts(monkeypatch, name):
    monkeypatch.setattr(tokens, "PART_CHARS", 0)
    rng = random.Random(name)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    fragments = [*TEXT_FRAGMENTS, *'あア가½",/;、。，', "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    encode, _ = tokens._load_encoder(path.suffix, path.read_bytes())
    assert encode(texts) == reference_token_counts(str(path), texts)


@pytest.mark.parametrize(
    "unit",
    ["天气很好，我们去公园。", '{"id":1,"tags":["a","b"]}', "one\n", "wide  gaps  "],
)
def test_long_text_without_single_space_separators_is_split_into_bounded_chunks(unit):
    chunks = list(tokens._chunk_text(unit * 50_000))
    assert "".join(chunks) == unit * 50_000
    assert max(map(len, chunks)) <= tokens.PART_CHARS + len(unit)


def test_text_is_not_split_when_tokens_can_span_spaces(spark, tmp_path):
    # A synthetic vocabulary in which "x y" is one token.
    model = {
        "type": "BPE",
        "vocab": {"x": 0, " ": 1, "y": 2, "x ": 3, "x y": 4},
        "merges": [["x", " "], ["x ", "y"]],
    }
    path = tmp_path / "across.json"
    path.write_text(json.dumps({"version": "1.0", "model": model}))
    docs_df = documents(spark, [(1, "x y"), (2, None)]).withColumnRenamed(
        "lang", "n_tokens"
    )
    assert collect_rows(tokens.count_tokens(docs_df, str(path)), "n_tokens") == [
        (1,),
        (0,),
    ]
