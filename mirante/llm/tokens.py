"""Count tokens by batch encoding in an Arrow UDF. The UDF returns only counts, and no shuffle is needed.

Texts are split at safe boundaries: single spaces between two visible characters, which no token spans. This keeps
tokenizer inputs small for texts of any length, lets repeated pieces be encoded once, and allows batching by byte size.
With a byte-level vocabulary, long runs without such spaces, like Chinese prose or compact JSON, are also split where a
word is followed by punctuation or a line break.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    make_valid_utf8,
    octet_length,
    struct,
    zeroifnull,
)

from mirante.llm.rows import with_struct_fields
from mirante.llm.words import SPACE, RaggedArray, batch_by_bytes

if TYPE_CHECKING:
    from tokenizers import Tokenizer

REMEMBERED_BYTES = 2**26
"""Approximate memory limit per task for caching the token counts of encoded pieces."""

PART_CHARS = 2**15
"""Pieces are chunked at the first word boundary after this many characters, if the vocabulary allows it."""

_ENCODED_BYTES = 2**16
_ENTRY_BYTES = 100

# UTF-8 lead bytes of the Unicode blocks that contain whitespace or the SentencePiece word boundary marker.
_MAY_BE_BLANK = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3, 0xEF))
# A visible character followed by a space, in its literal, SentencePiece or byte-level form.
_ACROSS_A_SPACE = re.compile("[!-~][ ▁Ġ]")
# A digit or a Latin, kana, Han or Hangul letter, followed by a field, clause or line delimiter.
_WORD_END = re.compile(r'[0-9A-Za-zぁ-ゖァ-ヺ一-龥가-힣](?=[\t\n\r ",./;、。，])')
_PROBE = "In the end, it's 12 345 (or so) of the café's well-known guests . They don't mind : a b"

Encoder = Callable[[list[str]], list[int]]


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while word_end := _WORD_END.search(text, start + PART_CHARS):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def _make_chunked_encoder(encode: Encoder) -> Encoder:
    """Wrap ``encode`` to chunk long texts, since a tokenizer needs about 100 times its input size in memory."""

    def encode_chunked(texts: list[str]) -> list[int]:
        if max(map(len, texts)) <= PART_CHARS:
            return encode(texts)
        return [
            sum(encode([chunk])[0] for chunk in _chunk_text(text)) for text in texts
        ]

    return encode_chunked


def _has_byte_level_pretokenizer_only(tokenizer: Tokenizer) -> bool:
    """Check whether the byte-level regex, which splits words from punctuation, is the only step before the merges."""
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_unsafe_token = any(
        token.single_word or _WORD_END.search(f"{token.content} ")
        for token in added_tokens
    )
    return is_plain and tokenizer.normalizer is None and not has_unsafe_token


def _load_encoder(kind: str, vocabulary: bytes) -> tuple[Encoder, Iterable[str]]:
    """Load the encoder and its tokens. Libraries are imported lazily and run single-threaded on the task's one core."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=vocabulary)
        tokens = processor.id_to_piece(list(range(len(processor))))
        return (
            lambda texts: list(map(len, processor.encode(texts, num_threads=1))),
            tokens,
        )

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return (
        _make_chunked_encoder(encode)
        if _has_byte_level_pretokenizer_only(tokenizer)
        else encode
    ), tokenizer.get_vocab()


def _split_at_safe_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before every safe space (zero-copy). Return the pieces and the index of each text's first piece."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    is_visible = (data > SPACE) & (data != 0x7F)
    may_be_blank = _MAY_BE_BLANK[data]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (
        (data[1:-1] == SPACE) & is_visible[:-2] & is_visible[2:] & ~may_be_blank[2:]
    )
    is_split[2:] &= ~may_be_blank[:-1]
    is_split[3:] &= ~may_be_blank[:-2]
    is_split[offsets - offsets[0]] = is_split[offsets - offsets[0] - 1] = False

    split_offsets = np.flatnonzero(is_split).astype(np.int32) + offsets[0]
    insert_idx = np.searchsorted(split_offsets, offsets)
    bounds = np.insert(split_offsets, insert_idx, offsets)
    pieces = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), texts.buffers()[2]
    )
    return pieces, insert_idx + np.arange(len(offsets))


def _spaces_to_skip(encode: Encoder, tokens: Iterable[str]) -> int | None:
    """Return 0 if the tokenizer needs a piece's leading space, 1 if it adds its own, or None if splitting is unsafe."""
    if any(map(_ACROSS_A_SPACE.search, tokens)):
        return None
    first, *rest = _split_at_safe_spaces(pa.array([_PROBE]))[0].to_pylist()
    totals = [
        sum(encode([first, *(piece[skip:] for piece in rest)])) for skip in (0, 1)
    ]
    return next(
        (skip for skip, total in enumerate(totals) if [total] == encode([_PROBE])), None
    )


class _TokenCounter:
    def __init__(self, encode: Encoder, tokens: Iterable[str]):
        self._encode = encode
        self._skip = _spaces_to_skip(encode, tokens)
        self._known = {}
        self._spent = 0

    def _lengths(self, texts: pa.Array, skip: int = 0) -> list[int]:
        batches = (
            [text[skip:] for text in batch.to_pylist()]
            for batch in batch_by_bytes(texts, _ENCODED_BYTES)
        )
        return [length for batch in batches if batch for length in self._encode(batch)]

    def _remembered_lengths(self, pieces: pa.Array) -> np.ndarray:
        if self._spent > REMEMBERED_BYTES:
            self._known, self._spent = {}, 0
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        uncached = [piece for piece in distinct if piece not in self._known]
        self._known.update(
            zip(
                uncached,
                self._lengths(pa.array(uncached, pa.string()), self._skip),
                strict=True,
            )
        )
        self._spent += sum(map(len, uncached)) + _ENTRY_BYTES * len(uncached)
        return np.fromiter(map(self._known.get, distinct), np.int64, len(distinct))[
            dict_encoded.indices.to_numpy()
        ]

    def count(self, texts: pa.Array) -> pa.Array:
        if self._skip is None:
            return pa.array(self._lengths(texts), pa.int64())
        pieces, bounds = _split_at_safe_spaces(texts)
        lengths = np.zeros(len(pieces), np.int64)
        is_continuation = np.ones(len(pieces), bool)
        is_continuation[bounds[:-1]] = False
        lengths[~is_continuation] = self._lengths(pieces.filter(~is_continuation))
        lengths[is_continuation] = self._remembered_lengths(
            pieces.filter(is_continuation)
        )
        return pa.array(RaggedArray(lengths, bounds).totals(lengths))


def count_tokens(
    docs: DataFrame, vocabulary_path: str, batch_bytes: int = 2**22
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to ``docs``, using a ``.json`` or SentencePiece ``.model`` vocabulary.

    No special tokens are added and nothing is truncated; special-token strings in the text get the library's default
    handling. Null text is treated as empty. Only ``text`` is read, so duplicate rows get the same counts. The file is
    read on the driver and shipped with the tasks, which process about ``batch_bytes`` of text at a time.
    """
    kind = Path(vocabulary_path).suffix
    if kind not in (".json", ".model"):
        raise ValueError(
            f"{vocabulary_path} is neither a .json nor a .model vocabulary"
        )
    vocabulary = Path(vocabulary_path).read_bytes()

    def count_batch_tokens(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(*_load_encoder(kind, vocabulary))
        for texts in text_batches:
            batches = batch_by_bytes(texts.cast(pa.string()).fill_null(""), batch_bytes)
            yield pa.concat_arrays([counter.count(batch) for batch in batches])

    n_tokens = arrow_udf(count_batch_tokens, "long")(make_valid_utf8("text"))
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return with_struct_fields(
        docs, struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )
