"""Binary token id encoding and word-level caching for byte-level tokenizers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa

from kerbflow.llm.arrays import sorted_distinct
from kerbflow.llm.tasks import chunk_by_weight

# Token ids are stored in binary columns as little-endian uint32, the layout that training jobs memory-map.
ID_TYPE, ID_BYTES = "<u4", 4
# Pre-tokenizes text into contractions, words, numbers, symbols and whitespace. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARACTERS = 1 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def encode_by_word(
    rows: Iterable[Any],
    encode_words: Callable[[Sequence[str]], Iterable[bytes]],
    max_cache_bytes: int,
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each row's `id` and the token ids of its `text`, calling `encode_words` only for uncached words.

    The split pattern has no lookbehind and never matches across a boundary from non-whitespace to whitespace, so a
    text can be split there and the parts tokenized independently. The word cache is cleared once it exceeds
    `max_cache_bytes`.
    """
    cache, cached_bytes = {}, 0
    for chunk in chunk_by_weight(
        rows, lambda row: len(row.text) + 64, CHUNK_CHARACTERS
    ):
        words, boundaries = _split_into_words([row.text.encode() for row in chunk])
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if cached_bytes > max_cache_bytes:
            cache, cached_bytes = {}, 0
        cache_misses = [word for word in unique_words if word not in cache]
        cache.update(zip(cache_misses, encode_words(cache_misses), strict=True))
        cached_bytes += 128 * len(cache_misses) + 3 * sum(map(len, cache_misses))
        _, offsets, ids = (
            pa.array(list(map(cache.get, unique_words)), pa.large_binary())
            .take(words.indices)
            .buffers()
        )
        for row, (start, end) in zip(
            chunk, pairwise(np.frombuffer(offsets, np.int64)[boundaries].tolist())
        ):
            yield row.id, ids[start:end].to_pybytes()


def _split_into_words(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading whitespace, and the word index of each text boundary."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    boundaries = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    # Split only after visible ASCII or a two-byte character from U+00C0 up, since these are never whitespace.
    can_split = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    offsets = sorted_distinct(np.concatenate([spaces[can_split], boundaries]))
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(offsets, boundaries)
