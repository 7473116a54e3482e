"""NumPy helpers for sort-based aggregation and word hashing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash

MAX_BULK_WORD_BYTES = 32
_EIGHT_SPACES = np.frombuffer(b" " * 8, "<u8")
_PREFIX_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each value array."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], *(
        np.add.reduceat(values[order], starts) for values in value_arrays
    )


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash per word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def bulk_word_hashes(texts: Sequence[str]) -> list[np.ndarray]:
    """Hash the words of each text in vectorised 8-byte chunks. Splits like `word_hashes`, but the hashes differ."""
    encoded = [text.encode() for text in texts]
    data = b" ".join([b"", *encoded, b" " * 8]).lower()
    codes = np.frombuffer(data, np.uint8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts

    def read_chunks(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        # Words contain no spaces, so after XOR with spaces a zero byte can only occur past the end of a word.
        xored = uint64_view[starts[word_indices] + offset] ^ _EIGHT_SPACES
        return xored & _PREFIX_BYTE_MASKS.take(
            lengths[word_indices] - offset, mode="clip"
        )

    hashes = extend_hashes(np.ones(1, np.uint64), read_chunks(slice(None), 0))
    for offset in range(8, MAX_BULK_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        hashes[remaining] = extend_hashes(
            hashes[remaining], read_chunks(remaining, offset)
        )
    for word_index in np.flatnonzero(lengths > MAX_BULK_WORD_BYTES):
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    text_boundaries = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    return [hashes[start:end] for start, end in pairwise(text_boundaries.tolist())]


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Hash word sequences by combining each prefix hash with the hash of the next word."""
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = (prefix_hashes ^ prefix_hashes >> np.uint64(30)) * np.uint64(
        0xBF58476D1CE4E5B9
    ) + next_hashes
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
