"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid under `join`, with `encode(a + b) == join(encode(a), encode(b))`. Each match of the split
pattern is recursively halved into short leaves, and adjacent encodings are joined bottom-up by re-encoding a window
around their boundary.

The window can stop growing because a token sequence is the encoding of its bytes if and only if every adjacent token
pair is stable, i.e. unchanged when re-encoded in isolation: the first merge to cross a token boundary in the full
sequence would also be the best merge within that pair. All pairs inside the window and inside either half are
already stable, so only the two pairs at the window's edges need to be checked.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbflow.llm.tasks import map_rows, select_id_and_text
from kerbflow.llm.token_ids import ID_TYPE, SPLIT_PATTERN, encode_by_word

Tokens = tuple[int, ...]

LEAF_BYTES, LEAF_TOKENS = 4, 1024
CACHE_ENTRIES, CACHED_LENGTH = 1 << 17, 32
WORD_CACHE_BYTES = 96 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a BPE rank file. Each line holds a Base64-encoded token and its rank, which is also its token ID."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some bytes have no token")
    return ranks


def encode_documents(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Return each document's ID and token `ids`. With `round_trip`, also return the `decoded` bytes.

    Produces one output row per input row without a shuffle, including duplicates and rows with a null ID. Null and
    empty texts yield no tokens. Texts and words are never truncated, and there are no special tokens.
    """

    def encode_rows(rows):
        codec = TreeCodec(ranks)
        for doc_id, ids in encode_by_word(
            rows, lambda words: map(codec.encode_text, words), WORD_CACHE_BYTES
        ):
            yield (
                (doc_id, ids, codec.decode(np.frombuffer(ids, ID_TYPE)))
                if round_trip
                else (doc_id, ids)
            )

    schema = f"`{id_column}` long, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return map_rows(
        select_id_and_text(docs_df, id_column, text_column), encode_rows, schema
    )


def decode_documents(
    encoded_df: DataFrame,
    ranks: Mapping[bytes, int],
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's ID and `decoded` bytes. Null decodes to empty bytes; unknown token IDs raise an error."""

    def decode_rows(rows):
        codec = TreeCodec(ranks)
        return (
            (row.id, codec.decode(np.frombuffer(row.ids or b"", ID_TYPE)))
            for row in rows
        )

    tokens_df = encoded_df.select(
        col(id_column).cast("long").alias("id"), col(ids_column).alias("ids")
    )
    return map_rows(tokens_df, decode_rows, f"`{id_column}` long, decoded binary")


class TreeCodec:
    """Per-task BPE encoder and decoder. Short segments and windows recur across words, so they are cached."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._spellings = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self._spellings[rank] = token
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._encode_short = lru_cache(CACHE_ENTRIES)(self.encode)
        self._recode_short = lru_cache(CACHE_ENTRIES)(self._recode)

    def encode_text(self, text: str) -> bytes:
        ids: list[int] = []
        for match in map(str.encode, self._split(text)):
            token_id = self._ranks.get(match)
            ids += self.encode(match) if token_id is None else (token_id,)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, data: bytes) -> Tokens:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        encode = self._encode_short if middle <= CACHED_LENGTH else self.encode
        return self.join(encode(data[:middle]), encode(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a window at their boundary, doubling each side until it is stable."""
        n_left = n_right = 1
        while True:
            head = left[:-n_left]
            window = left[-n_left:] + right[:n_right]
            tail = right[n_right:]
            reencoded = (
                self._recode_short(window)
                if len(window) <= CACHED_LENGTH
                else self._recode(window)
            )
            if reencoded == window:
                return left + right
            left_stable = not head or self._stays((head[-1], reencoded[0]))
            right_stable = not tail or self._stays((reencoded[-1], tail[0]))
            if left_stable and right_stable:
                return head + reencoded + tail
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return b"".join(self._spellings[ids].tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _stays(self, pair: Tokens) -> bool:
        return self._recode_short(pair) == pair

    def _recode(self, tokens: Tokens) -> Tokens:
        return self._merge(b"".join(map(self._spellings.item, tokens)))

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the lowest-rank adjacent pair, leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        # Token boundaries as a doubly linked list; a removed boundary has no successor.
        next_pos = [*range(1, size + 1), None]
        prev_pos = [None, *range(size)]
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, end = heapq.heappop(merges)
            middle = next_pos[start]
            if middle is None or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
            for low, high in ((prev_pos[start], end), (start, next_pos[end])):
                if (
                    low is not None
                    and high is not None
                    and (rank := get_rank(data[low:high])) is not None
                ):
                    heapq.heappush(merges, (rank, low, high))
        return tuple(
            [
                get_rank(data[start:end])
                for start, end in enumerate(next_pos)
                if end is not None
            ]
        )
