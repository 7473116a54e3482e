"""Cost-balanced packing of documents into training sequences.

With attention masked at document boundaries, a piece of `n` tokens costs `n + attention_weight * n**2`. Pieces are
sorted by descending length and greedily assigned to the lowest-cost sequence with enough remaining capacity.

Each task tokenizes its own documents and packs them in pools of a few thousand sequences. A pool is large enough
to balance well and wastes less than one sequence at its end, so token ids never need a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kerbflow.llm.tasks import chunk_by_weight, map_rows, select_id_and_text
from kerbflow.llm.token_ids import ID_BYTES, ID_TYPE, encode_by_word
from kerbflow.llm.word_tokenizer import WordTokenizer, load_byte_level_definition

WORD_CACHE_BYTES = 32 << 20
PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class PackingConfig(NamedTuple):
    """Sequence packing parameters.

    The default `attention_weight` assumes a transformer with hidden size 768: attention adds `n / (6 * hidden_size)`
    to each token's cost. Gaps under `smallest_gap` tokens are left as padding, not filled by splitting a document.
    """

    capacity: int = 1024
    attention_weight: float = 1 / (6 * 768)
    smallest_gap: int = 8
    pool_tokens: int = 4_000_000

    def cost(self, length: int) -> float:
        return length + self.attention_weight * length * length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    config: PackingConfig = PackingConfig(),
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and return one row per packed piece with its token `ids`.

    A piece covers `length` of its document's `doc_tokens` tokens from `start`, and sits at `offset` in its sequence.
    Sequence ids are unique but not consecutive, and are deterministic for a given partitioning.

    Null or empty text produces a piece with only the EOS token, and long text is split into multiple pieces.
    Duplicate rows and rows with a null id are packed normally. Equal-length pieces are placed in id order, and
    cost ties go to the first sequence. Empty input produces no rows.
    """
    if (
        min(config.capacity, config.smallest_gap, config.pool_tokens) < 1
        or config.attention_weight < 0
    ):
        raise ValueError(
            f"sizes must be positive and the weight must not be negative: {config}"
        )
    definition = load_byte_level_definition(tokenizer_path)

    def pack_partition(rows):
        eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()
        tokenized = encode_by_word(
            rows, WordTokenizer(definition).encode, WORD_CACHE_BYTES
        )
        encoded = ((doc_id, ids + eos_bytes) for doc_id, ids in tokenized)
        sequence_id = TaskContext.get().partitionId() << 32
        for pool in chunk_by_weight(
            encoded, lambda doc: len(doc[1]) // ID_BYTES, config.pool_tokens
        ):
            lengths = [len(ids) // ID_BYTES for _, ids in pool]
            for sequence in plan_sequences(lengths, config):
                offset = 0
                for doc_idx, start, length in sequence:
                    doc_id, ids = pool[doc_idx]
                    piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    yield doc_id, start, length, lengths[
                        doc_idx
                    ], sequence_id, offset, config.cost(length), piece
                    offset += length
                sequence_id += 1

    # Sort so that a retried task sees the same row order and assigns the same sequence ids.
    sorted_df = select_id_and_text(docs, id_column, text_column).sortWithinPartitions(
        "id", "text"
    )
    return map_rows(sorted_df, pack_partition, f"`{id_column}` long, {PIECE_SCHEMA}")


def plan_sequences(lengths: Sequence[int], config: PackingConfig) -> list[list[Piece]]:
    """Bin-pack documents of the given `lengths` into a near-minimal number of sequences."""
    capacity = config.capacity
    pieces = [
        Piece(doc_idx, start, min(capacity, length - start))
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    sequences: list[list[Piece]] = [[] for _ in range(-(-sum(lengths) // capacity))]
    # Pieces only get shorter, so a sequence stays in `waiting_heap` (keyed by tokens used) until the current one fits.
    waiting_heap = [(0, 0.0, seq_idx) for seq_idx in range(len(sequences))]
    available_heap: list[tuple[float, int, int]] = []
    unassigned_pieces = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        while waiting_heap and waiting_heap[0][0] + piece.length <= capacity:
            used_tokens, cost, seq_idx = heapq.heappop(waiting_heap)
            heapq.heappush(available_heap, (cost, seq_idx, used_tokens))
        if available_heap:
            cost, seq_idx, used_tokens = heapq.heappop(available_heap)
            sequences[seq_idx].append(piece)
            heapq.heappush(
                waiting_heap,
                (used_tokens + piece.length, cost + config.cost(piece.length), seq_idx),
            )
        else:
            unassigned_pieces.append(piece)
    _fill_gaps(sequences, unassigned_pieces, config)
    return sequences


def _fill_gaps(
    sequences: list[list[Piece]], pieces: list[Piece], config: PackingConfig
) -> None:
    """Split unassigned pieces across the remaining gaps, largest gap first, adding new sequences as needed."""
    gap_sizes = (
        config.capacity - sum(piece.length for piece in sequence)
        for sequence in sequences
    )
    gaps = [
        (-gap_size, seq_idx)
        for seq_idx, gap_size in enumerate(gap_sizes)
        if gap_size >= config.smallest_gap
    ]
    heapq.heapify(gaps)
    for doc_idx, start, length in pieces:
        while length:
            if not gaps:
                gaps.append((-config.capacity, len(sequences)))
                sequences.append([])
            neg_gap_size, seq_idx = heapq.heappop(gaps)
            fill_length = min(length, -neg_gap_size)
            sequences[seq_idx].append(Piece(doc_idx, start, fill_length))
            start = start + fill_length
            length = length - fill_length
            if -neg_gap_size - fill_length >= config.smallest_gap:
                heapq.heappush(gaps, (neg_gap_size + fill_length, seq_idx))
