"""Test that sequence packing preserves every token, keeps padding low and balances cost across sequences."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbflow.llm.packing import PackingConfig, Piece, plan_sequences, pack_documents
from kerbflow.llm.queries import TOKENIZER_FILE
from kerbflow.llm.token_ids import ID_TYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    generate_tokenizer_edge_cases,
)
from tests.support import get_query_plan, to_sorted_rows


def test_packs_every_token_exactly_once_without_gaps_on_edge_cases(spark):
    rng = Random(0)
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    texts = [
        *generate_tokenizer_edge_cases(500),
        *(generate_prose(rng, rng.randint(1, 900)) for _ in range(100)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    tokenizer = Tokenizer.from_file(str(path))
    tokens = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    packed_df = pack_documents(
        documents(spark, rows), path, PackingConfig(pool_tokens=20_000)
    )
    assert to_sorted_rows(packed_df) == to_sorted_rows(packed_df)

    sequence_lengths = Counter()
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in tokens.items()}
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        span = slice(piece.start, piece.start + piece.length)
        assert (
            np.frombuffer(piece.ids, ID_TYPE).tolist()
            == tokens[piece.doc_id][span]
            != []
        )
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(tokens[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        coverage[piece.doc_id][span] += 1
    assert max(sequence_lengths.values()) == 1024
    assert all(
        (coverage[doc_id] == count).all()
        for doc_id, count in Counter(row[0] for row in rows).items()
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    packed_df = pack_documents(
        spark.range(0).selectExpr("id AS doc_id", "'' AS text"),
        resolve_tokenizer_path(TOKENIZER_FILE),
    )
    assert packed_df.count() == 0 and "Exchange" not in get_query_plan(packed_df)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_assigns_piece_to_lowest_cost_sequence_rather_than_shortest():
    sequences = plan_sequences(
        [6, 4, 3, 2], PackingConfig(capacity=10, attention_weight=1)
    )
    assert sequences == [
        [Piece(0, 0, 6)],
        [Piece(1, 0, 4), Piece(2, 0, 3), Piece(3, 0, 2)],
    ]


def test_splits_pieces_that_do_not_fit_across_remaining_capacity():
    sequences = plan_sequences([600] * 100, PackingConfig())
    assert (
        len(sequences) == 59
        and sum(piece.length for sequence in sequences for piece in sequence) == 60_000
    )


def test_keeps_padding_low_and_balances_cost_better_than_first_fit():
    config = PackingConfig()
    lengths = (
        np.random.default_rng(0)
        .lognormal(4.5, 0.8, 5000)
        .astype(int)
        .clip(1, 600)
        .tolist()
    )
    sequences = plan_sequences(lengths, config)
    assert sum(lengths) > 0.99 * 1024 * len(sequences)
    used, first_fit_costs = np.zeros((2, len(sequences) + 5))
    for length in sorted(lengths, reverse=True):
        bin_index = np.argmax(used + length <= 1024)
        used[bin_index] += length
        first_fit_costs[bin_index] += config.cost(length)
    balanced_costs = [
        sum(config.cost(piece.length) for piece in sequence) for sequence in sequences
    ]
    assert max(balanced_costs) < first_fit_costs.max()
    assert np.ptp(np.percentile(balanced_costs, [5, 95])) < 0.7 * np.ptp(
        np.percentile(first_fit_costs[used > 0], [5, 95])
    )
