"""Test that tree-reduction BPE produces the same token IDs as tiktoken and decodes them losslessly."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.bpe import TreeCodec, decode_documents, encode_documents, read_ranks
from kerbflow.llm.queries import RANK_FILE
from kerbflow.llm.token_ids import ID_TYPE, SPLIT_PATTERN, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_tokenizer_edge_cases,
)
from tests.support import make_df, to_sorted_rows


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return TreeCodec(ranks)


def test_edge_cases_match_tiktoken_and_round_trip(spark, ranks):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_tokenizer_edge_cases(2000), start=100),
    ]
    encode = make_reference_encoder(ranks)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, np.array(encode(text), ID_TYPE).tobytes(), text.encode())
        for doc_id, text in texts
    ]
    docs_df = documents(spark, rows)
    assert to_sorted_rows(
        encode_documents(docs_df, ranks, round_trip=True)
    ) == to_sorted_rows(expected)
    decoded_df = decode_documents(encode_documents(docs_df, ranks), ranks)
    assert to_sorted_rows(decoded_df) == to_sorted_rows(
        (doc_id, text_bytes) for doc_id, _, text_bytes in expected
    )


def test_empty_and_null_inputs_produce_empty_output(spark, ranks):
    assert encode_documents(documents(spark, []), ranks).count() == 0
    assert to_sorted_rows(encode_documents(documents(spark, [(1, None)]), ranks)) == [
        (1, b"")
    ]
    assert to_sorted_rows(
        decode_documents(
            make_df(spark, "doc_id bigint, ids binary", [(1, None)]), ranks
        )
    ) == [(1, b"")]


@settings(max_examples=300, deadline=None, database=None)
@given(
    parts=st.lists(
        st.text("aeinrst =", max_size=12).map(str.encode), min_size=3, max_size=3
    )
)
def test_encodings_form_a_monoid(codec, parts):
    a, b, c = map(codec.encode, parts)
    assert (
        codec.join(codec.join(a, b), c)
        == codec.join(a, codec.join(b, c))
        == codec.encode(b"".join(parts))
    )
    assert codec.join(a, ()) == codec.join((), a) == a


@pytest.mark.parametrize("seed", range(20))
def test_window_expansion_matches_tiktoken_for_random_ranks(seed):
    rng = Random(seed)
    candidate_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"abc", repeat=length)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(candidate_tokens, 200),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = TreeCodec(ranks)
    encode = make_reference_encoder(ranks)
    for _ in range(100):
        text = "".join(rng.choices("aabc", k=rng.randint(1, 80)))
        assert np.frombuffer(codec.encode_text(text), ID_TYPE).tolist() == encode(text)
