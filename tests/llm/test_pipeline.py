"""Test that every pipeline stage is applied, including on edge-case rows. The texts and secret key are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from kerbflow.llm.queries import TOKENIZER_FILE
from kerbflow.llm.tasks import materialize_to_storage
from kerbflow.llm.token_ids import ID_TYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import make_arrow_table, make_df, to_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
CLEAN, JUNK = range(200), range(200, 240)
FOREIGN, COPY, NEAR_COPY, LEAKING = range(300, 304)
KEY = "5f3a9c0e71b24d68" * 2


def write_corpus(directory, docs, labels) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), directory / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, labels), directory / "labels.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    texts = {
        doc_id: generate_prose(
            rng, rng.randint(80, 300), ("north", "south")[doc_id % 2]
        )
        for doc_id in CLEAN
    }
    texts |= {
        doc_id: generate_prose(rng, rng.randint(80, 300)).upper().replace(" ", "!! ")
        for doc_id in JUNK
    }
    text_with_secret = (
        f'{generate_prose(rng, 150)} token = "{KEY}" {generate_prose(rng, 100)}'
    )
    return texts | {
        FOREIGN: generate_prose(rng, 150, "east"),
        COPY: texts[0],
        NEAR_COPY: f"{texts[2]} On.",
        LEAKING: text_with_secret,
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, texts, tmp_path_factory):
    languages = {doc_id: ("north", "south")[doc_id % 2] for doc_id in CLEAN}
    docs = [
        (doc_id, text, languages.get(doc_id), "web", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK) if doc_id % 3
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)


def test_packed_tokens_decode_to_exactly_the_clean_documents(spark, texts, corpus_dir):
    tokens_by_doc = {}
    for doc_id, _, ids in to_sorted_rows(
        run(spark, corpus_dir).select("doc_id", "start", "ids")
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    expected = {
        doc_id: texts[doc_id].replace(KEY, "[SECRET]") for doc_id in (*CLEAN, LEAKING)
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [])).count() == 0


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", []),
        ("language_id", [0, 1, 2, 4]),
        ("ngram_jaccard_join", [3, 7]),
        ("secret_scans", []),
    ],
)
def test_filter_stage_drops_only_rejected_rows_and_preserves_conflicting_columns(
    spark, tmp_path, name, dropped
):
    rows = [
        (doc_id, text, f"l{doc_id}" if text else None, None, None)
        for doc_id, text in make_edge_case_rows()
    ]
    docs_df = materialize_to_storage(
        add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    filtered_df = dict(STAGES)[name](spark, docs_df, write_corpus(tmp_path, [], []))
    assert filtered_df.dtypes == docs_df.dtypes
    expected = to_sorted_rows(docs_df)
    for doc_id in dropped:
        expected.remove(next(row for row in expected if row[0] == doc_id))
    assert to_sorted_rows(filtered_df) == expected


def test_packing_stage_handles_edge_case_rows(spark, corpus_dir):
    docs_df = add_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(*row, None, None, None) for row in make_edge_case_rows()],
        )
    )
    first_pieces_df = dict(STAGES)["packing"](spark, docs_df, corpus_dir).filter(
        "start = 0"
    )
    assert to_sorted_rows(first_pieces_df.select("doc_id")) == to_sorted_rows(
        docs_df.select("doc_id")
    )
