"""Test the production queries on the sample tables, using reference SQL or held-out rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from kerbflow.llm import queries, statements
from tests.support import assert_same_rows

REFERENCE_SQL = {
    "embedding_groups": statements.EMBEDDING_GROUPS_SQL,
    "nearest_embeddings": statements.NEAREST_EMBEDDINGS_SQL,
    "url_verdicts": statements.URL_VERDICTS_SQL,
    "text_groups": statements.TEXT_GROUPS_SQL,
}
EXPECTED_COLUMNS = {
    "document_languages": "doc_id held_out lang_pred score",
    "token_round_trip": "doc_id n_tokens ids_sha256 decoded_sha256",
    "packed_sequences": "doc_id start length ids_crc32 doc_tokens sequence_id offset cost",
    "text_likelihoods": "doc_id held_out n_tokens n_known train_tokens base_score score",
    "document_quality": "doc_id held_out score predicted",
    "document_secrets": "doc_id n_assign n_access n_hex base_sha256 spans value_spans",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Yield a DuckDB connection with the sample tables and each query result registered as views."""
    names = [*REFERENCE_SQL, *EXPECTED_COLUMNS]
    with duckdb.connect() as connection, ThreadPoolExecutor(3) as pool:
        for table in ("documents", "embeddings", "labels", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        for name, result in zip(
            names,
            pool.map(
                lambda name: getattr(queries, name)(spark, sample_dir).toArrow(), names
            ),
        ):
            connection.register(name, result)
        yield connection


def all_checks_pass(connection, query):
    return all(connection.sql(query).fetchall()[0])


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, name):
    actual, expected = (
        results.sql(sql).to_arrow_table()
        for sql in (f"FROM {name}", REFERENCE_SQL[name])
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_returns_expected_columns_for_every_document(results, name):
    assert results.sql(f"FROM {name}").columns == EXPECTED_COLUMNS[name].split()
    assert all_checks_pass(
        results,
        f"SELECT count(DISTINCT doc_id) = (SELECT count(*) FROM documents) FROM {name}",
    )


@pytest.mark.parametrize(
    ("name", "fold", "folds"),
    [
        ("document_languages", 0, 5),
        ("text_likelihoods", 1, 5),
        ("document_quality", 1, 3),
    ],
)
def test_assigns_folds_by_crc32_of_doc_id(results, name, fold, folds):
    rows = results.sql(f"SELECT doc_id, held_out FROM {name}").fetchall()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out in rows
    )


def test_models_meet_metric_thresholds_on_held_out_rows(results):
    for query in (
        "SELECT avg((lang = lang_pred)::INT) > 0.98 FROM document_languages JOIN documents USING (doc_id)",
        "SELECT avg((quality = predicted)::INT) > 0.97 FROM document_quality JOIN labels USING (doc_id)",
        "SELECT sum(score) > sum(base_score) FROM text_likelihoods",
    ):
        assert all_checks_pass(results, f"{query} WHERE held_out"), query


def test_tokens_round_trip_and_pack_with_low_padding(results):
    round_trip_sql = "SELECT bool_and(decoded_sha256 = sha256(text)) FROM token_round_trip JOIN documents USING (doc_id)"
    packing_sql = """
        SELECT bool_and(doc_tokens = n_tokens + 1), sum(length) > 0.99 * 1024 * count(DISTINCT sequence_id)
        FROM packed_sequences JOIN token_round_trip USING (doc_id)
    """
    assert all_checks_pass(results, round_trip_sql) and all_checks_pass(
        results, packing_sql
    )


def test_reports_secret_spans_only_for_matching_documents(results):
    rows = results.sql(
        "SELECT text, n_hex, base_sha256, spans FROM document_secrets JOIN documents USING (doc_id)"
    )
    for text, n_hex, digest, spans in rows.fetchall():
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{24,}", text)
        ]
        assert (n_hex, hex_spans) == (len(hex_spans), re.findall(r"hex:\d+:\d+", spans))
        assert digest == hashlib.sha256(spans.encode()).hexdigest()
    assert all_checks_pass(results, "SELECT sum(n_assign) > 0 FROM document_secrets")
