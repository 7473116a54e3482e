"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the last preserve
their input columns, regardless of name. `run` materializes each stage's output to shared storage, so losing an
executor recomputes at most part of one stage. Every stage returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from kerbflow.llm.jaccard import drop_near_duplicates
from kerbflow.llm.language_id import fit_profiles, identify_language
from kerbflow.llm.packing import pack_documents
from kerbflow.llm.quality import fit_quality_model, quality_score
from kerbflow.llm.queries import TOKENIZER_FILE, read_corpus_table
from kerbflow.llm.secret_model import fit_secret_model
from kerbflow.llm.secret_scan import label_findings, redact_secrets
from kerbflow.llm.tasks import prepare_document_scan, materialize_to_storage
from kerbflow.llm.token_ids import resolve_tokenizer_path

MIN_QUALITY_SCORE = 0.5
MIN_LANGUAGE_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    docs = prepare_document_scan(docs)
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(col("text"), model) >= MIN_QUALITY_SCORE)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in `lang`.

    A document's own `lang` label may be null or wrong. If no document is labelled, no language can be identified.
    """
    docs = prepare_document_scan(docs)
    return docs.filter(
        identify_language(col("text"), fit_profiles(docs))["score"]
        >= MIN_LANGUAGE_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster.

    Documents are linked when their Jaccard similarity on five-word shingles is at least 0.8.
    """
    return drop_near_duplicates(
        prepare_document_scan(docs), shingle_words=5, threshold=0.8
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. Other rows, including null texts, are unchanged."""
    docs = prepare_document_scan(docs)
    redacted = redact_secrets(col("text"), fit_secret_model(label_findings(docs)))
    length = when(redacted != col("text"), F.length(redacted)).otherwise(col("n_chars"))
    return docs.withColumns({"text": redacted, "n_chars": length})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Return one row per segment, with token `ids` and a checksum."""
    segments = pack_documents(
        prepare_document_scan(docs), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_per_group),
    ("secret_scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
