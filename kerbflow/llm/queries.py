"""Queries that run each operator on its full table in an input directory, using the production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
)

from kerbflow.llm.bpe import encode_documents, read_ranks
from kerbflow.llm.embedding_dedup import find_embedding_duplicates
from kerbflow.llm.jaccard import find_near_duplicates
from kerbflow.llm.katz import fit_katz, score_texts
from kerbflow.llm.language_id import fit_profiles, identify_language
from kerbflow.llm.mtree import build_index, search_index
from kerbflow.llm.packing import pack_documents
from kerbflow.llm.quality import fit_quality_model, quality_score
from kerbflow.llm.secret_model import fit_secret_model
from kerbflow.llm.secret_scan import LEARNED, RULES, find_secrets, label_findings
from kerbflow.llm.tasks import prepare_document_scan
from kerbflow.llm.token_ids import ID_BYTES, resolve_tokenizer_path
from kerbflow.llm.url_filter import apply_url_rules, create_rule_table
from kerbflow.llm.vectors import is_finite

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings (cosine similarity >= 0.98) within each label, keeping one per cluster."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th id, with components quantized to 1/64."""
    quantized = transform(
        "embedding", lambda component: floor(component.cast("double") * 64)
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    matches_df = search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )
    return matches_df.withColumn("score", col("score").try_cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles fitted on an 80% training split."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(0, folds=5)
    prediction = identify_language(col("text"), fit_profiles(docs.filter(~is_held_out)))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the token ids and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return encode_documents(
        read_documents(spark, data_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        (length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return each piece's position and checksum."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz bigram model fitted on an 80% training split."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, folds=5)
    model = fit_katz(docs.filter(~is_held_out))
    train_tokens = lit(model.estimator.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels of two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, folds=3)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(col("text"), model).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets, and return per-rule counts, a digest of the rule matches, and all spans.

    For an assignment, `spans` covers the full match and `value_spans` covers only the secret value.
    """
    docs = read_documents(spark, data_dir)
    model = fit_secret_model(label_findings(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(
                    ":", span["kind"], span[start_field], span["end"]
                ),
            ),
            ",",
        )

    return docs.select(
        "doc_id", find_secrets(col("text"), model).alias("found")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(filter_spans(*RULES, LEARNED)).alias("spans"),
        format_spans(filter_spans(*RULES, LEARNED), "value_start").alias("value_spans"),
    )


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl's URL rules to every page. URLs that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_document_scan(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in `fold` out of `folds`. Only the id is hashed, so the split is deterministic."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold
