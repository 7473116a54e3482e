"""Document quality classification with an additive model over language-agnostic text statistics.

Each feature's lookup table can be plotted as a curve, which makes it easy to explain why a document was rejected.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from kerbflow.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from kerbflow.llm.arrays import extend_hashes, run_starts, sorted_distinct, word_hashes
from kerbflow.llm.tasks import (
    map_rows,
    iter_releasing_memory,
    select_id_and_text,
    values_of,
)
from kerbflow.operators.joins import broadcast_if_small

PROSE_PUNCTUATION = ".,;:?'\"()-"
# Uppercase letters, digits, prose punctuation, other symbols and whitespace.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    set(string.punctuation) - set(PROSE_PUNCTUATION),
    string.whitespace,
)
_CLASS_MEMBERSHIP = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)


class TextFeatures(NamedTuple):
    """Model features, in the order of the model's lookup tables. The `*_share` fields are ratios from 0 to 1."""

    size: float
    word_length: float
    line_length: float
    byte_entropy: float
    capital_share: float
    digit_share: float
    prose_mark_share: float
    symbol_share: float
    space_share: float
    repeated_word_share: float
    top_word_share: float
    doubled_word_share: float
    repeated_trigram_share: float
    repeated_line_share: float
    finished_line_share: float


def extract_text_features(text: str) -> TextFeatures:
    """Compute features over the full text. All features are 0 for empty text."""
    data, words = text.encode(), word_hashes(text)
    byte_count = max(len(data), 1)
    word_count = max(len(words), 1)
    byte_freqs = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / byte_count
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    uppercase, digits, punctuation, symbols, whitespace = (
        _CLASS_MEMBERSHIP @ byte_freqs
    ).tolist()
    repeat_counts = np.diff(run_starts(np.sort(words)), append=len(words)) - 1
    trigrams = extend_hashes(extend_hashes(words[:-2], words[1:-1]), words[2:])
    lines = Counter(filter(None, map(bytes.strip, data.splitlines())))
    line_count = max(lines.total(), 1)
    return TextFeatures(
        size=len(data),
        word_length=len(data) * (1 - whitespace) / word_count,
        line_length=len(words) / line_count,
        byte_entropy=-float(nonzero_freqs @ np.log2(nonzero_freqs)),
        capital_share=uppercase,
        digit_share=digits,
        prose_mark_share=punctuation,
        symbol_share=symbols,
        space_share=whitespace,
        repeated_word_share=repeat_counts.sum() / word_count,
        top_word_share=repeat_counts.max(initial=0) / word_count,
        doubled_word_share=np.count_nonzero(words[1:] == words[:-1]) / word_count,
        repeated_trigram_share=(len(trigrams) - len(sorted_distinct(trigrams)))
        / word_count,
        repeated_line_share=sum(
            len(line) * (count - 1) for line, count in lines.items()
        )
        / byte_count,
        finished_line_share=sum(
            count for line, count in lines.items() if line[-1] in b'.?!"'
        )
        / line_count,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train on up to `sample_rows` labelled documents, sampled by lowest id hash, without shuffling the text.

    Null labels, labels other than 0 or 1, and labels with no matching document are ignored. Documents and labels are
    deduplicated by id, and conflicting labels resolve to 0 (low quality). With no training data, the model scores
    every text 0.5.
    """
    texts_df = select_id_and_text(docs, id_column, text_column)
    labels_df = labels.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("double").alias("label"),
    )
    sample_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df.select("id"), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(sample_rows)
    )
    features_df = map_rows(
        texts_df.join(broadcast_if_small(sample_df, sample_rows), "id"),
        lambda rows: (
            (row.id, row.label, np.array(extract_text_features(row.text), float))
            for row in rows
        ),
        "id long, label double, shape array<double>",
    )
    examples = (
        features_df.groupBy("id", "label")
        .agg(F.max("shape").alias("shape"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        examples["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TextFeatures._fields))
    )
    return fit_additive(features, examples["label"].to_numpy(), config)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that a text of any length is high quality. Deterministic; null is scored as empty."""

    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            features = np.array(
                [extract_text_features(value or "") for value in values_of(texts)],
                float,
            )
            yield pa.array(
                model.probability(features.reshape(-1, len(TextFeatures._fields)))
            )

    return predict_quality(text.cast("string"))
