"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency. A document is
compared to a language with the out-of-place distance: the sum, over the document's profile, of each n-gram's rank
difference between the two profiles. An n-gram missing from the language profile gets the maximum penalty.

Each n-gram is packed into one integer of up to three 21-bit code points, so counts are exact in every script.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    inline,
    sort_array,
    struct,
)

from kerbflow.llm.arrays import run_starts, sum_by_key
from kerbflow.llm.tasks import (
    chunk_by_weight,
    map_rows,
    iter_releasing_memory,
    values_of,
)
from kerbflow.operators.groups import top_per_key

UNDETERMINED = "und"
CODE_BITS = 21
CHUNK_CHARACTERS = 2 << 20


class LanguageProfiles(NamedTuple):
    """Zero-based `ranks` indexed by sorted `grams` and sorted `languages`. A missing n-gram has rank `size`."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_profiles(
    docs: DataFrame,
    size: int = 1000,
    max_languages: int = 200,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per language from the labelled documents.

    Rows with a null label or no letters are ignored, and rows are not deduplicated. Ties are broken by n-gram length
    (shortest first), then by code point. To bound the model size, more than `max_languages` labels raise ValueError.
    """

    def count_partition_ngrams(rows):
        letter_table = _letter_table()
        for chunk in chunk_by_weight(
            rows, lambda row: len(row.text) + 64, CHUNK_CHARACTERS
        ):
            counts_by_language = defaultdict(list)
            for row in chunk:
                counts_by_language[row.language].append(
                    _count_ngrams(row.text, letter_table)
                )
            for language, doc_counts in counts_by_language.items():
                yield language, *sum_by_key(*map(np.concatenate, zip(*doc_counts)))

    labelled_df = docs.select(
        col(label_column).cast("string").alias("language"),
        col(text_column).cast("string").alias("text"),
    ).dropna()
    counts_df = (
        map_rows(
            labelled_df,
            count_partition_ngrams,
            "language string, gram array<long>, seen array<long>",
        )
        .select("language", inline(arrays_zip("gram", "seen")))
        .groupBy("language", "gram")
        .agg(F.sum("seen").alias("seen"))
    )
    ranked_df = top_per_key(
        counts_df, ["language"], [desc("seen"), "gram"], size, "rank"
    )
    grams_by_rank = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = dict(
        ranked_df.groupBy("language")
        .agg(grams_by_rank)
        .orderBy("language")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(f"{label_column} holds more than {max_languages} languages")

    grams = np.unique(
        np.array([gram for profile in profiles.values() for gram in profile], np.int64)
    )
    ranks = np.full((len(grams), len(profiles)), size, np.min_scalar_type(size))
    for language_idx, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(grams, profile), language_idx] = np.arange(len(profile))
    return LanguageProfiles(list(profiles), grams, ranks, size)


def identify_language(
    text: Column, profiles: LanguageProfiles, doc_profile_size: int = 400
) -> Column:
    """Return a struct of the nearest `language` and a `score` from 0 (no shared n-grams) to 1 (identical ranking).

    N-grams are counted over the full text without truncation, and the `doc_profile_size` most frequent are compared.
    Null text, text with no letters, or empty profiles give `und` with a score of 0. Ties are broken by language
    name, in ascending order.
    """
    result_type = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @arrow_udf("language string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _letter_table()
        top_k = min(doc_profile_size, profiles.size)
        for texts in iter_releasing_memory(batches):
            doc_counts = (
                _count_ngrams(value or "", letter_table) for value in values_of(texts)
            )
            yield pa.array(
                [
                    _nearest_language(grams, counts, profiles, top_k)
                    for grams, counts in doc_counts
                ],
                result_type,
            )

    return predict_language(text.cast("string"))


def _nearest_language(
    grams: np.ndarray, counts: np.ndarray, profiles: LanguageProfiles, top_k: int
) -> tuple[str, float]:
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    doc_profile = grams[np.argsort(-counts, kind="stable")[:top_k]]
    gram_idx = np.searchsorted(profiles.grams, doc_profile).clip(
        max=len(profiles.grams) - 1
    )
    ranks = profiles.ranks[gram_idx]
    in_profile = (profiles.grams[gram_idx] == doc_profile)[:, None] & (
        ranks < profiles.size
    )
    distances = np.where(
        in_profile, np.abs(ranks - np.arange(len(doc_profile))[:, None]), profiles.size
    ).sum(axis=0)
    best_idx = distances.argmin()
    return profiles.languages[best_idx], float(
        1 - distances[best_idx] / (len(doc_profile) * profiles.size)
    )


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-grams and their counts, after lowercasing and collapsing each run of non-letters to a space."""
    codes = np.frombuffer(f" {text.lower()}".encode("utf-32-le"), "<u4")
    is_letter = letter_table[codes]
    normalized = np.where(is_letter, codes, ord(" "))[
        is_letter | np.append(is_letter[1:], False)
    ]
    codes = np.append(normalized.astype(np.int64), [ord(" "), ord(" ")])
    trigrams = np.sort(
        codes[:-2] << 2 * CODE_BITS | codes[1:-1] << CODE_BITS | codes[2:]
    )
    starts = run_starts(trigrams)
    grams = [trigrams[starts]]
    counts = [np.diff(starts, append=len(trigrams))]
    # Sorted n-grams that share a prefix are contiguous, so summing each run gives the (n-1)-gram counts.
    for _ in range(2):
        prefixes = grams[0] >> CODE_BITS
        starts = run_starts(prefixes)
        grams.insert(0, prefixes[starts])
        counts.insert(0, np.add.reduceat(counts[0], starts))
    return np.concatenate(grams), np.concatenate(counts)


def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
