"""Test language profiles against a reference implementation and check accuracy on synthetic languages."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from kerbflow.llm.language_id import fit_profiles, identify_language
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, to_sorted_rows

SIZE, TOP = 300, 100


def reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        words = "".join(
            character if character.isalpha() else " "
            for character in (text or "").lower()
        ).split()
        line = "".join(f" {word}" for word in words)
        padded = f"{line}  "
        counts.update(
            padded[start : start + length]
            for start in range(len(line))
            for length in (1, 2, 3)
        )
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def reference_prediction(text, profiles):
    doc_profile = reference_profile([text], TOP)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile[ngram] - rank) if ngram in profile else SIZE
                for ngram, rank in doc_profile.items()
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (len(doc_profile) * SIZE)


def make_labelled_df(spark, rows):
    return add_conflicting_columns(make_df(spark, "text string, lang string", rows))


def predict_languages(spark, rows, profiles):
    prediction = identify_language(col("text"), profiles, TOP).alias("guess")
    return (
        documents(spark, rows).select("doc_id", prediction).select("doc_id", "guess.*")
    )


def test_predictions_match_reference_and_are_correct_on_unseen_texts(spark):
    rng = Random(0)
    training = [
        (generate_prose(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    profiles = fit_profiles(
        make_labelled_df(
            spark, [*training, (None, "north"), ("12", "digits"), ("zzz", None)]
        ),
        SIZE,
    )
    ref_profiles = {
        name: reference_profile([text for text, lang in training if lang == name], SIZE)
        for name in SYLLABLES
    }

    labels = dict(enumerate(rng.choices(list(SYLLABLES), k=100), start=100))
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_prose(rng, 12, language))
            for doc_id, language in labels.items()
        ),
    ]
    rows.append(
        (
            200,
            f"{generate_prose(rng, 2_000, 'north')} {generate_prose(rng, 30_000, 'south')}",
        )
    )
    actual = to_sorted_rows(predict_languages(spark, rows, profiles))
    assert_same_rows(
        actual,
        [(doc_id, *reference_prediction(text, ref_profiles)) for doc_id, text in rows],
    )
    assert (labels | {200: "south", 0: "und", 4: "und"}).items() <= {
        row[:2] for row in actual
    }


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_df = make_labelled_df(spark, [("same text", "b"), ("same text", "a")])
    assert to_sorted_rows(
        predict_languages(spark, [(1, "same text")], fit_profiles(tied_df))
    ) == [(1, "a", 1.0)]
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_profiles(tied_df, max_languages=1)


def test_empty_profiles_predict_undetermined_language(spark):
    profiles = fit_profiles(make_labelled_df(spark, []))
    assert to_sorted_rows(predict_languages(spark, [(1, "words")], profiles)) == [
        (1, "und", 0.0)
    ]
    assert to_sorted_rows(predict_languages(spark, [], profiles)) == []
