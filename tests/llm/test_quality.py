"""Test the additive model and quality classifier on held-out rows. The low-quality texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbflow.llm.additive import BoostingConfig, fit_additive
from kerbflow.llm.quality import fit_quality_model, quality_score, extract_text_features
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(rng, count):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:3] * 30),
    ]
    texts = (generate_prose(rng, rng.randint(30, 200)) for _ in range(count))
    return [
        (text, 1) if rng.random() < 0.8 else (rng.choice(corruptions)(text), 0)
        for text in texts
    ]


def scores(spark, rows, model):
    return to_sorted_rows(
        documents(spark, rows).select("doc_id", quality_score(col("text"), model))
    )


def test_model_fit_on_noisy_sample_classifies_unseen_texts_and_edge_cases(spark):
    rng = Random(0)
    training = generate_labelled_texts(rng, 700)
    held_out = generate_labelled_texts(rng, 300)
    labels = [
        (doc_id, label ^ (rng.random() < 0.05))
        for doc_id, (_, label) in enumerate(training)
    ]
    labels += [labels[0], (1, None), (2, 7), (None, 1), (10**6, 0)]
    docs_df = documents(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _) in enumerate(training)),
            (0, training[0][0]),
        ],
    )
    model = fit_quality_model(
        docs_df,
        add_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels)),
        sample_rows=500,
    )

    actual = scores(
        spark,
        [
            *make_edge_case_rows(),
            *((100 + i, text) for i, (text, _) in enumerate(held_out)),
        ],
        model,
    )
    scores_by_id = dict(actual)
    assert len(actual) == len(make_edge_case_rows()) + 300 and all(
        0 <= score <= 1 for score in scores_by_id.values()
    )
    assert scores_by_id[0] == scores_by_id[1] and scores_by_id[6] == scores_by_id[7]
    assert (
        np.mean(
            [
                (scores_by_id[100 + i] >= 0.5) == label
                for i, (_, label) in enumerate(held_out)
            ]
        )
        >= 0.98
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert scores(spark, [(1, "words"), (2, None)], model) == [(1, 0.5), (2, 0.5)]
    assert scores(spark, [], model) == []


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probability(features[3000:]) >= 0.5) == labels[3000:])

    interaction_model = fit_additive(
        features[:3000], labels[:3000], BoostingConfig(pairs=1)
    )
    assert (1, 3) in interaction_model.tables and held_out_accuracy(
        interaction_model
    ) > 0.95
    assert (
        held_out_accuracy(
            fit_additive(features[:3000], labels[:3000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_extracts_expected_text_features():
    features = extract_text_features("Go go GO 12!\nend.\nend.\n")
    assert (features.size, features.line_length, features.finished_line_share) == (
        23,
        2,
        1,
    )
    assert (
        features.repeated_word_share,
        features.top_word_share,
        features.doubled_word_share,
    ) == (3 / 6, 2 / 6, 3 / 6)
    char_ratios = (
        features.capital_share,
        features.digit_share,
        features.symbol_share,
        features.repeated_line_share,
    )
    assert char_ratios == pytest.approx((3 / 23, 2 / 23, 1 / 23, 4 / 23))
    assert not any(extract_text_features(""))
