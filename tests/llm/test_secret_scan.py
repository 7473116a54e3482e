"""Test secret detection and redaction. All keys, passwords and numbers are synthetic."""

from __future__ import annotations

import string
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbflow.llm.convnet import Example, compute_gradient, log_odds, init_network
from kerbflow.llm.secret_model import (
    _calibrate,
    _fit_platt_scaling,
    fit_secret_model,
    is_assigned,
)
from kerbflow.llm.secret_scan import find_secrets, label_findings, redact_secrets
from tests.llm.corpus import LONG_TEXT, documents, make_edge_case_rows, generate_prose
from tests.support import make_df, to_sorted_rows

FINDINGS_SCHEMA = "before string, value string, after string, secret boolean"
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def embed_in_prose(rng, snippet):
    return f"{generate_prose(rng, 12)} {snippet} {generate_prose(rng, 12)}"


def detect_spans(spark, texts, model):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", find_secrets(col("text"), model))
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row[1]]
        for text, row in zip(texts, sorted(rows))
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    snippets = [f'token = "{random_string(rng, HEX, 40)}"' for _ in range(80)]
    snippets += [random_string(rng, string.digits, 16) for _ in range(80)]
    texts = [embed_in_prose(rng, snippet) for snippet in snippets]
    return fit_secret_model(
        label_findings(
            documents(
                spark, [*make_edge_case_rows(), *enumerate(texts + texts[:1] * 100)]
            )
        )
    )


def test_rules_match_leftmost_with_code_point_offsets_and_skip_short_values(spark):
    cases = {
        None: [],
        "": [],
        f"\U0001f600é API_key': '{HEX}'": [
            ("assign", f"API_key': '{HEX}"),
            ("hex", HEX),
        ],
        "PASSWD=abcdef secret = short": [("assign", "PASSWD=abcdef")],
        "password=token: swallowed": [],
        "to\N{KELVIN SIGN}en=abcdefgh token\t=abcdefgh": [],
        f"x{ACCESS}y {ACCESS[:19]}": [("access", ACCESS)],
        f"{HEX[:23]} g{HEX[:24]}g {'a' * 24}": [("hex", HEX[:24]), ("hex", "a" * 24)],
        f"{LONG_TEXT} apikey:a.b-c/d": [("assign", "apikey:a.b-c/d")],
    }
    assert detect_spans(spark, list(cases), None) == list(cases.values())


def test_model_detects_unseen_key_formats_with_few_false_positives(spark, model):
    rng = Random(1)
    base62 = string.ascii_letters + string.digits
    keys = [
        rng.choice(["", "sk_", "pat-"])
        + random_string(rng, base62, rng.randint(30, 50))
        for _ in range(100)
    ]
    negatives = [random_string(rng, string.digits, 16) for _ in range(50)]
    negatives += [
        generate_prose(rng, 5).lower().replace(" ", "-").replace(".", "-2024")
        for _ in range(50)
    ]
    long_key = "then-" * 20_000 + random_string(rng, base62, 300)
    detections = detect_spans(
        spark,
        [embed_in_prose(rng, value) for value in (*keys, *negatives, long_key)],
        model,
    )
    assert (
        sum(spans == [("learned", key)] for spans, key in zip(detections, keys)) >= 97
    )
    assert sum(map(bool, detections[100:200])) <= 1
    assert detections[200] == [("learned", long_key)]


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (100, f'é token = "{HEX}" and {ACCESS}.')]
    redacted_df = documents(spark, rows).select(
        "doc_id", redact_secrets(col("text"), model)
    )
    assert to_sorted_rows(redacted_df) == to_sorted_rows(
        [*make_edge_case_rows(), (100, 'é token = "[SECRET]" and [SECRET].')]
    )


def test_fit_returns_none_without_both_classes(spark):
    assert fit_secret_model(label_findings(documents(spark, []))) is None
    assert (
        fit_secret_model(
            make_df(
                spark,
                FINDINGS_SCHEMA,
                [(None, HEX, None, True), ("a", "b", "c", None)] * 2,
            )
        )
        is None
    )
    assert detect_spans(spark, [], None) == []


def test_calibration_lowers_threshold_to_meet_target_recall(spark, model):
    rng = Random(2)
    hard_positives = [
        Example("pin: ", random_string(rng, string.digits, 16), "") for _ in range(20)
    ]
    easy_positives = [
        Example("key: ", random_string(rng, HEX, 40), "") for _ in range(180)
    ]
    negatives = [
        Example("pin: ", random_string(rng, string.digits, 16), "") for _ in range(400)
    ]
    findings = [
        *((*example, True) for example in hard_positives + easy_positives),
        *((*example, False) for example in negatives),
    ]
    calibrated = _calibrate(
        model.network, make_df(spark, FINDINGS_SCHEMA, findings), recall=0.97
    )
    assert (
        is_assigned(hard_positives[0])
        and calibrated.thresholds[True] < calibrated.thresholds[False] == 0.5
    )
    assert (
        0.97
        <= np.mean(
            calibrated.probabilities(hard_positives + easy_positives)
            >= calibrated.thresholds[True]
        )
        < 1
    )


def test_platt_scaling_recovers_true_log_odds():
    logits = np.linspace(-8, 8, 33)
    positive_rate = 1 / (1 + np.exp(1 - 0.5 * logits))
    coefficients = _fit_platt_scaling(
        np.tile(logits, 2),
        np.repeat([True, False], 33),
        1e5 * np.concatenate([positive_rate, 1 - positive_rate]),
    )
    assert coefficients == pytest.approx((0.5, -1), abs=1e-3)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = init_network(rng)
    labels = np.array([1.0, 0.0])
    examples = [Example("key = ", "a1B2c3", " é"), Example("", "2024", "")]

    def compute_loss():
        logits = log_odds(network, examples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    assert log_odds(network, examples[1:]) == pytest.approx(
        log_odds(network, examples)[1:]
    )
    for weights, gradient in zip(network, compute_gradient(network, examples, labels)):
        loss_before = compute_loss()
        step = rng.normal(scale=1e-8, size=weights.shape)
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
