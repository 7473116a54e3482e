"""Training and calibration of the network that distinguishes secrets from false positives."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, substring, xxhash64

from kerbflow.llm.arrays import logistic
from kerbflow.llm.convnet import Example, Network, log_odds, init_network, train
from kerbflow.llm.tasks import chunk_by_weight, map_rows, materialize_to_storage

# Common key alphabets: hexadecimal, Base32, Base62, and standard and URL-safe Base64.
KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
WINDOW_CHARACTERS, BATCH_CHARACTERS = 256, 1 << 15
# The calibration histogram bins log odds in steps of 1/20, clipped to this magnitude.
STEPS_PER_LOG_ODDS, LARGEST_LOG_ODDS = 20, 100
_ASSIGNMENT_PATTERN = re.compile(r"""[:=] *["']?\Z""")


class SecretModel(NamedTuple):
    """A trained network, its Platt scaling parameters, and probability thresholds keyed by `is_assigned`."""

    network: Network
    slope: float
    offset: float
    thresholds: dict[bool, float]

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return logistic(
            self.slope * _max_log_odds(self.network, examples) + self.offset
        )


def is_assigned(example: Example) -> bool:
    """Return whether the value follows a colon or an equals sign, as opposed to appearing standalone in the text."""
    return _ASSIGNMENT_PATTERN.search(example.before) is not None


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.99,
    sample_rows: int = 10_000,
    steps: int = 400,
    seed: int = 0,
) -> SecretModel | None:
    """Train a model on findings with string columns `before`, `value` and `after` and a boolean `secret` label.

    A quarter of the distinct values is held out. The network is trained on up to `sample_rows` of the rest, half per
    class, with long values truncated to one window. All held-out findings are used to calibrate its output and set
    the thresholds, which are 0.5 or lower if needed to reach the target `recall`.

    Null strings are treated as empty, unlabelled findings are ignored, and duplicates are dropped. Returns None
    unless the training set contains both classes.
    """
    text_columns = (coalesce(name, lit("")).alias(name) for name in Example._fields)
    distinct_df = materialize_to_storage(
        findings.filter(col("secret").isNotNull())
        .select(*text_columns, "secret")
        .distinct()
    )
    is_held_out = pmod(xxhash64("value"), lit(4)) == 0
    train_df = distinct_df.filter(~is_held_out).withColumn(
        "value", substring("value", 1, WINDOW_CHARACTERS)
    )

    def sample_class(is_secret: bool) -> list[Example]:
        class_df = train_df.filter(col("secret") == is_secret).select(*Example._fields)
        sample_df = class_df.orderBy(xxhash64(*Example._fields)).limit(sample_rows // 2)
        return [Example(*row) for row in sample_df.collect()]

    positives = sample_class(True)
    negatives = sample_class(False)
    if not positives or not negatives:
        return None
    batches = _generate_balanced_batches(positives, negatives, steps, Random(seed))
    network = train(init_network(np.random.default_rng(seed)), batches)
    return _calibrate(network, distinct_df.filter(is_held_out), recall)


def _generate_balanced_batches(
    positives: list[Example],
    negatives: list[Example],
    steps: int,
    rng: Random,
    group_size: int = 12,
) -> Iterator[tuple[list[Example], np.ndarray]]:
    """Yield class-balanced batches: half real findings, and half synthetic values inserted into real contexts.

    Known findings cover few formats, so without augmentation the network would not generalize beyond the rules.
    """
    findings = positives + negatives
    words = [
        word
        for finding in findings
        for word in re.findall("[a-z]{2,}", f"{finding.before} {finding.after}")
    ]
    for _ in range(steps):
        synthetic_pos = [
            finding._replace(value=_random_key(rng))
            for finding in rng.choices(findings, k=group_size)
        ]
        synthetic_neg = [
            finding._replace(value=_random_non_secret(rng, words))
            for finding in rng.choices(findings, k=group_size)
        ]
        examples = [
            *rng.choices(positives, k=group_size),
            *synthetic_pos,
            *rng.choices(negatives, k=group_size),
            *synthetic_neg,
        ]
        yield examples, np.repeat([1.0, 0.0], 2 * group_size)


def _random_key(rng: Random) -> str:
    prefix = "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 4))
    ) + rng.choice("_-")
    return rng.choice(["", prefix]) + "".join(
        rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(20, 64))
    )


def _random_non_secret(rng: Random, words: Sequence[str]) -> str:
    """Generate a random value that resembles an identifier, a path, a date or a long number."""
    numbers = [
        str(rng.randrange(10 ** rng.randint(2, 5))) for _ in range(rng.randint(3, 5))
    ]
    if not words or rng.random() < 0.25:
        return rng.choice(["", "-", ".", "/"]).join(numbers)
    convert_case = rng.choice([str.lower, str.upper, str.title])
    parts = [
        *map(convert_case, rng.choices(words, k=rng.randint(2, 5))),
        *numbers[: rng.randint(0, 1)],
    ]
    return rng.choice(["", "_", "-", "/"]).join(rng.sample(parts, len(parts)))


def _max_log_odds(network: Network, examples: Sequence[Example]) -> np.ndarray:
    """Score each full value in windows and return the maximum log odds per example."""
    windows = (
        (
            index,
            example._replace(
                value=example.value[max(0, end - WINDOW_CHARACTERS) : end]
            ),
        )
        for index, example in enumerate(examples)
        for end in [
            *range(WINDOW_CHARACTERS, len(example.value), WINDOW_CHARACTERS),
            len(example.value),
        ]
    )
    max_logits = np.full(len(examples), -np.inf)
    for batch in chunk_by_weight(
        windows, lambda window: 16 + sum(map(len, window[1])), BATCH_CHARACTERS
    ):
        example_idx, batch_windows = zip(*batch)
        np.maximum.at(max_logits, list(example_idx), log_odds(network, batch_windows))
    return max_logits.clip(-LARGEST_LOG_ODDS, LARGEST_LOG_ODDS)


def _calibrate(network: Network, held_out_df: DataFrame, recall: float) -> SecretModel:
    def score_partition(rows):
        for batch in chunk_by_weight(
            rows, lambda row: 64 + len(row.value), BATCH_CHARACTERS
        ):
            examples = [Example(row.before, row.value, row.after) for row in batch]
            binned_logits = (
                np.floor(_max_log_odds(network, examples) * STEPS_PER_LOG_ODDS)
                / STEPS_PER_LOG_ODDS
            )
            yield from zip(
                binned_logits, map(is_assigned, examples), (row.secret for row in batch)
            )

    scored_df = map_rows(
        held_out_df, score_partition, "level double, assigned boolean, secret boolean"
    )
    histogram = sorted(scored_df.groupBy(*scored_df.columns).count().collect())
    logits, assigned_flags, labels, counts = np.array(histogram, float).reshape(-1, 4).T
    slope, offset = _fit_platt_scaling(logits, labels == 1, counts)

    thresholds = {False: 0.5, True: 0.5}
    for assigned in thresholds:
        positive_mask = (labels == 1) & (assigned_flags == assigned)
        if positive_mask.any():
            true_positives = counts[positive_mask][::-1].cumsum()[::-1]
            logit_threshold = logits[positive_mask][
                true_positives >= recall * true_positives[0]
            ][-1]
            thresholds[assigned] = min(
                0.5, float(logistic(slope * logit_threshold + offset))
            )
    return SecretModel(network, slope, offset, thresholds)


def _fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the calibration slope and offset (Platt, 1999). Return the identity if a class is missing or slope <= 0."""
    num_positives = counts[is_secret].sum()
    num_negatives = counts[~is_secret].sum()
    if not num_positives or not num_negatives:
        return 1.0, 0.0
    targets = np.where(
        is_secret, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = logistic(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            counts * predicted * (1 - predicted)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (counts * (targets - predicted))
        )
    return (
        (float(coefficients[0]), float(coefficients[1]))
        if coefficients[0] > 0
        else (1.0, 0.0)
    )
