"""Test that the sharded Katz backoff model matches a normalized, dictionary-based reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from kerbflow.llm.katz import RESERVED_MASS, fit_katz, score_texts
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, to_sorted_rows

MAX_DISCOUNTED_COUNT = 5


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.spectra = defaultdict(Counter)
        for context, word_counts in self.followers.items():
            self.spectra[len(context)].update(word_counts.values())
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text):
        padded = ["start"] * (self.order - 1) + reference_tokenize(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discounted(self, count, count_of_counts):
        if count > MAX_DISCOUNTED_COUNT:
            return count
        cutoff_ratio = (
            (MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
            / count_of_counts[1]
        )
        discount = cutoff_ratio < 1 and (
            (count + 1) * count_of_counts[count + 1] / (count * count_of_counts[count])
            - cutoff_ratio
        ) / (1 - cutoff_ratio)
        return count * discount if 0 < discount <= 1 else count - 0.5

    def seen(self, context):
        word_counts = self.followers[context]
        count_of_counts = self.spectra[len(context)]
        total = word_counts.total() + RESERVED_MASS
        return {
            word: self.discounted(count, count_of_counts) / total
            for word, count in word_counts.items()
        }

    def weight(self, context):
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        return self.weight(context) * lower_order_prob

    def row(self, doc_id, text):
        counts = self.followers[()]
        tokens = reference_tokenize(text)
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            unigram_score,
            score,
        )


def generate_markov_texts(rng, count):
    """Generate synthetic texts in which each word strongly predicts the next."""

    def generate_words():
        word_id = 1
        for _ in range(rng.randint(0, 60)):
            word_id = (
                word_id * 7 % 300 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
            )
            yield f"W{word_id}"

    return [" ".join(generate_words()) for _ in range(count)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_across_shards_and_blocks(spark, order):
    rng = Random(order)
    train_texts = [*generate_markov_texts(rng, 400), None, "", *["same text"] * 200]
    eval_rows = [
        *make_edge_case_rows(),
        *enumerate([*train_texts[:50], *generate_markov_texts(rng, 50)], start=100),
    ]
    model = fit_katz(
        documents(spark, enumerate(train_texts)),
        order,
        shard_bytes=8_000,
        block_tokens=1_000,
    )
    reference = ReferenceKatz(train_texts, order)
    assert (
        model.shards > 5 and model.estimator.tokens == reference.followers[()].total()
    )
    assert_same_rows(
        score_texts(documents(spark, eval_rows), model, 700),
        [reference.row(*row) for row in eval_rows],
        1e-7,
    )


def test_reference_is_normalized_and_outperforms_unigram_baseline():
    rng = Random(0)
    reference = ReferenceKatz(
        [*generate_markov_texts(rng, 400), *["same text"] * 20], 3
    )
    vocabulary = list(reference.followers[()])
    for context in [
        *rng.sample(list(reference.followers), 30),
        (),
        (b"same", b"text"),
        (b"never", b"seen"),
    ]:
        oov_mass = (len(vocabulary) + 1) * reference.probability(context, b"unknown")
        assert oov_mass + sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-9)
    *_, unigram_score, score = map(
        sum, zip(*(reference.row(0, text) for text in generate_markov_texts(rng, 100)))
    )
    assert score > 0.9 * unigram_score


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = fit_katz(empty_df)
    assert to_sorted_rows(score_texts(documents(spark, [(1, "two words")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(empty_df, model).count() == 0
