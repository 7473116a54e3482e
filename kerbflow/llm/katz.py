"""An n-gram language model with Katz backoff (Katz, 1987).

    P(w | h) = discounted(c(h w)) / c(h)    if h w was seen
             = weight(h) * P(w | h')        otherwise, where h' is h without its first word

Small counts use Good-Turing discounting. `weight(h)` is the probability mass freed by discounting, divided by the
lower-order mass of the words not seen after h, so every distribution sums to exactly one. The leftover unigram mass
is spread evenly over out-of-vocabulary words, whose number is assumed to be the vocabulary size plus one.

Counts and weights cover every training n-gram, without count cutoffs, in two tables partitioned by a 61-bit hash of
the n-gram. Documents are processed in blocks: each block looks up its distinct n-grams in the tables, then evaluates
its tokens using the lookup results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from kerbflow.llm.arrays import (
    bulk_word_hashes,
    extend_hashes,
    run_starts,
    sorted_distinct,
)
from kerbflow.llm.sharded import (
    MESSAGE_SCHEMA,
    SLICE_SCHEMA,
    merge_lookup_results,
    look_up,
    pack,
    split_by_shard,
    build_summed_table,
    unpack,
    unpack_slice,
)
from kerbflow.llm.tasks import (
    chunk_by_weight,
    map_groups,
    map_rows,
    ensure_stable_partitions,
    select_id_and_text,
)

# Document boundary markers. START is only used as context; END counts as a token.
START, END = np.array([[8], [16]], np.uint64)
# The lowest three bits of a key hold the n-gram order, or 0 for the start marker.
ORDER_BITS = np.uint64(7)
# Added to every context count to reserve probability mass even if all continuations are too frequent to discount.
RESERVED_MASS = 0.01
PART_TOKENS, PART_CHARACTERS = 1 << 16, 1 << 17
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class Estimator(NamedTuple):
    """In-memory model parameters.

    `discounts[order - 1, c]` is subtracted from a count of `c`; counts beyond the table are not discounted.
    """

    discounts: np.ndarray
    tokens: int
    vocabulary: int
    unknown_word: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[order - 1].take(counts, mode="clip")

    def seen(
        self, order: int, counts: np.ndarray, context_counts: np.ndarray | int
    ) -> np.ndarray:
        return (counts - self.discount(order, counts)) / (
            context_counts + RESERVED_MASS
        )


class KatzModel(NamedTuple):
    counts: DataFrame
    weights: DataFrame
    shards: int
    estimator: Estimator


class TokenBlock(NamedTuple):
    """A batch of documents whose word hashes are concatenated in `words`, with start and end markers per document."""

    ids: list[int | None]
    lengths: np.ndarray
    words: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.lengths.cumsum() - self.lengths

    def parts(self) -> Iterator[TokenBlock]:
        """Yield smaller blocks, split on document boundaries, to limit memory use during evaluation."""
        starts = self.starts
        for start, stop in pairwise([*run_starts(starts // PART_TOKENS), len(starts)]):
            lengths = self.lengths[start:stop]
            yield TokenBlock(
                self.ids[start:stop],
                lengths,
                self.words[starts[start] :][: lengths.sum()],
            )

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """For each n from 1 to `order`, yield the keys of the n-grams ending at each position."""
        keys, starts = self.words, self.starts
        for length in range(1, order + 1):
            keys = (
                extend_hashes(np.roll(keys, 1), self.words) if length > 1 else keys
            ) & ~ORDER_BITS | length
            keys[starts] = START * length
            yield keys

    def distinct_grams(self, order: int) -> np.ndarray:
        # A stable sort only has to merge the sorted runs.
        return np.sort(
            np.concatenate([sorted_distinct(keys) for keys in self.grams(order)]),
            kind="stable",
        )

    def payloads(self) -> tuple[bytes, bytes, bytes]:
        ids = np.array(
            [(doc_id or 0, doc_id is not None) for doc_id in self.ids], np.int64
        )
        codes, vocabulary = pd.factorize(self.words)
        return pack(*ids.T, self.lengths), pack(vocabulary), pack(codes)

    @classmethod
    def from_payloads(
        cls, documents: bytes, vocabulary: bytes, codes: bytes
    ) -> TokenBlock:
        ids, id_mask, lengths = unpack(documents).view(np.int64)
        words = unpack(vocabulary)[0][unpack(codes)[0].view(np.int64)]
        return cls(
            [
                doc_id if has_id else None
                for doc_id, has_id in zip(ids.tolist(), id_mask)
            ],
            lengths,
            words,
        )


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    max_discounted_count: int = 5,
    shard_bytes: int = 8 << 20,
    block_tokens: int = 1 << 21,
    text_column: str = "text",
) -> KatzModel:
    """Fit a model of n-grams up to `order` on all texts and write its tables to shared storage.

    Each text is tokenized into words, with ASCII letters lowercased, plus one end marker; a null or empty text has
    only the end marker. Duplicate rows are counted each time. The tables have one shard per `shard_bytes` of text,
    and a task holds `block_tokens` tokens at a time; raising either trades memory for fewer, larger messages without
    affecting the model. A model fitted on empty input assigns probability 1 to every token.
    """
    if not 1 <= order <= ORDER_BITS:
        raise ValueError(f"the order must be from 1 to {ORDER_BITS}")
    texts = ensure_stable_partitions(
        select_id_and_text(
            docs.select(col(text_column).alias("text"), lit(0).alias("id")),
            "id",
            "text",
        )
    )
    num_shards = (
        texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1

    def count_ngrams(rows):
        for block in _iter_token_blocks(rows, block_tokens):
            keys = np.sort(np.concatenate(list(block.grams(order))))
            starts = run_starts(keys)
            yield from split_by_shard(
                num_shards, keys[starts], np.diff(starts, append=len(keys))
            )

    counts = build_summed_table(map_rows(texts, count_ngrams, SLICE_SCHEMA), np.int64)
    estimator = _fit_good_turing(counts, order, max_discounted_count)

    def sum_context_masses(block, keys, lookup_results):
        key_index, (freed, covered) = pd.Index(keys), np.zeros((2, len(keys)))
        for part in block.parts():
            for context_indices, freed_delta, covered_delta in _context_masses(
                part, key_index, lookup_results[0].view(np.int64), estimator
            ):
                np.add.at(freed, context_indices, freed_delta)
                np.add.at(covered, context_indices, covered_delta)
        is_context = freed > 0
        return split_by_shard(
            num_shards, keys[is_context], freed[is_context], covered[is_context]
        )

    masses = _map_blocks_with_lookups(
        texts,
        [counts],
        num_shards,
        order,
        block_tokens,
        sum_context_masses,
        SLICE_SCHEMA,
    )
    weights = build_summed_table(masses, np.float64, _backoff_weight)
    return KatzModel(counts, weights, num_shards, estimator)


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    block_tokens: int = 1 << 21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    Both scores are log10 probabilities of the whole text and are always finite: `score` uses the Katz model, and
    `base_score` uses a unigram model with add-0.5 smoothing. A null or empty text has one token, the end marker.
    Every input row produces one output row, including duplicates and rows with a null id.
    """
    estimator = model.estimator

    def score(block, keys, lookup_results):
        key_index = pd.Index(keys)
        counts = lookup_results[0].view(np.int64)
        weights = lookup_results[1].view(np.float64)
        # Unseen contexts have no stored weight and back off to the unscaled lower-order probability.
        weights[weights == 0] = 1
        return (
            row
            for part in block.parts()
            for row in _score_block(part, key_index, counts, weights, estimator)
        )

    texts = ensure_stable_partitions(select_id_and_text(docs, id_column, text_column))
    schema = f"`{id_column}` long, {SCORE_SCHEMA}"
    return _map_blocks_with_lookups(
        texts,
        [model.counts, model.weights],
        model.shards,
        estimator.order,
        block_tokens,
        score,
        schema,
    )


def _score_block(
    block: TokenBlock,
    key_index: pd.Index,
    counts: np.ndarray,
    weights: np.ndarray,
    estimator: Estimator,
) -> Iterable[tuple]:
    starts = block.starts
    indices_by_order = map(key_index.get_indexer, block.grams(estimator.order))

    def sum_per_document(values: np.ndarray) -> list:
        values[starts] = 0
        return np.add.reduceat(values, starts).tolist()

    indices = next(indices_by_order)
    ngram_counts = counts[indices]
    known_counts = sum_per_document((ngram_counts > 0).astype(np.int64))
    base_scores = sum_per_document(
        np.log10(
            (ngram_counts + 0.5) / (estimator.tokens + 0.5 * (estimator.vocabulary + 1))
        )
    )
    probability = np.where(
        ngram_counts > 0,
        estimator.seen(1, ngram_counts, estimator.tokens),
        estimator.unknown_word,
    )
    for order, ngram_indices in enumerate(indices_by_order, start=2):
        context_indices = np.roll(indices, 1)
        ngram_counts = counts[ngram_indices]
        indices = ngram_indices
        probability = np.where(
            ngram_counts > 0,
            estimator.seen(order, ngram_counts, counts[context_indices]),
            weights[context_indices] * probability,
        )
    return zip(
        block.ids,
        (block.lengths - 1).tolist(),
        known_counts,
        base_scores,
        sum_per_document(np.log10(probability)),
    )


def _context_masses(
    block: TokenBlock, key_index: pd.Index, counts: np.ndarray, estimator: Estimator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order, yield every training token's context index and contributions to the freed and lower-order mass.

    Both masses are sums over distinct n-grams, so an n-gram with count `c` contributes `1 / c` of its term per occurrence.
    """
    indices_by_order = map(key_index.get_indexer, block.grams(estimator.order))
    is_token = np.ones(len(block.words), bool)
    is_token[block.starts] = False
    indices = next(indices_by_order)
    lower_order_prob = estimator.seen(1, counts[indices], estimator.tokens)
    for order, ngram_indices in enumerate(indices_by_order, start=2):
        context_indices = np.roll(indices, 1)
        ngram_counts = counts[ngram_indices]
        indices = ngram_indices
        context_counts = counts[context_indices]
        freed_mass = (
            estimator.discount(order, ngram_counts) / ngram_counts
            + RESERVED_MASS / context_counts
        ) / (context_counts + RESERVED_MASS)
        yield context_indices, freed_mass * is_token, lower_order_prob / ngram_counts * is_token
        lower_order_prob = estimator.seen(order, ngram_counts, context_counts)


def _backoff_weight(freed: np.ndarray, covered: np.ndarray) -> np.ndarray:
    return freed / (1 - covered).clip(min=np.finfo(float).eps)


def _fit_good_turing(
    counts: DataFrame, order: int, max_discounted_count: int
) -> Estimator:
    """Estimate Katz discounts from the count-of-counts histogram of each n-gram order."""
    overflow_bin = max_discounted_count + 2

    def build_histograms(rows):
        for row in rows:
            keys, ngram_counts = (
                column.view(np.int64) for column in unpack_slice(row.payload)
            )
            bins = (keys & int(ORDER_BITS)) * (overflow_bin + 1) + ngram_counts.clip(
                max=overflow_bin
            )
            num_ngrams, occurrences = np.bincount(bins), np.bincount(bins, ngram_counts)
            yield from (
                (bin_idx, num_ngrams[bin_idx], int(occurrences[bin_idx]))
                for bin_idx in np.flatnonzero(num_ngrams)
            )

    histograms = map_rows(
        counts, build_histograms, "cell long, grams long, occurrences long"
    )
    num_ngrams, occurrences = np.zeros((2, order + 1, overflow_bin + 1), np.int64)
    for bin_idx, *sums in (
        histograms.groupBy("cell").sum("grams", "occurrences").collect()
    ):
        num_ngrams.flat[bin_idx], occurrences.flat[bin_idx] = sums

    small_counts = np.arange(1, max_discounted_count + 1)
    count_of_counts = num_ngrams[1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        tail_ratio = (
            (max_discounted_count + 1)
            * count_of_counts[:, [max_discounted_count + 1]]
            / count_of_counts[:, [1]]
        )
        discount_ratio = (
            (small_counts + 1)
            * count_of_counts[:, small_counts + 1]
            / (small_counts * count_of_counts[:, small_counts])
            - tail_ratio
        ) / (1 - tail_ratio)
    discounts = np.zeros((order, overflow_bin))
    # Fall back to an absolute discount of 0.5 where sparse or duplicated text makes the estimate invalid.
    discounts[:, small_counts] = np.where(
        (discount_ratio > 0) & (discount_ratio <= 1) & (tail_ratio < 1),
        small_counts * (1 - discount_ratio),
        0.5,
    )

    num_tokens = int(occurrences[1].sum())
    vocab_size = int(num_ngrams[1].sum())
    unknown_mass = (discounts[0] @ num_ngrams[1, :overflow_bin] + RESERVED_MASS) / (
        num_tokens + RESERVED_MASS
    )
    return Estimator(
        discounts, num_tokens, vocab_size, float(unknown_mass / (vocab_size + 1))
    )


def _iter_token_blocks(rows: Iterable, block_tokens: int) -> Iterator[TokenBlock]:
    documents = (
        (row.id, words)
        for batch in chunk_by_weight(
            rows, lambda row: len(row.text) + 64, PART_CHARACTERS
        )
        for row, words in zip(batch, bulk_word_hashes([row.text for row in batch]))
    )
    for chunk in chunk_by_weight(
        documents, lambda document: len(document[1]) + 16, block_tokens
    ):
        lengths = np.array([len(words) + 2 for _, words in chunk])
        padded_words = np.concatenate(
            [part for _, words in chunk for part in (START, words, END)]
        )
        ids = [doc_id for doc_id, _ in chunk]
        chunk.clear()
        yield TokenBlock(ids, lengths, padded_words)


def _map_blocks_with_lookups(
    texts: DataFrame,
    tables: Sequence[DataFrame],
    num_shards: int,
    order: int,
    block_tokens: int,
    process_block: Callable[[TokenBlock, np.ndarray, np.ndarray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `process_block` with each block, its sorted distinct keys, and each table's values for those keys.

    The texts are read twice, once for the lookup requests and once for the blocks, which is cheaper than materializing
    them. A block's id is a hash of its position and content, so responses cannot be routed to the wrong block.
    """
    num_tables = len(tables)

    def iter_keyed_blocks(rows):
        for block_idx, block in enumerate(_iter_token_blocks(rows, block_tokens)):
            yield xxhash.xxh3_128_digest(
                block.words, TaskContext.get().partitionId() << 32 | block_idx
            ), block

    def build_requests(rows):
        for block_id, block in iter_keyed_blocks(rows):
            yield from (
                (block_id, *request)
                for request in split_by_shard(num_shards, block.distinct_grams(order))
            )

    def serialize_blocks(rows):
        for block_id, block in iter_keyed_blocks(rows):
            yield from (
                (block_id, part, payload)
                for part, payload in enumerate(block.payloads(), start=-3)
            )

    def process_messages(messages):
        block_parts = list(islice(messages, 3))
        responses = [message.payload for message in messages]
        if block_parts[0].shard >= 0 or not responses:
            raise RuntimeError(
                "the documents changed between two reads; write them to a table first"
            )
        block = TokenBlock.from_payloads(*(part.payload for part in block_parts))
        keys = block.distinct_grams(order)
        return process_block(
            block, keys, merge_lookup_results(responses, num_tables, len(keys))
        )

    sorted_texts = texts.sortWithinPartitions(xxhash64("id", "text"))
    responses = look_up(map_rows(sorted_texts, build_requests, MESSAGE_SCHEMA), tables)
    messages = map_rows(sorted_texts, serialize_blocks, MESSAGE_SCHEMA).unionByName(
        responses
    )
    return map_groups(messages, ["block"], process_messages, schema, order=["shard"])
