"""Test shared operator helpers at limits that small test tables do not reach."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, repeat

from kerbflow.llm import tiles
from kerbflow.llm.arrays import bulk_word_hashes
from kerbflow.llm.sharded import pack, split_by_shard, unpack, unpack_slice
from kerbflow.llm.tasks import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    chunk_by_weight,
    prepare_document_scan,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    generate_tokenizer_edge_cases,
)


@pytest.mark.parametrize("links_per_task", [7, 1000])
def test_chunked_path_compression_preserves_components(monkeypatch, links_per_task):
    def get_component_ids(edges):
        pairs = set(map(frozenset, edges))
        components = brute_force_components(
            [(node,) for node in range(100)], lambda a, b: frozenset(a + b) in pairs
        )
        return [min_id for _, min_id in components]

    rng = Random(0)
    edges = [(rng.randrange(100), rng.randrange(100)) for _ in range(80)]
    monkeypatch.setattr(tiles, "LINKS_PER_TASK", links_per_task)
    assert get_component_ids(tiles._compress_paths(iter(edges))) == get_component_ids(
        edges
    )


def test_shards_are_balanced_and_preserve_keys_and_values():
    rng = np.random.default_rng(0)
    keys = np.unique(
        np.append(
            rng.integers(2**64, size=9000, dtype=np.uint64),
            np.array([0, 2**64 - 1], np.uint64),
        )
    )
    values = rng.normal(size=len(keys))
    shards = {
        shard: unpack_slice(payload)
        for shard, payload in split_by_shard(3, keys, values)
    }
    assert list(shards) == [0, 1, 2] and all(
        2800 < len(shard_keys) < 3200 for shard_keys, _ in shards.values()
    )
    all_keys, all_values = map(np.concatenate, zip(*shards.values()))
    assert (all_keys == keys).all() and (all_values.view(float) == values).all()
    assert unpack(pack(np.empty(0))).shape == (1, 0)


@pytest.mark.parametrize("own_limit", [None, 1 << 18])
def test_arrow_batches_respect_byte_limit(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES_CONF, own_limit)
    num_cores = session.sparkContext.defaultParallelism
    text_bytes = 50_000
    text_col = repeat(lit("x"), text_bytes).alias("text")
    docs_df = prepare_document_scan(
        session.range(0, 200 * num_cores, 1, num_cores).select(
            col("id").alias("doc_id"), text_col
        )
    )

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    column_size_udf = arrow_udf(
        lambda column: pa.array([column.nbytes] * len(column)), "long"
    )
    for sizes_df in (
        docs_df.mapInArrow(get_batch_sizes, "size long"),
        docs_df.select(column_size_udf("text").alias("size")),
    ):
        assert (
            sizes_df.agg(F.max("size")).first()[0]
            < (own_limit or ARROW_BATCH_BYTES) + 2 * text_bytes
        )


def test_bulk_word_hashes_are_consistent_and_collision_free():
    suffix_variants = " ".join(
        "a" * size + suffix
        for size in range(40)
        for suffix in ("", "A", "b", "\x00", "\x1f", "É", "é")
    )
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            *generate_tokenizer_edge_cases(300),
            suffix_variants,
            "",
            "last",
        )
    ]
    pairs = {
        pair
        for text, hashes in zip(texts, bulk_word_hashes(texts), strict=True)
        for pair in zip(text.encode().lower().split(), hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert bulk_word_hashes([]) == []


def test_chunk_by_weight_preserves_all_items_including_oversized():
    assert list(chunk_by_weight([1, 2, 50, 3, 1], lambda item: item, 4)) == [
        [1, 2, 50],
        [3, 1],
    ]
    assert list(chunk_by_weight([], len, 4)) == []
