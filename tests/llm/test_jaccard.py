"""Test that the Jaccard join finds the same pairs as a brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random
from types import SimpleNamespace

import pytest

from kerbflow.llm.jaccard import (
    _find_anchors,
    _find_candidate_pairs,
    _compute_signatures,
    drop_near_duplicates,
    find_near_duplicates,
)
from kerbflow.llm.tasks import select_id_and_text
from kerbflow.llm.tiles import into_tiles
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    brute_force_components,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import to_sorted_rows


def shingle_set(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_dedup(rows, shingle_size, threshold):
    shingled_docs = [
        (doc_id, shingle_set(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]

    def is_similar(a, b):
        overlap = len(a[1] & b[1])
        return overlap > 0 and Fraction(
            overlap, len(a[1]) + len(b[1]) - overlap
        ) >= Fraction(str(threshold))

    components = brute_force_components(shingled_docs, is_similar)
    return to_sorted_rows(
        (row[0], len(row[1]), min_id, degree, row[0] == min_id)
        for row, (degree, min_id) in zip(shingled_docs, components)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = generate_prose(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus with small clusters, an edit chain, one large cluster, boilerplate and increasing text lengths."""
    rng, texts = Random(1), []
    for length in (8, 30, 100, 400):
        original = generate_prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(15)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    large_cluster_text = generate_prose(rng, 150)
    boilerplate = generate_prose(rng, 60)
    texts += [
        apply_random_edits(rng, large_cluster_text, rng.randint(0, 3))
        for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.choice([2, 5, 80]))}"
        for _ in range(40)
    ]
    texts += [" ".join(f"n{i}" for i in range(length)) for length in range(1, 60)]
    texts += [
        "Case Only DIFFERS here too",
        "case only differs here\ttoo",
        "Ärger im Haus",
        "ärger im Haus",
    ]
    texts += [f"{LONG_TEXT} with another end"]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, start=100)]


@pytest.mark.parametrize(
    ("size", "threshold", "count_links", "block_rows"),
    [(3, 0.9, False, 4), (5, 0.8, False, 512), (5, 0.8, True, 16)],
)
def test_join_matches_brute_force_on_edge_cases_and_skewed_data(
    spark, size, threshold, count_links, block_rows
):
    rows = make_near_duplicate_corpus()
    expected = brute_force_dedup(rows, size, threshold)
    assert sum(degree for *_, degree, _ in expected) > 3000
    result_df = find_near_duplicates(
        documents(spark, rows), size, threshold, count_links, block_rows
    )
    assert to_sorted_rows(result_df) == (
        expected if count_links else [(*row[:3], row[4]) for row in expected]
    )


def test_large_near_duplicate_cluster_is_connected_in_linear_work(spark, monkeypatch):
    text = generate_prose(Random(4), 100)
    tiled_dfs = []

    def spy_into_tiles(*args):
        tiled_dfs.append(into_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr("kerbflow.llm.jaccard.into_tiles", spy_into_tiles)
    docs_df = documents(
        spark, [(doc_id, f"{text} copy{doc_id}") for doc_id in range(5000)]
    )
    assert to_sorted_rows(
        find_near_duplicates(docs_df, block_rows=32).groupBy("component_id").count()
    ) == [(0, 5000)]
    assert max(df.count() for df in tiled_dfs) < 4 * 5000


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(Random(2), 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (7, None),
            (8, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df.select(*reversed(docs_df.columns)))
    assert deduped_df.columns == docs_df.columns[::-1]
    assert to_sorted_rows(deduped_df.select("doc_id", "kept")) == [
        (None, "extra"),
        (2, "extra"),
        (7, "extra"),
        (8, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, []), threshold=1).count() == 0


def test_shared_boilerplate_yields_no_anchors_and_bitmaps_prune_all_pairs(spark):
    rng, threshold = Random(3), Fraction(4, 5)
    boilerplate = generate_prose(rng, 60)
    docs_df = documents(
        spark,
        [
            (doc_id, f"{boilerplate} d{doc_id} {generate_prose(rng, 100)}")
            for doc_id in range(200)
        ],
    )
    signatures_df = _compute_signatures(
        select_id_and_text(docs_df, "doc_id", "text"), 5, threshold
    )
    assert _find_anchors(signatures_df, threshold).count() == 0
    tile_fields = {"block": 0, "low_block": 0, "high_block": 0, "resident": True}
    tile = [
        SimpleNamespace(**row.asDict(), **tile_fields)
        for row in signatures_df.collect()
    ]
    assert not _find_candidate_pairs(tile, threshold).any()
