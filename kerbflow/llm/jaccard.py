"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Compute a signature for each document: its shingle set size, a fingerprint, a bitmap and its rarest shingles.
   Identical sets are deduplicated to one representative before the join.
2. Apply the prefix filter: two sets that meet the threshold must share one of those rarest shingles. Documents that
   share one are grouped by their minimum id (the anchor), so near-duplicates are compared under a few anchors rather
   than once per shingle.
3. Partition each anchor's documents into size bands, then into tiles. Only the same or adjacent bands can match.
4. Within a tile, use the Hamming distance between bitmaps to get an upper bound on the overlap. Sorted shingle arrays
   are only built, shuffled and intersected for documents in a candidate pair that passes this bound.
5. Skip pairs that are already connected, so a large cluster of near-duplicates takes linear work.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import compress
from typing import Any

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.llm.arrays import extend_hashes, sorted_distinct, word_hashes
from kerbflow.llm.tasks import (
    chunk_by_weight,
    map_groups,
    map_rows,
    materialize_to_storage,
    select_id_and_text,
)
from kerbflow.llm.tiles import (
    LINK_SCHEMA,
    TILE_KEY,
    compute_link_components,
    get_comparison_sides,
    into_tiles,
    select_representatives,
    summarize_links,
    with_components,
)
from kerbflow.operators.joins import broadcast_if_small, skew_join

CELL_KEY = ("anchor", "band", "part")
COUNTERS, COUNTER_STRIPES = 1 << 20, 256
BLOCK_SHINGLES = 1 << 21
# Up to this many blocks, comparing all block pairs replicates no more rows than two passes over the cell would.
SKEWED_CELL_BLOCKS = 4
SCRATCH_VALUES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_rows: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least `threshold`.

    Returns each row's id, `n_shingles`, `component_id` (minimum id in its connected component) and `kept` (whether
    its id equals `component_id`). `count_links` adds `n_links`, the number of other rows linked directly, at the cost
    of verifying every pair in a cluster. The threshold check uses integer arithmetic, so pairs exactly at the
    threshold are linked. A tile holds up to about twice `block_rows` documents; this does not affect the result.

    The full text is used, with ASCII letters lowercased. A text shorter than `shingle_words` yields one shingle; a
    null, empty or blank text has no shingles and no links. Duplicate rows are treated like any other duplicates. Rows
    with a null id are dropped, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(str(threshold)).limit_denominator(10**6)
    texts = select_id_and_text(docs, id_column, text_column).filter(
        col("id").isNotNull()
    )
    signatures = materialize_to_storage(
        _compute_signatures(texts, shingle_words, min_similarity)
    )
    distinct = select_representatives(signatures, "size", "bitmap", "rarest")
    members = (
        materialize_to_storage(_find_anchors(distinct, min_similarity))
        .withColumn(
            "band",
            explode(array(_size_band(min_similarity), _size_band(min_similarity) + 1)),
        )
        .withColumns(
            {"resident": col("band") == _size_band(min_similarity), "part": lit(0)}
        )
    )
    weight = F.least(
        greatest("size", lit(BLOCK_SHINGLES // block_rows)), lit(BLOCK_SHINGLES)
    )
    join_cells = partial(
        _join_cells, texts, distinct, weight, shingle_words, min_similarity, count_links
    )
    link_summaries = (
        join_cells(members)
        if count_links
        else _link_cell_members(members, weight, join_cells)
    )

    components = with_components(
        signatures.select("id", "size", "fingerprint"), distinct, link_summaries
    )
    shingle_count = col("size").alias("n_shingles")
    link_columns = ["n_links"] if count_links else []
    return components.select(
        col("id").alias(id_column), shingle_count, "component_id", *link_columns, "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each `find_near_duplicates` component, preserving all columns.

    Duplicate rows are kept once. Documents with no words and rows with a null id are never matched and are retained.
    """
    components = find_near_duplicates(
        docs, shingle_words, threshold, id_column=id_column, text_column=text_column
    )
    id_stats = components.groupBy(id_column).agg(
        F.min("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialize_to_storage(
        id_stats.filter(~col("kept") | (col("rows") > 1))
    )
    affected_count, retained_count = affected_ids.agg(
        count("*"), count_if("kept")
    ).first()
    deduplicated = docs.join(
        broadcast_if_small(affected_ids.select(id_column), affected_count),
        id_column,
        "left_anti",
    )
    if retained_count:
        retained_ids = broadcast_if_small(
            affected_ids.filter("kept").select(id_column), retained_count
        )
        deduplicated = deduplicated.unionByName(
            docs.join(retained_ids, id_column, "left_semi").dropDuplicates([id_column])
        )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _hash_shingles(text: str, words: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles."""
    shingles = hashes = word_hashes(text)
    for offset in range(1, min(words, len(hashes))):
        shingles = extend_hashes(shingles[:-1], hashes[offset:])
    return sorted_distinct(shingles.view(np.int64))


def _count_document_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """Estimate shingle document frequencies using a fixed number of hash buckets.

    Any shingle ordering gives an exact result as long as all documents use it. Ordering by frequency puts common
    passages last.
    """

    def count_partition(rows):
        counters = np.zeros(COUNTERS, np.int64)
        for batch in chunk_by_weight(
            (_hash_shingles(row.text, words) for row in rows),
            lambda shingles: len(shingles) + 16,
            SCRATCH_VALUES,
        ):
            counters += np.bincount(
                _counter_index(np.concatenate(batch)), minlength=COUNTERS
            )
        stripes = counters.reshape(COUNTER_STRIPES, -1)
        return (
            (index, stripe.tobytes())
            for index, stripe in enumerate(stripes)
            if stripe.any()
        )

    def merge_counts(partials):
        stripe, counts = next(partials)
        total = sum(
            (np.frombuffer(row.counts, np.int64) for row in partials),
            np.frombuffer(counts, np.int64),
        )
        yield stripe, total.astype(np.float32).tobytes()

    schema = "stripe int, counts binary"
    frequencies = np.zeros((COUNTER_STRIPES, COUNTERS // COUNTER_STRIPES), np.float32)
    for stripe, counts in map_groups(
        map_rows(texts.select("text"), count_partition, schema),
        ["stripe"],
        merge_counts,
        schema,
    ).collect():
        frequencies[stripe] = np.frombuffer(counts, np.float32)
    return frequencies.ravel()


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles >> 32 & COUNTERS - 1


def _compute_signatures(texts: DataFrame, words: int, least: Fraction) -> DataFrame:
    frequencies = _count_document_frequencies(texts, words)
    numerator, denominator = least.as_integer_ratio()
    # Allocate four bits per shingle in the largest symmetric difference of two matching sets of this size.
    bits_per_shingle = float(8 * (1 - least) / (1 + least))

    def build_signatures(rows):
        for row in rows:
            shingles = _hash_shingles(row.text, words)
            size = len(shingles)
            frequency_order = np.argsort(
                frequencies[_counter_index(shingles)], kind="stable"
            )
            prefix = shingles[
                frequency_order[: size * (denominator - numerator) // denominator + 1]
            ]
            width = max(128, 1 << int(size * bits_per_shingle).bit_length())
            bitmap = np.packbits(np.bincount(shingles & width - 1, minlength=width) & 1)
            yield row.id, size, (
                xxhash.xxh3_128_digest(shingles) if size else None
            ), bitmap.tobytes(), prefix

    return map_rows(
        texts,
        build_signatures,
        "id long, size long, fingerprint binary, bitmap binary, rarest array<long>",
    )


def _find_anchors(distinct: DataFrame, least: Fraction) -> DataFrame:
    """Return each document's anchors: the minimum id per prefix shingle it may share with a similarly sized document.

    A bitmask tracks the size bands in which each shingle occurs. This filters out most shingles shared by chance,
    which become more common as the corpus grows.
    """

    def get_band_bit(offset: int) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("long"),
            pmod(_size_band(least) + offset, lit(64)).cast("int"),
        )

    postings = distinct.select(explode("rarest").alias("shingle"), "id", "size")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.min("id").alias("anchor"),
            count("*").alias("holders"),
            bit_or(get_band_bit(0)).alias("bands"),
        )
        .filter(col("holders") > 1)
    )
    in_adjacent_band = (
        col("bands").bitwiseAND(get_band_bit(-1).bitwiseOR(get_band_bit(1))) != 0
    )
    has_candidate = in_adjacent_band | (col("holders") > bit_count("bands"))
    return (
        skew_join(postings, shared_shingles, ["shingle"], condition=has_candidate)
        .select("anchor", "id", "size")
        .distinct()
    )


def _size_band(least: Fraction) -> Column:
    """Bucket set sizes into logarithmic bands that grow by a factor slightly above `1 / least`."""
    return floor(log("size") / (1e-6 - math.log(least)))


def _link_cell_members(
    members: DataFrame, weight: Column, join_cells: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return link summaries that give exact connected components without comparing all block pairs in skewed cells.

    The first pass salts a skewed cell's members twice into single-block partitions, whose overlap connects any dense
    cluster. The cell's largest component then needs no more internal comparisons, so the second pass only compares
    its members with the rest of the cell.
    """
    num_blocks = when(F.max("resident"), ceil(F.sum(weight) / BLOCK_SHINGLES)).alias(
        "blocks"
    )
    skewed_cells = materialize_to_storage(
        members.groupBy(*CELL_KEY)
        .agg(num_blocks)
        .filter(col("blocks") > SKEWED_CELL_BLOCKS)
    )
    if skewed_cells.isEmpty():
        return join_cells(members)

    with_block_counts = materialize_to_storage(
        skew_join(members, skewed_cells, CELL_KEY, "left")
    )
    salts = (
        zeroifnull(pmod(xxhash64("id", lit(seed)), 2 * col("blocks")))
        for seed in (1, 2)
    )
    first_pass_links = join_cells(
        with_block_counts.withColumn("part", explode(array_distinct(array(*salts))))
    )

    labelled = with_block_counts.dropna(subset="blocks").join(
        compute_link_components(first_pass_links), "id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "id"))
    component_sizes = labelled.groupBy(*CELL_KEY, "component").count()
    largest_components = component_sizes.groupBy(*CELL_KEY).agg(
        max_by("component", struct("count", "component")).alias("largest")
    )
    second_pass_members = skew_join(labelled, largest_components, CELL_KEY).withColumn(
        "resident", col("component") != col("largest")
    )
    return first_pass_links.unionByName(
        join_cells(materialize_to_storage(second_pass_members))
    )


def _join_cells(
    texts: DataFrame,
    distinct: DataFrame,
    weight: Column,
    words: int,
    least: Fraction,
    count_links: bool,
    members: DataFrame,
) -> DataFrame:
    """Filter each cell's pairs by bitmap, verify them on shingle arrays, and return the materialized link summaries."""

    def build_tiles(df: DataFrame) -> DataFrame:
        return into_tiles(df, CELL_KEY, weight, BLOCK_SHINGLES).join(
            distinct.select("id", "copies", "bitmap"), "id"
        )

    def screen(tile):
        return _screen_tile(list(tile), least)

    def build_shingle_arrays(rows):
        return ((row.id, _hash_shingles(row.text, words).tobytes()) for row in rows)

    def verify(tile):
        return _verify_tile(list(tile), least, count_links)

    schema = "id long, size long, band long, anchor long, part long, resident boolean"
    screened = map_groups(
        build_tiles(members), [*CELL_KEY, *TILE_KEY], screen, schema, order=["id"]
    ).groupBy("id", "size", "band")
    # A document has at most one anchor per prefix shingle, so the collected set is bounded by its text length.
    candidates = materialize_to_storage(
        screened.agg(collect_set(struct("anchor", "part", "resident")).alias("cells"))
    )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id"), candidates.count()),
        "id",
        "left_semi",
    )
    shingle_arrays = map_rows(
        candidate_texts, build_shingle_arrays, "id long, shingles binary"
    ).dropDuplicates(["id"])
    cell_columns = (
        col("cells")[name].alias(f"{name}s") for name in ("anchor", "part", "resident")
    )
    tiles = build_tiles(
        candidates.select("id", "size", "band", *cell_columns, inline("cells"))
    )
    return materialize_to_storage(
        map_groups(
            tiles.join(shingle_arrays, "id"),
            [*CELL_KEY, *TILE_KEY],
            verify,
            LINK_SCHEMA,
            order=["id"],
        )
    )


def _screen_tile(tile: Sequence[Any], least: Fraction) -> Iterator[tuple]:
    """Yield each member that has a candidate match, along with the cell in which to verify it.

    A near-duplicate pair also appears under the anchor of every unrelated document it shares a prefix shingle with.
    When a tile covers a whole cell, each candidate group is re-anchored to its own minimum id to deduplicate these pairs.
    """
    members_by_id = {member.id: member for member in tile}
    for doc_id, _, min_id in summarize_links(tile, _find_candidate_pairs(tile, least)):
        row = members_by_id[doc_id]
        yield doc_id, row.size, row.band, (
            min_id if row.whole_cell else row.anchor
        ), row.part, row.resident


def _find_candidate_pairs(tile: Sequence[Any], least: Fraction) -> np.ndarray:
    """Return a symmetric boolean matrix of the pairs that pass the size and bitmap filters.

    Each shingle flips one bit, so shared shingles cancel out and the Hamming distance is a lower bound on the number
    of differing shingles. This still holds when a wider bitmap is XOR-folded to the width of a narrower one.
    """
    width = min(len(member.bitmap) for member in tile) // 8
    bitmaps = np.array(
        [
            np.bitwise_xor.reduce(
                np.frombuffer(member.bitmap, np.uint64).reshape(-1, width)
            )
            for member in tile
        ]
    )
    sizes = np.array([member.size for member in tile])
    candidate_mask = np.zeros((len(tile), len(tile)), bool)
    for residents, others in get_comparison_sides(tile):
        other_bitmaps, other_sizes = bitmaps[others], sizes[others]
        for batch in chunk_by_weight(
            residents, lambda _: other_bitmaps.size, SCRATCH_VALUES
        ):
            rows = np.array(batch)[:, None]
            hamming_distance = np.bitwise_count(bitmaps[rows] ^ other_bitmaps).sum(
                axis=2, dtype=np.int64
            )
            total_size = sizes[rows] + other_sizes
            max_overlap = np.minimum(
                (total_size - hamming_distance) // 2,
                np.minimum(sizes[rows], other_sizes),
            )
            candidate_mask[rows, others] = _meets_threshold(
                max_overlap, total_size, least
            )
    np.fill_diagonal(candidate_mask, False)
    return candidate_mask | candidate_mask.T


def _verify_tile(
    tile: Sequence[Any], least: Fraction, count_links: bool
) -> Iterator[tuple[int, int, int]]:
    candidate_mask = _find_candidate_pairs(tile, least)
    # A pair that appears in several cells is only verified in the cell with the lowest key.
    lower_cells = defaultdict(list)
    for idx, member in enumerate(tile):
        for *cell, is_resident in zip(member.anchors, member.parts, member.residents):
            if cell < [member.anchor, member.part]:
                lower_cells[tuple(cell)].append((idx, is_resident))
    for cell_members in lower_cells.values():
        member_indices = [idx for idx, _ in cell_members]
        resident_indices = [idx for idx, is_resident in cell_members if is_resident]
        candidate_mask[np.ix_(resident_indices, member_indices)] = candidate_mask[
            np.ix_(member_indices, resident_indices)
        ] = False

    shingle_sets = [np.frombuffer(member.shingles, np.int64) for member in tile]
    adjacency = np.zeros_like(candidate_mask)
    unvisited = candidate_mask.any(axis=1)
    for start in np.flatnonzero(unvisited):
        queue = [start] if unvisited[start] else []
        for idx in queue:
            unvisited[idx] = False
            matches = list(
                _filter_similar_candidates(
                    shingle_sets,
                    idx,
                    np.flatnonzero(candidate_mask[idx] & unvisited).tolist(),
                    least,
                )
            )
            adjacency[idx, matches] = True
            if not count_links:
                unvisited[matches] = False
                queue += matches
    return summarize_links(tile, adjacency | adjacency.T)


def _filter_similar_candidates(
    shingle_sets: Sequence[np.ndarray],
    query_idx: int,
    candidates: list[int],
    least: Fraction,
) -> Iterator[int]:
    """Yield the candidates whose sorted shingle arrays meet the Jaccard threshold against the one at `query_idx`."""
    query_shingles = shingle_sets[query_idx]
    for batch in chunk_by_weight(
        candidates, lambda idx: len(shingle_sets[idx]), SCRATCH_VALUES
    ):
        candidate_shingles = np.concatenate([shingle_sets[idx] for idx in batch])
        sizes = np.array([len(shingle_sets[idx]) for idx in batch])
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)
        yield from compress(
            batch, _meets_threshold(overlaps, len(query_shingles) + sizes, least)
        )


def _meets_threshold(
    overlap: np.ndarray, total_size: np.ndarray, least: Fraction
) -> np.ndarray:
    return overlap * least.denominator >= (total_size - overlap) * least.numerator
