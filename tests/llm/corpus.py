"""Small test corpora and a brute-force connected components implementation. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id ids size score rank count block shard start length offset kept host path rule verdict language fingerprint "
    "vector component_id n_links n_tokens query_id secret value"
).split()

SYLLABLES = {
    "north": "th er on an re ed nd ha at en es of st wh ing".split(),
    "south": "ción que ez ado ra ll mi ño sa co ía ta ue do".split(),
    "east": "ст но ра ко ли ва пр ен ть ов де жи".split(),
}

# Synthetic fragments that stress the split pattern: whitespace variants next to letters, punctuation and contractions.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0",
    "  ",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    *"aé漢1!'",
    "'s",
    "'ll",
    " the",
]

LONG_TEXT = " ".join(f"w{i % 9973}x{i % 101}" for i in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12 345",
    "naïve İzmir 漢字 \U0001f600\x00",
    "same text",
    "same text",
    LONG_TEXT,
]


def generate_prose(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate sentences of random words built from the language's syllables."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return " ".join(sentences)


def generate_tokenizer_edge_cases(count: int) -> list[str]:
    rng = Random(0)
    long_runs = [
        " " + "a" * 30_001,
        "=" * 20_000,
        " " * 5_000,
        "\n" * 3_001,
        "ab" * 9_999,
        "9" * 10_000,
        "漢字" * 3_000,
    ]
    return [
        *long_runs,
        "one <|endoftext|> two",
        *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(count)),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of IDs and texts, with extra columns to test name collisions."""
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3, "doc_id")
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a duplicate row, a null ID and a very large ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
        (2**62 + 1, "large id"),
    ]


def brute_force_components(
    rows: Sequence[tuple], has_edge: Callable[[tuple, tuple], bool]
) -> list[tuple[int, int]]:
    """Return each row's degree and the minimum ID in its connected component. Rows must start with an ID."""
    degrees = [0] * len(rows)
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if has_edge(rows[a], rows[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for index in merged:
                    components[index] = merged
    return [
        (degree, min(rows[index][0] for index in component))
        for degree, component in zip(degrees, components)
    ]
