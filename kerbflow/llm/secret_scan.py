"""Secret detection and redaction using three regex rules and a neural classifier for other key-like strings.

The model scores every candidate with its surrounding context. Rule matches are always reported, regardless of score.
Other candidates are reported with kind `learned` if their score meets the calibrated threshold.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbflow.llm.convnet import Example
from kerbflow.llm.secret_model import SecretModel, is_assigned
from kerbflow.llm.tasks import iter_releasing_memory, values_of

# Rule name -> (pattern, minimum secret length). Each pattern's only capture group is the secret value.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
CONTEXT_CHARACTERS = 24
PLACEHOLDER = "[SECRET]"

# Candidates are assigned values or long key-like strings. Requiring a digit or camel case excludes ordinary words.
_CANDIDATE_PATTERN = re.compile(
    r"""[:=] *["']?([A-Za-z0-9+_-][A-Za-z0-9+/_.-]{7,}=*)|([A-Za-z0-9+/_-]{16,}=*)"""
)
_DIGIT_OR_CAMEL_CASE = re.compile("[0-9]|[a-z][A-Z]")
_COMPILED_RULES = {
    kind: (re.compile(pattern, re.ASCII), min_len)
    for kind, (pattern, min_len) in RULES.items()
}
# Every rule match and candidate contains this pattern, so one vectorized pass per batch filters out most texts.
_PREFILTER_PATTERN = "|".join(
    [_DIGIT_OR_CAMEL_CASE.pattern, *(pattern for pattern, _ in RULES.values())]
)


class Span(NamedTuple):
    """Code point offsets (end exclusive). For assignments, `start` marks the name and `value_start` the secret."""

    kind: str
    start: int
    end: int
    value_start: int
    probability: float | None = None


def label_findings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return one rule-labelled row per candidate, with columns `before`, `value`, `after` and `secret`.

    Use this as training data when no reviewed findings exist. Reviewed findings can supplement or replace it.
    """

    def label_candidates(text: str) -> list[tuple]:
        return [
            (*_build_example(text, span), span.kind != LEARNED)
            for span in _find_candidate_spans(text)
        ]

    ddl = "array<struct<before: string, value: string, after: string, secret: boolean>>"
    return docs.select(
        inline(_apply_with_prefilter(col(text_column), label_candidates, [], ddl))
    )


def find_secrets(text: Column, model: SecretModel | None) -> Column:
    """Return an array of `Span`s per text, sorted by start offset and then by `RULES` order.

    Spans of different kinds may overlap. Detection is deterministic and never truncates the text. Null and empty
    texts return an empty array. If `model` is None, only the rules apply and `probability` is null.
    """
    ddl = "array<struct<kind: string, start: long, end: long, value_start: long, probability: double>>"
    return _apply_with_prefilter(
        text, lambda value: _detect_secret_spans(value, model), [], ddl
    )


def redact_secrets(
    text: Column, model: SecretModel | None, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret with `placeholder`, merging overlaps. Nulls and texts without secrets are unchanged."""

    def redact(value: str) -> str | None:
        parts, offset = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in _detect_secret_spans(value, model)
        ):
            if start >= offset:
                parts += [value[offset:start], placeholder]
            offset = max(offset, end)
        return "".join([*parts, value[offset:]]) if parts else None

    return coalesce(_apply_with_prefilter(text, redact, None, "string"), text)


def _apply_with_prefilter(
    text: Column, func: Callable[[str], Any], default: Any, ddl: str
) -> Column:
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    @arrow_udf(ddl)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
                False
            )
            results = map(func, values_of(texts.filter(match_mask)))
            yield pa.array(
                [
                    next(results) if matched else default
                    for matched in match_mask.to_pylist()
                ],
                result_type,
            )

    return scan(text.cast("string"))


def _detect_secret_spans(text: str, model: SecretModel | None) -> list[Span]:
    candidates = _find_candidate_spans(text)
    if model is None or not candidates:
        return [span for span in candidates if span.kind != LEARNED]
    examples = [_build_example(text, span) for span in candidates]
    return [
        span._replace(probability=probability)
        for span, example, probability in zip(
            candidates, examples, model.probabilities(examples).tolist()
        )
        if span.kind != LEARNED or probability >= model.thresholds[is_assigned(example)]
    ]


def _find_candidate_spans(text: str) -> list[Span]:
    """Return all rule matches, plus any other candidates not contained in a rule match."""
    matches = (
        Span(kind, *match.span(), match.start(1))
        for kind, (pattern, min_len) in _COMPILED_RULES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_len
    )
    spans = sorted(matches, key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = [0, *accumulate((span.end for span in spans), max)]
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastindex)
        if max_ends[bisect_right(starts, start)] < end and _DIGIT_OR_CAMEL_CASE.search(
            text, start, end
        ):
            spans.append(Span(LEARNED, start, end, start))
    return sorted(spans, key=lambda span: span.start)


def _build_example(text: str, span: Span) -> Example:
    before = text[max(0, span.value_start - CONTEXT_CHARACTERS) : span.value_start]
    return Example(
        before,
        text[span.value_start : span.end],
        text[span.end : span.end + CONTEXT_CHARACTERS],
    )
