"""URL allowlist and blocklist filtering using hashed lookup expressions. Runs entirely in the JVM.

Each URL is expanded into lookup expressions (host suffix + path prefix). These are equi-joined to the rules on a
SHA-256 prefix, and matches are verified against the full digest. Only shapes (host label count, path length) that
occur in the rules are generated, so the cost per URL does not scale with the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode_outer,
    from_json,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from kerbflow.operators.joins import skew_join

VERDICTS = ("allow", "block")
MAX_RULE_LENGTH = 2048
BROADCAST_BYTES = 32 << 20


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from `(verdict, host, path)` tuples."""
    rule_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    fields = (
        col("col")[index].alias(name)
        for index, name in enumerate(("verdict", "host", "path"))
    )
    return spark.tvf.explode(rule_array).select(*fields)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, `host`, `path`, best matching `rule` and `verdict`.

    `rules` has the columns `verdict` (allow or block), `host` and `path` (empty or starting with a slash). A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence,
    then the longer host, then block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. Both are empty if the URL
    is null, empty or lacks `://`. URLs are never truncated. Results are deduplicated by id (including null), host and
    path. Rules containing nulls are ignored, and malformed rules raise `ValueError`. Either input may be empty.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default must be allow or block, and a hash prefix 1 to 7 bytes long"
        )
    rules = (
        rules.select("verdict", _ascii_lower(col("host")).alias("host"), "path")
        .dropna()
        .distinct()
    )
    shapes, rule_bytes = _get_rule_shapes_and_size(rules)

    rule = concat("host", "path")
    precedence = struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    hashed_rules = rules.select(
        _digest(rule).alias("listed_digest"), precedence.alias("precedence")
    )
    hashed_rules = hashed_rules.withColumn(
        "hash_prefix", _hash_prefix("listed_digest", prefix_bytes)
    )
    if rule_bytes <= BROADCAST_BYTES:
        hashed_rules = broadcast(hashed_rules)

    expressions = (
        pages.select(col(id_column).alias("id"), *_parse_host_and_path(col(url_column)))
        .withColumn("expression", explode_outer(_lookup_expressions(shapes)))
        .select("id", "host", "path", _digest(col("expression")).alias("digest"))
        .withColumn("hash_prefix", _hash_prefix("digest", prefix_bytes))
    )
    verified_match = when(col("digest") == col("listed_digest"), col("precedence"))
    verdict = coalesce("winner.verdict", lit(default))
    return (
        skew_join(expressions, hashed_rules, ["hash_prefix"], "left")
        .groupBy("id", "host", "path")
        .agg(F.max(verified_match).alias("winner"))
        .select(
            col("id").alias(id_column),
            "host",
            "path",
            "winner.rule",
            verdict.alias("verdict"),
        )
    )


def _get_rule_shapes_and_size(rules: DataFrame) -> tuple[Column, int]:
    """Validate rules and return their distinct shapes (bounded by `MAX_RULE_LENGTH`) and estimated join bytes."""
    length = F.length("host") + F.length("path")
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & (length <= MAX_RULE_LENGTH)
    )
    shape = struct(
        F.size(split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    shapes, size, malformed = rules.agg(
        to_json(sort_array(collect_set(when(is_valid, shape)))),
        F.sum(octet_length(concat("host", "path")) + 128),
        F.min(when(~is_valid, concat_ws(" ", "verdict", "host", "path"))),
    ).first()
    if malformed is not None:
        raise ValueError(f"malformed URL rule: {malformed}")
    return (
        from_json(lit(shapes), "array<struct<labels: int, characters: int>>"),
        size or 0,
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    text = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _lookup_expressions(shapes: Column) -> Column:
    def build_expression(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return concat(suffix, left("path", shape["characters"]))

    return array_distinct(transform(shapes, build_expression))


def _digest(expression: Column) -> Column:
    return sha2(expression, 256)


def _hash_prefix(digest_column: str, size: int) -> Column:
    return conv(substring(digest_column, 1, 2 * size), 16, 10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
