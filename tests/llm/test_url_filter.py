"""Test the hash-prefix join against brute-force matching of every rule on every URL. All URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from kerbflow.llm import url_filter
from kerbflow.llm.queries import URL_RULES
from kerbflow.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, get_query_plan, to_sorted_rows

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def test_edge_case_urls_get_expected_verdicts_without_python_udfs(spark):
    long_path = "/de/" + "x" * 500_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("https://example.org?to=/es/", "example.org", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/en/19#top",
            "www.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("x://example.org/ES/?u=y://a.com/de/", "example.org", "/ES/", "org/", "allow"),
        ("://notexample.org/es/\nx", "notexample.org", "/es/\nx", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (f"http://Ä.com{long_path}", "Ä.com", long_path, "com/de/", "block"),
    ]
    rows = [(page_id, url) for page_id, (url, *_) in enumerate(cases)]
    verdicts_df = apply_url_rules(
        add_conflicting_columns(make_df(spark, PAGES, [*rows, rows[5], (None, "")])),
        create_rule_table(spark, URL_RULES),
    )
    expected = [(page_id, *outcome) for page_id, (_, *outcome) in enumerate(cases)]
    assert to_sorted_rows(verdicts_df) == [(None, "", "", None, "allow"), *expected]
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_query_plan(verdicts_df)
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"), [(0, "SortMergeJoin"), (1 << 20, "BroadcastHashJoin")]
)
def test_hash_prefix_collisions_do_not_affect_results(
    spark, no_broadcast, monkeypatch, broadcast_bytes, join
):
    rng = Random(0)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))]
        )

    def brute_force_match(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(500)]
    pages_df = make_df(
        spark,
        PAGES,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", broadcast_bytes)
    verdicts_df = apply_url_rules(
        pages_df,
        make_df(spark, RULES, [*rules, ("block", None, "/")]),
        "block",
        prefix_bytes=1,
    )
    assert join in get_query_plan(verdicts_df)
    assert to_sorted_rows(verdicts_df) == [
        (page_id, *brute_force_match(*parts)) for page_id, parts in enumerate(url_parts)
    ]


def test_handles_empty_pages_or_rules(spark):
    pages_df = make_df(spark, PAGES, [(1, "http://a/")])
    assert to_sorted_rows(apply_url_rules(pages_df, create_rule_table(spark, []))) == [
        (1, "a", "/", None, "allow")
    ]
    assert (
        apply_url_rules(pages_df.limit(0), create_rule_table(spark, URL_RULES)).count()
        == 0
    )


@pytest.mark.parametrize(
    "rule", [("deny", "org", "/"), ("block", "", "/"), ("block", "org", "es")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="malformed"):
        apply_url_rules(make_df(spark, PAGES, []), create_rule_table(spark, [rule]))
