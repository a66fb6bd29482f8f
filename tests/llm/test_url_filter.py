"""Tests for URL filtering rules and the Bloom filter cascade. All hosts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashworks.llm.bloom_cascade import build_cascade
from crashworks.llm.queries import URL_RULES
from crashworks.llm.url_filter import filter_urls
from tests.llm.support import to_multiset, with_conflicting_columns
from tests.support import executed_plan, frame

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_cascade_eliminates_first_level_false_positives(spark):
    keys = spark.range(150_000).select("id", F.col("id").cast("string").alias("key"))
    cascade = build_cascade(keys.filter(F.col("id") % 50 == 0), keys)
    universe = pa.array(map(str, range(150_000)))
    assert cascade.levels[0].contains(universe).sum() > 3_000
    assert cascade.contains(universe).nonzero()[0].tolist() == list(
        range(0, 150_000, 50)
    )
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 3_000
    with pytest.raises(ValueError, match="outgrows"):
        build_cascade(keys, keys, max_bytes=1_000)


@pytest.mark.parametrize("rules_per_pass", [100, 7])
def test_applies_longest_matching_rule_without_join(spark, rules_per_pass):
    cases = [
        (1, "http://a.NET/x?y#z", "a.net", "/x", "net/", "block"),
        (
            2,
            "https://www.Example.net/en/1",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (3, "https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (4, "https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (5, "https://example.com/de", "example.com", "/de", None, "allow"),
        (6, "https://a.net?next=http://b.net/", "a.net", "", None, "allow"),
        (7, "https://a.net:80/", "a.net:80", "/", None, "allow"),
        (8, "://net/\n", "net", "/\n", "net/", "block"),
        (
            9,
            "http://É.org/fr/é" + "x" * 100_000,
            "É.org",
            "/fr/é" + "x" * 100_000,
            "org/fr/",
            "allow",
        ),
        (10, "a.net/x", "", "", None, "allow"),
        (11, None, "", "", None, "allow"),
        (11, None, "", "", None, "allow"),
        (None, "", "", "", None, "allow"),
        (12, "http://both.test/", "both.test", "/", "both.test/", "block"),
        (13, "http://a.tie.test/bc", "a.tie.test", "/bc", "a.tie.test/", "allow"),
        (14, "http://any.test", "any.test", "", "any.test", "block"),
    ]
    tied_rules = [
        ("both.test", "/", "allow"),
        ("both.test", "/", "block"),
        ("a.tie.test", "/", "allow"),
    ]
    edge_case_rules = [
        ("tie.test", "/bc", "block"),
        ("ANY.test", None, "block"),
        (None, "", "block"),
        ("com", "/", None),
    ]
    pages = with_conflicting_columns(
        frame(spark, PAGES, [case[:2] for case in cases]),
        "host",
        "verdict",
        "candidates",
        "page",
    )
    rules = frame(spark, RULES, [*URL_RULES, *URL_RULES, *tied_rules, *edge_case_rules])
    result = filter_urls(pages, rules, rules_per_pass=rules_per_pass)
    assert to_multiset(result) == to_multiset([(case[0], *case[2:]) for case in cases])
    assert "Join" not in executed_plan(result) and "Exchange" not in executed_plan(
        result
    )


def test_empty_tables(spark):
    assert (
        filter_urls(frame(spark, PAGES, []), frame(spark, RULES, URL_RULES)).collect()
        == []
    )
    unmatched = filter_urls(
        frame(spark, PAGES, [(1, "http://a.net/")]),
        frame(spark, RULES, []),
        default="block",
    )
    assert unmatched.collect() == [(1, "a.net", "/", None, "block")]
