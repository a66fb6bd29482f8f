"""Allow and block rules for URLs, looked up in a Bloom filter cascade instead of a join.

Each URL generates a few candidate rules: its host or a parent domain, combined with a prefix of its path
and either verdict. The cascade is built to be exact over the candidate keys of all pages.
Pages are never shuffled, so skew towards a single host adds no cost.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.llm.arrays import lengths_to_offsets
from crashworks.llm.bloom_cascade import build_cascade
from crashworks.llm.tasks import column, passthrough_columns
from crashworks.storage.scratch import ScratchTable

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    rules_per_pass: int = 50_000_000,
    url: str = "url",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Match every page against ``rules``, a table of ``host``, ``path`` and ``verdict`` (allow or block).

    Returns the URL's ``host`` (ASCII lower-cased) and ``path``, the winning ``rule`` as its concatenated
    host and path, and the ``verdict``. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match wins; ties go to the longer host, and then to block. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path, and matches no rule. Pages are evaluated
    independently, so null and duplicate ids are preserved. A rule without a host or a known verdict is ignored,
    and one with a null path matches every path. ``pages`` is read twice and must be deterministic.

    A cascade takes about two bytes per rule and is sent to every task. The rules are therefore counted and, above
    ``rules_per_pass``, hash-partitioned into several cascades that are applied sequentially.
    """
    valid_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    size_aggs = [
        F.collect_set(size)
        for size in (F.size(_split_host_labels(F.col("host"))), F.length("path"))
    ]
    num_rules, depths, lengths = valid_rules.agg(F.count("*"), *size_aggs).first()
    num_passes = 1 + num_rules // rules_per_pass

    url_col = F.coalesce(column(url).cast("string"), F.lit(""))
    passthrough = passthrough_columns(keep, ["host", "path", "rule", "verdict"])
    page_matches = pages.select(
        F.struct(*map(column, passthrough)).alias("page"),
        _ascii_lower(F.regexp_extract(url_col, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url_col, _HOST_AND_PATH, 2).alias("path"),
        F.lit(None).alias("best"),
    )
    for pass_index in range(num_passes):
        pass_input = (
            ScratchTable(page_matches, "judged-pages").frame
            if pass_index
            else page_matches
        )
        pass_rules = valid_rules.filter(
            F.pmod(F.xxhash64("host", "path"), F.lit(num_passes)) == pass_index
        )
        page_matches = _apply_rules(
            pass_input,
            pass_rules,
            _candidate_rules(F.col("host"), F.col("path"), depths, lengths),
        )
    return page_matches.select(
        "page.*",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _apply_rules(pages: DataFrame, rules: DataFrame, candidates: Column) -> DataFrame:
    """Update each page's ``best`` rule if one of its ``candidates`` is in ``rules`` and has higher precedence."""
    with_candidates = pages.withColumn("candidates", candidates)
    keys = F.transform("candidates", _key)
    cascade = build_cascade(
        rules.select(_key(F.struct("host", "path", "verdict")).alias("key")),
        with_candidates.select(F.explode_outer(keys).alias("key")),
    )

    @F.arrow_udf("array<boolean>")
    def check_membership(key_lists: pa.Array) -> pa.Array:
        offsets = pa.array(
            lengths_to_offsets(key_lists.value_lengths().to_numpy()), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(cascade.contains(key_lists.flatten()))
        )

    matching_rules = F.filter("candidates", lambda _, index: F.col("listed")[index])
    with_membership = with_candidates.withColumn("listed", check_membership(keys))
    return with_membership.withColumn(
        "best", F.greatest("best", F.array_max(matching_rules))
    ).select(*pages.columns)


def _candidate_rules(
    host: Column, path: Column, depths: list[int], lengths: list[int]
) -> Column:
    """Build a URL's candidate rules for the host ``depths`` and path ``lengths``; the greatest struct takes precedence."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(
            F.lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    def build_rule_pair(depth: Column, length: Column) -> Column:
        domain = F.array_join(F.slice(_split_host_labels(host), -depth, depth), ".")
        prefix = F.left(path, length)
        precedence = [(F.length(domain) + length).alias("length"), depth.alias("depth")]
        rule_fields = [*precedence, domain.alias("host"), prefix.alias("path")]
        return F.array(
            *[
                F.struct(*rule_fields, F.lit(verdict).alias("verdict"))
                for verdict in (ALLOW, BLOCK)
            ]
        )

    def build_rules_for_depth(depth: Column) -> Column:
        return F.flatten(
            F.transform(
                filter_sizes(lengths, F.length(path)),
                lambda length: build_rule_pair(depth, length),
            )
        )

    return F.flatten(
        F.transform(
            filter_sizes(depths, F.size(_split_host_labels(host))),
            build_rules_for_depth,
        )
    )


def _key(rule: Column) -> Column:
    return F.concat_ws(
        " ",
        rule["verdict"],
        F.length(rule["host"]).cast("string"),
        rule["host"],
        rule["path"],
    )


def _split_host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())
