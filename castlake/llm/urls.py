"""Allow or block URLs by the longest matching rule.

Rules are stored in a trie keyed by host labels from right to left, then by path segments. Each URL
needs one traversal regardless of the number of rules. The trie is broadcast, so URLs are not
shuffled and host skew adds no cost. A rule set too large for one broadcast is split into chunks,
at the cost of one scan per chunk.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.batches import (
    PortableBroadcast,
    collect_in_chunks,
    columns_except,
    text_column,
    make_text_udf,
)
from castlake.llm.words import ascii_lower
from castlake.operators.joins import join_summary

ALLOW, BLOCK = "allow", "block"

# Field order defines precedence: when several rules match, the greatest tuple is selected.
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
_NO_MATCH = (-1, 0, None, None)
# Estimated bytes of task memory used by the trie per byte of rule text.
_TRIE_BYTES = 20


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = True,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and its ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence; ties prefer the longer host, then
    a block. If no rule matches, ``rule`` is null and the verdict is ``default``. A null or empty
    host or path in a rule is a wildcard. Rules with a null verdict are ignored, and an unknown
    verdict raises an error.

    Hosts are ASCII-lowercased, and ``bare_hosts`` strips the user info, port and trailing dot. A
    URL that is null or has no ``://`` gets an empty host and path. Rows are classified
    independently.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"unknown verdict {default!r}")
    estimated_bytes = _TRIE_BYTES * F.octet_length(F.concat("host", "path"))
    chunks = collect_in_chunks(
        _deduplicate_rules(rules), estimated_bytes, max_broadcast_bytes
    )
    first_match, *other_matches = (
        _longest_match(pages.sparkSession, chunk) for chunk in chunks
    )

    urls = pages.select(
        F.struct("*").alias("row"),
        *_parse_host_and_path(text_column("url"), bare_hosts),
    )
    classified = urls.withColumn("match", F.explode(F.array(first_match)))
    if other_matches:
        scans = (
            urls.select("host", "path", F.explode(F.array(match)))
            for match in other_matches
        )
        matches = reduce(DataFrame.union, scans).filter(F.isnotnull("col.rule"))
        best_matches = matches.groupBy("host", "path").agg(F.max("col").alias("other"))
        classified = join_summary(classified, best_matches, ["host", "path"], "left")
        classified = classified.withColumn("match", F.greatest("match", "other"))
    verdict = F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    passthrough_cols = columns_except(
        pages, ["host", "path", "rule", "verdict"], within="row"
    )
    return classified.select(*passthrough_cols, "host", "path", "match.rule", verdict)


class _RuleTrie:
    """Trie of URL rules with integer node IDs (the root is 0) and one dictionary per edge type."""

    def __init__(self, rules: pa.Table):
        self._labels, self._segments = {}, {}
        # A rule may end mid-segment, so it is keyed by its node and the remaining segment prefix.
        self._rules, self._rest_lengths = {}, {}
        for host, path, verdict in zip(*rules.to_pydict().values()):
            *segments, prefix = path.split("/")
            node = self._add(self._labels, 0, reversed(host.split(".")) if host else ())
            node = self._add(self._segments, node, segments)
            self._rules[node, prefix] = (
                len(host + path),
                len(host),
                verdict,
                host + path,
            )
            self._rest_lengths[node] = tuple(
                {*self._rest_lengths.get(node, ()), len(prefix)}
            )

    def longest(self, host: str, path: str) -> tuple:
        return max(self._fitting(host, path), default=_NO_MATCH)

    def _fitting(self, host: str, path: str) -> Iterator[tuple]:
        segments = path.split("/")
        for host_node in _walk_trie(self._labels, 0, reversed(host.split("."))):
            for node, segment in zip(
                _walk_trie(self._segments, host_node, segments), segments
            ):
                for length in self._rest_lengths.get(node, ()):
                    yield self._rules.get((node, segment[:length]), _NO_MATCH)

    def _add(self, edges: dict, node: int, keys) -> int:
        for key in keys:
            node = edges.setdefault(
                (node, key), 1 + len(self._labels) + len(self._segments)
            )
        return node


def _walk_trie(edges: dict, node: int, keys) -> Iterator[int]:
    """Yield ``node`` and each node reached by following ``keys``, until an edge is missing."""
    yield node
    for key in keys:
        if (node := edges.get((node, key))) is None:
            return
        yield node


def _parse_host_and_path(url: Column, bare_hosts: bool) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    return ascii_lower(host).alias("host"), path.alias("path")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host, path = (F.coalesce(text_column(name), F.lit("")) for name in ("host", "path"))
    verdict = text_column("verdict")
    verdict_error = F.raise_error(F.concat(F.lit("unknown verdict "), verdict))
    validated_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        verdict_error
    )
    return (
        rules.filter(F.isnotnull("verdict"))
        .groupBy(ascii_lower(host).alias("host"), path.alias("path"))
        .agg(F.max(validated_verdict).alias("verdict"))
    )


def _longest_match(spark: SparkSession, rules: pa.Table) -> Column:
    trie = PortableBroadcast(spark, _RuleTrie(rules))

    def match_batch(paths: pa.Array, hosts: pa.Array) -> dict:
        matches = map(trie.get().longest, hosts.to_pylist(), paths.to_pylist())
        return dict(zip(("length", "host_length", "verdict", "rule"), zip(*matches)))

    return make_text_udf(_MATCH_SCHEMA, match_batch)(
        *map(F.make_valid_utf8, ("path", "host"))
    )
