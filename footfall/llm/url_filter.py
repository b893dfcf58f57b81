"""URL allow/block filtering by the longest rule that matches the host and path."""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    regexp_extract,
    replace,
    sequence,
    startswith,
    struct,
    translate,
    when,
    xxhash64,
)

from footfall.llm.corpus import broadcast_with_worker_cache
from footfall.operators.joins import fits_broadcast, join_lookup

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"


class RuleTrie:
    """A trie of URL rules, keyed by host labels in reverse order and then by path segments.

    Nodes are integer IDs. Segments keep their trailing slash to distinguish them from labels. The
    part of a rule's path after the last slash is stored at the node and matched as a prefix.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], tuple[int, int, str, str]] = {}
        self._tail_lengths: dict[int, tuple[int, ...]] = {}
        for host, path, verdict in rules:
            *segments, tail = path.split("/")
            labels = host.split(".")[::-1] if host else []
            node = 0
            for edge in labels + [f"{segment}/" for segment in segments]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            self._rules[node, tail] = (
                len(host + path),
                len(host),
                verdict,
                host + path,
            )
            self._tail_lengths[node] = tuple(
                {*self._tail_lengths.get(node, ()), len(tail)}
            )

    def longest_match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the verdict and text of the highest-precedence matching rule, or `None`."""
        matches = [
            rule for node in self._hosts(host) for rule in self._paths(node, path)
        ]
        return max(matches)[2:] if matches else None

    def _hosts(self, host: str) -> Iterator[int]:
        node, labels = 0, host.split(".")
        while node is not None:
            yield node
            node = self._children.get((node, labels.pop())) if labels else None

    def _paths(
        self, node: int | None, path: str
    ) -> Iterator[tuple[int, int, str, str]]:
        start = 0
        while node is not None:
            for length in self._tail_lengths.get(node, ()):
                if rule := self._rules.get((node, path[start : start + length])):
                    yield rule
            end = path.find("/", start) + 1
            node = self._children.get((node, path[start:end])) if end else None
            start = end


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matched `rule` and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and includes any
    port or username. The path continues to `?` or `#`. Both are empty if `url` is null or has no
    `://`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the page's path. A null or empty host or path is a wildcard. Precedence goes to the longest
    rule, then the longest host, then `block`; any verdict other than `allow` blocks. If no rule
    matches, `rule` is null and the verdict is `default`. Duplicate rows and null IDs are preserved.

    The rules are broadcast as a trie if they pass a size check, and joined as a table otherwise.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    url, url_pattern = _empty_if_null("url"), r"://([^/?#]*)([^?#]*)"
    urls = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    all_allow = bool_and(col("verdict").eqNullSafe(ALLOW))
    rules = rules.groupBy(
        _lower_ascii(_empty_if_null("host")).alias("host"),
        _empty_if_null("path").alias("path"),
    ).agg(when(all_allow, ALLOW).otherwise(BLOCK).alias("verdict"))
    matched = (
        _match_in_trie(urls, rules)
        if fits_broadcast(rules)
        else _match_by_join(urls, rules)
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return matched.select("page_id", "host", "path", "best.rule", verdict)


def _match_in_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    get_trie = broadcast_with_worker_cache(
        urls.sparkSession, RuleTrie, [tuple(rule) for rule in rules.collect()]
    )

    @arrow_udf("verdict string, rule string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(get_trie().longest_match, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            matches, pa.struct({"verdict": pa.string(), "rule": pa.string()})
        )

    return urls.withColumn("best", longest_match("host", "path"))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by joining on every (host suffix, directory prefix) pair of each URL."""
    rule_text = concat("host", "path")
    directory = regexp_extract("path", r"(?s)^(.*/)?", 1)
    rule_nodes = rules.select(
        xxhash64("host", directory).alias("node"),
        col("host").alias("rule_host"),
        col("path").alias("rule_path"),
        struct(
            F.length(rule_text), F.length("host"), "verdict", rule_text.alias("rule")
        ).alias("best"),
    )
    max_labels, max_segments = rules.agg(
        F.max(_count("host", ".") + 1), F.max(_count("path", "/"))
    ).first()

    def explode_depths(depth: Column, max_depth: int | None) -> Column:
        return explode(sequence(lit(0), least(depth, lit(max_depth or 0))))

    url_counts = urls.groupBy(*urls.columns).count()
    host_suffix = expr("substring_index(host, '.', -labels)")
    path_prefix = expr(
        "if(segments = 0, '', substring_index(path, '/', segments) || '/')"
    )
    candidates = (
        url_counts.withColumn(
            "labels", explode_depths(_count("host", ".") + 1, max_labels)
        )
        .withColumn("segments", explode_depths(_count("path", "/"), max_segments))
        .withColumn("node", xxhash64(host_suffix, path_prefix))
    )
    is_match = (host_suffix == col("rule_host")) & startswith("path", "rule_path")
    return (
        join_lookup(candidates, rule_nodes, "node", "left", spread_by="page_id")
        .groupBy(*url_counts.columns)
        .agg(F.max(when(is_match, col("best"))).alias("best"))
        .withColumn("repeat", explode(sequence(lit(1), "count")))
    )


def _empty_if_null(column: str) -> Column:
    return coalesce(col(column), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count(column: str, char: str) -> Column:
    return F.length(column) - F.length(replace(col(column), lit(char)))
