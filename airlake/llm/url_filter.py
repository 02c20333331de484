"""URL allowlist and blocklist matching, using a trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
)

from airlake.llm.corpus import settle
from airlake.llm.tasks import broadcast_model

MAX_TRIE_CHARS = 4_000_000

_URL = r"://([^/?#]*)([^?#]*)"
_MATCH = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


class Rule(NamedTuple):
    """Rule to ``allow`` or ``block`` a host and its subdomains under the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


class _Node:
    """Trie node for a host or directory. ``rules`` is keyed by prefix of the next path segment."""

    __slots__ = ("children", "rules")

    def __init__(self) -> None:
        self.children: dict[str, _Node] = {}
        self.rules: dict[str, tuple[str, str]] = {}


class RuleTrie:
    """Trie of rules keyed by reversed host labels, then path segments with a trailing slash."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._root = _Node()
        self._longest_stub = 0
        for verdict, host, path in rules:
            if (
                verdict not in ("allow", "block")
                or "/" in host
                or path[:1] not in ("", "/")
            ):
                raise ValueError(f"Not a rule: {verdict} {host} {path}")
            host = host.encode().lower().decode()
            *folders, prefix = path.split("/")
            node = self._root
            for key in [
                *reversed(host.split(".")),
                *(f"{folder}/" for folder in folders),
            ]:
                node = node.children.setdefault(key, _Node())
            # For rules with the same host and path, "block" takes precedence over "allow".
            node.rules[prefix] = max(node.rules.get(prefix, ()), (host + path, verdict))
            self._longest_stub = max(self._longest_stub, len(prefix))

    def matches(self, host: str, path: str) -> Iterator[tuple[str, str]]:
        """Yield every ``(rule, verdict)`` that matches the host and path."""
        segments = path.split("/")
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                if node.rules:
                    prefixes = (
                        segment[:n]
                        for n in range(min(len(segment), self._longest_stub) + 1)
                    )
                    yield from filter(None, map(node.rules.get, prefixes))
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = "allow",
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. The longest matching rule
    applies, with ties broken by the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rows are classified independently, so no shuffle is needed.

    Each broadcast trie holds at most ``max_trie_chars`` of rules; longer lists take more passes.
    """
    url = coalesce(col("url"), lit(""))
    host = regexp_extract(url, _URL, 1)
    classified = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": regexp_extract(url, _URL, 2),
            "rule": lit(None).cast("string"),
            "verdict": lit(default),
        }
    )
    for batch_index, batch in enumerate(_parts(rules, max_trie_chars)):
        best = _best_match(pages.sparkSession, RuleTrie(batch))
        classified = settle(classified) if batch_index else classified
        classified = classified.withColumns(
            {"rule": best["rule"], "verdict": best["verdict"]}
        )
    return classified


def _parts(rules: Iterable[Rule], max_chars: int) -> Iterator[list[Rule]]:
    batch, batch_chars = [], 0
    for rule in rules:
        rule_chars = len(rule.host) + len(rule.path)
        if batch and batch_chars + rule_chars > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(rule)
        batch_chars += rule_chars
    if batch:
        yield batch


def _best_match(spark: SparkSession, trie: RuleTrie) -> Column:
    """Return the highest-precedence match among a row's current rule and its trie matches."""
    trie_bc = broadcast_model(spark, trie)

    def precedence(match: tuple[str | None, str]) -> tuple:
        rule, verdict = match
        return () if rule is None else (len(rule), len(rule.partition("/")[0]), verdict)

    def select_best_matches(*columns: pa.Array) -> pa.Array:
        best = [
            max([(rule, verdict), *trie_bc.value.matches(host, path)], key=precedence)
            for host, path, rule, verdict in zip(
                *(column.to_pylist() for column in columns)
            )
        ]
        return pa.array(best, _MATCH)

    match_udf = arrow_udf(select_best_matches, "struct<rule: string, verdict: string>")
    return match_udf("host", "path", "rule", "verdict")
