"""Detect credentials by regex, and other random strings by their characters-per-token ratio.

BPE encodes natural language and code at several characters per token, but random strings at barely
more than one. Digests and identifiers look random but are harmless, so they are allowlisted before
the ratio check.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    length,
    lit,
    struct,
    when,
)

from airlake.llm.corpus import text_or_empty
from airlake.llm.tasks import map_slices, broadcast_model
from airlake.llm.vocabularies import SPLIT_PATTERN

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MIN_ASSIGNED_CHARS = 6

# Credential patterns by kind. The "random" pattern only selects candidates for the ratio check.
_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}

# Known false positives: strings that have few characters per token but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      [0-9a-fA-F]{32} | [0-9a-fA-F]{40} | [0-9a-fA-F]{56}       # MD5, SHA-1, SHA-224
    | [0-9a-fA-F]{64} | [0-9a-fA-F]{96} | [0-9a-fA-F]{128}      # SHA-256, SHA-384, SHA-512
    | (md5|sha1|sha256|sha384|sha512)-.+                        # integrity attributes
    | [0-7][0-9A-HJKMNP-TV-Z]{25} | [0-9a-f]{24}                # ULIDs and object ids
    | [0-9+/_-]+                                                # numbers and dates
    | [a-z]*([A-Z][a-z]{2,})+                                   # names in camel case
    | (?P<letter>[A-Za-z])(?P=letter)+                          # placeholders
    """,
    re.VERBOSE,
)
_SINGLE_CASE = re.compile(r"[a-z+/_-]+|[A-Z+/_-]+")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")

# BPE merging takes superlinear time, so long strings are tokenized in parts.
_PART_CHARS = 256

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


class _Scanner:
    """Scans batches of text for secrets within a Python worker."""

    def __init__(self, ranks: Mapping[bytes, int], max_chars_per_token: float) -> None:
        self._encoding = tiktoken.Encoding(
            "secrets",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        self._max_chars_per_token = max_chars_per_token

    def scan(self, texts: pa.Array) -> pa.ListArray:
        spans = [[] for _ in range(len(texts))]
        for kind in KINDS:
            # Prefilter with Arrow, which finds matching rows quickly but not character offsets.
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, _PATTERNS[kind])
            )
            for row in matching_rows.to_pylist():
                spans[row] += self._spans(kind, texts[row].as_py())
        sorted_spans = [
            sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
        ]
        return pa.array(sorted_spans, pa.list_(_SPAN))

    def _spans(self, kind: str, text: str) -> Iterator[tuple[str, int, int]]:
        for match in re.finditer(_PATTERNS[kind], text, re.ASCII):
            if kind == "assign" and len(match[2]) < MIN_ASSIGNED_CHARS:
                continue
            if kind != "random" or self._is_random(match[0]):
                yield kind, match.start(), match.end()

    def _is_random(self, candidate: str) -> bool:
        cleaned = _UUID.sub("", candidate)
        if not re.match(_PATTERNS["random"], cleaned) or _ALLOWLIST_PATTERN.fullmatch(
            cleaned
        ):
            return False
        if _SINGLE_CASE.fullmatch(cleaned):
            # Normalize first: capitals and separators inflate token counts even for ordinary words.
            cleaned = re.sub("[^a-z]", "", cleaned.lower())
        parts = (
            cleaned[i : i + _PART_CHARS] for i in range(0, len(cleaned), _PART_CHARS)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(part)) for part in parts)
        return len(cleaned) <= self._max_chars_per_token * n_tokens


def find_secrets(
    docs: DataFrame, ranks: Mapping[bytes, int], max_chars_per_token: float = 1.8
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, ordered by start and then kind.

    ``assign`` is a value assigned to a name like "password", ``access`` is an access key id and
    ``hex`` is a long hexadecimal string. ``random`` is a string of 20 or more characters averaging
    at most ``max_chars_per_token`` when tokenized with ``ranks``.

    Offsets are in code points, and spans of different kinds may overlap. Null or empty text has no
    spans. Rows are scanned independently, so no shuffle is needed.
    """
    scanner = broadcast_model(docs.sparkSession, _Scanner(ranks, max_chars_per_token))
    spans = map_slices(
        text_or_empty(),
        lambda texts: scanner.value.scan(texts),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", spans)


def redact(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Mask the spans that `find_secrets` found in ``text``; overlapping spans share one mask."""
    text = col("text")

    def mask_span(acc, span):
        gap = text.substr(acc.end + 1, span.start - acc.end)
        segment = when(span.start >= acc.end, concat(gap, lit(mask))).otherwise("")
        end = greatest(acc.end, span.end)
        return struct(concat(acc.done, segment).alias("done"), end.alias("end"))

    def append_remainder(acc):
        return concat(acc.done, text.substr(acc.end + 1, length(text)))

    initial = struct(lit("").alias("done"), lit(0).alias("end"))
    return scanned.withColumn(
        "text", aggregate("secrets", initial, mask_span, append_remainder)
    )
