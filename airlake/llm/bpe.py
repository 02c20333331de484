"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of that pair's bytes. Every prefix of a text therefore has one valid last token: the one compatible
with the last token of the preceding prefix. The table of last tokens is built byte by byte without
modifying existing entries, so it supports truncation and appending (van Antwerpen and Neubeck,
"So many tokens, so little time").
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit

from airlake.llm import chunks
from airlake.llm.chunks import ChunkCache, safe_split_mask
from airlake.llm.corpus import text_or_empty
from airlake.llm.tasks import from_raw_bytes, map_slices, raw_bytes, broadcast_model
from airlake.llm.vocabularies import SPLIT_PATTERN, read_ranks

MAX_CACHED_PAIRS = 500_000

_SPLIT = regex.compile(SPLIT_PATTERN)


class Vocabulary:
    """A byte-level BPE vocabulary with token ranks and merge rules."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            self.tokens[rank] = token
            if len(token) > 1 and len(parts := self._last_parts(token)) == 2:
                if any(part_rank > rank and len(part) > 1 for part, part_rank in parts):
                    raise ValueError(
                        f"Token {rank} is merged from a token of a later rank"
                    )
                self._parts[rank] = pair = (parts[0][1], parts[1][1])
                self._merges[pair] = rank

    def _last_parts(self, token: bytes) -> list[tuple[bytes, int]]:
        """Merge a token's bytes until two parts remain or no further merge applies."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(a + b, len(self.tokens))
                for a, b in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == len(self.tokens):
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [(part, self.ranks[part]) for part in parts]

    def automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton over all tokens reachable by merging.

        It matches bytes decoded as Latin-1 and yields ``(id, length)`` for each token.
        """
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1 or rank in self._parts:
                automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    def may_follow(self, left: int, right: int) -> bool:
        """Check whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order, looking for a merge across the token boundary that
        would have been applied earlier. Rank ties are resolved left to right.
        """
        parts, merges = self._parts, self._merges
        rank_limit = len(self.tokens)
        while merges.get((left, right), rank_limit) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


@functools.lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` file."""
    return Vocabulary(read_ranks(path))


class PrefixTable:
    """A table of the valid last token for every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = vocabulary.tokens
        self._longest = max(map(len, vocabulary.ranks))
        self._automaton = vocabulary.automaton()
        self._may_follow = vocabulary.may_follow
        self._verdicts: dict[int, bool] = {}
        self._data = b""
        self._last: list[int] = []

    def truncate(self, length: int) -> None:
        """Keep only the first ``length`` bytes."""
        self._data = self._data[:length]
        del self._last[length:]

    def append(self, data: bytes) -> None:
        """Append bytes, at an encoding cost independent of the existing entries."""
        self._data += data
        last_tokens = self._last
        pair_cache = self._verdicts
        vocab_size = len(self._tokens)
        if len(pair_cache) > MAX_CACHED_PAIRS:
            pair_cache.clear()
        offset = max(len(last_tokens) - self._longest, 0)
        expected_end = len(last_tokens) - offset
        for end, (token, length) in self._automaton.iter(
            self._data[offset:].decode("latin-1")
        ):
            if end != expected_end:
                continue
            if length <= end + offset:
                prev_token = last_tokens[-length]
                pair_key = prev_token * vocab_size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._may_follow(
                        prev_token, token
                    )
                if not is_valid:
                    continue
            last_tokens.append(token)
            expected_end += 1

    def rewrite(self, data: bytes) -> None:
        """Replace the bytes with ``data``, re-encoding only what follows the common prefix."""
        prefix_length = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_length += 1
        self.truncate(prefix_length)
        self.append(data[prefix_length:])

    def ids(self) -> list[int]:
        """Return the token ids for the current bytes."""
        ids, end = [], len(self._last)
        while end:
            ids.append(token := self._last[end - 1])
            end -= len(self._tokens[token])
        return ids[::-1]


class _Codec:
    """Encodes and decodes Arrow arrays in one Python worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._token_bytes = pa.array(vocabulary.tokens, pa.binary())
        self._cache = ChunkCache()
        self._table: PrefixTable | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts, self._encode_chunks)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._token_bytes.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, byte_offsets = raw_bytes(tokens)
        row_offsets = ids.offsets.to_numpy()
        return from_raw_bytes(
            data, byte_offsets[row_offsets - row_offsets[0]], pa.binary()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def splice(
        self, ids: pa.Array, start: int, end: int, replacement: str
    ) -> np.ndarray:
        data, token_offsets = raw_bytes(self._token_bytes.take(ids))
        char_offsets = np.append(np.flatnonzero(data >> 6 != 2), len(data))
        start, end = char_offsets.take([start, max(start, end)], mode="clip")
        split_points = np.flatnonzero(safe_split_mask(data))
        left = split_points[split_points < start - 1].max(initial=0)
        right = split_points[split_points > end].min(initial=len(data))
        edited_span = (
            data[left:start].tobytes()
            + replacement.encode()
            + data[end:right].tobytes()
        )
        token_start, token_end = np.searchsorted(token_offsets, [left, right])
        new_ids = np.array(self._encode_text(edited_span.decode()), np.int32)
        return np.concatenate([ids[:token_start], new_ids, ids[token_end:]])

    def _encode_chunks(self, texts: list[str]) -> pa.ListArray:
        # The chunks are sorted, so consecutive chunks reuse much of the prefix table.
        ids, offsets = [], [0]
        for text in texts:
            ids += self._encode_text(text)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )

    def _encode_text(self, text: str) -> list[int]:
        table = self._table = self._table or PrefixTable(self._vocabulary)
        ids = []
        for piece in map(str.encode, _SPLIT.findall(text)):
            if (token := self._vocabulary.ranks.get(piece)) is not None:
                ids.append(token)
            else:
                table.rewrite(piece)
                ids += table.ids()
        return ids


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the concatenated tokens of each split pattern match in ``text``.

    No special tokens are used. Null or empty text produces an empty array. Rows are encoded
    independently within their partition, so there is no shuffle.
    """
    codec = broadcast_model(docs_df.sparkSession, _Codec(vocabulary))
    ids = map_slices(
        text_or_empty(),
        lambda texts: codec.value.encode(texts),
        "array<int>",
        chunks.SLICE_BYTES,
    )
    return docs_df.withColumn("ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null ``ids`` give empty bytes; unknown ids fail."""
    codec = broadcast_model(df.sparkSession, _Codec(vocabulary))
    decoded = map_slices(_ids_or_empty(), lambda ids: codec.value.decode(ids), "binary")
    return df.withColumn("decoded", decoded)


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF pass."""
    codec = broadcast_model(docs_df.sparkSession, _Codec(vocabulary))
    result = map_slices(
        text_or_empty(),
        lambda texts: codec.value.round_trip(texts),
        "struct<ids: array<int>, decoded: binary>",
        chunks.SLICE_BYTES,
    )
    return docs_df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def apply_edits(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Update ``ids`` to reflect replacing the characters in ``[start, end)`` with ``replacement``.

    Only the affected words are re-encoded, but the result matches running `encode` on the edited
    text. Positions are zero-based and clipped to the text bounds. A null ``start`` appends, a
    null ``end`` inserts and a null ``replacement`` deletes.
    """
    codec = broadcast_model(df.sparkSession, _Codec(vocabulary))

    def splice_batch(ids: pa.Array, *edits: pa.Array) -> pa.Array:
        row_args = zip(
            (row.values for row in ids), *(column.to_pylist() for column in edits)
        )
        return pa.array(
            itertools.starmap(codec.value.splice, row_args), pa.list_(pa.int32())
        )

    splice_udf = arrow_udf(splice_batch, "array<int>")
    start = coalesce("start", lit(2**31 - 1))
    end = coalesce("end", lit(0))
    replacement = coalesce("replacement", lit(""))
    return df.withColumn("ids", splice_udf(_ids_or_empty(), start, end, replacement))


def _ids_or_empty() -> Column:
    return coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
