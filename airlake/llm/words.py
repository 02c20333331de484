"""Vectorised word tokenization and sliding-window hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airlake.llm.tasks import from_raw_bytes, raw_bytes

_OTHER_SYMBOLS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: token ``i`` is ``distinct[codes[i]]``, from row ``owners[i]``."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a hash for each token, hashing each distinct token only once."""
        return hash_strings(self.distinct)[self.codes]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    nonempty = codes != encoded.dictionary.index("").as_py()
    row_ids = pc.list_parent_indices(token_lists).to_numpy()
    return TokenizedTexts(row_ids[nonempty], codes[nonempty], encoded.dictionary)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    data, offsets = raw_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_SYMBOLS, " "))
    )
    return tokenize_whitespace(
        from_raw_bytes(_ASCII_SYMBOLS_TO_SPACE[data], offsets, pa.string())
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes that are deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit can affect every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(
    values: np.ndarray, row_ids: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Slide a window over each row's values and hash those at the given ascending ``offsets``.

    Returns the start index and hash of each window. Windows never cross row boundaries.
    """
    window_count = max(len(values) - offsets[-1], 0)
    hashes = np.full(
        window_count, sum(1 << offset for offset in offsets) % 2**64, np.uint64
    )
    for offset in offsets:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + window_count]
    starts = np.flatnonzero(row_ids[:window_count] == row_ids[offsets[-1] :])
    return starts, mix64(hashes[starts])


def count_values_by_row(
    values: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(value, row_id)`` pairs and their counts, sorted by row, then value."""
    order = np.argsort(row_ids, kind="stable")
    values, row_ids = values[order], row_ids[order]
    for row_values in np.split(values, np.flatnonzero(np.diff(row_ids)) + 1):
        row_values.sort()
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = (values[1:] != values[:-1]) | (row_ids[1:] != row_ids[:-1])
    starts = np.flatnonzero(is_run_start)
    return values[starts], row_ids[starts], np.diff(starts, append=len(values))
