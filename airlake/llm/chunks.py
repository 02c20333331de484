"""Cache token ids per chunk to avoid re-encoding repeated words.

Text is split where common pre-tokenizers always split, regardless of the surrounding context:
before the last whitespace character preceding a word, and between an ASCII letter and a full stop
or comma. A text's encoding is then the concatenation of its chunks' encodings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlake.llm.tasks import from_raw_bytes, raw_bytes

CACHE_BYTES = 48 * 1024 * 1024
# Each slice of texts requires a full cache scan, so slices should not be small.
SLICE_BYTES = 6 * 1024 * 1024

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 bytes that are safe to split before, based only on adjacent bytes."""
    split_mask = np.zeros(len(data), bool)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_visible = data > 32
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    split_mask[:-1] = is_space[:-1] & is_visible[1:]
    split_mask[1:] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return split_mask


class ChunkCache:
    """A per-worker cache of token ids by chunk, with eviction above ``max_bytes``."""

    def __init__(self, max_bytes: int = CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, encode_fn: Callable[[list[str]], pa.Array]
    ) -> pa.ListArray:
        """Return each text's token ids. ``encode_fn`` receives uncached chunks in sorted order."""
        data, offsets = raw_bytes(texts)
        split_mask = np.append(safe_split_mask(data), True)
        split_mask[offsets] = True
        chunk_offsets = np.flatnonzero(split_mask)
        chunks = from_raw_bytes(data, chunk_offsets, pa.string()).dictionary_encode()
        ids = self._look_up(chunks.dictionary, encode_fn).take(chunks.indices)
        row_offsets = ids.offsets.take(np.searchsorted(chunk_offsets, offsets))
        return pa.ListArray.from_arrays(row_offsets, ids.values)

    def _look_up(
        self, chunks: pa.Array, encode_fn: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent chunks tend to be cached early, so evict the newer half.
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            misses = misses[pc.sort_indices(chunks.take(misses)).to_numpy()]
            new_chunks = chunks.take(misses)
            new_ids = encode_fn(new_chunks.to_numpy(zero_copy_only=False).tolist())
            cache_indices[misses] = len(self._chunks) + np.arange(len(new_chunks))
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)
