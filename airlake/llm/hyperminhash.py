"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Shingle hashes are bucketed by their leading bits. Each bucket's minimum hash is encoded in a 16-bit
register as its leading-zero count and the ten bits after the first set bit; 0 marks an empty
bucket. A sketch is a quarter of the size of MinHash and needs only one hash per shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airlake.llm.tasks import from_raw_bytes, raw_bytes
from airlake.llm.words import (
    count_values_by_row,
    hash_strings,
    mix64,
    tokenize_whitespace,
    window_hashes,
)

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

SKETCH_TYPE = "struct<n_shingles: long, registers: binary>"


def compute_sketches(texts: pa.Array, shingle_size: int) -> pa.StructArray:
    """Compute the distinct shingle count and sketch registers for each text."""
    row_ids, token_ids, vocab = _padded_words(texts, shingle_size)
    word_hashes = np.append(hash_strings(vocab), np.uint64(0))
    starts, hashes = window_hashes(word_hashes[token_ids], row_ids, range(shingle_size))
    hashes, row_ids, _ = count_values_by_row(hashes, row_ids[starts])
    register_ids = row_ids * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    min_indices = np.flatnonzero(np.diff(register_ids, prepend=-1))
    suffix_bits = (
        hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(11)
    ) | np.uint64(1)
    fraction, exponent = np.frexp(suffix_bits / 2.0**53)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(texts) * BUCKETS, "<u2")
    registers[register_ids[min_indices]] = (1 - exponent) << MANTISSA_BITS | mantissa
    packed = from_raw_bytes(
        registers, np.arange(len(texts) + 1) * 2 * BUCKETS, pa.binary()
    )
    shingle_counts = np.bincount(row_ids, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [shingle_counts, packed], ["n_shingles", "registers"]
    )


def unpack_registers(registers: pa.Array) -> np.ndarray:
    """Unpack serialized registers into a matrix with one row per text."""
    return raw_bytes(registers)[0].view("<u2").reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute an LSH key for each band of ``band_width`` registers.

    Short texts would all match on their empty buckets, so sketches are densified first: each empty
    bucket copies the first non-empty register in its own fixed probe sequence (Shrivastava,
    "Optimal densification for fast and accurate minwise hashing").
    """
    salts = mix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    densified = registers.astype(np.uint64)
    rows, buckets = np.nonzero(registers == 0)
    for probe_buckets in np.argsort(salts, axis=0):
        densified[rows, buckets] = fill_values = registers[rows, probe_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    num_bands = BUCKETS // band_width
    register_hashes = mix64(densified + salts[0])[:, : num_bands * band_width]
    return (
        register_hashes.reshape(len(registers), num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates and the number of buckets used for each.

    Expects a small number of non-empty sets. Different minima can round to the same register value,
    so the collisions expected for disjoint sets of these sizes are subtracted.
    """
    occupied = (registers != 0).astype(np.float32)
    occupied_counts = occupied.sum(axis=1)
    union_counts = occupied_counts[:, None] + occupied_counts - occupied @ occupied.T
    matches = (registers[:, None] == registers).sum(axis=2) - (BUCKETS - union_counts)
    return (
        matches - expected_collisions(sizes[:, None], sizes)
    ) / union_counts, union_counts


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    A bucket's minimum is exponentially distributed, with a rate of the set's size per bucket. For
    each leading-zero count, the collision probability is the width of a mantissa step times the
    integral of the product of the two densities.
    """
    rate_a = size_a / BUCKETS
    rate_b = size_b / BUCKETS
    total_rate = np.asarray(rate_a + rate_b)
    lower_bounds = 0.5 ** np.arange(1, 33)
    tail_probs = np.exp(-total_rate[..., None] * lower_bounds)
    collision_factor = (lower_bounds * (tail_probs - tail_probs**2)).sum(
        axis=-1
    ) / 2**MANTISSA_BITS
    return BUCKETS * rate_a * rate_b / total_rate * collision_factor


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as integer ids, collision-free within the batch."""
    row_ids, token_ids, vocab = _padded_words(texts, shingle_size)
    starts = np.flatnonzero(
        row_ids[: len(row_ids) - shingle_size + 1] == row_ids[shingle_size - 1 :]
    )
    shingle_ids = token_ids[starts].astype(np.int64)
    for offset in range(1, shingle_size):
        if shingle_ids.max(initial=0) >= 2**31:
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
        shingle_ids = shingle_ids * (len(vocab) + 1) + token_ids[starts + offset]
    shingle_ids, row_ids, _ = count_values_by_row(shingle_ids, row_ids[starts])
    return np.split(shingle_ids, np.searchsorted(row_ids, np.arange(1, len(texts))))


def _padded_words(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize ASCII-lowercased texts, padding short non-empty ones with an out-of-vocabulary id."""
    row_ids, token_ids, vocab = tokenize_whitespace(pc.ascii_lower(texts))
    word_counts = np.bincount(row_ids, minlength=len(texts))
    pad_counts = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    pad_row_ids = np.repeat(np.arange(len(texts)), pad_counts)
    pad_offsets = np.cumsum(word_counts)[pad_row_ids]
    return (
        np.insert(row_ids, pad_offsets, pad_row_ids),
        np.insert(token_ids, pad_offsets, len(vocab)),
        vocab,
    )
