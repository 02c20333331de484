"""Store token ids in ORC files, one row per document, sorted by ascending ``doc_id``.

ORC stores each stripe's token ids as a single run-length encoded integer stream. Each stripe can
be read by a separate task, and its row index and Bloom filters on ``doc_id`` let a point lookup
skip all but one row group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, size, struct, xxhash64
from tokenizers import AddedToken, Tokenizer

from airlake.llm import chunks
from airlake.llm.chunks import ChunkCache
from airlake.llm.corpus import settle, text_or_empty
from airlake.llm.tasks import map_slices, broadcast_model

STRIPE_BYTES = 8 * 1024 * 1024
ROWS_PER_INDEX_ENTRY = 1000

# Delimits chunks encoded in a single call. It spans a chunk boundary, so no chunk can contain it.
_SEPARATOR = "{ }"
_CHUNKS_PER_CALL = 256


class _Encoder:
    """Encodes batches of text as token ids within a Python worker."""

    def __init__(self, tokenizer_path: str, by_chunk: bool) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = ChunkCache() if by_chunk else None
        if by_chunk:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(texts, self._encode_chunks)
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _encode_chunks(self, texts: list[str]) -> pa.ListArray:
        batches = (
            texts[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids(_SEPARATOR.join(batch) + _SEPARATOR) for batch in batches]
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(texts)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_separator])


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_chunk: bool = True,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each text, append ``end_id``, and write ``doc_id, n_tokens, ids`` to a new directory.

    Null or empty text is stored as just ``end_id``. All rows are written, including duplicates;
    null document ids sort first, and ties are broken by a hash of the text. Texts are range
    partitioned by id in a single shuffle and encoded by the task that writes them.

    ``by_chunk`` encodes each distinct word once. The result is exact for tokenizers that always
    split at the boundaries used by `airlake.llm.chunks`, such as byte-level and word-level BPE.
    Disable it for other tokenizers.
    """
    encoder = broadcast_model(docs.sparkSession, _Encoder(tokenizer_path, by_chunk))
    token_ids = map_slices(
        text_or_empty(),
        lambda texts: encoder.value.encode(texts),
        "array<int>",
        chunks.SLICE_BYTES,
    )
    sorted_docs = docs.select("doc_id", "text").orderBy("doc_id", xxhash64("text"))
    encoded = sorted_docs.select(
        "doc_id", concat(token_ids, array(lit(end_id))).alias("ids")
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        # Check often: each row is a whole document, so a few rows can fill a stripe.
        "orc.rows.between.memory.checks": 100,
        "orc.create.index": True,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    output = encoded.select("doc_id", size("ids").cast("long").alias("n_tokens"), "ids")
    output.write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read stored tokens. Predicate pushdown on ``doc_id`` skips files, stripes and row groups."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").orc(path)


def read_token_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each stored document.

    ``start`` is the document's global token offset. The checksum covers its token ids as
    little-endian 32-bit integers. Only the per-file totals go through a single-partition window.
    """
    doc_stats = settle(
        read_tokens(spark, path).select(
            col("_metadata.file_name").alias("file"),
            "doc_id",
            "n_tokens",
            _crc32(col("ids")).alias("ids_crc32"),
        )
    )
    file_stats = doc_stats.groupBy("file").agg(
        F.min(struct("doc_id")).alias("first"), F.sum("n_tokens").alias("n_tokens")
    )
    file_offsets = file_stats.select(
        "file", _token_offset(Window.orderBy("first", "file")).alias("base")
    )
    offset_in_file = _token_offset(
        Window.partitionBy("file").orderBy("doc_id", "ids_crc32")
    )
    return doc_stats.join(file_offsets, "file").select(
        "doc_id", (col("base") + offset_in_file).alias("start"), "n_tokens", "ids_crc32"
    )


def _token_offset(window) -> Column:
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return running_total - col("n_tokens")


def _crc32(ids: Column) -> Column:
    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        values = id_lists.flatten().to_numpy().astype("<u4")
        return pa.array(
            map(zlib.crc32, np.split(values, offsets[1:-1] - offsets[0])), pa.int64()
        )

    return map_slices(ids, compute_checksums, "long")
