"""Exact deduplication against an index of historical documents.

The index is a table of shards. Each shard is a minimal perfect hash of its distinct digests
(Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets"), where each
slot stores the full digest and the id of the canonical document. A digest match only identifies a
candidate duplicate, which is confirmed by comparing the two texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from airlake.llm.corpus import (
    Digest,
    select_documents,
    settle,
    sha256,
    text_or_empty,
    with_text,
)
from airlake.llm.tasks import raw_bytes
from airlake.llm.words import mix64

DIGESTS_PER_SHARD = 500_000
MIN_SHARDS = 256

_SHARD_SCHEMA = "shard long, level_bits array<long>, bits binary, digests binary, winners array<long>"
_LOOKUP_SCHEMA = "digest binary, winner long, known boolean"


class PerfectHash(NamedTuple):
    """Minimal perfect hash that maps n digests to slots 0 to n - 1, using about 3.3 bits each.

    A digest sets a bit in the first level where it has no collision. Its slot is that bit's rank:
    the number of set bits before it. Digests are rows of four 64-bit words.
    """

    level_bits: list[int]
    bits: np.ndarray

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        """Build a perfect hash from one or more distinct digests."""
        levels = []
        while len(digests):
            size = 8 * math.ceil(len(digests) / 4)
            positions = _bit_positions(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            digests = digests[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels], np.packbits(np.concatenate(levels))
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. Digests outside the key set get an arbitrary slot."""
        bits = np.unpackbits(self.bits).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(digests), np.int64)
        pending_rows = np.arange(len(digests))
        offset = 0
        for level, size in enumerate(self.level_bits):
            positions = offset + _bit_positions(digests[pending_rows], level, size)
            is_set = bits[positions]
            slots[pending_rows[is_set]] = ranks[positions[is_set]]
            pending_rows = pending_rows[~is_set]
            offset = offset + size
        return slots


class DigestIndex(NamedTuple):
    """Sharded digest index, with the indexed documents for looking up canonical texts by id."""

    shards: DataFrame
    shard_count: int
    history: DataFrame

    def save(self, path: str) -> None:
        """Write the shards to a new directory as Parquet."""
        self.shards.withColumn("shard_count", lit(self.shard_count)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, history: DataFrame) -> DigestIndex:
        """Load a saved index that was built from the documents in ``history``."""
        shards = spark.read.parquet(path)
        shard_count = shards.agg(F.max("shard_count")).first()[0] or MIN_SHARDS
        return cls(shards.drop("shard_count"), shard_count, history)


def build_index(history: DataFrame, digest: Digest = sha256) -> DigestIndex:
    """Index documents by a 32-byte digest. The largest id for each digest is canonical."""
    return _build_sharded_index(settle(_compute_digests(history, digest)), history)


def find_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id, digest, keep_id, group_size, kept, known`` for each row of ``docs``.

    A document is ``known`` if the index contains an identical text, in which case ``keep_id`` is
    the index's canonical id. Other documents are deduplicated among themselves, keeping the largest
    id. ``group_size`` counts the rows of ``docs`` with that text; null and empty texts are equal. A
    repeated row is counted twice, and ``kept`` is the same for both.

    Without an index, the upper half of the id range is used as the history. Its ids exceed all ids
    in the lower half, so the largest id is still kept for each text.
    """
    doc_digests = settle(_compute_digests(docs, digest))
    sources = docs.select("doc_id", "text")
    if index is None:
        id_midpoint = doc_digests.agg(
            F.min("doc_id") / 2 + F.max("doc_id") / 2
        ).scalar()
        index = _build_sharded_index(
            doc_digests.filter(col("doc_id") >= id_midpoint), docs
        )
    else:
        sources = sources.unionByName(index.history.select("doc_id", "text"))

    candidates = settle(
        doc_digests.join(settle(_look_up(doc_digests, index)), "digest")
    )
    collisions = _resolve_hash_collisions(candidates, sources, digest)
    is_collision = col("stray").isNotNull()
    resolved = settle(
        candidates.join(
            collisions, struct("doc_id", "digest") == col("stray"), "left"
        ).select(
            "doc_id",
            "digest",
            when(is_collision, col("own_winner"))
            .otherwise(col("winner"))
            .alias("keep_id"),
            (col("known") & ~is_collision).alias("known"),
        )
    )
    with_group_key = resolved.withColumn("group", struct("digest", "keep_id"))
    group_sizes = settle(
        with_group_key.groupBy("group").agg(count("*").alias("group_size"))
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return with_group_key.join(group_sizes, "group").select(
        "doc_id", "digest", "keep_id", "group_size", is_canonical, "known"
    )


def remove_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Return one row per document that `find_duplicates` keeps, preserving all columns."""
    return select_documents(docs, settle(find_duplicates(docs, index).filter("kept")))


def _compute_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    return docs.select("doc_id", digest(text_or_empty()).alias("digest"))


def _select_canonical_ids(doc_digests: DataFrame) -> DataFrame:
    return doc_digests.groupBy("digest").agg(
        F.max("doc_id").cast("long").alias("winner")
    )


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("digest"), lit(shard_count))


def _build_sharded_index(doc_digests: DataFrame, history: DataFrame) -> DigestIndex:
    doc_digests = doc_digests.filter(col("doc_id").isNotNull())
    shard_count = max(MIN_SHARDS, math.ceil(doc_digests.count() / DIGESTS_PER_SHARD))
    by_shard = (
        _select_canonical_ids(doc_digests)
        .withColumn("shard", _shard_id(shard_count))
        .groupBy("shard")
    )
    return DigestIndex(
        settle(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)), shard_count, history
    )


def _look_up(doc_digests: DataFrame, index: DigestIndex) -> DataFrame:
    """Look up each distinct digest's canonical id, falling back to its largest input id."""
    by_shard = (
        _select_canonical_ids(doc_digests)
        .withColumn("shard", _shard_id(index.shard_count))
        .groupBy("shard")
    )
    return by_shard.cogroup(index.shards.groupBy("shard")).applyInArrow(
        _probe_shard, _LOOKUP_SCHEMA
    )


def _resolve_hash_collisions(
    candidates: DataFrame, sources: DataFrame, digest: Digest
) -> DataFrame:
    """Find documents that differ from their canonical text and reassign canonical ids by text."""
    non_canonical = candidates.filter(~col("doc_id").eqNullSafe(col("winner")))
    ids_to_compare = non_canonical.drop("known").withColumn(
        "doc_id", explode(array("doc_id", "winner"))
    )
    texts = settle(with_text(settle(ids_to_compare.distinct()), sources, digest))
    is_canonical = col("doc_id").eqNullSafe(col("winner"))
    canonical_texts = texts.filter(is_canonical).select(
        "digest", col("text").alias("original")
    )
    pairs = texts.filter(~is_canonical).join(canonical_texts.hint("merge"), "digest")
    collisions = settle(pairs.filter(col("text") != col("original")).drop("original"))
    canonical_ids = collisions.groupBy("text").agg(F.max("doc_id").alias("own_winner"))
    resolved = collisions.join(canonical_ids.hint("merge"), "text")
    return resolved.select(struct("doc_id", "digest").alias("stray"), "own_winner")


def _bit_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for word in digests.T:
        hashes = mix64(hashes + word)
    return (hashes % np.uint64(size)).astype(np.int64)


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return raw_bytes(digests.combine_chunks())[0].view("<u8").reshape(-1, 4)


def _build_shard(entries):
    digests = _digests_to_uint64(entries["digest"])
    perfect_hash = PerfectHash.of(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_bits": [perfect_hash.level_bits],
            "bits": [perfect_hash.bits.tobytes()],
            "digests": [digests[slot_order].tobytes()],
            "winners": [entries["winner"].to_numpy()[slot_order]],
        }
    )


def _probe_shard(probes, shard):
    is_indexed = np.zeros(len(probes), bool)
    canonical_ids = probes["winner"]
    if len(probes) and len(shard):
        (shard_row,) = shard.select(["level_bits", "bits"]).to_pylist()
        perfect_hash = PerfectHash(
            shard_row["level_bits"], np.frombuffer(shard_row["bits"], np.uint8)
        )
        digests = _digests_to_uint64(probes["digest"])
        slots = perfect_hash.slots(digests)
        is_indexed = (_digests_to_uint64(shard["digests"])[slots] == digests).all(
            axis=1
        )
        canonical_ids = pc.if_else(
            is_indexed, shard["winners"][0].values.take(slots), canonical_ids
        )
    return pa.table(
        {"digest": probes["digest"], "winner": canonical_ids, "known": is_indexed}
    )
