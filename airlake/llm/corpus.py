"""Shared helpers for corpus-level operators.

The operators work on narrow rows of ids and digests, and fetch text only when needed. Joins on
potentially skewed keys always have both sides materialized, so AQE can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from airlake.scratch import materialize
from airlake.session import default_settings

MAX_BROADCAST_IDS = 2_000_000

Digest = Callable[[Column], Column]

_CHECKPOINT_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its lineage is truncated.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"working_{uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files."""
    with default_settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df.select("*"))


def prefilter_by_ids(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter documents before a join on ``doc_id`` with the materialized ``keys_df``.

    Up to `MAX_BROADCAST_IDS` id hashes are broadcast to keep unmatched text out of the shuffle.
    Above that limit, no filter is applied. Unmatched rows may remain, but the join result is the
    same either way.
    """
    if keys_df.count() > MAX_BROADCAST_IDS:
        return docs_df
    hash_col = temp_column_name()
    id_hashes_df = broadcast(keys_df.select(xxhash64("doc_id").alias(hash_col)))
    return docs_df.join(id_hashes_df, xxhash64("doc_id") == col(hash_col), "left_semi")


def with_text(
    keys_df: DataFrame, docs_df: DataFrame, digest_fn: Digest = sha256
) -> DataFrame:
    """Join ``text`` onto materialized ``keys_df`` by ``doc_id`` and ``digest``, one row per key."""
    texts_df = prefilter_by_ids(
        docs_df.select("doc_id", text_or_empty().alias("text")), keys_df
    )
    keyed_df = texts_df.select(
        _document_key(digest_fn(col("text"))).alias("locator"), "text"
    )
    matched_df = keys_df.withColumn("locator", _document_key(col("digest"))).join(
        keyed_df, "locator"
    )
    return matched_df.dropDuplicates(["locator"]).drop("locator")


def select_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents that match ``keys_df`` on ``doc_id`` and ``digest``."""
    join_key = temp_column_name()
    keyed_df = docs_df.withColumn(join_key, _document_key(sha256(text_or_empty())))
    matched_df = keyed_df.join(
        keys_df.select(_document_key(col("digest")).alias(join_key)),
        join_key,
        "left_semi",
    )
    return matched_df.dropDuplicates([join_key]).drop(join_key)


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` full texts with their ``label`` and sampling hash ``draw``.

    ``labels_df`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1
    are ignored, and conflicting labels resolve to 1. The sample depends only on the ids.
    """
    valid_labels_df = labels_df.filter(col("label").isin(0, 1))
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = (
        matched_labels_df.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    return settle(texts_df.groupBy("draw", "label").agg(F.max("text").alias("text")))


def _document_key(digest: Column) -> Column:
    # A struct join key is null-safe: null fields match each other, unlike top-level null keys.
    return struct("doc_id", digest.alias("digest"))
