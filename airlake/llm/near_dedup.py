"""Detect near-duplicate documents as connected components of texts with similar word shingles.

1. Deduplicate identical texts into a single node with a HyperMinHash sketch.
2. Estimate the similarity of nodes that share an LSH band, and connect likely matches into
   *candidate groups* (the ``neighbourhood`` column). No text is shuffled up to this point.
3. Partition each candidate group into blocks of bounded size and verify pairs on their full
   shingle sets. A few *anchor* nodes are replicated to every block, so a large group can be
   connected without an all-pairs comparison.
4. Compare texts that did not connect to the anchors against every block, so no edge is lost.

Each task emits at most one edge per text rather than every pair it compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from airlake.llm.corpus import (
    select_documents,
    settle,
    sha256,
    text_or_empty,
    with_text,
)
from airlake.llm.hyperminhash import (
    SKETCH_TYPE,
    band_keys,
    estimate_jaccard,
    shingle_sets,
    compute_sketches,
    unpack_registers,
)
from airlake.llm.tasks import map_slices
from airlake.operators.components import with_component

ANCHORS = 8
# Each text occupies one block slot, plus an extra slot per this many bytes.
BYTES_PER_BLOCK_SLOT = 128 * 1024
# A pair is pruned only if its estimate is this many standard errors below the threshold.
SAFETY_MARGIN = 5


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    band_width: int = 6,
    block_size: int = 64,
) -> DataFrame:
    """Return ``doc_id, digest, n_shingles, component_id, kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a null or blank text has none and never matches.
    Two documents match if their Jaccard similarity is at least ``min_percent``. ``component_id``
    is the minimum id in the document's connected component, and ``kept`` flags rows with that id.

    There are no false positives. With the default ``band_width``, the false negative rate is about
    3e-6 for a pair at exactly 80 percent and 2e-9 at 85 percent; lower thresholds need narrower
    bands. ``block_size`` bounds the work per step of a task and does not affect the matches.
    """
    text = text_or_empty()
    sketch = map_slices(
        text, lambda texts: compute_sketches(texts, shingle_words), SKETCH_TYPE
    )
    sketches = settle(
        docs.select(
            "doc_id",
            sha256(text).alias("digest"),
            (1 + floor(octet_length(text) / BYTES_PER_BLOCK_SLOT)).alias("places"),
            sketch["n_shingles"].alias("n_shingles"),
            sketch["registers"].alias("registers"),
        )
    )
    nodes = _build_text_nodes(sketches, band_width)
    candidates = _find_candidate_groups(nodes, min_percent, block_size)
    edges = _find_verified_edges(
        candidates, docs, shingle_words, min_percent, block_size
    )

    components = settle(with_component(nodes.select("node", "digest", "doc_id"), edges))
    min_ids = settle(
        components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    )
    min_id_by_digest = settle(
        components.join(min_ids, "component").select("digest", "smallest")
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(min_id_by_digest, "digest", "left").select(
        "doc_id",
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def remove_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return each row kept by `find_near_duplicates` once, with all input columns."""
    return select_documents(
        docs, settle(find_near_duplicates(docs, **options).filter("kept"))
    )


def _build_text_nodes(sketches: DataFrame, band_width: int) -> DataFrame:
    """Assign a node id and LSH band keys to each distinct non-blank text."""

    def hash_bands(registers: pa.Array) -> pa.Array:
        keys = band_keys(unpack_registers(registers), band_width)
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    first_values = [
        first(name).alias(name) for name in ("places", "n_shingles", "registers")
    ]
    non_blank = sketches.filter(col("n_shingles") > 0)
    distinct = non_blank.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_values
    )
    banded = distinct.withColumn(
        "bands", map_slices(col("registers"), hash_bands, "array<long>")
    )
    return settle(banded.withColumn("node", monotonically_increasing_id()))


def _find_candidate_groups(
    nodes: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Return candidate nodes, labelled so that potential matches share a ``neighbourhood`` id."""
    bands = nodes.select("node", explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        count("*").alias("size"), F.min("node").alias("root")
    )
    collisions = settle(bands.join(settle(buckets.filter(col("size") > 1)), "band"))

    # Oversized buckets skip the sketch filter; their members are compared later, in blocks.
    large_buckets = collisions.filter(col("size") > block_size).select("node", "root")
    small_buckets = collisions.filter(col("size") <= block_size).groupBy("band")
    # Near-duplicates collide in many bands, so deduplicate buckets with identical members.
    member_lists = small_buckets.agg(sort_array(collect_list("node")).alias("members"))
    distinct_buckets = member_lists.groupBy("members").agg(F.min("band").alias("band"))
    candidates = distinct_buckets.select("band", explode("members").alias("node"))
    sketches = candidates.join(nodes.select("node", "n_shingles", "registers"), "node")

    def cluster_bucket(bucket):
        ids = bucket["node"].to_numpy()
        roots = _union_verified_pairs(
            ids, _candidate_pairs(bucket, min_percent), lambda a, b: True
        )
        return pa.table({"node": ids, "root": roots})

    clustered = sketches.groupBy("band").applyInArrow(
        cluster_bucket, "node long, root long"
    )
    edges = settle(_edges_to_roots(clustered.unionByName(large_buckets)))
    endpoints = edges.select(explode(array("a", "b")).alias("node")).distinct()
    groups = with_component(endpoints, edges).withColumnRenamed(
        "component", "neighbourhood"
    )
    return settle(nodes.drop("bands").join(groups, "node"))


def _find_verified_edges(
    candidates: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_size: int,
) -> DataFrame:
    """Return edges with the same connected components as the graph of verified matches.

    The first pass compares nodes within their ``home`` block, with anchors replicated to every
    block. In multi-block groups, nodes not connected to the largest anchor component are flagged
    ``outside``. The second pass hashes these into batches (``party``) and compares each batch
    against every block, with ``visiting`` marking the probe side.
    """
    anchor_ids = [
        min_by("node", xxhash64("digest", lit(salt))) for salt in range(ANCHORS)
    ]
    layout = candidates.groupBy("neighbourhood").agg(
        _block_count(block_size).alias("blocks"), array(*anchor_ids).alias("anchors")
    )
    assigned = candidates.join(settle(layout), "neighbourhood").withColumns(
        {
            "home": _hash_bucket("blocks"),
            "anchor": array_contains("anchors", col("node")),
        }
    )
    texts = settle(with_text(settle(assigned.drop("anchors")), docs))
    all_blocks = sequence(lit(0), col("blocks") - 1)

    def cluster_block(block):
        ids = block["node"].to_numpy()
        is_anchor = block["anchor"].to_numpy()
        pairs = _candidate_pairs(block, min_percent)
        verify = _make_pair_verifier(block, shingle_words, min_percent)
        is_anchor_pair = is_anchor[pairs].all(axis=1)
        roots = _union_verified_pairs(ids, pairs[is_anchor_pair], verify)
        # Every block has the same largest anchor component, so it connects nodes across blocks.
        anchor_roots, sizes = np.unique(roots[is_anchor], return_counts=True)
        main_anchor = np.flatnonzero(ids == anchor_roots[sizes.argmax()])[0]
        roots = _union_verified_pairs(roots, pairs[~is_anchor_pair], verify)
        is_primary = block["block"].to_numpy() == block["home"].to_numpy()
        is_unmatched = (
            is_primary
            & (roots != roots[main_anchor])
            & (block["blocks"].to_numpy() > 1)
        )
        return pa.table({"node": ids, "root": roots, "outside": is_unmatched})

    target_blocks = when(col("anchor"), all_blocks).otherwise(array("home"))
    blocks = _spread(
        texts.withColumn("block", explode(target_blocks)), "neighbourhood", "block"
    )
    first_pass = settle(
        blocks.applyInArrow(cluster_block, "node long, root long, outside boolean")
    )

    def cluster_tile(tile):
        ids = tile["node"].to_numpy()
        is_probe = tile["visiting"].to_numpy()
        is_anchored = ~tile["outside"].to_numpy()
        pairs = _candidate_pairs(tile, min_percent)
        cross_pairs = pairs[is_probe[pairs].sum(axis=1) == 1]
        roots = np.where(is_anchored, ids[is_anchored.argmax()], ids)
        verify = _make_pair_verifier(tile, shingle_words, min_percent)
        return pa.table(
            {"node": ids, "root": _union_verified_pairs(roots, cross_pairs, verify)}
        )

    unmatched = first_pass.filter("outside").select("node", "outside")
    multi_block = texts.filter(col("blocks") > 1).join(unmatched, "node", "left")
    multi_block = settle(multi_block.fillna({"outside": False}))
    n_batches = _block_count(block_size).alias("parties")
    batch_counts = settle(
        multi_block.filter("outside").groupBy("neighbourhood").agg(n_batches)
    )
    multi_block = multi_block.join(batch_counts, "neighbourhood")
    probes = multi_block.filter("outside").select(
        "*", _hash_bucket("parties").alias("party"), explode(all_blocks).alias("block")
    )
    all_batches = explode(sequence(lit(0), col("parties") - 1))
    targets = multi_block.select(
        "*", all_batches.alias("party"), col("home").alias("block")
    )
    tiles = probes.withColumn("visiting", lit(True)).unionByName(
        targets.withColumn("visiting", lit(False))
    )
    second_pass = _spread(tiles, "neighbourhood", "party", "block").applyInArrow(
        cluster_tile, "node long, root long"
    )
    return _edges_to_roots(first_pass.drop("outside").unionByName(second_pass))


def _spread(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by all keys, so Spark does not reuse a partitioning on the first."""
    return df.repartition(*keys).groupBy(*keys)


def _block_count(block_size: int) -> Column:
    return ceil(F.sum("places") / block_size)


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("digest"), col(count_col))


def _edges_to_roots(node_roots: DataFrame) -> DataFrame:
    edges = node_roots.select(col("node").alias("a"), col("root").alias("b"))
    return edges.filter(col("a") != col("b")).distinct()


def _candidate_pairs(block: pa.Table, min_percent: int) -> np.ndarray:
    """Return row index pairs that pass the size and sketch filters, highest estimate first."""
    sizes = block["n_shingles"].to_numpy()
    threshold = min_percent / 100
    estimate, used = estimate_jaccard(
        unpack_registers(block["registers"].combine_chunks()), sizes
    )
    error_margin = (
        SAFETY_MARGIN * np.sqrt(threshold * (1 - threshold) / used) + 1 / used
    )
    size_mask = 100 * np.minimum.outer(sizes, sizes) >= min_percent * np.maximum.outer(
        sizes, sizes
    )
    pairs = np.argwhere(np.triu(size_mask & (estimate + error_margin >= threshold), 1))
    return pairs[np.argsort(-estimate[pairs[:, 0], pairs[:, 1]])]


def _make_pair_verifier(
    block: pa.Table, width: int, min_percent: int
) -> Callable[[int, int], bool]:
    """Return a predicate that checks the exact Jaccard similarity of two rows in a block."""
    shingles = shingle_sets(block["text"].combine_chunks(), width)

    def verify(a: int, b: int) -> bool:
        n_common = len(np.intersect1d(shingles[a], shingles[b], assume_unique=True))
        return 100 * n_common >= min_percent * (
            len(shingles[a]) + len(shingles[b]) - n_common
        )

    return verify


def _union_verified_pairs(
    roots: np.ndarray, pairs: np.ndarray, verify: Callable[[int, int], bool]
) -> np.ndarray:
    """Merge the components of verified row pairs, skipping pairs that are already connected."""
    labels = roots.tolist()
    for a, b in pairs.tolist():
        if labels[a] != labels[b] and verify(a, b):
            new_root, old_root = sorted((labels[a], labels[b]))
            labels = [new_root if label == old_root else label for label in labels]
    return np.array(labels, np.int64)
