"""Connected components by iterative graph contraction.

Each iteration partitions the edges into blocks of bounded size, merges the nodes connected within
each block and continues on the contracted graph. Nodes merge into the root with the lowest
priority. Priorities are re-randomized each iteration, so even a long chain shrinks by a constant
fraction each time (Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from airlake.operators.joins import lookup_table
from airlake.scratch import materialize

MAX_EDGES_PER_BLOCK = 1_000_000

# One row per node and block: the node's root within that block, and the root's priority.
_NODE_ROOT_SCHEMA = "node long, root long, priority long"


def with_component(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int = MAX_EDGES_PER_BLOCK
) -> DataFrame:
    """Add a ``component`` id that rows share if and only if their ``node`` ids are connected.

    ``edges`` has the long columns ``a`` and ``b``. Edges are range-partitioned by id, so few
    iterations are needed when connected nodes tend to have nearby ids.
    """
    mappings = []
    for seed in itertools.count():
        edges = materialize(edges.filter(col("a") != col("b")).select("a", "b"))
        edge_count = edges.count()
        if edge_count == 0:
            break
        contract = _contract_blocks(seed, 2 * edges_per_block)
        if edge_count <= edges_per_block:
            local_roots = materialize(
                edges.coalesce(1).mapInArrow(contract, _NODE_ROOT_SCHEMA)
            )
            mappings.append(local_roots.select("node", col("root").alias("target")))
            break
        blocks = edges.repartitionByRange(
            math.ceil(edge_count / edges_per_block), "a", "b"
        )
        local_roots = materialize(blocks.mapInArrow(contract, _NODE_ROOT_SCHEMA))
        mapping = materialize(
            local_roots.groupBy("node").agg(min_by("root", "priority").alias("target"))
        )
        mappings.append(mapping)
        root_edges = local_roots.select(col("node").alias("a"), col("root").alias("b"))
        edges = _remap_node_ids(
            _remap_node_ids(root_edges, "a", mapping), "b", mapping
        ).distinct()

    labelled = nodes.withColumn("component", col("node"))
    if not mappings:
        return labelled
    # Later mappings are smaller, so compose them in reverse order.
    combined_mapping = mappings.pop()
    while mappings:
        combined_mapping = materialize(
            _remap_node_ids(mappings.pop(), "target", combined_mapping)
        )
    return _remap_node_ids(labelled, "component", combined_mapping)


def with_component_summary(labelled: DataFrame, *member_columns: str) -> DataFrame:
    """Add each component's ``size`` and its ``smallest`` member, a struct of ``member_columns``."""
    summary = labelled.groupBy("component").agg(
        F.min(struct(*member_columns)).alias("smallest"), count("*").alias("size")
    )
    return labelled.join(lookup_table(summary), "component")


def _remap_node_ids(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their targets in ``mapping``, keeping unmapped ids."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_merged"))
    merged_id = coalesce("_merged", column)
    return df.join(lookup, column, "left").withColumn(column, merged_id).drop("_merged")


def _contract_blocks(seed: int, max_edges: int) -> Callable[[Iterator], Iterator]:
    """Build one iteration's ``mapInArrow`` function, as a closure so executors need not import it."""

    def compute_priorities(ids: np.ndarray) -> np.ndarray:
        # The SplitMix64 finalizer is a bijection, so distinct nodes never share a priority.
        hashed = ids.view(np.uint64) + np.uint64(
            (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            hashed = (hashed ^ (hashed >> np.uint64(shift))) * np.uint64(factor)
        return hashed.view(np.int64)

    def contract_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(batches)
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        priority, first_index, inverse = np.unique(
            compute_priorities(endpoints), return_index=True, return_inverse=True
        )
        a, b = np.split(inverse, 2)
        root = np.arange(len(priority))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[a] != root[b]
            a = root[a][roots_differ]
            b = root[b][roots_differ]
        nodes = endpoints[first_index]
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= max_edges:
                yield contract_block(block)
                block = []
        if block:
            yield contract_block(block)

    return contract_partition
