"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from airlake.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint only if Spark's size estimate for ``rows`` is at most ``max_bytes``.

    Larger inputs, or those of unknown size, use a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return broadcast(rows) if size_bytes <= max_bytes else rows


def lookup_table(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the measured size is at most ``max_bytes``.

    Use this instead of `broadcast_if_small` for aggregation results, whose size estimates are
    unreliable. It helps even if the result is too large to broadcast: Spark splits skewed
    partitions when both join sides are materialized, but not when one is an aggregation.
    """
    rows = materialize(rows)
    size_bytes = (
        rows.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
    )
    return broadcast(rows) if size_bytes <= max_bytes else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
