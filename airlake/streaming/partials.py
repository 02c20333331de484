"""Merge-on-read tables of partial aggregates, appended to without reading existing data.

Each micro-batch appends its own aggregates and readers merge them by key, so write cost depends
only on batch size and the stream stays stateless. Partitions that accumulate many writes are
periodically compacted in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airlake.sources import partitioned

# Compact a partition once it contains files from more than this many writes.
MAX_WRITES = 32


@dataclass(frozen=True)
class PartialAggregateTable:
    """A table of partial aggregates with the schema ``columns``.

    ``merge`` reduces rows to one per key and must be associative and commutative.
    """

    columns: str
    partition_by: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def add(self, df: DataFrame, folder: str, load_id: str) -> None:
        """Idempotently append a micro-batch's partial aggregates, compacting as needed."""
        spark = df.sparkSession
        df = partitioned.rebalance_by_partition(df, self.partition_by)
        updated_partitions = partitioned.append_once(
            df, folder, self.partition_by, load_id
        )
        to_compact = [
            partition
            for partition in updated_partitions
            if partitioned.count_writes(spark, f"{folder}/{partition}") > MAX_WRITES
        ]
        if to_compact:
            compacted_df = partitioned.rebalance_by_partition(
                self.read(spark, folder, to_compact), self.partition_by
            )
            partitioned.rewrite(compacted_df, folder, self.partition_by)

    def read(
        self, spark: SparkSession, folder: str, only: Iterable[str] | None = None
    ) -> DataFrame:
        """Return one merged row per key, optionally limited to the partitions in ``only``."""
        return self.merge(
            partitioned.read(spark, folder, self.partition_by, self.columns, only)
        )
