"""Readers and writers for Parquet datasets partitioned by ``year``, ``month`` and ``day``.

Rows with a null date go to Spark's default partition. Writers rebalance rows by date; pass
``regroup=False`` if they are already clustered by date. Routed writers expect input that has
already been rebalanced with `grouped`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from airlake.functions.local_time import date_parts
from airlake.functions.periods import utc_date
from airlake.schemas import DATE_PARTS
from airlake.sources import partitioned

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_utc_date(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Add date partition columns derived from the UTC date of ``timestamp_col``."""
    return rows.withColumns(date_parts(utc_date(col(timestamp_col))))


def date_key() -> Column:
    """Return the partition date as a yyyymmdd integer, 0 if null. Supports partition pruning."""
    return coalesce(col("year") * 10_000 + col("month") * 100 + col("day"), lit(0))


def to_date_key(day: date) -> int:
    """Convert a calendar date to its `date_key` value."""
    return day.year * 10_000 + day.month * 100 + day.day


def collect_date_keys(rows: DataFrame) -> list[int]:
    """Collect the sorted, distinct `date_key` values in ``rows``, one per calendar day."""
    return sorted(row[0] for row in rows.select(date_key()).distinct().collect())


def list_partition_dates(spark: SparkSession, folder: str) -> list[int]:
    """List the sorted `date_key` values of a dataset's partitions without opening any files."""
    paths = partitioned.partitions(spark, folder, DATE_PARTS)
    partition_values = (
        map(int, re.findall(r"\d+", path) or (0, 0, 0)) for path in paths
    )
    return sorted(
        year * 10_000 + month * 100 + day for year, month, day in partition_values
    )


def filter_by_dates(rows: DataFrame, dates: Iterable[int]) -> DataFrame:
    """Return the rows whose `date_key` is in ``dates``."""
    return rows.filter(date_key().isin(list(dates)))


def read_date_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    dates: Iterable[int] | None = None,
) -> DataFrame:
    """Read a date-partitioned dataset, optionally limited to the given columns and dates."""
    partition_paths = None if dates is None else map(_partition_path, dates)
    return partitioned.read(spark, folder, DATE_PARTS, schema, partition_paths)


def read_recent(
    spark: SparkSession, folder: str, schema: StructType, as_of: date, days: int = 30
) -> DataFrame:
    """Read the partitions for ``as_of`` and the preceding ``days`` days, without listing others."""
    date_keys = [
        to_date_key(as_of - timedelta(days=offset)) for offset in range(days + 1)
    ]
    return read_date_partitions(spark, folder, schema, date_keys)


def read_for_rewrite(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    dates: Iterable[int] | None = None,
) -> DataFrame:
    """Complete any interrupted rewrite, then read rows for `overwrite_date_partitions`."""
    partitioned.finish_rewrites(spark, folder, DATE_PARTS)
    return read_date_partitions(spark, folder, schema, dates)


def grouped(rows: DataFrame) -> DataFrame:
    """Rebalance rows by date to avoid small output files. Spark splits oversized partitions."""
    return partitioned.rebalance_by_partition(rows, DATE_PARTS)


def append(rows: DataFrame, folder: str, regroup: bool = True) -> None:
    """Append rows to their date partitions. Reruns write duplicates; see `append_idempotent`."""
    partitioned.finish_rewrites(rows.sparkSession, folder, DATE_PARTS)
    rows = grouped(rows) if regroup else rows
    partitioned.create_partitioned_writer(rows, DATE_PARTS).mode("append").parquet(
        folder
    )


def append_idempotent(
    rows: DataFrame, folder: str, load_id: str, regroup: bool = True
) -> None:
    """Append rows exactly once per ``load_id``, even if the load is interrupted and retried."""
    partitioned.append_once(
        grouped(rows) if regroup else rows, folder, DATE_PARTS, load_id
    )


def append_routed(
    rows: DataFrame, route: str, folders: Mapping[str, str], load_id: str
) -> None:
    """Append to several datasets on the same filesystem in one pass, as in `append_idempotent`.

    The ``route`` column selects each row's destination in ``folders``.
    """
    partitioned.append_routed(rows, route, folders, DATE_PARTS, load_id)


def overwrite_all_partitions(
    rows: DataFrame, folder: str, regroup: bool = True
) -> None:
    """Overwrite the whole dataset. Existing rows stay readable until the new ones are written."""
    spark = rows.sparkSession
    partitioned.finish_rewrites(spark, folder, DATE_PARTS)
    overwrite_date_partitions(
        rows, folder, list_partition_dates(spark, folder), regroup
    )


def replace_routed(rows: DataFrame, route: str, folders: Mapping[str, str]) -> None:
    """Overwrite several datasets on one filesystem in one pass, as in `overwrite_all_partitions`.

    The ``route`` column selects each row's destination in ``folders``.
    """
    partitioned.overwrite_routed(rows, route, folders, DATE_PARTS)


def overwrite_partitions(rows: DataFrame, folder: str) -> None:
    """Overwrite the partitions present in ``rows``. Use only if a rerun can recompute the rows."""
    partitioned.finish_rewrites(rows.sparkSession, folder, DATE_PARTS)
    partitioned.replace(grouped(rows), folder, DATE_PARTS)


def overwrite_date_partitions(
    rows: DataFrame, folder: str, dates: Iterable[int] = (), regroup: bool = True
) -> None:
    """Overwrite partitions with rows that may come from `read_for_rewrite` on the same dataset.

    Partitions listed in ``dates`` are overwritten even if no rows remain for them.
    """
    to_clear = map(_partition_path, dates)
    partitioned.rewrite(
        grouped(rows) if regroup else rows, folder, DATE_PARTS, also_empty=to_clear
    )


def merge_date_partitions(
    updates: DataFrame,
    folder: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    regroup: bool = True,
) -> list[int]:
    """Rewrite affected partitions as ``merge_fn(existing, updates)`` and return their date keys.

    ``updates`` is evaluated twice, so it should be cached or materialized.
    """
    affected_dates = collect_date_keys(updates)
    if affected_dates:
        existing = read_for_rewrite(
            updates.sparkSession, folder, updates.schema, affected_dates
        )
        overwrite_date_partitions(merge_fn(existing, updates), folder, regroup=regroup)
    return affected_dates


def _partition_path(key: int) -> str:
    values = (
        (key // 10_000, key // 100 % 100, key % 100)
        if key
        else (_HIVE_DEFAULT_PARTITION,) * 3
    )
    return "/".join(f"{column}={value}" for column, value in zip(DATE_PARTS, values))
