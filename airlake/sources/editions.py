"""Versioned datasets written as full snapshots. Each version has its own directory and the latest
complete one is current, so readers never see a truncated or partially written dataset.

Older versions remain available to in-flight readers until a retention policy deletes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlake.sources import filesystem

_VERSION_PREFIX = "edition-"
_COMPLETE = "_COMPLETE"


def store(
    rows: DataFrame, folder: str, check: Callable[[DataFrame], None] | None = None
) -> str:
    """Write a new version and return its path. It does not become current if ``check`` raises."""
    spark = rows.sparkSession
    version_dirs = filesystem.glob_paths(spark, folder, f"{_VERSION_PREFIX}*")
    next_version = (
        int(version_dirs[-1].removeprefix(_VERSION_PREFIX)) + 1 if version_dirs else 1
    )
    path = f"{folder}/{_VERSION_PREFIX}{next_version:08d}"
    rows.write.parquet(path)
    if check:
        check(spark.read.schema(rows.schema).parquet(path))
    filesystem.touch(spark, f"{path}/{_COMPLETE}")
    return path


def get_current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    markers = filesystem.glob_paths(spark, folder, f"{_VERSION_PREFIX}*/{_COMPLETE}")
    return f"{folder}/{markers[-1].partition('/')[0]}" if markers else None


def read(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version, or read ``folder`` as plain Parquet if there is none."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(get_current_version_path(spark, folder) or folder)
