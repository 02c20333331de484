"""Read and write Snappy Parquet directories partitioned by integer columns.

Each directory supports one writer at a time. Rows are written once, to an underscore-prefixed
staging directory that readers ignore, and the files are then moved into place. Replaced files are
archived in ``_replaced`` until a retention policy deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from airlake.sources import filesystem

MAX_ROWS_PER_FILE = 5_000_000

# High enough that table partitions rarely hash to the same task. Spark coalesces small tasks.
_MIN_SHUFFLE_PARTITIONS = 128

# Up to this many shuffle partitions, a task streams its rows to disk. Above it, rows are buffered.
_STREAMED_SHUFFLE_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_STREAMED_SHUFFLE_DEFAULT = "200"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

_LOADS = "_loads"
_REWRITES = "_rewrites"
_REPLACED = "_replaced"
_READY = "_READY"
_RETIRED = "_RETIRED"
_INSTALLED = "_INSTALLED"


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains any partitions."""
    return bool(filesystem.glob_paths(spark, folder, "*=*"))


def partitions(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> list[str]:
    """List partition paths relative to ``folder``."""
    return filesystem.glob_paths(
        spark, folder, "/".join(f"{name}=*" for name in partition_by)
    )


def count_writes(spark: SparkSession, partition: str) -> int:
    """Count the distinct writes in a partition, using the job ID in Spark's file names."""
    file_names = filesystem.glob_paths(spark, partition, "*.parquet")
    return len({re.sub(r"^part-\d+-|[.-]c\d+\..*", "", name) for name in file_names})


def read(
    spark: SparkSession,
    folder: str,
    partition_by: Sequence[str],
    schema: StructType | str | None = None,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Read a partitioned directory, treating missing data as empty.

    If ``schema`` is omitted, the file schemas are merged. Pass relative partition paths as
    ``only`` to read those partitions without listing the others.
    """
    if only is None:
        paths = [folder] if has_partitions(spark, folder) else []
    else:
        requested_paths = (f"{folder}/{partition}" for partition in only)
        paths = [path for path in requested_paths if filesystem.exists(spark, path)]
    reader = spark.read.option("basePath", folder)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    elif schema is None:
        schema = _read_merged_schema(reader, paths)
    fields = [field for field in schema if field.name not in partition_by]
    fields += [StructField(name, IntegerType()) for name in partition_by]
    if paths:
        return reader.schema(StructType(fields)).parquet(*paths)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)


def create_partitioned_writer(
    df: DataFrame,
    partition_by: Sequence[str],
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrameWriter:
    """Create a writer that emits one file per task and partition, splitting at the row limit.

    By default, each task sorts its rows by partition, using many times their on-disk size in
    memory. With concurrent writers, it only sorts the rows left once it hits the open file limit.
    If the session has no limit, one is set and never restored: Spark reads it during both planning
    and execution, so restoring it would break writes in other threads. Spark's default of 0 is
    treated as unset even when set explicitly, e.g. by code that saves and restores its config.
    """
    conf = df.sparkSession.conf
    if int(conf.get(_OPEN_FILES_SETTING)) <= 0:
        conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    options = {"compression": "snappy", "maxRecordsPerFile": max_rows_per_file}
    return df.write.partitionBy(*partition_by).options(**options)


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits skewed partitions.

    The shuffle partition count is capped so that map tasks need not buffer rows, which take many
    times their on-disk size in memory. The number of write tasks still scales with data size.
    """
    conf = df.sparkSession.conf
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    bypass_threshold = int(
        conf.get(_STREAMED_SHUFFLE_SETTING, _STREAMED_SHUFFLE_DEFAULT)
    )
    num_partitions = max(
        min(shuffle_partitions, bypass_threshold), _MIN_SHUFFLE_PARTITIONS
    )
    return df.hint("rebalance", num_partitions, *partition_by)


def plan_partition_batches(
    spark: SparkSession, task_counts: Mapping[int, int]
) -> list[dict[int, int]]:
    """Group sorted partitions into batches whose task totals fit the shuffle bypass threshold.

    This avoids buffering rows. A partition that exceeds the threshold gets its own batch.
    """
    bypass_threshold = int(
        spark.conf.get(_STREAMED_SHUFFLE_SETTING, _STREAMED_SHUFFLE_DEFAULT)
    )
    batches = []
    for partition, num_tasks in sorted(task_counts.items()):
        if not batches or sum(batches[-1].values()) + num_tasks > bypass_threshold:
            batches.append({})
        batches[-1][partition] = num_tasks
    return batches


def append_once(
    df: DataFrame, folder: str, partition_by: Sequence[str], load_id: str
) -> list[str]:
    """Append a load exactly once, even if it is interrupted and retried.

    The load is staged and marked ready, then its files are moved into place. A retry finds the
    marker and moves only the remaining files. Loads named ``series/number`` share one marker per
    series, so only the latest may be retried. Returns the partitions that received files.
    """
    writer = create_partitioned_writer(df, partition_by)
    return _append_idempotent(
        df.sparkSession, writer, {"": folder}, partition_by, load_id
    )


def append_routed(
    df: DataFrame,
    route: str,
    folders: Mapping[str, str],
    partition_by: Sequence[str],
    load_id: str,
) -> None:
    """Like `append_once`, but split by ``route`` across directories on one filesystem, in one pass."""
    writer = create_partitioned_writer(df, [route, *partition_by])
    targets = {f"{route}={value}": folder for value, folder in folders.items()}
    _append_idempotent(df.sparkSession, writer, targets, partition_by, load_id)


def replace(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Dynamically overwrite the partitions in ``df``. Use only for data a rerun can recompute."""
    writer = create_partitioned_writer(df, partition_by).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)


def overwrite_routed(
    df: DataFrame, route: str, folders: Mapping[str, str], partition_by: Sequence[str]
) -> None:
    """Fully overwrite several directories on one filesystem in one pass, split by ``route``.

    If interrupted, the directories may mix old and new partitions until the call is retried.
    """
    spark = df.sparkSession
    with filesystem.temporary_folder(
        spark, f"{next(iter(folders.values()))}/{_LOADS}"
    ) as staging_dir:
        create_partitioned_writer(df, [route, *partition_by]).mode("append").parquet(
            staging_dir
        )
        for value, folder in folders.items():
            finish_rewrites(spark, folder, partition_by)
            route_dir = f"{staging_dir}/{route}={value}"
            _ensure_partition_dirs(
                spark, route_dir, partitions(spark, folder, partition_by)
            )
            _commit_staged_partitions(
                spark, route_dir, folder, partition_by, _basename(staging_dir)
            )


def rewrite(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    also_empty: Iterable[str] = (),
) -> None:
    """Overwrite partitions with data that may be derived from those same partitions.

    The output is fully staged and marked ready before any move, so an interruption loses no data.
    Partitions in ``also_empty`` are replaced even if ``df`` has no rows for them. The next writer
    must call `finish_rewrites` before reading the directory.
    """
    spark = df.sparkSession
    with filesystem.temporary_folder(spark, f"{folder}/{_REWRITES}") as staging_dir:
        create_partitioned_writer(df, partition_by, max_rows_per_file).mode(
            "append"
        ).parquet(staging_dir)
        _ensure_partition_dirs(spark, staging_dir, also_empty)
        filesystem.touch(spark, f"{staging_dir}/{_READY}")
        finish_rewrites(spark, folder, partition_by)


def finish_rewrites(
    spark: SparkSession, folder: str, partition_by: Sequence[str]
) -> None:
    """Commit any pending `rewrite` whose staged output is marked ready."""
    for marker in filesystem.glob_paths(spark, f"{folder}/{_REWRITES}", f"*/{_READY}"):
        staging_dir = f"{folder}/{_REWRITES}/{marker.partition('/')[0]}"
        _commit_staged_partitions(
            spark, staging_dir, folder, partition_by, _basename(staging_dir)
        )
        filesystem.move(spark, f"{staging_dir}/{_READY}", f"{staging_dir}/{_INSTALLED}")


def _read_merged_schema(reader: DataFrameReader, paths: Sequence[str]) -> StructType:
    try:
        return (
            reader.parquet(*paths, mergeSchema=True).schema if paths else StructType()
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return StructType()


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _run_in_parallel(
    action: Callable[[str], None], partition_paths: Iterable[str]
) -> None:
    # On an object store each move is a slow copy, so run them concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(action, partition_paths))


def _ensure_partition_dirs(
    spark: SparkSession, copy: str, partition_paths: Iterable[str]
) -> None:
    """Create any missing partition directories under the staging directory ``copy``."""
    _run_in_parallel(
        lambda path: filesystem.make_dirs(spark, f"{copy}/{path}"), partition_paths
    )


def _commit_staged_partitions(
    spark: SparkSession, copy: str, folder: str, partition_by: Sequence[str], name: str
) -> None:
    """Move staged partitions into place. Marker files let a retry skip completed archiving."""

    def move_staged_files(partition: str) -> None:
        filesystem.move_files(spark, f"{copy}/{partition}", f"{folder}/{partition}")

    def swap_partition(partition: str) -> None:
        archive_dir = f"{folder}/{_REPLACED}/{name}/{partition}"
        if not filesystem.exists(spark, f"{archive_dir}/{_RETIRED}"):
            filesystem.move_files(spark, f"{folder}/{partition}", archive_dir)
            filesystem.touch(spark, f"{archive_dir}/{_RETIRED}")
        move_staged_files(partition)

    pending = set(partitions(spark, copy, partition_by))
    if not filesystem.exists(spark, f"{copy}/{_RETIRED}"):
        existing = pending.intersection(partitions(spark, folder, partition_by))
        _run_in_parallel(swap_partition, existing)
        filesystem.touch(spark, f"{copy}/{_RETIRED}")
        pending -= existing
    _run_in_parallel(move_staged_files, pending)


def _append_idempotent(
    spark: SparkSession,
    write: DataFrameWriter,
    targets: Mapping[str, str],
    partition_by: Sequence[str],
    load_id: str,
) -> list[str]:
    """Stage a load, then move each subdirectory in ``targets`` to its destination."""

    def commit_load(staging_dir: str) -> list[str]:
        moves, updated_partitions = {}, []
        for subfolder, folder in targets.items():
            for partition in partitions(
                spark, f"{staging_dir}/{subfolder}", partition_by
            ):
                moves[f"{staging_dir}/{subfolder}/{partition}"] = (
                    f"{folder}/{partition}"
                )
                updated_partitions.append(partition)
        _run_in_parallel(
            lambda source: filesystem.move_files(spark, source, moves[source]), moves
        )
        return updated_partitions

    for folder in targets.values():
        finish_rewrites(spark, folder, partition_by)
    series, _, load_number = load_id.partition("/")
    series_dir = f"{next(iter(targets.values()))}/{_LOADS}/{series}"
    markers = filesystem.glob_paths(spark, series_dir, f"*{_READY}")
    for marker in markers:
        if marker.endswith(f"@{load_number}{_READY}"):
            return commit_load(f"{series_dir}/{marker.partition('@')[0]}")
    with filesystem.temporary_folder(spark, series_dir) as staging_dir:
        write.mode("append").parquet(staging_dir)
        if markers:
            filesystem.move(
                spark,
                f"{series_dir}/{markers[0]}",
                f"{staging_dir}@{load_number}{_READY}",
            )
        else:
            filesystem.touch(spark, f"{staging_dir}@{load_number}{_READY}")
        return commit_load(staging_dir)
