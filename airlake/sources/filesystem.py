"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding one Py4J call per element."""
    elements = getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array)
    return (
        []
        if elements is None
        else list(filter(None, elements.mkString("\0").split("\0")))
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_arrow_fs_and_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow filesystem and the path within it, for use in Python tasks."""
    path = qualify_path(spark, path)
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds, based on the filesystem's clock."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    return hadoop_fs.getFileStatus(hadoop_path).getModificationTime()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    root = qualify_path(spark, folder)
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(root)}/{pattern}")
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    matches = _java_array_to_strings(
        spark, file_util.stat2Paths(hadoop_fs.globStatus(hadoop_path))
    )
    return sorted(match[len(root) + 1 :] for match in matches)


def find_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Find paths under ``folder`` that Spark skips because their names start with ``.`` or ``_``."""

    def list_subdir_entries(parent: str) -> list[str]:
        entries = glob_paths(spark, f"{folder}/{parent}", "[^._]*/*")
        return [f"{parent}/{entry}" if parent else entry for entry in entries]

    hidden, level = [], glob_paths(spark, folder, "*")
    with ThreadPoolExecutor() as pool:
        while level:
            hidden += [
                entry
                for entry in level
                if entry.rpartition("/")[2].startswith((".", "_"))
            ]
            parents = {entry.rpartition("/")[0] for entry in level}
            level = sorted(
                itertools.chain.from_iterable(pool.map(list_subdir_entries, parents))
            )
    return hidden


def get_input_file_keys(rows: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_key`` of each input file of ``rows``, relative to ``folder``.

    The keys come from Spark's existing file listing for ``rows``, so they include empty files
    and exclude files that arrived after the listing.
    """
    spark = rows.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(rows._jdf.inputFiles())
        .toVector()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    scala_sc = spark._jsc.sc()
    uri_rdd = scala_sc.parallelize(
        uris, scala_sc.defaultParallelism(), string_encoder.clsTag()
    )
    uri_dataset = spark._jsparkSession.createDataset(uri_rdd, string_encoder)
    # A plus sign in a URI path is literal, so escape it to avoid decoding it as a space.
    uri = url_decode(replace("value", lit("+"), lit("%2B")))
    root = _strip_scheme(qualify_path(spark, folder)).rstrip("/")
    file_key = substr(regexp_replace(uri, "^[^:]*:/*", ""), lit(len(root) + 2))
    return DataFrame(uri_dataset, spark).select(file_key.alias("file_key"))


def _strip_scheme(path: str) -> str:
    return path.partition(":")[2].lstrip("/")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent. Never overwrites the target."""
    hadoop_fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if not hadoop_fs.exists(parent := target_path.getParent()):
        hadoop_fs.mkdirs(parent)
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files in ``source`` to ``target``, with one rename if ``target`` does not exist."""
    if not exists(spark, target):
        move(spark, source, target)
        return
    for name in glob_paths(spark, source, "*"):
        move(spark, f"{source}/{name}", f"{target}/{name}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it when the ``with`` block succeeds.

    The directory is kept on failure, as a rerun may need its contents. This is the only place
    where the library deletes anything.
    """
    path = f"{parent}/{uuid4().hex}"
    hadoop_fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    yield path
    hadoop_fs.delete(hadoop_path, True)
