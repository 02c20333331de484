"""Readers for the CSV files in a landing directory.

Measurement files are stored under ``ingest/readings`` in nested date directories. A row's
``file_key`` is its file's path relative to the landing directory, and ``arrived_at`` is that file's
modification time. Spark cannot read files or directories whose names start with a dot or an
underscore, so the readers log a warning about them.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    first,
    floor,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    spark_partition_id,
    split,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from airlake.functions.object_keys import CSV_SUFFIX, READINGS_PREFIX
from airlake.functions.parsing import csv_fields, csv_record
from airlake.operators.cleaning import cast_to_schema
from airlake.operators.joins import lookup_table
from airlake.schemas import RAW_COUNTRY_SCHEMA, MEASUREMENT_SCHEMA, text_schema
from airlake.scratch import materialize
from airlake.session import LISTING_SETTINGS, get_setting_as_bytes, default_settings
from airlake.sources import filesystem
from airlake.sources.tables import create_file_stream_reader

log = logging.getLogger(__name__)

# Quotes inside a field are doubled. Spark's default escape, the backslash, would truncate JSON.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "timeZone": "UTC",
    "recursiveFileLookup": "true",
}

# Preserve line breaks inside quotes, and use a custom null marker to distinguish quoted empty
# strings from missing values. Files read this way cannot be split across tasks.
VERBATIM_OPTIONS = {"multiLine": "true", "nullValue": "\0"}

FILES_PER_BATCH = 50_000

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINE_COLUMNS = ["file_key", "header", "names", "header_width", "line_no", "line"]
_LINES_PER_BLOCK = 2_000

_MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
# Files with any other extension may be compressed, and only the text source decompresses them.
_UNCOMPRESSED_FILE_PATTERN = r"(?i)\.(csv|tmp)\z"


def read_measurements(
    spark: SparkSession, landing: str, prefix: str = READINGS_PREFIX
) -> DataFrame:
    """Read typed rows from every file under ``prefix``, regardless of extension.

    Lines end in LF or CRLF. Each file's header and all empty lines are skipped. Fields are matched
    by position: missing, empty and malformed fields become null, and extra fields are ignored.
    Large files are read in parallel blocks, without a shuffle.
    """
    report_hidden_files(spark, landing, prefix)
    return _parse_lines(_read_lines_from_paths(spark, landing, [f"{landing}/{prefix}"]))


def read_files(
    spark: SparkSession, landing: str, file_keys: Sequence[str]
) -> DataFrame:
    """Read only the given files, parsing them as in `read_measurements`."""
    return _parse_lines(read_data_lines(spark, landing, file_keys))


def stream_measurements(
    spark: SparkSession,
    landing: str,
    prefix: str = READINGS_PREFIX,
    suffix: str = CSV_SUFFIX,
    **options: str,
) -> DataFrame:
    """Stream each file ending in ``suffix`` once, parsing it as in `read_measurements`."""
    report_hidden_files(spark, landing, prefix)
    reader = create_file_stream_reader(spark, text_schema("value")).options(
        **_TEXT_OPTIONS, **options
    )
    raw_lines = reader.text(f"{landing}/{prefix}", pathGlobFilter=f"*{suffix}")
    return _parse_lines(_data_lines_from_text(raw_lines, landing))


def read_data_lines(
    spark: SparkSession, landing: str, file_keys: Sequence[str]
) -> DataFrame:
    """Return ``file_key``, ``arrived_at`` and the unparsed ``line`` for each `read_files` row."""
    return _read_lines_from_paths(spark, landing, _keys_to_paths(landing, file_keys))


def iter_key_batches(files: DataFrame) -> Iterator[list[str]]:
    """Yield sorted ``file_key`` values in deterministic batches of up to `FILES_PER_BATCH`."""
    file_keys = (
        key for (key,) in files.select("file_key").orderBy("file_key").toLocalIterator()
    )
    while batch := list(itertools.islice(file_keys, FILES_PER_BATCH)):
        yield batch


def list_files(
    spark: SparkSession, landing: str, prefix: str = READINGS_PREFIX
) -> DataFrame:
    """List the ``file_key``, ``size_bytes`` and ``arrived_at`` of each non-empty file."""
    files = spark.read.load(
        f"{landing}/{prefix}", "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        _file_key(spark, landing),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("arrived_at"),
    )


def report_hidden_files(
    spark: SparkSession, landing: str, prefix: str = READINGS_PREFIX
) -> list[str]:
    """Log and return the keys of hidden paths that must be renamed before Spark can read them."""
    hidden_paths = filesystem.find_hidden_paths(spark, f"{landing}/{prefix}")
    keys = [
        f"{prefix}/{path}"
        for path in hidden_paths
        if not path.endswith(("_SUCCESS", ".crc"))
    ]
    if keys:
        log.warning(
            "%d hidden files or folders are not read, such as %s", len(keys), keys[:10]
        )
    return keys


def read_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the source country list as strings to preserve values such as ``004`` and ``NA``."""
    reader = spark.read.schema(RAW_COUNTRY_SCHEMA)
    return reader.options(**CSV_OPTIONS, **VERBATIM_OPTIONS).csv(path)


def read_lines(
    spark: SparkSession, landing: str, prefix: str = READINGS_PREFIX
) -> DataFrame:
    """Read every ``line`` with its ``line_no``, file key, ``header`` and column ``names``.

    Large files are read in parallel blocks, and cumulative line counts give each block's starting
    line number. The lines are materialized because a second scan might split the files differently.
    """
    raw_lines = spark.read.text(
        f"{landing}/{prefix}", lineSep="\n", recursiveFileLookup=True
    )
    lines = raw_lines.select(
        _file_key(spark, landing),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row_id"),
        _strip_carriage_return(col("value")).alias("line"),
    )
    lines = materialize(lines)
    block_stats = lines.groupBy("file_key", "block").agg(
        F.min("row_id").alias("first_row_id"),
        min_by("line", "row_id").alias("first_line"),
        count("*").alias("line_count"),
    )
    file_window = Window.partitionBy("file_key").orderBy("block")
    preceding_line_count = F.sum("line_count").over(file_window) - col("line_count")
    block_offsets = block_stats.select(
        "file_key",
        "block",
        first("first_line").over(file_window).alias("header"),
        (preceding_line_count + 1 - col("first_row_id")).alias("shift"),
    )
    return (
        lines.join(
            lookup_table(_with_column_names(block_offsets)), ["file_key", "block"]
        )
        .withColumn("line_no", (col("row_id") + col("shift")).cast("int"))
        .select(_LINE_COLUMNS)
    )


def explode_file_bodies(files: DataFrame, prefix: str = READINGS_PREFIX) -> DataFrame:
    """Explode a table of ``file_key`` and ``body`` into the same output as `read_lines`.

    A body cannot be read in blocks, so its lines are rebalanced across tasks before parsing.
    """
    header = _strip_carriage_return(substring_index("body", "\n", 1))
    matched = files.filter(col("file_key").startswith(f"{prefix}/")).withColumn(
        "header", header
    )
    return (
        _with_column_names(matched)
        .select("*", posexplode(split("body", "\n")))
        .withColumns(
            {"line_no": col("pos") + 1, "line": _strip_carriage_return(col("col"))}
        )
        .select(*_LINE_COLUMNS, floor(col("line_no") / _LINES_PER_BLOCK).alias("block"))
        .hint("rebalance", "file_key", "block")
        .drop("block")
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _with_column_names(files: DataFrame) -> DataFrame:
    with_names = files.withColumn("names", csv_fields(col("header")))
    return with_names.withColumn("header_width", size("names"))


def _keys_to_paths(landing: str, file_keys: Sequence[str]) -> list[str]:
    return [filesystem.escape_glob(f"{landing}/{key}") for key in file_keys]


def _read_lines_from_paths(
    spark: SparkSession, landing: str, paths: list[str]
) -> DataFrame:
    """Read the data lines of the files at or under ``paths``; see `read_data_lines`.

    Setting up a line reader costs more than reading a small file, so small uncompressed files are
    read whole and split into lines. The rest use the text source, which reads them in blocks.
    """
    max_bytes = min(
        _MAX_WHOLE_FILE_BYTES,
        get_setting_as_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )
    is_uncompressed = col("_metadata.file_name").rlike(_UNCOMPRESSED_FILE_PATTERN)
    can_read_whole = is_uncompressed & (col("_metadata.file_size") <= max_bytes)
    with default_settings(spark, LISTING_SETTINGS):
        files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        lines = _data_lines_from_binary(files.filter(can_read_whole), landing)
        remaining_files = files.filter(~can_read_whole).select(
            _file_key(spark, landing)
        )
        # Unlike `isEmpty`, `take` starts no job if the listing already shows that no files match.
        if remaining_files.take(1):
            for keys in iter_key_batches(remaining_files):
                raw_lines = spark.read.options(**_TEXT_OPTIONS).text(
                    _keys_to_paths(landing, keys)
                )
                lines = lines.unionByName(_data_lines_from_text(raw_lines, landing))
    return lines


def _data_lines_from_binary(files: DataFrame, landing: str) -> DataFrame:
    """Split files from a binary source into lines, skipping headers and empty lines."""
    lines = files.select(
        _file_key(files.sparkSession, landing),
        col("_metadata.file_modification_time").alias("arrived_at"),
        "content",
    ).select("*", posexplode(split(col("content").cast("string"), "\n")))
    return (
        lines.filter(col("pos") > 0)
        .select(
            "file_key", "arrived_at", _strip_carriage_return(col("col")).alias("line")
        )
        .filter(col("line") != "")
    )


def _data_lines_from_text(raw_lines: DataFrame, landing: str) -> DataFrame:
    """Return the lines from a text source, skipping headers and empty lines.

    Spark's CSV source would also skip lines of only spaces, split on a lone CR and treat the first
    non-blank line as the header. The text source has no line numbers, so an Arrow UDF detects the
    first row of each block by comparing consecutive rows' block hashes in scan order.
    """

    def flag_block_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in batches:
            hashes = batch.to_numpy()
            yield pa.array(
                np.append(hashes[0] != previous_hash, hashes[1:] != hashes[:-1])
            )
            previous_hash = hashes[-1]

    # Mark the UDF as nondeterministic so that no filter is pushed down below it.
    is_block_start = arrow_udf(flag_block_starts, "boolean").asNondeterministic()
    lines = raw_lines.select(
        _file_key(raw_lines.sparkSession, landing),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        _strip_carriage_return(col("value")).alias("line"),
    )
    return (
        lines.withColumn("is_first", is_block_start(xxhash64("path", "block")))
        .filter(~(col("is_first") & (col("block") == 0)) & (col("line") != ""))
        .drop("path", "block", "is_first")
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once, or not at all if the query uses none of its fields.

    The partition ID check is always true but makes the expression nondeterministic. Spark then
    does not inline it into filters but, unlike a generator, can still prune it when it is unused.
    """
    record = when(
        spark_partition_id() >= 0, csv_record(col("line"), MEASUREMENT_SCHEMA.names)
    )
    parsed = lines.withColumn("record", record)
    return cast_to_schema(parsed.select("file_key", "record.*", "arrived_at"))


def _file_key(spark: SparkSession, landing: str) -> Column:
    # A plus sign in a URI path is literal, so escape it to avoid decoding it as a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    root = filesystem.qualify_path(spark, landing).rstrip("/")
    return substr(path, lit(len(root) + 2)).alias("file_key")
