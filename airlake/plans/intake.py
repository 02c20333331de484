"""Ingestion jobs that handle invalid records, mixed types, all-null columns and schema drift."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, xxhash64

from airlake.operators import csv_lines
from airlake.operators.columns import resolve_mixed_types
from airlake.operators.quality import OK, with_validation_result
from airlake.plans.parallel import run_all
from airlake.schemas import MEASUREMENT_SCHEMA, text_schema
from airlake.sources import catalog, filesystem


def quarantine_readings(
    raw: DataFrame, accepted_folder: str, quarantine_folder: str
) -> DataFrame:
    """Append valid readings to ``accepted_folder`` and the rest, intact, to ``quarantine_folder``.

    Returns the contents of both folders, with each reading's ``destination`` and ``reason``.
    """
    validated = with_validation_result(raw)
    is_valid = col("reason") == OK
    run_all(
        raw.sparkSession,
        lambda: _append_and_read(validated.filter(is_valid), accepted_folder),
        lambda: _append_and_read(validated.filter(~is_valid), quarantine_folder),
    )
    return raw.sparkSession.read.schema(validated.schema).parquet(
        accepted_folder, quarantine_folder
    )


def quarantine_lines(lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Append invalid lines to a folder with their file, line number and reason; return its contents."""
    return _append_and_read(csv_lines.find_invalid_lines(lines), quarantine_folder)


def store_with_mixed_types(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with the parsed lines, keeping text in numeric columns; return its contents."""
    parsed = resolve_mixed_types(
        csv_lines.parse_by_position(lines), csv_lines.NUMERIC_COLUMNS
    )
    parsed.write.mode("overwrite").parquet(folder)
    return lines.sparkSession.read.schema(parsed.schema).parquet(folder)


def store_without_null_columns(lines: DataFrame, folder: str) -> DataFrame:
    """Append the parsed lines to a folder, dropping all-null columns.

    Returns each column's ``filled_rows`` and ``null_rows``, and whether it was ``dropped``.
    """
    row_count, non_null_counts = csv_lines.count_non_null_by_name(lines)
    if columns := csv_lines.column_names(
        name for name in non_null_counts if non_null_counts[name]
    ):
        csv_lines.parse_by_header(lines, columns).write.mode("append").parquet(folder)
    report = [
        (name, count, row_count - count, not count)
        for name, count in non_null_counts.items()
    ]
    return lines.sparkSession.createDataFrame(
        report, "column_name string, filled_rows long, null_rows long, dropped boolean"
    )


def store_all_layouts(
    lines: DataFrame, database: str, table: str, folder: str
) -> list[str]:
    """Append lines of any header layout to a string-typed table, adding new columns to its schema.

    The table starts with the measurement columns. Each file contains only its own layout's columns,
    and no files are rewritten when the schema evolves. Returns the columns that were added.
    """
    spark = lines.sparkSession
    filesystem.make_dirs(spark, folder)
    catalog.declare_table(
        spark, database, table, folder, text_schema(*MEASUREMENT_SCHEMA.names)
    )
    existing_columns = spark.table(catalog.table_name(database, table)).columns
    column_mapping = csv_lines.column_names(
        csv_lines.header_names(lines), reserved=existing_columns
    )
    parsed = csv_lines.parse_complete_lines(lines.filter(col("header") != ""))
    with filesystem.temporary_folder(spark, f"{folder}/_loads") as staging_folder:
        for file_name in _write_by_layout(parsed, column_mapping, staging_folder):
            filesystem.move(
                spark, f"{staging_folder}/{file_name}", f"{folder}/{file_name}"
            )
    return catalog.merge_new_columns(spark, database, table)


def _write_by_layout(
    df: DataFrame, column_mapping: Mapping[str, str], folder: str
) -> list[str]:
    """Write Parquet files with one schema per layout in a single job, and return the file names.

    Spark's writer uses the same schema for all files, so tasks write them directly with PyArrow.
    Only successful tasks report their files, so output from failed attempts is never used.
    """
    arrow_fs, root = filesystem.get_arrow_fs_and_path(df.sparkSession, folder)

    def split_by_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            layout_ids = batch["layout"].dictionary_encode().indices
            starts = np.flatnonzero(np.diff(layout_ids, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                header_names = batch["layout"][start].as_py().split("\n")
                fields = batch["fields"][start:end]
                field_indices = {
                    column_mapping[name]: header_names.index(name)
                    for name in header_names
                }
                yield pa.table(
                    {
                        name: pc.list_element(fields, index)
                        for name, index in field_indices.items()
                    }
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for schema, tables in itertools.groupby(
            split_by_layout(batches), key=lambda table: table.schema
        ):
            file_name = f"part-{uuid4().hex}.snappy.parquet"
            with pq.ParquetWriter(
                f"{root}/{file_name}", schema, filesystem=arrow_fs
            ) as writer:
                for table in tables:
                    writer.write_table(table)
            yield pa.record_batch({"name": [file_name]})

    with_layout = df.select(array_join("names", "\n").alias("layout"), "fields")
    by_layout = with_layout.hint("rebalance", "layout").sortWithinPartitions(
        xxhash64("layout")
    )
    return (
        by_layout.mapInArrow(write_partition, "name string")
        .toArrow()["name"]
        .to_pylist()
    )


def _append_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
