"""Operators on raw CSV lines, as returned by `airlake.sources.csv_files.read_lines`.

Spark's CSV reader does not expose a line's field count or its file's header. These operators
preserve both to support validation and schema drift across files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from airlake.functions.parsing import csv_fields, parse_number, parse_utc, quote_name
from airlake.operators.columns import with_column_no_pushdown
from airlake.schemas import MEASUREMENT_SCHEMA

NUMERIC_COLUMNS = ("value", "latitude", "longitude")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that violate the measurement schema, with the first failure as ``reason``."""
    invalid_number_checks = [
        _is_unparseable(name, parse_number) for name in NUMERIC_COLUMNS
    ]
    reason = (
        when(col("line") == col("header"), "repeated_header")
        .when(~_matches_header_width(), "field_count")
        .when(_is_unparseable("utc", parse_utc), "bad_utc")
        .when(greatest(*invalid_number_checks), "bad_number")
    )
    body_lines = lines.filter((col("line_no") > 1) & (col("line") != ""))
    return (
        with_column_no_pushdown(_with_fields(body_lines), "reason", reason)
        .filter(col("reason").isNotNull())
        .select("file_key", "line_no", "reason", "line")
    )


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse the measurement columns by position as strings, skipping headers and empty lines."""
    columns = [_field(name).alias(name) for name in MEASUREMENT_SCHEMA.names]
    return _with_fields(_without_headers(lines)).select("file_key", *columns)


def parse_complete_lines(lines: DataFrame) -> DataFrame:
    """Return header ``names`` and ``fields`` for data lines whose field count matches the header."""
    complete_lines = _with_fields(_without_headers(lines)).filter(
        _matches_header_width()
    )
    return complete_lines.select(_names_or_empty().alias("names"), "fields")


def count_non_null_by_name(lines: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the `parse_complete_lines` row count and the non-null count for each header name.

    If a header repeats a name, only the first occurrence counts. Names are ordered by their
    earliest position. Lines are pre-aggregated by header and null pattern, which leaves few rows.
    """
    is_data = (col("line") != col("header")) & _matches_header_width()
    non_null_mask = transform("fields", isnotnull)
    pattern_counts = (
        _with_fields(lines.filter(col("line") != ""))
        .filter(is_data | (col("line_no") == 1))
        .groupBy("header", "names", when(is_data, non_null_mask).alias("filled"))
        .count()
        .withColumn("names", _names_or_empty())
    )
    name = col("name")
    position = col("position")
    count = col("count")
    column_stats = (
        pattern_counts.select("*", posexplode("names").alias("position", "name"))
        .filter(array_position("names", name) == position + 1)
        .groupBy(name)
        .agg(
            F.min(position).alias("position"),
            F.max(col("header") != "").alias("is_named"),
            F.sum(when(get("filled", position), count).otherwise(0)).alias("filled"),
            F.sum(
                when((position == 0) & isnotnull("filled"), count).otherwise(0)
            ).alias("led"),
        )
        .collect()
    )
    sorted_stats = sorted(column_stats, key=lambda row: (row.position, row.name))
    return sum(row.led for row in column_stats), {
        row.name: row.filled for row in sorted_stats if row.is_named
    }


def header_names(lines: DataFrame) -> list[str]:
    """Return the sorted, distinct column names across all headers."""
    headers = lines.filter((col("line_no") == 1) & (col("line") != ""))
    return sorted(
        row[0]
        for row in headers.select(explode(_names_or_empty())).distinct().collect()
    )


def column_names(names: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each header name to a valid table column name.

    Underscores are appended to names that are empty or collide case-insensitively with another
    column, because a table cannot store them. Names in ``reserved`` are left unchanged.
    """
    reserved = set(reserved)
    column_mapping = {}
    used_names = {name.lower() for name in reserved}
    for name in names:
        column = name or "_"
        while name not in reserved and column.lower() in used_names:
            column += "_"
        column_mapping[name] = column
        used_names.add(column.lower())
    return column_mapping


def parse_by_header(lines: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Align `parse_complete_lines` fields by header name into the mapped string columns.

    A column is null where the file's header lacks its name.
    """
    source_names = from_json(lit(json.dumps(list(column_mapping))), "array<string>")
    values = transform(
        source_names, lambda name: get("fields", array_position("names", name) - 1)
    )
    aligned = with_column_no_pushdown(parse_complete_lines(lines), "aligned", values)
    select_exprs = [
        f"aligned[{index}] AS {quote_name(name)}"
        for index, name in enumerate(column_mapping.values())
    ]
    return aligned.selectExpr(*select_exprs)


def _names_or_empty() -> Column:
    return transform("names", lambda name: coalesce(name, lit("")))


def _without_headers(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line") != "") & (col("line") != col("header")))


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_column_no_pushdown(lines, "fields", csv_fields(col("line")))


def _matches_header_width() -> Column:
    return size("fields") == col("header_width")


def _field(name: str) -> Column:
    return get("fields", MEASUREMENT_SCHEMA.names.index(name))


def _is_unparseable(name: str, parse: Callable[[Column], Column]) -> Column:
    return _field(name).isNotNull() & parse(_field(name)).isNull()
