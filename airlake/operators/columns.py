"""Operators that drop or retype columns based on statistics of the whole input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, struct, when
from pyspark.sql.types import DoubleType, StructType

from airlake.functions.parsing import parse_number, quote_name


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block filter pushdown for an expensive expression.

    Spark pushes a filter through a projection by inlining the projected expression at each
    reference. It does not push one through a generator, so the expression is evaluated once per row.
    """
    return df.withColumn(name, explode(array(expr)))


def count_non_null(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the total row count and the non-null count of each column."""
    count_exprs = [count(quote_name(name)) for name in df.columns]
    row_count, *non_null_counts = df.agg(count(lit(1)), *count_exprs).first()
    return row_count, dict(zip(df.columns, non_null_counts))


def drop_null_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns that are null in every row, except those in ``keep``."""
    _, non_null_counts = count_non_null(df)
    return df.drop(
        *[
            name
            for name in non_null_counts
            if not non_null_counts[name] and name not in keep
        ]
    )


def resolve_mixed_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer and apply types for string columns without losing values.

    A fully numeric column becomes a double, and a column with no numbers stays a string. A mixed
    column becomes a struct of ``double`` and ``string``, with at most one field set per row.
    """
    count_exprs = [
        array(count(name), count(parse_number(col(name)))) for name in columns
    ]
    casts = {}
    for name, (non_null_count, numeric_count) in zip(
        columns, df.agg(*count_exprs).first()
    ):
        double_value = parse_number(col(name))
        if numeric_count == non_null_count:
            casts[name] = double_value
        elif numeric_count > 0:
            string_value = when(double_value.isNull(), col(name))
            casts[name] = struct(
                double_value.alias("double"), string_value.alias("string")
            )
    return df.withColumns(casts)


def split_by_type(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each resolved column into ``NAME_double`` and ``NAME_string``, regardless of its type."""
    for name in columns:
        column = col(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, StructType):
            double_value = column["double"]
            string_value = column["string"]
        elif isinstance(data_type, DoubleType):
            double_value = column
            string_value = lit(None).cast("string")
        else:
            double_value = lit(None).cast("double")
            string_value = column
        df = df.withColumns(
            {f"{name}_double": double_value, f"{name}_string": string_value}
        )
    return df.drop(*columns)
