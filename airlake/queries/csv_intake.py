"""Validation and cleanup of source CSV files, read from the ``csv_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from airlake.operators.cleaning import cast_to_schema
from airlake.operators.columns import split_by_type
from airlake.operators.csv_lines import NUMERIC_COLUMNS, parse_by_position
from airlake.plans import intake
from airlake.schemas import text_schema
from airlake.scratch import materialize, scratch_folder
from airlake.sources.catalog import scratch_database, table_name
from airlake.sources.csv_files import explode_file_bodies
from airlake.sources.tables import read_table


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_file_bodies(read_table(spark, data_dir, "csv_files"))


def _fields_sql(line_expr: str) -> str:
    return f"""
        list_transform(
            regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
        )
    """


def _number_sql(text_expr: str) -> str:
    return rf"""
        if(regexp_full_match({text_expr}, 'NaN|[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'),
           try_cast({text_expr} AS DOUBLE), NULL)
    """


LINES = rf"""(
    SELECT *, {_fields_sql("line")} AS fields, {_fields_sql("header")} AS names,
        if(regexp_full_match(fields[4], '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?Z'),
           try_cast(fields[4] AS TIMESTAMPTZ), NULL) AS utc,
        {_number_sql("fields[7]")} AS value,
        {_number_sql("fields[9]")} AS latitude,
        {_number_sql("fields[10]")} AS longitude
    FROM (
        SELECT file_key, lines[1] AS header, unnest(lines) AS line,
            generate_subscripts(lines, 1)::INT AS line_no
        FROM (
            SELECT file_key, string_split_regex(body, '\r?\n') AS lines
            FROM csv_files WHERE starts_with(file_key, 'ingest/readings/')
        )
    )
    WHERE line <> ''
)"""

_DATA_LINES = (
    f"(SELECT * FROM {LINES} WHERE line <> header AND len(fields) = len(names))"
)


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV data lines and cast them to the declared schema; invalid values become null."""
    return cast_to_schema(parse_by_position(_read_csv_lines(spark, data_dir)))


TYPED_LINES_SQL = f"""
    SELECT file_key, fields[1] AS location, fields[2] AS city, fields[3] AS country, utc,
        fields[5] AS local, fields[6] AS parameter, value, fields[8] AS unit, latitude, longitude,
        fields[11] AS attribution
    FROM {LINES} WHERE line <> header
"""


def validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that fail schema validation."""
    return intake.quarantine_lines(
        _read_csv_lines(spark, data_dir), scratch_folder(spark, "quarantine")
    )


VALIDATE_CSV_LINES_SQL = f"""
    SELECT file_key, line_no,
        CASE WHEN line = header THEN 'repeated_header'
             WHEN len(fields) <> len(names) THEN 'field_count'
             WHEN fields[4] NOTNULL AND utc ISNULL THEN 'bad_utc'
             WHEN fields[7] NOTNULL AND value ISNULL OR fields[9] NOTNULL AND latitude ISNULL
               OR fields[10] NOTNULL AND longitude ISNULL THEN 'bad_number' END AS reason,
        line
    FROM {LINES} WHERE line_no > 1 AND reason NOTNULL
"""


def resolve_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mixed-type columns preserving both types; return separate double and string columns."""
    stored_df = intake.store_with_mixed_types(
        _read_csv_lines(spark, data_dir), scratch_folder(spark, "mixed")
    )
    selected_df = stored_df.select(
        "file_key", "location", "local", "parameter", *NUMERIC_COLUMNS
    )
    return split_by_type(selected_df, NUMERIC_COLUMNS)


RESOLVE_MIXED_TYPES_SQL = f"""
    SELECT file_key, fields[1] AS location, fields[5] AS local, fields[6] AS parameter,
        value AS value_double, if(value ISNULL, fields[7], NULL) AS value_string,
        latitude AS latitude_double, if(latitude ISNULL, fields[9], NULL) AS latitude_string,
        longitude AS longitude_double, if(longitude ISNULL, fields[10], NULL) AS longitude_string
    FROM {LINES} WHERE line <> header
"""


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a batch without its all-null columns and return null counts for every column."""
    output_path = scratch_folder(spark, "filled")
    return intake.store_without_null_columns(
        _read_csv_lines(spark, data_dir), output_path
    )


DROP_NULL_COLUMNS_SQL = f"""
    WITH data AS {_DATA_LINES}
    SELECT column_name, filled_rows, (SELECT count(*) FROM data) - filled_rows AS null_rows,
        filled_rows = 0 AS dropped
    FROM (
        SELECT coalesce(name, '') AS column_name,
            (SELECT count(fields[list_position(names, name)]) FROM data) AS filled_rows
        FROM (SELECT DISTINCT unnest(names) AS name FROM {LINES} WHERE line_no = 1)
    )
"""


def catalog_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into one table with schema evolution and count rows by the added columns."""
    key_schema = text_schema("parameter", "averaging_hours", "source_type")
    with scratch_database(spark) as database:
        output_path = scratch_folder(spark, "layouts")
        intake.store_all_layouts(
            _read_csv_lines(spark, data_dir), database, "deliveries", output_path
        )
        keys_df = spark.table(table_name(database, "deliveries")).to(key_schema)
        return materialize(
            keys_df.groupBy(key_schema.names).agg(count("*").alias("row_count"))
        )


CATALOG_MERGE_SCHEMA_SQL = f"""
    SELECT fields[list_position(names, 'parameter')] AS parameter,
        fields[list_position(names, 'averaging_hours')] AS averaging_hours,
        fields[list_position(names, 'source_type')] AS source_type, count(*) AS row_count
    FROM {_DATA_LINES} GROUP BY ALL
"""
