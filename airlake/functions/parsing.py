"""Strict parsers for raw text. Malformed input returns null instead of raising an error."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    forall,
    from_csv,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from airlake.schemas import ATTRIBUTION_SCHEMA

# A plain cast would also accept " 1", "1d", "0x1p3" and "inf" as numbers.
_NUMBER = r"^(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"
_DATE_TIME = r"^\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_DEFAULT_CSV_FIELDS = [f"field_{position}" for position in range(20)]
# `from_csv` fails the whole job on a line with more than 20,480 fields.
_SAFE_CSV_BYTES = 20_000
# `from_csv` treats this character as a line terminator.
_CSV_LINE_END = "\uffff"
# Randomly generated so that input text cannot forge it.
_NONCE = uuid4().hex


def quote_name(name: str) -> str:
    """Quote a column or table name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def parse_number(text: Column) -> Column:
    """Parse decimal notation, scientific notation or ``NaN`` as a double."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_utc(text: Column) -> Column:
    """Parse a valid ISO-8601 timestamp that ends in ``Z``."""
    return when(text.rlike(_DATE_TIME + r"Z\z"), text.try_cast("timestamp"))


def parse_instant(text: Column) -> Column:
    """Parse a valid ISO-8601 timestamp that ends in ``Z`` or a UTC offset."""
    return when(
        text.rlike(_DATE_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"), text.try_cast("timestamp")
    )


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse text containing exactly one JSON value that matches ``data_type``.

    ``from_json`` ignores trailing text and coerces a single object to a one-element array. It does
    neither inside an array, so the text is wrapped in one and followed by a sentinel. Input could
    close that array and open another, but cannot forge the array's random key or the sentinel.
    """
    sentinel_json = json.dumps(_build_sentinel(data_type))
    wrapped = concat(lit(f'{{"{_NONCE}":['), text, lit(f",{sentinel_json}]}}"))
    parsed = from_json(
        wrapped, StructType().add(_NONCE, ArrayType(data_type)), _STANDARD_JSON
    )
    sentinel = from_json(lit(sentinel_json), data_type)

    def unwrap_if_valid(values: Column) -> Column:
        return when((size(values) == 2) & (get(values, 1) == sentinel), get(values, 0))

    return _evaluate_once(parsed[_NONCE], unwrap_if_valid)


def parse_attribution(text: Column) -> Column:
    """Parse a JSON array of objects into an array of ``(name, url)`` structs."""
    parsed = parse_json(text, ATTRIBUTION_SCHEMA)
    return _evaluate_once(
        parsed, lambda entries: when(forall(entries, isnotnull), entries)
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line of any width into unquoted fields. Empty fields are null.

    ``from_csv`` is fast but needs a fixed schema and loses the field count, so a line feed, which
    no line contains, is appended as a sentinel field. Lines too wide for the sentinel to fit in
    the schema fall back to a regex split.
    """
    schema = ", ".join(f"{name} string" for name in _DEFAULT_CSV_FIELDS)
    terminated_line = when(_is_safe_csv_line(line), concat(line, lit(",\n")))
    parsed = from_csv(terminated_line, schema, {"escape": '"'})
    padded = _evaluate_once(
        parsed, lambda row: array(*[row[name] for name in _DEFAULT_CSV_FIELDS])
    )

    def truncate_at_sentinel(fields: Column) -> Column:
        count = array_position(fields, "\n").cast("int") - 1
        return when(count > 0, F.slice(fields, 1, count)).otherwise(
            _split_by_pattern(line)
        )

    return _evaluate_once(padded, truncate_at_sentinel)


def csv_record(line: Column, names: Sequence[str]) -> Column:
    """Parse the leading `csv_fields` of a line into a struct. Empty or missing fields are null."""
    schema = ", ".join(f"{quote_name(name)} string" for name in names)

    def to_struct(fields: Column) -> Column:
        return struct(
            *[get(fields, index).alias(name) for index, name in enumerate(names)]
        )

    parsed = from_csv(line, schema, {"escape": '"'})
    return when(_is_safe_csv_line(line), parsed).otherwise(
        _evaluate_once(_split_by_pattern(line), to_struct)
    )


def _is_safe_csv_line(line: Column) -> Column:
    return (octet_length(line) < _SAFE_CSV_BYTES) & ~line.contains(_CSV_LINE_END)


def _split_by_pattern(line: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    return transform(raw_fields, _unquote)


def _build_sentinel(data_type: DataType) -> object:
    """Build a ``data_type`` value with the nonce in its first leaf, which must be a string."""
    if isinstance(data_type, ArrayType):
        return [_build_sentinel(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {data_type[0].name: _build_sentinel(data_type[0].dataType)}
    return _NONCE


def _unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once even if ``func`` reuses it."""
    return transform(array(expr), func)[0]
