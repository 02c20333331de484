"""Object-store keys such as ``ingest/readings/2024/01/01/feed.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
    year,
)

# Landing prefixes, and the suffixes for file names and routing labels.
READINGS_PREFIX = "ingest/readings"
COUNTRIES_PREFIX = "ingest/countries"
CSV_SUFFIX = "csv"
ROUTE_SUFFIX = "-raw-data-created"

# All Unicode whitespace characters. The highest is the ideographic space, U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def key_segments(key: Column) -> Column:
    """Split a key on slashes and trim whitespace from each segment, keeping empty segments."""
    return transform(split(key, "/"), lambda segment: btrim(segment, lit(_WHITE_SPACE)))


def key_prefix(key: Column, depth: int) -> Column:
    """Return the first ``depth`` segments joined by slashes, or null if the key has fewer."""
    segments = key_segments(substring_index(key, "/", depth))
    return when(size(split(key, "/", depth)) == depth, array_join(segments, "/"))


def matches_prefix_and_suffix(key: Column, prefix: str, suffix: str) -> Column:
    """Check that the key's leading segments match ``prefix`` and that it ends with ``suffix``."""
    prefix = prefix.strip("/")
    return key.endswith(suffix) & (key_prefix(key, prefix.count("/") + 1) == prefix)


def route_label(bucket: Column, key: Column) -> Column:
    """Build the label that routes a new object to its handler."""
    return concat(bucket, lit("-"), key_prefix(key, 1), lit(ROUTE_SUFFIX))


def landing_date(key: Column, prefix: str = READINGS_PREFIX) -> Column:
    """Parse the ``yyyy/MM/dd/`` date directly after the prefix; null if missing or invalid."""
    date_path = regexp_extract(key, rf"^\Q{prefix}\E/(\d{{4}}/\d\d/\d\d)/", 1)
    date = replace(date_path, lit("/"), lit("-")).try_cast("date")
    return when(year(date) > 0, date)
