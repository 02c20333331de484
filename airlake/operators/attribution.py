"""Source attribution for readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    broadcast,
    col,
    count,
    count_distinct,
    octet_length,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from airlake.functions.parsing import parse_attribution
from airlake.operators.columns import with_column_no_pushdown
from airlake.operators.joins import MAX_BROADCAST_BYTES
from airlake.scratch import materialize

MAX_LOOKUP_TEXTS = 200_000


def attribution_id() -> Column:
    """Hash a reading's attribution string into a join key. A null attribution also gets a key."""
    return xxhash64("attribution").alias("attribution_id")


def build_attribution_lookup(raw: DataFrame) -> DataFrame | None:
    """Build a broadcast lookup table of the parsed ``sources`` for each `attribution_id` in ``raw``.

    Return None unless the attributions are low-cardinality strings that fit in a broadcast and have
    no hash collisions. Cardinality is estimated first to skip deduplication when it is too high.
    """
    if raw.schema["attribution"].dataType != StringType():
        return None
    attribution = col("attribution")
    row_count, distinct_count = raw.agg(
        count("*"), approx_count_distinct(attribution)
    ).first()
    if distinct_count > min(MAX_LOOKUP_TEXTS, row_count / 2):
        return None
    sources = parse_attribution(attribution).alias("sources")
    size = octet_length(attribution).alias("size")
    lookup = materialize(
        raw.select(attribution).distinct().select(attribution_id(), sources, size)
    )
    is_unique = count_distinct("attribution_id") == count("*")
    is_usable = lookup.agg(is_unique & (F.sum("size") <= MAX_BROADCAST_BYTES)).first()[
        0
    ]
    return broadcast(lookup.drop("size")) if is_usable else None


def summarize_attribution_sources(raw: DataFrame) -> DataFrame:
    """Count each source's readings, readings that list it first, and distinct countries.

    Attribution strings have low cardinality, so readings are pre-aggregated before parsing the JSON.
    """
    attribution_counts = raw.groupBy("attribution", "country").count()
    parsed = with_column_no_pushdown(
        attribution_counts, "sources", parse_attribution(col("attribution"))
    )
    return (
        parsed.select("country", "count", posexplode(array_distinct("sources")))
        .groupBy(
            col("col.name").alias("source_name"), col("col.url").alias("source_url")
        )
        .agg(
            F.sum("count").alias("reading_count"),
            F.sum(when(col("pos") == 0, col("count")).otherwise(0)).alias("lead_count"),
            count_distinct("country").alias("country_count"),
        )
    )
