"""The four analytical views over curated readings.

They are defined in Spark SQL so the catalog can persist them for other sessions and BI tools. Each
groups by the partition columns, so a date filter on a view prunes the curated table's partitions.
See `airlake.operators.slots` for the definition of a slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airlake.functions.pollutants import HIGHEST_LEVEL, LEVEL_LABELS, ZERO_FILLED_MAXIMA
from airlake.operators.slots import (
    DAILY_TOP_N,
    HOURLY_TOP_N,
    INSTANT_EXPR,
    LOCAL_HOUR_EXPR,
)
from airlake.sources.catalog import table_name


@dataclass(frozen=True)
class View:
    """A view's catalog name, published dataset name and SQL template over ``{curated}``."""

    name: str
    dataset: str
    sql: str


_MAXIMA_SQL = ", ".join(ZERO_FILLED_MAXIMA)

_CITY_SLOTS_SQL = f"""
    SELECT city, year, month, day, {_MAXIMA_SQL}
    FROM {{curated}}
    GROUP BY city, local_time, year, month, day
"""


def _instant_slots_sql(geo_column: str) -> str:
    return f"""
        SELECT {geo_column}, year, month, day, min({LOCAL_HOUR_EXPR}) AS hour, {_MAXIMA_SQL}
        FROM {{curated}}
        GROUP BY {geo_column}, year, month, day, {INSTANT_EXPR}
    """


# Mean CO and SO2 per city and month.
CITY_MONTHLY_GAS = View(
    "query_1",
    "city_monthly_gas",
    f"""
    WITH slots AS ({_CITY_SLOTS_SQL})
    SELECT city, year, month, avg(co) AS co_avg, avg(so2) AS so_avg
    FROM slots
    GROUP BY city, year, month
    ORDER BY co_avg DESC, so_avg DESC
    """,
)

# Top cities per day by mean PM2.5, including ties.
DAILY_TOP_PM25 = View(
    "query_2",
    "daily_top_pm25",
    f"""
    WITH slots AS ({_CITY_SLOTS_SQL}),
    city_days AS (
        SELECT city, year, month, day, avg(pm25) AS pm25_avg FROM slots GROUP BY ALL
    ),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY year, month, day ORDER BY pm25_avg DESC) AS pm25_rank
        FROM city_days
    )
    SELECT * EXCEPT (pm25_rank) FROM ranked WHERE pm25_rank <= {DAILY_TOP_N} ORDER BY day NULLS LAST
    """,
)

# Daily gas statistics for cities that ranked in the top N by PM2.5 in any hour of the day.
# The mode_* columns are distinct counts. Regardless of reading volume, a city has at most 216,000
# slots per day (one per second across all time zones), which bounds the collected lists.
# Spark reuses one scan and shuffle for both consumers of `timed` only if they need the same columns
# and rows. That is why it filters on every slot column and the join on city is null-safe.
HOTSPOT_GAS_STATS = View(
    "query_3",
    "hotspot_gas_stats",
    f"""
    WITH slots AS ({_instant_slots_sql("city")}),
    timed AS (SELECT * FROM slots WHERE hour IS NOT NULL AND greatest(co, so2, pm25) >= 0),
    city_hours AS (
        SELECT city, year, month, day, hour, avg(pm25) AS pm25_avg FROM timed GROUP BY ALL
    ),
    ranked AS (
        SELECT *, rank() OVER by_pollution AS pm25_rank
        FROM city_hours
        WINDOW by_pollution AS (PARTITION BY year, month, day, hour ORDER BY pm25_avg DESC)
    ),
    hotspots AS (
        SELECT city AS hot_city, year AS hot_year, month AS hot_month, day AS hot_day
        FROM ranked
        WHERE pm25_rank <= {HOURLY_TOP_N} AND city IS NOT NULL
    ),
    hotspot_days AS (
        SELECT
            city, year, month, day,
            avg(so2) AS mean_so2,
            avg(co) AS mean_co,
            sort_array(collect_list(so2)) AS all_so2,
            sort_array(collect_list(co)) AS all_co,
            int((count(*) - 1) DIV 2) AS middle
        FROM timed
        LEFT SEMI JOIN hotspots
            ON city <=> hot_city AND year = hot_year AND month = hot_month AND day = hot_day
        GROUP BY city, year, month, day
    )
    SELECT
        city, year, month, day, mean_so2, mean_co,
        bigint(size(array_distinct(all_co))) AS mode_co,
        bigint(size(array_distinct(all_so2))) AS mode_so2,
        all_so2[middle] AS median_so2,
        all_co[middle] AS median_co
    FROM hotspot_days
    """,
)

# One row per index level exceeded by a country's simultaneous readings: a HIGH slot yields three.
COUNTRY_AIR_INDEX = View(
    "query_4",
    "country_air_index",
    f"""
    WITH slots AS ({_instant_slots_sql("english_short_name")}),
    observed AS (
        SELECT DISTINCT english_short_name AS country, hour, year, month, day, co, so2, pm25
        FROM slots
    )
    SELECT *, inline(slice({LEVEL_LABELS}, 1, {HIGHEST_LEVEL})) AS (status, index)
    FROM observed
    ORDER BY index DESC, year, month, day, hour, country
    """,
)

VIEWS = (CITY_MONTHLY_GAS, DAILY_TOP_PM25, HOTSPOT_GAS_STATS, COUNTRY_AIR_INDEX)


def create_views(spark: SparkSession, database: str, table: str) -> None:
    """Create or replace the four views over a database's curated table."""
    for view in VIEWS:
        view_sql = view.sql.format(curated=table_name(database, table))
        spark.sql(
            f"CREATE OR REPLACE VIEW {table_name(database, view.name)} AS {view_sql}"
        )


def create_session_view(view: View, curated_df: DataFrame) -> DataFrame:
    """Create or replace a temporary view over ``curated_df`` and return it as a DataFrame.

    The view is named after its dataset, such as ``daily_top_pm25``.
    """
    spark = curated_df.sparkSession
    spark.sql(view.sql, curated=curated_df).createOrReplaceTempView(view.dataset)
    return spark.table(view.dataset)
