"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries."""

LEVELS = """
    (VALUES (1, 'LOW', 15e0, 4e0, 0.02e0), (2, 'MEDIUM', 30e0, 6e0, 0.06e0),
            (3, 'HIGH', 55e0, 8e0, 0.12e0)) AS levels(index, status, max_pm25, max_co, max_so2)
"""

HIGHEST_LEVEL = f"""(
    SELECT coalesce(max(index), 0) FROM {LEVELS}
    WHERE pm25 > max_pm25 OR co > max_co OR so2 > max_so2
)"""

# All readings, with the parsed local time (null if malformed) and the value in standard units.
# Adding 0 prevents predicate pushdown on `value`, because Parquet statistics exclude NaN.
READINGS = r"""(
    SELECT *,
        year(wall)::INT AS year, month(wall)::INT AS month, day(wall)::INT AS day,
        hour(wall)::INT AS hour, wall - to_minutes(offset_minutes) AS instant
    FROM (
        SELECT *,
            CASE WHEN wall IS NULL THEN NULL WHEN local[20] = 'Z' THEN 0
                 ELSE try_cast(local[20] || '1' AS INT)
                      * (60 * try_cast(local[21:22] AS INT) + try_cast(local[24:25] AS INT))
            END AS offset_minutes
        FROM (
            SELECT * REPLACE (value + 0e0 AS value),
                CASE WHEN local SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)'
                      AND local[12:13] < '24' AND local[18:19] < '60'
                      AND local[21:25] <= '18:00' AND local[24:25] < '60'
                     THEN try_cast(local[1:19] AS TIMESTAMP) END AS wall,
                CASE WHEN unit = 'µg/m³' AND parameter = 'co' THEN value * 0.000873e0
                     WHEN unit = 'µg/m³' AND parameter = 'so2' THEN value * 0.000382e0
                     ELSE value END AS standard
            FROM readings
        )
    )
)"""

CLEAN = (
    f"(SELECT * FROM {READINGS} WHERE value > 0 AND parameter IN ('pm25', 'co', 'so2'))"
)

INCOHERENT = f"""(
    SELECT * FROM {READINGS} WHERE value <= 0 AND parameter NOT IN ('pm25', 'co', 'so2')
)"""

CURATED = f"(SELECT * FROM {CLEAN} LEFT JOIN country_codes ON country = alpha2)"

# Clean readings with a finite value and a well-formed local time.
MEASURED = f"(SELECT * FROM {CLEAN} WHERE isfinite(value) AND wall IS NOT NULL)"

SLOT_COLUMNS = """
    coalesce(max(standard) FILTER (parameter = 'co'), 0) AS co,
    coalesce(max(standard) FILTER (parameter = 'so2'), 0) AS so2,
    coalesce(max(standard) FILTER (parameter = 'pm25'), 0) AS pm25
"""

CITY_SLOTS = f"""(
    SELECT city, local AS local_time, year, month, day, {SLOT_COLUMNS} FROM {CLEAN} GROUP BY ALL
)"""

INSTANT_SLOTS = f"""(
    SELECT city, year, month, day, instant, min(hour) AS hour, {SLOT_COLUMNS}
    FROM {CLEAN} WHERE wall IS NOT NULL GROUP BY ALL
)"""

HOURLY_RANKS = f"""(
    SELECT *,
        rank() OVER (PARTITION BY year, month, day, hour ORDER BY pm25_avg DESC)::INT AS pm25_rank
    FROM (
        SELECT city, year, month, day, hour, avg(pm25) AS pm25_avg FROM {INSTANT_SLOTS} GROUP BY ALL
    )
)"""

# The entries of `attribution` if it is a JSON array of objects, else null.
SOURCES = """
    CASE WHEN json_valid(attribution) THEN
        CASE WHEN json_type(attribution) = 'ARRAY'
              AND len(list_filter(json_type(attribution, '$[*]'), lambda t: t <> 'OBJECT')) = 0
             THEN json_extract(attribution, '$[*]') END
    END
"""

# Gas conversion factors, trimmed. Values that are not finite positive numbers become null.
GAS_FACTORS = """(
    SELECT gas, amounts[2] / amounts[1] AS factor, amounts[3] AS weight
    FROM (
        SELECT trim(gas, ' \t') AS gas,
            [if(isfinite(number) AND number > 0, number, NULL) FOR number IN [
                try_cast(trim(field, ' \t') AS DOUBLE) FOR field IN [ug_m3, ppm, molecular_weight]
            ]] AS amounts
        FROM gas_factors
    )
)"""


def utc_date(column: str) -> str:
    """Return SQL for the UTC date of a timestamp column, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def period(column: str, seconds: int) -> str:
    """Return SQL for the period index of a timestamp column, counted from the Unix epoch."""
    return f"floor(epoch_us({column}) / {seconds}e6)::BIGINT"


def period_start(period_index: str, seconds: int) -> str:
    """Return SQL that converts a period index to its start timestamp."""
    return f"to_timestamp(({period_index}) * {seconds})"
