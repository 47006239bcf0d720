"""DuckDB expressions and common table expressions shared by the reference SQL queries."""

from airloom.schemas import MEASURE_COLUMNS

METRIC_NAMES = "('PM2.5', 'temperature', 'humidity')"
UTC_DATE = "CAST(timezone('UTC', ts) AS DATE)"
UTC_HOUR = "CAST(hour(timezone('UTC', ts)) AS INTEGER)"
HOUR_START = "timezone('UTC', date_trunc('hour', timezone('UTC', ts)))"


def per_measure(template: str) -> str:
    """Build a select list by substituting each measure name for ``#`` in ``template``."""
    return ", ".join(template.replace("#", measure) for measure in MEASURE_COLUMNS)


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def parse_timestamp_sql(expr: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    expr = trim_sql(expr)
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{timestamp_pattern}') THEN TRY_CAST({expr} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({expr}, '{timestamp_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"""


def parse_number_sql(expr: str) -> str:
    expr = trim_sql(expr)
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def category_sql(expr: str) -> str:
    return f"""CASE WHEN {expr} <= 50 THEN 'Good' WHEN {expr} <= 100 THEN 'Moderate'
        WHEN {expr} > 100 THEN 'Unhealthy' ELSE 'Unknown' END"""


def two_decimals_sql(expr: str) -> str:
    return f"sign({expr}) * floor(abs({expr}) * 100 + 0.5 + 1e-7) / 100"


def pearson_sql(x: str, y: str) -> str:
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1
        THEN corr({x}, {y}) END"""


def zscores_sql(window: str = "") -> str:
    return per_measure(
        f"""CASE WHEN stddev_samp(#) OVER ({window}) >= 1e-9
        THEN (# - avg(#) OVER ({window})) / stddev_samp(#) OVER ({window}) END AS #_zscore"""
    )


def cleaning_sql(window: str = "") -> str:
    """Build the ``filled``, ``bounded`` and ``cleaned`` CTEs, which depend on ``stored``."""
    return f"""filled AS (
    SELECT ts, region, {per_measure("# AS #_stored")},
        {per_measure(f"avg(#) OVER ({window}) AS #_mean")},
        {per_measure(f"coalesce(#, avg(#) OVER ({window})) AS #_filled")}
    FROM stored),
bounded AS (
    SELECT *, {per_measure(f"stddev_samp(#_filled) OVER ({window}) AS #_stddev")},
        {per_measure("coalesce(abs(#_filled - #_mean) > 3 * #_stddev + 1e-12, false) AS #_outlier")}
    FROM filled),
cleaned AS (
    SELECT *, {per_measure("CASE WHEN #_outlier THEN #_mean ELSE #_filled END AS #")}
    FROM bounded)"""


MAX_PER_METRIC = """max(value) FILTER (WHERE metric = 'PM2.5') AS pm2_5,
    max(value) FILTER (WHERE metric = 'temperature') AS temperature,
    max(value) FILTER (WHERE metric = 'humidity') AS humidity"""

LAG_AND_RATE = """coalesce(lag(pm2_5) OVER series, 0) AS pm2_5_lag1,
    coalesce((pm2_5 - lag(pm2_5) OVER series) / nullif(lag(pm2_5) OVER series, 0), 0)
        AS pm2_5_rate_change"""

STORED_CTE = f"""stored AS (
    SELECT ts, region, {per_measure("CASE WHEN isfinite(#) THEN # END AS #")} FROM readings)"""

CLEANED_CTE = f"{STORED_CTE}, {cleaning_sql()}"

FEATURES_CTE = f"""{CLEANED_CTE},
features AS (
    SELECT ts, region, {per_measure("#")}, {zscores_sql()},
        {UTC_DATE} AS date, {UTC_HOUR} AS hour, {LAG_AND_RATE}
    FROM cleaned
    WINDOW series AS (ORDER BY ts, region NULLS FIRST, {per_measure("#_stored NULLS FIRST")}))"""

POINTS_CTE = """points AS (
    SELECT *, lag(pm2_5) OVER series AS previous, lag(ts) OVER series AS previous_ts
    FROM (SELECT region, ts, max(pm2_5) AS pm2_5 FROM readings WHERE isfinite(pm2_5) GROUP BY ALL)
    WINDOW series AS (PARTITION BY region ORDER BY ts))"""

HOURLY_MEANS_CTE = f"""hourly_means AS (
    SELECT region, {HOUR_START} AS hour_start, count(*) AS value_count, avg(pm2_5) AS pm2_5
    FROM readings WHERE isfinite(pm2_5) GROUP BY ALL)"""

FEED_CTE = f"""feed AS (
    SELECT *, {parse_timestamp_sql("split_part(line, ',', 1)")} AS ts,
        nullif(split_part(line, ',', 2), '') AS region,
        nullif(split_part(line, ',', 3), '') AS metric,
        {parse_number_sql("split_part(line, ',', 4)")} AS value
    FROM sensor_lines)"""
