"""Batch queries on the stored feed and the output files of earlier streaming runs."""

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs import compaction, feed_validation, history_consolidation
from airloom.jobs.feed_merge import ReadingStore
from airloom.operators.drift import drift_report
from airloom.operators.feed_quality import feed_quality
from airloom.operators.reshape import pivot, unpivot
from airloom.plans.common_sql import (
    FEED_CTE,
    MAX_PER_METRIC,
    METRIC_NAMES,
    STORED_CTE,
    UTC_DATE,
    parse_timestamp_sql,
    parse_number_sql,
    per_measure,
    trim_sql,
    two_decimals_sql,
)
from airloom.schemas import READING_FILES_SCHEMA
from airloom.sources.feed import parse_lines
from airloom.sources.reading_files import audit_uncommitted
from airloom.sources.tables import load, read_file_table, table_path
from airloom.storage import create_scratch_dir

_FILE_LINES_CTE = r"""file_lines AS (
    SELECT * FROM (
        SELECT file_id, is_committed, unnest(string_split_regex(csv_text, '\r?\n')[2:]) AS line
        FROM reading_files)
    WHERE line <> '')"""


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into a typed long-format row, with nulls for unparseable fields."""
    parsed = parse_lines(load(spark, data_dir, "sensor_lines"))
    return parsed.select("line_id", "ts", "region", "metric", "value")


PARSED_LINES_SQL = (
    f"WITH {FEED_CTE} SELECT line_id, ts, region, metric, value FROM feed"
)


def sensor_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid feed lines with the first validation check each one failed."""
    lines_path = table_path(data_dir, "sensor_lines")
    return feed_validation.run(
        spark, lines_path, create_scratch_dir(spark, "validation")
    )


INVALID_LINES_SQL = f"""
WITH {FEED_CTE}
SELECT line_id, file_no, line,
    CASE WHEN {trim_sql("line")} = '' THEN 'blank'
        WHEN len(string_split(line, ',')) < 4 THEN 'too_few_fields'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN region IS NULL THEN 'no_region'
        WHEN metric IS NULL OR metric NOT IN {METRIC_NAMES} THEN 'unknown_metric'
        WHEN value IS NULL THEN 'bad_value' END AS reason
FROM feed WHERE reason IS NOT NULL
"""


def feed_quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines, duplicates, conflicts and incomplete readings per region."""
    return feed_quality(parse_lines(load(spark, data_dir, "sensor_lines")))


FEED_QUALITY_SQL = f"""
WITH {FEED_CTE},
judged AS (
    SELECT *, coalesce(metric IN {METRIC_NAMES} AND value IS NOT NULL, false) AS usable
    FROM feed WHERE ts IS NOT NULL),
compared AS (
    SELECT *, count(DISTINCT value) OVER (PARTITION BY region, ts, metric) AS versions,
        count(DISTINCT metric) FILTER (WHERE usable) OVER (PARTITION BY region, ts) AS metrics
    FROM judged)
SELECT region, count(*) AS line_count,
    count(*) FILTER (WHERE NOT usable) AS unusable_count,
    count(*) FILTER (WHERE usable) - count(DISTINCT (ts, metric)) FILTER (WHERE usable)
        AS repeat_count,
    count(DISTINCT (ts, metric)) FILTER (WHERE usable AND versions > 1) AS conflict_count,
    count(DISTINCT ts) AS reading_count,
    count(DISTINCT ts) FILTER (WHERE metrics < 3) AS incomplete_count
FROM compared GROUP BY region
"""


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the entire stored feed, including late lines, into wide-format readings."""
    return pivot(parse_lines(load(spark, data_dir, "sensor_lines")))


WIDE_READINGS_SQL = f"""
WITH {FEED_CTE}
SELECT ts, region, {MAX_PER_METRIC} FROM feed WHERE ts IS NOT NULL GROUP BY ts, region
"""


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot complete readings into long-format metric rows for replay into the feed."""
    return unpivot(load(spark, data_dir, "readings"))


LONG_READINGS_SQL = f"""
WITH {STORED_CTE},
complete AS (SELECT * FROM stored WHERE -200 NOT IN (pm2_5, temperature, humidity))
SELECT ts, region, 'PM2.5' AS metric, pm2_5 AS value FROM complete
UNION ALL SELECT ts, region, 'temperature', temperature FROM complete
UNION ALL SELECT ts, region, 'humidity', humidity FROM complete
"""


def compact_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a streaming run's committed files into one typed table partitioned by date."""
    files_path = table_path(data_dir, "reading_files")
    return compaction.run(spark, files_path, create_scratch_dir(spark, "compaction"))


COMPACTED_READINGS_SQL = f"""
WITH {_FILE_LINES_CTE},
typed AS (
    SELECT {parse_timestamp_sql("split_part(line, ',', 1)")} AS ts,
        nullif(split_part(line, ',', 2), '') AS region,
        {parse_number_sql("split_part(line, ',', 3)")} AS pm2_5,
        {parse_number_sql("split_part(line, ',', 4)")} AS temperature,
        {parse_number_sql("split_part(line, ',', 5)")} AS humidity
    FROM file_lines WHERE is_committed)
SELECT *, {UTC_DATE} AS date FROM typed WHERE ts IS NOT NULL
"""


def uncommitted_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uncommitted file has lines missing from the committed files."""
    files = read_file_table(
        spark, table_path(data_dir, "reading_files"), READING_FILES_SCHEMA
    )
    return audit_uncommitted(files)


UNCOMMITTED_FILES_SQL = f"""
WITH {_FILE_LINES_CTE}
SELECT file_id, count(line) AS line_count,
    count(line) FILTER (WHERE line NOT IN (SELECT line FROM file_lines WHERE is_committed))
        AS unmatched_count,
    CASE WHEN line_count = 0 THEN 'empty' WHEN unmatched_count = 0 THEN 'redundant'
        ELSE 'orphan' END AS status
FROM reading_files LEFT JOIN file_lines USING (file_id, is_committed)
WHERE NOT is_committed GROUP BY file_id
"""


def _create_populated_store(spark: SparkSession, data_dir: str) -> ReadingStore:
    store = ReadingStore(spark, create_scratch_dir(spark, "store"))
    store.initialise(load(spark, data_dir, "readings"))
    return store


def merge_feed_into_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored readings and return each row with its merge outcome."""
    store = _create_populated_store(spark, data_dir)
    store.merge_feed(load(spark, data_dir, "sensor_lines"))
    return store.readings()


MERGED_READINGS_SQL = f"""
WITH {STORED_CTE},
target AS (SELECT ts, region, {per_measure("max(#) AS #")} FROM stored GROUP BY ts, region)
SELECT coalesce(s.ts, t.ts) AS ts, coalesce(s.region, t.region) AS region,
    {per_measure("coalesce(s.#, t.#) AS #")},
    CASE WHEN t.ts IS NULL THEN 'inserted'
        WHEN true IN ({per_measure("coalesce(s.#, t.#) IS DISTINCT FROM t.#")}) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM target t
FULL JOIN ({WIDE_READINGS_SQL}) s ON s.ts = t.ts AND s.region IS NOT DISTINCT FROM t.region
"""


def refresh_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and return daily averages, recomputing only the affected dates."""
    store = _create_populated_store(spark, data_dir)
    store.refresh_daily_averages()
    store.merge_feed(load(spark, data_dir, "sensor_lines"))
    store.refresh_daily_averages()
    return store.daily_averages()


REFRESHED_AVERAGES_SQL = f"""
SELECT {UTC_DATE} AS date, count(*) AS reading_count,
    {per_measure(two_decimals_sql("avg(#)") + " AS avg_#")},
    bool_or({UTC_DATE} IN (SELECT {UTC_DATE} FROM ({WIDE_READINGS_SQL}))) AS refreshed
FROM ({MERGED_READINGS_SQL}) GROUP BY date
"""


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measure's drift between the stored readings and feed, overall and per region."""
    return drift_report(
        load(spark, data_dir, "readings"), pivot_readings(spark, data_dir)
    )


FEED_DRIFT_SQL = f"""
WITH sides AS (
    SELECT *, false AS live FROM readings
    UNION ALL BY NAME SELECT *, true AS live FROM ({WIDE_READINGS_SQL})),
finite AS (
    SELECT region, live, measure, value
    FROM sides UNPIVOT (value FOR measure IN (pm2_5, temperature, humidity)) WHERE isfinite(value)),
scoped AS (
    SELECT 'region' AS scope, * FROM finite
    UNION ALL SELECT 'all', NULL, live, measure, value FROM finite
    UNION ALL SELECT 'all', NULL, NULL, unnest(['pm2_5', 'temperature', 'humidity']), NULL),
shares AS (
    SELECT *,
        count_if(live) OVER below / nullif(count_if(live) OVER whole, 0) AS feed_share,
        count_if(NOT live) OVER below / nullif(count_if(NOT live) OVER whole, 0) AS history_share
    FROM scoped
    WINDOW whole AS (PARTITION BY scope, region, measure), below AS (whole ORDER BY value))
SELECT scope, region, measure,
    count(*) FILTER (WHERE NOT live) AS history_count, count(*) FILTER (WHERE live) AS feed_count,
    avg(value) FILTER (WHERE NOT live) AS history_mean, avg(value) FILTER (WHERE live) AS feed_mean,
    max(abs(feed_share - history_share)) AS ks_distance
FROM shares GROUP BY scope, region, measure HAVING scope = 'all' OR feed_count > 0
"""


def history_consolidation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all five sources into one history, with lineage and a conflict flag per reading."""
    return history_consolidation.run(
        spark,
        create_scratch_dir(spark, "history"),
        manifest=table_path(data_dir, "location_manifest"),
        archive=table_path(data_dir, "archive_objects"),
        feed=table_path(data_dir, "sensor_lines"),
        files=table_path(data_dir, "reading_files"),
        readings=table_path(data_dir, "readings"),
        exports=table_path(data_dir, "station_lines"),
    )
