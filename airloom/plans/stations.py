"""Queries on station exports."""

import math

from pyspark.sql import DataFrame, SparkSession

from airloom.jobs import monitoring, station_prepare, stream_ingest
from airloom.plans.common_sql import MAX_PER_METRIC, trim_sql
from airloom.sources.line_files import list_files
from airloom.sources.stations import STATUSES, build_file_report, typed_rows
from airloom.sources.tables import load, table_path
from airloom.storage import FileSystemClient, create_scratch_dir


def _parse_measure_sql(column_name: str) -> str:
    field_sql = f"fields[list_position(names, '{column_name}')]"
    return rf"""CASE WHEN regexp_full_match({field_sql}, '-?\d+(,\d+)?')
        THEN nullif(TRY_CAST(replace({field_sql}, ',', '.') AS DOUBLE), -200) END"""


def station_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line into a typed row with its rejection reason, if any."""
    return typed_rows(load(spark, data_dir, "station_lines"))


STATION_TYPED_ROWS_SQL = rf"""
WITH split AS (
    SELECT *, [{trim_sql("part")} FOR part IN string_split(line, ';')] AS fields
    FROM station_lines),
headers AS (
    SELECT file_id, fields AS names FROM split
    WHERE line_no = 1 AND list_has_all(fields, ['Date', 'Time', 'CO(GT)', 'T', 'RH'])),
typed AS (
    SELECT file_id, line_no, region, names,
        fields[list_position(names, 'Date')] || ';' || fields[list_position(names, 'Time')]
            AS clock,
        CASE WHEN regexp_full_match(clock, '\d\d/\d\d/\d{{4}};\d\d\.\d\d\.\d\d')
            THEN timezone('UTC', try_strptime(clock, '%d/%m/%Y;%H.%M.%S')) END AS ts,
        {_parse_measure_sql("CO(GT)")} AS pm2_5,
        {_parse_measure_sql("T")} AS temperature,
        {_parse_measure_sql("RH")} AS humidity
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1)
SELECT file_id, line_no, ts, region, pm2_5, temperature, humidity,
    CASE WHEN names IS NULL THEN 'bad_header'
        WHEN region = '' OR regexp_matches(region, '[,\r\n]') THEN 'bad_region'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN pm2_5 IS NULL OR temperature IS NULL OR humidity IS NULL THEN 'missing_measure'
        ELSE 'kept' END AS status
FROM typed
"""


def station_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's lines by validation status to find stations with data quality issues."""
    return build_file_report(load(spark, data_dir, "station_lines"))


_STATUS_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE status = '{status}') AS {status}_count"
    for status in STATUSES
)
STATION_FILE_REPORT_SQL = f"""
SELECT file_id, {_STATUS_COUNTS},
    min(ts) FILTER (WHERE status = 'kept') AS first_ts,
    max(ts) FILTER (WHERE status = 'kept') AS last_ts
FROM (SELECT DISTINCT file_id FROM station_lines)
LEFT JOIN ({STATION_TYPED_ROWS_SQL}) USING (file_id) GROUP BY file_id
"""


def station_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert station exports to sensor lines and read them back from the prepared files."""
    exports_path = table_path(data_dir, "station_lines")
    return station_prepare.run(
        spark, exports_path, create_scratch_dir(spark, "prepare")
    )


PREPARED_LINES_SQL = f"""
WITH kept AS (SELECT * FROM ({STATION_TYPED_ROWS_SQL}) WHERE status = 'kept')
SELECT ts, region, 'PM2.5' AS metric, pm2_5 AS value FROM kept
UNION ALL SELECT ts, region, 'temperature', temperature FROM kept
UNION ALL SELECT ts, region, 'humidity', humidity FROM kept
"""


def end_to_end_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on station exports and return the dashboard data."""
    exports_path = table_path(data_dir, "station_lines")
    return monitoring.run(spark, exports_path, create_scratch_dir(spark, "monitoring"))


def stream_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings from all prepared files in name order, a quarter of the files per batch."""
    scratch_dir = create_scratch_dir(spark, "backlog")
    station_prepare.run(spark, table_path(data_dir, "station_lines"), scratch_dir)
    prepared_files = list_files(
        spark, FileSystemClient(spark, scratch_dir).uri(f"{scratch_dir}/pending")
    )
    batch_size = math.ceil(prepared_files.count() / 4)
    return stream_ingest.run(
        spark,
        f"{scratch_dir}/pending",
        scratch_dir,
        files_per_batch=max(batch_size, 1),
        number_batches=True,
    )


# Expected readings for both queries above. SQL cannot reproduce their predictions or batch numbers.
STATION_READINGS_SQL = f"""
WITH lines AS ({PREPARED_LINES_SQL})
SELECT ts, region, {MAX_PER_METRIC} FROM lines
WHERE ts <= (SELECT max(ts) FROM lines) - INTERVAL 10 MINUTE GROUP BY ts, region
"""
