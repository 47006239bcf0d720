"""Names and declared schemas of the tables that the library reads and writes."""

MEASURE_COLUMNS = ("pm2_5", "temperature", "humidity")

# Metric names used in sensor lines, mapped to their measure columns.
PM25_METRIC = "PM2.5"
METRIC_TO_COLUMN = {
    PM25_METRIC: "pm2_5",
    "temperature": "temperature",
    "humidity": "humidity",
}

READING_KEY_COLUMNS = ("ts", "region")

READINGS_SCHEMA = (
    "ts timestamp, region string, pm2_5 double, temperature double, humidity double"
)
DATED_READINGS_SCHEMA = f"{READINGS_SCHEMA}, date date"
LONG_READINGS_SCHEMA = "ts timestamp, region string, metric string, value double"
FEATURES_SCHEMA = (
    f"{READINGS_SCHEMA}, pm2_5_zscore double, temperature_zscore double, humidity_zscore double, "
    "date date, hour int, pm2_5_lag1 double, pm2_5_rate_change double"
)
SENSOR_LINES_SCHEMA = "line_id bigint, delivery int, file_no bigint, line string"
STATION_LINES_SCHEMA = "file_id bigint, line_no int, region string, line string"
READING_FILES_SCHEMA = "file_id bigint, is_committed boolean, csv_text string"
LOCATION_MANIFEST_SCHEMA = (
    "country string, location_id string, start_year string, end_year string"
)
ARCHIVE_OBJECTS_SCHEMA = "object_key string, payload binary"
FORECASTS_SCHEMA = "run_id bigint, ts timestamp, region string, prediction double"

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sensor_lines": SENSOR_LINES_SCHEMA,
    "station_lines": STATION_LINES_SCHEMA,
    "reading_files": READING_FILES_SCHEMA,
    "location_manifest": LOCATION_MANIFEST_SCHEMA,
    "archive_objects": ARCHIVE_OBJECTS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
}
