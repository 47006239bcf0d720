"""Upsert the stored feed into the reading store and refresh its daily averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom import schemas
from airloom.functions.clock import utc_date
from airloom.jobs.command import main
from airloom.operators import merging
from airloom.operators.averages import rounded_means
from airloom.operators.reshape import pivot
from airloom.sinks.versioned import DailyTable, VersionedTable, collect_distinct_dates
from airloom.sources.feed import parse_lines
from airloom.sources.tables import read_table
from airloom.storage import cached

_DAILY_AVERAGES_SCHEMA = (
    "date date, reading_count bigint, avg_pm2_5 double, avg_temperature double, "
    "avg_humidity double, refreshed boolean"
)


class ReadingStore:
    """Versioned store of readings, keyed by timestamp and region, and their daily averages.

    A merge rewrites only the affected dates, and an interrupted merge causes no data loss.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        schema = f"{schemas.DATED_READINGS_SCHEMA}, outcome string"
        self._readings = DailyTable(spark, f"{base_path}/readings", schema)
        self._averages = VersionedTable(
            spark, f"{base_path}/daily_averages", _DAILY_AVERAGES_SCHEMA
        )

    def initialise(self, readings: DataFrame) -> None:
        """Load the initial readings. No-op if the store is already initialised."""
        if not self._readings.versions():
            extra_columns = {"date": utc_date("ts"), "outcome": F.lit("unchanged")}
            self._readings.commit(
                merging.deduplicate_readings(readings).withColumns(extra_columns)
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows by key. Replaying the same rows leaves all measures unchanged."""
        with cached(updates_df.withColumn("date", utc_date("ts"))) as dated_updates_df:
            merged_df = merging.merge(
                self._readings.read(collect_distinct_dates(dated_updates_df)),
                dated_updates_df,
            )
            self._readings.commit(merged_df.withColumn("date", utc_date("ts")))

    def merge_feed(self, sensor_lines_df: DataFrame) -> None:
        """Upsert the readings from a stored feed, including late-arriving lines and revisions."""
        self.merge(pivot(parse_lines(sensor_lines_df)))

    def readings(self) -> DataFrame:
        """Return all readings, each with its ``outcome`` from the latest merge."""
        is_latest = F.col("version") == self._readings.latest_version()
        outcome = F.when(is_latest, F.col("outcome")).otherwise("unchanged")
        return (
            self._readings.read().withColumn("outcome", outcome).drop("date", "version")
        )

    def refresh_daily_averages(self) -> None:
        """Recompute and commit averages only for the dates merged since the last refresh."""
        averages_version = self._averages.latest_version()
        readings_version = self._readings.latest_version()
        if averages_version == readings_version:
            return
        averages_df = (
            self._readings.read_changed_after(averages_version)
            .groupBy("date")
            .agg(F.count("*").alias("reading_count"), *rounded_means("avg"))
            .withColumn("refreshed", F.lit(averages_version is not None))
        )
        self._averages.commit(averages_df, readings_version)

    def daily_averages(self) -> DataFrame:
        """Return the latest averages per date; ``refreshed`` is false for the initial version."""
        return self._averages.read_newest_per("date")


def run(
    spark: SparkSession, lines: str, store: str, readings: str | None = None
) -> DataFrame:
    """Upsert the Parquet table LINES into STORE, and return the store's readings.

    A new store is initialised from the Parquet table READINGS. Measures from the feed overwrite
    stored values; measures missing from the feed keep their stored values.
    """
    reading_store = ReadingStore(spark, store)
    if readings:
        reading_store.initialise(read_table(spark, readings, schemas.READINGS_SCHEMA))
        reading_store.refresh_daily_averages()
    reading_store.merge_feed(read_table(spark, lines, schemas.SENSOR_LINES_SCHEMA))
    reading_store.refresh_daily_averages()
    return reading_store.readings()


if __name__ == "__main__":
    main(run)
