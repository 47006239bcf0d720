"""Streaming views derived from each region's most recent points.

A stateful function keyed by region would process all of a region's lines in one task. Instead,
recent points are kept in a small state table, and each batch is processed with regular distributed
operators.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airloom.functions.measures import aqi_category, is_strictly_increasing
from airloom.operators.features import lag_columns
from airloom.operators.joins import join_null_safe
from airloom.operators.rolling import FRAME_ROWS
from airloom.operators.series import points
from airloom.operators.slicing import with_window_columns
from airloom.sinks.versioned import SnapshotTable, VersionedTable
from airloom.sources.feed import extract_pm25_readings
from airloom.storage import cached
from airloom.streaming.runtime import Stream, for_each_batch

_POINTS_SCHEMA = "ts timestamp, region string, pm2_5 double"
_TREND_FEATURES_SCHEMA = (
    f"{_POINTS_SCHEMA}, pm2_5_lag1 double, pm2_5_rate_change double, is_rising boolean"
)
_REGION_STATUS_SCHEMA = (
    "region string, last_ts timestamp, pm2_5 double, aqi_category string, point_count int, "
    "avg_pm25_24h double, recent array<struct<ts: timestamp, pm2_5: double>>"
)


def _get_latest_points(points_df: DataFrame, limit: int) -> DataFrame:
    """Return each region's latest ``limit`` points, ranked by ``recency``.

    Spark also applies the limit before the shuffle.
    """
    recency = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("ts")))
    ranked_df = points_df.select("ts", "region", "pm2_5", recency.alias("recency"))
    return ranked_df.filter(F.col("recency") <= limit)


def region_status(
    lines: DataFrame, folder: str, point_count: int = FRAME_ROWS
) -> Stream:
    """Maintain a snapshot of each region's latest PM2.5, AQI category and rolling average."""
    status_table = SnapshotTable(
        lines.sparkSession, f"{folder}/board", _REGION_STATUS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = status_table.read_before(batch_id).select(
            "region", F.inline("recent")
        )
        point = F.struct("ts", "pm2_5")
        latest_point = F.max(point)
        recent_df = _get_latest_points(
            points(batch_df.unionByName(previous_df)), point_count
        )
        updated_df = recent_df.groupBy("region").agg(
            latest_point["ts"].alias("last_ts"),
            latest_point["pm2_5"].alias("pm2_5"),
            aqi_category(latest_point["pm2_5"]).alias("aqi_category"),
            F.count("*").cast("int").alias("point_count"),
            F.avg("pm2_5").alias("avg_pm25_24h"),
            F.collect_list(point).alias("recent"),
        )
        status_table.commit(updated_df, batch_id)

    def read_status() -> DataFrame:
        return status_table.read_latest().drop("recent")

    return for_each_batch(
        extract_pm25_readings(lines), process_batch, f"{folder}/checkpoint", read_status
    )


def trend_features(lines: DataFrame, folder: str) -> Stream:
    """Append lag, rate of change and a rising flag for each new point of a region.

    The output is append-only, so a point is accepted only if it is later than all of its region's
    points in earlier batches.
    """
    spark = lines.sparkSession
    features_table = VersionedTable(spark, f"{folder}/features", _TREND_FEATURES_SCHEMA)
    state_table = SnapshotTable(
        spark, f"{folder}/tails", f"{_POINTS_SCHEMA}, recency int"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has(batch_id):
            return
        previous_df = state_table.read_before(batch_id)
        last_ts_df = previous_df.filter(F.col("recency") == 1).select(
            "region", F.col("ts").alias("last_ts")
        )
        new_points_df = (
            join_null_safe(points(batch_df), last_ts_df, ["region"], "left")
            .filter(F.col("last_ts").isNull() | (F.col("ts") > F.col("last_ts")))
            .drop("last_ts")
        )
        with cached(
            new_points_df.unionByName(previous_df, allowMissingColumns=True)
        ) as series_df:
            features_table.commit(_compute_new_trend_features(series_df), batch_id)
            state_table.commit(_get_latest_points(series_df, 2), batch_id)

    return for_each_batch(
        extract_pm25_readings(lines),
        process_batch,
        f"{folder}/checkpoint",
        features_table.read_all,
    )


def _compute_new_trend_features(series_df: DataFrame) -> DataFrame:
    """Compute trend features for new points, identified by a null ``recency``."""
    lagged_df = with_window_columns(
        series_df,
        ["region"],
        ["ts"],
        lambda window: {
            f"lag{offset}": F.lag("pm2_5", offset).over(window) for offset in (1, 2)
        },
        before=2,
    )
    is_rising = is_strictly_increasing(
        F.col("lag2"), F.col("lag1"), F.col("pm2_5")
    ).eqNullSafe(True)
    return (
        lagged_df.filter(F.col("recency").isNull())
        .withColumns({**lag_columns(F.col("lag1")), "is_rising": is_rising})
        .drop("recency", "lag1", "lag2")
    )
