"""Prepare data for the dashboard's line chart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.measures import is_spike
from airloom.operators.predictions import with_prediction
from airloom.operators.series import pm25_values, points_with_previous

CHART_SLOTS = 1000


def to_chart_series(df: DataFrame, **series_cols: str) -> DataFrame:
    """Unpivot the given columns into rows labelled by series name, dropping missing values."""
    series_structs = (
        F.struct(F.lit(name).alias("series"), F.col(column).alias("value"))
        for name, column in series_cols.items()
    )
    return df.select("region", "ts", F.inline(F.array(*series_structs))).dropna(
        subset="value"
    )


def build_series_overlay(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each region's actual, lagged and predicted PM2.5 as long-format chart series."""
    overlay_df = with_prediction(points_with_previous(readings), forecasts)
    return to_chart_series(
        overlay_df, actual="pm2_5", lagged="previous", predicted="pm2_5_pred"
    )


def downsample_min_max(readings: DataFrame, num_slots: int = CHART_SLOTS) -> DataFrame:
    """Downsample PM2.5 into equal-width time slots, keeping min and max to preserve spikes."""
    pm25_df = pm25_values(readings)
    micros = F.unix_micros("ts")
    min_micros, max_micros = (
        bound or 0 for bound in pm25_df.agg(F.min(micros), F.max(micros)).first()
    )
    span = max_micros - min_micros + 1
    # Integer arithmetic keeps slot boundaries exact; a span of centuries overflows 64 bits.
    integer_type = "bigint" if span * num_slots < 2**63 else "decimal(20, 0)"
    slot = F.call_function(
        "div", (micros - min_micros).cast(integer_type) * num_slots, F.lit(span)
    )
    return pm25_df.groupBy(slot.cast("int").alias("slot")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("value_count"),
        F.count_if(is_spike(F.col("pm2_5"))).alias("spike_count"),
        F.min("pm2_5").alias("min_pm2_5"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.max("pm2_5").alias("max_pm2_5"),
    )
