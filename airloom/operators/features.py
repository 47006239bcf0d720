"""Feature engineering: cleaned measures with z-scores, date parts, lag and rate of change."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import utc_date, utc_hour
from airloom.functions.measures import finite_measure_columns, rate_of_change
from airloom.operators import cleaning
from airloom.operators.series import pm25_rows
from airloom.operators.slicing import with_window_columns
from airloom.schemas import MEASURE_COLUMNS, READING_KEY_COLUMNS


def lag_columns(previous: Column) -> dict[str, Column]:
    """Build ``pm2_5_lag1`` and ``pm2_5_rate_change``, each defaulting to 0 when undefined."""
    return {
        "pm2_5_lag1": F.coalesce(previous, F.lit(0.0)),
        "pm2_5_rate_change": rate_of_change(F.col("pm2_5"), previous),
    }


def lag_and_rate(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add lagged PM2.5 and the rate of change to each reading, without cleaning.

    If ``by`` is empty, rows are ordered globally by timestamp, region and value.
    """
    sort_cols = [name for name in (*READING_KEY_COLUMNS, "pm2_5") if name not in by]
    lagged_df = with_window_columns(
        pm25_rows(readings),
        by,
        sort_cols,
        lambda window: {"previous": F.lag("pm2_5").over(window)},
        before=1,
    )
    return lagged_df.withColumns(lag_columns(F.col("previous"))).drop("previous")


class EngineeredFeatures(NamedTuple):
    """Feature rows, plus the cleaned readings so callers that need no lag can skip the shuffle."""

    features: DataFrame
    cleaned: DataFrame


def engineer_features(
    readings: DataFrame,
    treatment: cleaning.Treatment = cleaning.Spread.replace,
    lag_by: Sequence[str] = (),
) -> EngineeredFeatures:
    """Build one feature row (``schemas.FEATURES_SCHEMA``) per reading.

    The lag uses a global ordering across regions unless ``lag_by`` is ``["region"]``. Only the five
    source columns are shuffled; derived columns are computed afterwards.
    """
    df = readings.select(*READING_KEY_COLUMNS, *MEASURE_COLUMNS).withColumns(
        finite_measure_columns()
    )
    spreads = cleaning.compute_outlier_spreads(df)
    cleaned_cols = cleaning.apply_treatment(spreads, treatment)
    cleaned_df = df.withColumns(cleaned_cols)
    zscore_cols = cleaning.zscore_columns(cleaning.compute_zscore_spreads(cleaned_df))
    lagged_df = with_window_columns(
        df,
        lag_by,
        [name for name in df.columns if name not in lag_by],
        lambda window: {"previous": F.lag(cleaned_cols["pm2_5"]).over(window)},
        before=1,
        row_count=spreads.row_count,
    )
    calendar_cols = {"date": utc_date("ts"), "hour": utc_hour("ts")}
    derived_cols = {**zscore_cols, **calendar_cols, **lag_columns(F.col("previous"))}
    features_df = (
        lagged_df.withColumns(cleaned_cols).withColumns(derived_cols).drop("previous")
    )
    return EngineeredFeatures(features_df, cleaned_df)
