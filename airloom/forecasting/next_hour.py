"""Forecast the next hour's PM2.5 using only data available in the current hour."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airloom.forecasting.forest import ForestSize, fit_forest, predict
from airloom.forecasting.splits import SEED
from airloom.functions import statistics
from airloom.functions.clock import HOUR_MICROS, add_hours, hour_start, utc_hour
from airloom.functions.measures import finite_measure_columns
from airloom.schemas import MEASURE_COLUMNS
from airloom.session import run_concurrently
from airloom.sources.tables import create_small_dataframe
from airloom.storage import materialize

FEATURES = (*MEASURE_COLUMNS, "hour")
LABEL = "next_pm2_5"

FEW_READINGS = 1_000_000
SKEWED_SPAN_THRESHOLD = 2_000_000
_HOURS_PER_SPAN = 48
_READINGS_PER_TASK = 250_000
_SKEW_SAMPLE_FRACTION = 0.001
_WEEK_MICROS = 168 * HOUR_MICROS
_BACKTEST_SCHEMA = (
    "week_no int, train_count bigint, test_count bigint, "
    "mae_forest double, mae_last double, mae_mean double"
)


def aggregate_hourly_points(
    readings: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Average the measures by region and hour, dropping hours that lack any of the three.

    ``extra_aggs`` adds aggregate expressions, and ``by`` adds grouping keys.
    """
    return (
        readings.withColumns(finite_measure_columns())
        .groupBy(*by, "region", hour_start("ts").alias("hour_start"))
        .agg(
            *(
                statistics.mean(F.col(measure)).alias(measure)
                for measure in MEASURE_COLUMNS
            ),
            *extra_aggs,
        )
        .dropna(subset=MEASURE_COLUMNS)
        .withColumn("hour", utc_hour("hour_start"))
    )


def _span(ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(ts) / (_HOURS_PER_SPAN * 3600))


def _has_skewed_span(readings: DataFrame) -> bool:
    """Estimate whether any (region, span) key is large enough to need pre-shuffle aggregation."""
    sample_df = readings.select("region", "ts").sample(_SKEW_SAMPLE_FRACTION, SEED)
    counts_df = sample_df.groupBy("region", _span("ts")).count()
    return not counts_df.filter(
        F.col("count") > SKEWED_SPAN_THRESHOLD * _SKEW_SAMPLE_FRACTION
    ).isEmpty()


def _partition_by_span(readings: DataFrame, count: int) -> DataFrame:
    """Repartition readings by region and time span, with a one-hour overlap into the next span.

    ``_hash`` combines both keys. Using it as the first sort key avoids most string comparisons.
    """
    current_span = _span("ts")
    prev_hour_span = _span(add_hours("ts", -1))
    spans = F.when(
        current_span != prev_hour_span, F.array(prev_hour_span, current_span)
    ).otherwise(F.array(current_span))
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    return (
        readings.withColumn("_span", F.explode(spans))
        .withColumn("_hash", F.xxhash64("region", "_span"))
        .repartition(
            parallelism * math.ceil(count / _READINGS_PER_TASK / parallelism), "_hash"
        )
    )


def _aggregate_and_label(
    readings: DataFrame, extra_aggs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    window = Window.partitionBy(*by, "region").orderBy("hour_start")
    target_ts = add_hours("hour_start", 1)
    label = F.when(
        F.lead("hour_start").over(window) == target_ts, F.lead("pm2_5").over(window)
    )
    return aggregate_hourly_points(readings, *extra_aggs, by=by).withColumns(
        {"target_ts": target_ts, LABEL: label}
    )


def build_labelled_points(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build hourly points labelled with the next hour's PM2.5 (at ``target_ts``), if available.

    For large, unskewed inputs, aggregation and labelling share a single shuffle.
    """
    count = readings.count()
    if count <= FEW_READINGS or _has_skewed_span(readings):
        return _aggregate_and_label(readings, extra_aggs)
    points_df = _aggregate_and_label(
        _partition_by_span(readings, count), extra_aggs, ("_hash", "_span")
    )
    return points_df.filter(F.col("_span").eqNullSafe(_span("hour_start"))).drop(
        "_hash", "_span"
    )


def examples(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the hourly points with a non-null label."""
    return build_labelled_points(readings, *extra_aggs).dropna(subset=LABEL)


def materialize_examples(readings: DataFrame) -> DataFrame:
    """Materialize the examples for reuse across training and evaluation passes."""
    return materialize(examples(readings), "examples")


def split_chronologically(examples_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training (first 80% of the time range) and test sets."""
    target_micros = F.unix_micros("target_ts")
    start, end = (
        bound or 0
        for bound in examples_df.agg(F.min(target_micros), F.max(target_micros)).first()
    )
    is_train = F.col("target_ts") <= F.timestamp_micros(
        F.lit(start + (end - start) * 4 // 5)
    )
    return examples_df.filter(is_train), examples_df.filter(~is_train)


def fit(examples_df: DataFrame, size: ForestSize = ForestSize()) -> PipelineModel:
    """Fit a forest that predicts next-hour PM2.5 from the measures and the hour of day."""
    return fit_forest(examples_df, FEATURES, LABEL, size)


def forecast_readings(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add ``target_ts`` and ``prediction`` to each complete reading, in batch or streaming mode."""
    features_df = readings.dropna(subset=MEASURE_COLUMNS).withColumns(
        {"hour": utc_hour("ts"), "target_ts": add_hours("ts", 1)}
    )
    return predict(model, features_df).drop("hour")


def run_weekly_backtest(
    readings: DataFrame, num_weeks: int = 3, size: ForestSize = ForestSize()
) -> DataFrame:
    """Backtest each of the last ``num_weeks`` weeks, training on all earlier data.

    Week 1 is the most recent. The forest's mean absolute error is reported alongside two
    baselines: persistence (the current value) and the training mean.
    """
    spark = readings.sparkSession
    examples_df = materialize_examples(readings)
    micros = F.unix_micros("hour_start")
    label = F.col(LABEL)
    latest_micros = examples_df.agg(F.max(micros)).first()[0] or 0
    week = F.floor((latest_micros - micros) / _WEEK_MICROS) + 1

    def backtest_week(week_no: int) -> tuple:
        is_train = week > week_no
        is_test = week == week_no
        train_count, test_count, train_mean = examples_df.agg(
            F.count_if(is_train), F.count_if(is_test), F.avg(F.when(is_train, label))
        ).first()
        errors = (None, None, None)
        if train_count and test_count:
            scored_df = predict(
                fit(examples_df.filter(is_train), size), examples_df.filter(is_test)
            )
            predictions = (F.col("prediction"), F.col("pm2_5"), F.lit(train_mean))
            errors = scored_df.agg(
                *(statistics.mae(label, prediction) for prediction in predictions)
            ).first()
        return week_no, train_count, test_count, *errors

    tasks = (partial(backtest_week, week_no) for week_no in range(1, num_weeks + 1))
    return create_small_dataframe(
        spark, run_concurrently(spark, tasks, at_once=2), _BACKTEST_SCHEMA
    )
