"""Tests for forecasting models, using holdout accuracy and naive reference implementations."""

import math
import random
import shutil
from collections import defaultdict
from pathlib import Path
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from airloom import schemas
from airloom.forecasting import forest, leakage, linear, next_hour, tuning
from airloom.forecasting.day_ahead import forecast_hours
from airloom.forecasting.forest import ForestSize, InvalidTrainingDataError
from airloom.forecasting.splits import split_by_key
from airloom.functions.statistics import rmse
from airloom.jobs import (
    day_ahead_forecast,
    forecast_training,
    live_forecast,
    model_scoring,
    next_hour_training,
)
from airloom.operators.features import engineer_features
from airloom.plans import models
from airloom.plans.cleaning import store_features
from airloom.sources.feed import stream_lines
from airloom.sources.forecasts import read_forecasts
from airloom.sources.tables import load, read_features, table_path
from airloom.streaming.scoring import DriftRule, ModelRefresh
from tests import odd_tables
from tests.comparison import assert_rows_equal, at, to_records, to_tuples
from tests.folders import read_csv_records, deliver, delete_last_commit

SMALL_FOREST = ForestSize(10, 6)
HOUR = at(1) - at(0)


def generate_readings(
    region: str | None, hours: range, level: float = 40.0
) -> list[tuple]:
    """Generate readings with daily seasonality and autoregressive noise."""
    rng = random.Random(str(region))
    noise = 0.0
    rows = []
    for hour in hours:
        noise = 0.8 * noise + rng.gauss(0, 3)
        pm2_5 = level + 20 * math.sin(hour * math.pi / 12) + noise
        rows.append((at(hour), region, pm2_5, rng.uniform(0, 20), rng.uniform(30, 90)))
    return rows


HISTORY = [
    row
    for region in ("Alder", "Birch", None)
    for row in generate_readings(region, range(400))
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("air"), readings=HISTORY)


@pytest.fixture(scope="module")
def feature_path(spark, tables) -> str:
    return store_features(spark, tables)


@pytest.fixture(scope="module")
def features(spark, feature_path):
    return read_features(spark, feature_path, "parquet")


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory) -> Path:
    """Run the next-hour training job and return its output directory."""
    output = tmp_path_factory.mktemp("next-hour")
    next_hour_training.run(spark, table_path(tables, "readings"), str(output))
    return output


def make_local_predictor(model: PipelineModel):
    """Return a function that averages subforest predictions for one example without a Spark job."""
    edges = forest.get_bucketizer(model).getSplitsArray()
    subforests = forest.get_subforests(model)

    def predict(*values: float) -> float:
        bins = [
            np.searchsorted(splits, value, "right") - 1
            for splits, value in zip(edges, values)
        ]
        return fmean(subforest.predict(Vectors.dense(bins)) for subforest in subforests)

    return predict


def reference_examples(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    """Return the expected examples per region: three hourly means and the next hour's PM2.5."""
    hourly_values = defaultdict(lambda: ([], [], []))
    for ts, region, *measures in rows:
        hour = ts.replace(minute=0, second=0, microsecond=0)
        for values, value in zip(hourly_values[region, hour], measures):
            if value is not None and math.isfinite(value):
                values.append(value)
    points = {
        key: tuple(map(fmean, values))
        for key, values in hourly_values.items()
        if all(values)
    }
    examples = defaultdict(list)
    for (region, hour), means in points.items():
        if next_means := points.get((region, hour + HOUR)):
            examples[region].append((*means, next_means[0]))
    return examples


def test_examples_pair_consecutive_complete_hours(frame):
    examples = next_hour.examples(frame(odd_tables.READINGS))
    expected = reference_examples(odd_tables.READINGS)
    assert_rows_equal(
        examples.select("region", *schemas.MEASURE_COLUMNS, next_hour.LABEL),
        [(region, *example) for region in expected for example in expected[region]],
    )


def test_linear_models_match_numpy_least_squares(frame):
    collinear = [
        (ts, "Twin", x, y, 2 * y)
        for ts, _, x, y, _ in generate_readings("Twin", range(50))
    ]
    constant_label = generate_readings("Frozen", range(50))
    constant_label[1:] = [
        (ts, region, 0.1, *weather) for ts, region, _, *weather in constant_label[1:]
    ]
    rows = odd_tables.READINGS + HISTORY + collinear + constant_label
    expected = []
    for region, examples in reference_examples(rows).items():
        if len(examples) >= linear.MIN_EXAMPLES:
            matrix = np.array([(1, *example) for example in examples])
            weights, sse, rank, _ = np.linalg.lstsq(matrix[:, :4], matrix[:, 4])
            fit = (
                [*weights, math.sqrt(sse[0] / len(matrix))] if rank == 4 else [None] * 5
            )
            expected.append((region, len(examples), *fit))
    assert {row[0] for row in expected if row[-1] is None} == {"Twin", "Climb"}
    assert_rows_equal(
        linear.fit_region_linear_models(frame(rows)), expected, tolerance=1e-7
    )


def test_subforest_ensemble_matches_mllib_accuracy(features):
    split_df = split_by_key(features)
    train_df = split_df.filter("NOT is_test")
    test_df = split_df.filter("is_test")
    model = forest.fit_forest(train_df, size=ForestSize(20, 8))
    assembler = VectorAssembler(
        inputCols=list(forest.ROW_FEATURES), outputCol="features"
    )
    rmse_expr = rmse(F.col("pm2_5"), F.col("prediction"))

    def baseline_rmse(seed: int) -> float:
        regressor = RandomForestRegressor(
            labelCol="pm2_5", numTrees=20, maxDepth=8, seed=seed
        )
        baseline = regressor.fit(assembler.transform(train_df))
        return (
            baseline.transform(assembler.transform(test_df)).agg(rmse_expr).first()[0]
        )

    assert forest.predict(model, test_df).agg(rmse_expr).first()[0] < max(
        map(baseline_rmse, range(4))
    )

    assert (
        sum(subforest.getNumTrees for subforest in forest.get_subforests(model)) == 20
    )
    assert (
        " in {" not in forest.get_subforests(model)[0].toDebugString
    ), "bins must split by order"
    names, importances, ranks = zip(
        *to_tuples(forest.feature_importance(features.sparkSession, model))
    )
    assert names[0] == "pm2_5_lag1" and ranks == (1, 2, 3, 4, 5)
    assert sum(importances) == pytest.approx(1) and list(importances) == sorted(
        importances, reverse=True
    )


@pytest.mark.parametrize("num_trees", [50, 13])
def test_every_tree_learns_pattern_from_duplicate_rows(spark, num_trees):
    df = spark.range(48_000).selectExpr(
        "id % 24 AS hour", "if(hour = 7, 140D, 20D) AS pm2_5"
    )
    model = forest.fit_forest(df, ["hour"], size=ForestSize(num_trees))
    predicted = forest.predict(model, df.distinct()).select("hour", "prediction")
    assert_rows_equal(
        predicted, [(hour, 140 if hour == 7 else 20) for hour in range(24)]
    )
    subforests = forest.get_subforests(model)
    assert sum(subforest.getNumTrees for subforest in subforests) == num_trees
    assert {subforest.getFeatureSubsetStrategy() for subforest in subforests} == {
        "onethird"
    }


def test_partition_count_scales_with_row_count():
    assert [forest.get_num_partitions(10**power) for power in (3, 6, 9, 12)] == [
        1,
        7,
        500,
        500_000,
    ]


def test_duplicate_examples_are_weighted_by_frequency(spark):
    copies = "explode(sequence(1, if(id % 2 = 0, 99, 1))) AS copy"
    df = spark.range(200).selectExpr(
        "id % 20 AS x", "id div 20 AS y", "id % 2D AS label", copies
    )
    root_only_model = forest.fit_forest(df, ["x", "y"], "label", ForestSize(10, 0))
    assert forest.predict(root_only_model, df).first().prediction == pytest.approx(
        0.01, abs=0.005
    )


def test_constant_label_gives_exact_predictions_and_zero_importances(spark, features):
    constant_df = features.withColumn("pm2_5", F.lit(0.1))
    model = forest.fit_forest(constant_df, size=SMALL_FOREST)
    assert to_tuples(
        forest.predict(model, constant_df).select("prediction").distinct()
    ) == [(0.1,)]
    assert {
        importance
        for _, importance, _ in to_tuples(forest.feature_importance(spark, model))
    } == {0}


def test_training_rejects_all_null_measure(frame):
    null_humidity_df = engineer_features(
        frame((*row[:4], None) for row in HISTORY[:30])
    ).features
    with pytest.raises(InvalidTrainingDataError, match="humidity"):
        forest.fit_forest(null_humidity_df)


def test_cross_validation_scores_held_out_rows(spark):
    noise_df = spark.range(3000).selectExpr(
        "rand(1) AS x", "rand(200) AS y", "randn(300) AS label"
    )
    errors = tuning.cross_validate(
        noise_df, ["x", "y"], "label", tuning.TuningGrid([3, 12], [0, 10], 2)
    )
    assert errors[3, 0] == pytest.approx(1, abs=0.05)
    assert errors[12, 0] < errors[12, 10] < errors[3, 10]


def test_grid_report_flags_only_best_size(spark):
    errors = {ForestSize(10, 5): 2.0, ForestSize(20, 5): 1.0, ForestSize(50, 5): 1.0}
    expected = [(10, 5, 2, False), (20, 5, 1, True), (50, 5, 1, False)]
    assert_rows_equal(tuning.build_grid_report(spark, errors), expected)


def test_cross_validation_rejects_single_row(features):
    with pytest.raises(InvalidTrainingDataError, match="too few"):
        tuning.cross_validate(features.limit(1))


def test_best_size_breaks_ties_by_fewest_trees_then_lowest_depth():
    sizes = [ForestSize(*size) for size in ((10, 5), (20, 5), (10, 15), (10, 10))]
    assert tuning.select_best_size(dict(zip(sizes, (2.0, 1.0, 1.0, 1.0)))) == (10, 10)


def test_saved_model_reproduces_training_job_predictions(spark, feature_path, tmp_path):
    grid = tuning.TuningGrid([5, 10], [1, 6], folds=2)
    output = str(tmp_path)
    rows = to_records(
        forecast_training.run(spark, feature_path, output, "parquet", grid=grid)
    )
    test_rows = [row for row in rows if row["is_test"]]
    assert len(rows) == len(HISTORY) and abs(len(test_rows) / len(rows) - 0.2) < 0.05
    assert all((row["prediction"] is not None) == row["is_test"] for row in rows)

    actual, predicted = np.array(
        [(row["pm2_5"], row["prediction"]) for row in test_rows]
    ).T
    mse = np.mean((actual - predicted) ** 2)
    metrics = {"RMSE": math.sqrt(mse), "R2": 1 - mse / actual.var()}
    saved_metrics = {
        row["metric"]: float(row["value"])
        for row in read_csv_records(tmp_path / "metrics")
    }
    assert (
        saved_metrics
        == {"RMSE": rows[0]["rmse"], "R2": rows[0]["r2"]}
        == pytest.approx(metrics)
    )
    assert metrics["R2"] > 0.8 and rows[0]["max_depth"] == 6

    scored_df = model_scoring.run(
        spark, feature_path, f"{output}/model", f"{output}/all", "parquet"
    )
    rescored = {
        (ts, region): prediction for ts, region, _, prediction in to_tuples(scored_df)
    }
    assert all(
        rescored[row["ts"], row["region"]] == row["prediction"] for row in test_rows
    )
    with pytest.raises(FileExistsError):
        forecast_training.run(spark, feature_path, output, "parquet", grid=grid)


def test_large_holdout_output_is_compressed_and_readable(spark, feature_path, tmp_path):
    result_df = forecast_training.run(
        spark,
        feature_path,
        str(tmp_path),
        "parquet",
        max_plain_rows=9,
        grid=tuning.TuningGrid([5], [2]),
    )
    assert {path.suffix for path in (tmp_path / "predictions").glob("part-*")} == {
        ".gz"
    }
    forecasts = read_forecasts(spark, str(tmp_path / "predictions")).drop("run_id")
    assert_rows_equal(
        forecasts,
        to_tuples(result_df.filter("is_test").select(*forecasts.columns)),
        tolerance=0,
    )
    assert result_df.count() == len(HISTORY)


def test_dashboard_accepts_training_and_scoring_predictions(spark, tables):
    rows = to_records(models.prediction_handoff_job(spark, tables))
    training, scoring = (
        {
            (row["ts"], row["region"]): row["pm2_5_pred"]
            for row in rows
            if row["source"] == source
        }
        for source in ("training", "scoring")
    )
    assert len(rows) == 2 * len(HISTORY) and None not in scoring.values()
    held_out = {key: value for key, value in training.items() if value is not None}
    assert abs(len(held_out) / len(HISTORY) - 0.2) < 0.05
    assert held_out.items() <= scoring.items()


def test_rate_of_change_feature_leaks_label(features):
    errors = dict(
        to_tuples(
            leakage.compare_feature_sets(features, SMALL_FOREST).select(
                "predictor", "rmse"
            )
        )
    )
    expected_order = [
        "lag_and_rate",
        "forest_with_rate",
        "forest_without_rate",
        "lag_alone",
    ]
    assert sorted(errors, key=errors.get) == expected_order


def test_next_hour_forecasts_cover_holdout_and_beat_persistence_baseline(
    spark, trained
):
    forecasts = to_records(spark.read.parquet(str(trained / "forecasts")))
    assert sorted(row["target_ts"] for row in forecasts) == sorted(
        [*map(at, range(320, 400))] * 3
    )
    model_mae, persistence_mae = (
        fmean(abs(row[column] - row["pm2_5"]) for row in forecasts)
        for column in ("prediction", "last_pm2_5")
    )
    assert model_mae < persistence_mae
    assert [row["metric"] for row in read_csv_records(trained / "metrics")] == [
        "RMSE",
        "R2",
    ]


def test_day_ahead_forecast_matches_recursive_hourly_predictions(
    spark, trained, tables
):
    model = forest.load_model(str(trained / "model"))
    predict = make_local_predictor(model)
    expected = []
    for ts, region, pm2_5, *weather in (row for row in HISTORY if row[0] == at(399)):
        for horizon in range(1, 25):
            pm2_5 = predict(pm2_5, *weather, (ts.hour + horizon - 1) % 24)
            category = "Good" if pm2_5 <= 50 else "Moderate"
            expected.append((region, horizon, ts + horizon * HOUR, pm2_5, category))
    points = next_hour.aggregate_hourly_points(load(spark, tables, "readings"))
    assert_rows_equal(forecast_hours(model, points), expected)


def test_day_ahead_forecast_trains_on_single_example(spark, tmp_path):
    rows = [(at(0), None, 9.0, 1.0, 1.0), (at(1), None, 120.0, 1.0, 1.0)]
    readings_path = table_path(
        odd_tables.write_tables(tmp_path, readings=rows), "readings"
    )
    assert_rows_equal(
        day_ahead_forecast.run(spark, readings_path, str(tmp_path / "out"), hours=2),
        [(None, 1, at(2), 120, "Unhealthy"), (None, 2, at(3), 120, "Unhealthy")],
    )


def test_backtest_trains_only_on_earlier_weeks(spark, tables):
    weeks = to_tuples(
        next_hour.run_weekly_backtest(
            load(spark, tables, "readings"), size=SMALL_FOREST
        )
    )
    assert [week[:3] for week in weeks] == [(1, 693, 504), (2, 189, 504), (3, 0, 189)]
    assert all(mae_forest < mae_mean for *_, mae_forest, _, mae_mean in weeks[:2])
    assert weeks[2][3:] == (None, None, None)


def test_empty_input_produces_no_forecasts(spark, empty_dir):
    assert models.forest_next_hour_forecast(spark, empty_dir).isEmpty()
    assert models.day_ahead_forecast(spark, empty_dir).isEmpty()
    empty_weeks = [(week, 0, 0, None, None, None) for week in (1, 2, 3)]
    assert_rows_equal(models.forest_weekly_backtest(spark, empty_dir), empty_weeks)


def deliver_readings(input_dir: Path, rows: list[tuple]) -> None:
    input_dir.mkdir(exist_ok=True)
    lines = (
        f"{ts},{region},{metric},{value}"
        for ts, region, *measures in rows
        for metric, value in zip(schemas.METRIC_TO_COLUMN, measures)
    )
    deliver(input_dir, *lines)


def test_live_forecasts_match_saved_model_predictions(spark, trained, tmp_path):
    input_dir = tmp_path / "inbox"
    model_path = str(trained / "model")
    rows = generate_readings("Cedar", range(400, 408))
    incomplete_row = (at(401), "Dry", 30.0, 5.0, None)
    deliver_readings(input_dir, [*rows, incomplete_row])
    predict = make_local_predictor(forest.load_model(model_path))
    assert_rows_equal(
        live_forecast.run(spark, str(input_dir), str(tmp_path / "out"), model_path),
        [(*row, row[0] + HOUR, predict(*row[2:], row[0].hour)) for row in rows[:-1]],
    )


def test_resumed_stream_uses_original_model_after_overwrite(
    spark, frame, trained, tmp_path
):
    input_dir = tmp_path / "inbox"
    model_path = str(shutil.copytree(trained / "model", tmp_path / "model"))
    predict = make_local_predictor(forest.load_model(model_path))
    rows = generate_readings("Cedar", range(400, 406))
    deliver_readings(input_dir, rows[:3])
    live_forecast.run(spark, str(input_dir), str(tmp_path / "out"), model_path)

    high_pollution_df = next_hour.examples(
        frame(generate_readings("Cedar", range(30), level=900))
    )
    forest.save_model(next_hour.fit(high_pollution_df, ForestSize(1, 1)), model_path)
    deliver_readings(input_dir, rows[3:])
    assert_rows_equal(
        live_forecast.run(
            spark, str(input_dir), str(tmp_path / "out"), model_path
        ).select("prediction"),
        [[predict(*row[2:], row[0].hour)] for row in rows[:-1]],
    )


def test_drift_retraining_improves_model_and_survives_restart(spark, tables, tmp_path):
    input_dir = tmp_path / "inbox"
    output = tmp_path / "out"

    def run_stream() -> tuple[list[dict], list[tuple]]:
        rule = DriftRule(tolerance=8.0)
        refresh = ModelRefresh(
            load(spark, tables, "readings"), str(output), rule, SMALL_FOREST
        )
        checks = (
            refresh.stream(stream_lines(spark, str(input_dir)))
            .run()
            .orderBy("batch_id")
        )
        forecasts = (
            refresh.forecasts.read_all().orderBy("ts").select("ts", "model_version")
        )
        return to_records(checks), to_tuples(forecasts)

    for hours, level in (
        (range(400, 450), 40),
        (range(450, 800), 300),
        (range(800, 850), 300),
    ):
        deliver_readings(input_dir, generate_readings("Cedar", hours, level))
        checks, forecasts = run_stream()
    baseline, drifted, after_retraining = checks
    assert [check["retrained"] for check in checks] == [False, True, False]
    assert (
        baseline["mae_model"] < drifted["mae_model"] / 5 > after_retraining["mae_model"]
    )
    assert sum(check["example_count"] for check in checks) == len(range(400, 847))
    assert forecasts == [(at(hour), int(hour >= 799)) for hour in range(400, 849)]

    delete_last_commit(output / "checkpoint")
    assert run_stream() == (checks, forecasts)


def test_day_ahead_forecast_uses_batch_scoring(spark, trained, tables, monkeypatch):
    points = next_hour.aggregate_hourly_points(load(spark, tables, "readings"))
    expected = to_tuples(
        forecast_hours(PipelineModel.load(str(trained / "model")), points)
    )
    model = forest.load_model(str(trained / "model"))
    monkeypatch.setattr(PipelineModel, "transform", Mock(side_effect=AssertionError))
    assert_rows_equal(forecast_hours(model, points), expected, tolerance=0)
