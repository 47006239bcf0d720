"""Tests for batch scoring, checked against MLlib predictions."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressionModel

from airloom.forecasting import forest
from airloom.forecasting.forest import ForestSize
from tests.comparison import to_tuples

INPUTS = ["a", "b", "hour"]


@pytest.fixture(scope="module")
def examples(spark):
    feature_exprs = ("rand(1) AS a", "randn(200) AS b", "int(id % 24) AS hour")
    df = spark.range(0, 4_000, 1, 2).selectExpr("id", *feature_exprs)
    return df.selectExpr("*", "(a - b * hour) / 1e4 AS label")


@pytest.mark.parametrize("few_examples", [0, forest.FEW_EXAMPLES])
def test_batch_predictions_match_mllib_exactly(
    examples, few_examples, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "FEW_EXAMPLES", few_examples)
    fitted = forest.fit_forest(examples, INPUTS, "label", ForestSize(13, 8))
    path = tmp_path / "m"
    forest.save_model(fitted, str(path))
    mllib_df = PipelineModel.load(str(path)).transform(examples)
    expected = dict(to_tuples(mllib_df.select("id", "prediction")))

    monkeypatch.setattr(
        RandomForestRegressionModel, "transform", Mock(side_effect=AssertionError)
    )
    for model in (fitted, forest.load_model(str(path))):
        assert (
            dict(to_tuples(forest.predict(model, examples).select("id", "prediction")))
            == expected
        )
    with pytest.raises(PythonException, match="missing in b"):
        forest.predict(
            fitted, examples.selectExpr("a", "double(NULL) AS b", "hour")
        ).collect()


def test_non_forest_pipeline_falls_back_to_transform(spark, tmp_path):
    transformer = SQLTransformer(
        statement="SELECT *, 2D * id AS prediction FROM __THIS__"
    )
    forest.save_model(PipelineModel([transformer]), str(tmp_path / "model"))
    model = forest.load_model(str(tmp_path / "model"))
    assert to_tuples(forest.predict(model, spark.range(3, 4))) == [(3, 6)]


def test_distributed_forest_scores_and_saves_without_loading_mllib_trees(
    examples, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "FEW_EXAMPLES", 0)
    monkeypatch.setattr(
        RandomForestRegressionModel, "load", Mock(side_effect=AssertionError)
    )
    path = str(tmp_path / "model")
    for num_trees in (23, 12):
        model = forest.fit_forest(examples, INPUTS, "label", ForestSize(num_trees, 2))
        forest.save_model(model, path)
    with pytest.raises(FileExistsError):
        forest.save_model(model, path, overwrite=False)

    monkeypatch.undo()
    saved = PipelineModel.load(path)
    assert [subforest.getNumTrees for subforest in forest.get_subforests(saved)] == [
        10,
        2,
    ]
    assert len(list((tmp_path / "model" / "stages").iterdir())) == len(saved.stages)
    actual, expected = (
        sorted(to_tuples(forest.predict(pipeline, examples)))
        for pipeline in (model, saved)
    )
    assert actual == expected
