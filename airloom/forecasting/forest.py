"""Random forests trained on the full dataset, with a separate bootstrap sample for each tree.

MLlib's trees use only a feature's bin (one of 32), never its raw value. The bins are fitted here,
on all rows rather than on a sample, and stored as the first stage of the model.

A forest averages *subforests*, MLlib models of ten trees each. MLlib trains them directly on up to
``FEW_EXAMPLES`` rows. At each level it routes every example through every tree and shuffles every
node's histogram from every task, so larger datasets are trained with ``growth`` instead.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.forecasting import growth, voting
from airloom.forecasting.histograms import NUM_BINS
from airloom.forecasting.saved_trees import Subforest, PipelineStagesWriter
from airloom.forecasting.splits import SEED
from airloom.functions.measures import EPSILON
from airloom.session import run_concurrently, session_settings
from airloom.sources.tables import create_small_dataframe
from airloom.storage import cached

# Inputs of the forest trained on feature rows. Lag and rate together determine the label (target
# leakage), so that model only describes the present; the second set omits the rate to avoid this.
ROW_FEATURES = ("pm2_5_lag1", "temperature", "pm2_5_rate_change", "humidity", "hour")
LEAK_FREE_FEATURES = ("pm2_5_lag1", "temperature", "humidity", "hour")

TREES_PER_SUBFOREST = 10
FEW_EXAMPLES = 100_000
_ROWS_PER_TASK = (25_000, 2_000_000)
_HEAP_BYTES_PER_NODE = 2_500
# Unless the byte limit is at its maximum, Spark recomputes the Arrow batch size after every row.
# Training rows are narrow, so the row limit is enough to bound each batch.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


class ForestSize(NamedTuple):
    num_trees: int = 50
    max_depth: int = 10


class InvalidTrainingDataError(ValueError):
    """Raised when the training data is empty or has nulls in a feature or the label."""


class Forest(PipelineModel):
    """A pipeline that bins and assembles features, then averages the subforests' predictions."""

    @cached_property
    def bins(self) -> Bucketizer:
        return self.stages[0]

    @cached_property
    def average(self) -> SQLTransformer:
        return self.stages[-1]

    @cached_property
    def depth(self) -> int:
        return max(subforest.getMaxDepth() for subforest in get_subforests(self))

    @cached_property
    def trees(self) -> voting.Subforests:
        subforests = get_subforests(self)
        return {
            subforest.getPredictionCol(): [*map(voting.as_arrays, subforest.trees)]
            for subforest in subforests
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add the same bin, subforest and ``prediction`` columns as ``transform``, in batches."""
        votes = voting.votes(self.trees, self.depth, self.bins.getOutputCols())
        scored_df = self.bins.transform(df).withColumn("_votes", votes)
        return self.average.transform(scored_df.select("*", "_votes.*").drop("_votes"))


@dataclass(frozen=True)
class TrainingSet:
    """Cached, binned examples with ``label`` and ``fold``, and their preprocessing stages."""

    rows: DataFrame
    count: int
    label_range: tuple[float, float]
    bins: Bucketizer
    assembler: VectorAssembler

    @property
    def is_spread(self) -> bool:
        """Whether rows are ``growth.pack_into_blocks`` blocks, not MLlib ``features`` vectors."""
        return "features" not in self.rows.columns

    def groves_at_once(self, max_depth: int) -> int:
        """Return how many subforests can train concurrently, as their nodes share one JVM heap."""
        spark = self.rows.sparkSession
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        nodes_per_subforest = TREES_PER_SUBFOREST * 2 * min(2**max_depth, self.count)
        max_subforests = heap_bytes // (nodes_per_subforest * _HEAP_BYTES_PER_NODE)
        return max(1, min(max_subforests, spark.sparkContext.defaultParallelism))


def _compute_bin_edges(quantiles: Sequence[float]) -> list[float]:
    """Return bin edges at the quantiles. A value spanning several quantiles gets its own bin."""
    value_counts = Counter(quantiles)
    upper_edges = (
        math.nextafter(value, math.inf)
        for value, count in value_counts.items()
        if count > 1
    )
    return sorted({-math.inf, *value_counts, *upper_edges, math.inf})


def _fit_bins(
    examples: DataFrame, features: Sequence[str], label: str
) -> tuple[Bucketizer, int, tuple[float, float]]:
    """Validate the examples and return the bucketizer, row count and label range in one pass."""
    percentiles = [i / NUM_BINS for i in range(1, NUM_BINS)]
    feature_cols = (F.col(name).cast("double") for name in features)
    num_rows, min_label, max_label, non_null_counts, quantiles = examples.agg(
        F.count("*"),
        F.min(label).cast("double"),
        F.max(label).cast("double"),
        F.struct(*(F.count(name).alias(name) for name in (label, *features))),
        F.array(*(F.percentile_approx(col, percentiles, 1000) for col in feature_cols)),
    ).first()
    if not num_rows:
        raise InvalidTrainingDataError("There are no examples to train on")
    if cols_with_nulls := [
        name for name, count in non_null_counts.asDict().items() if count < num_rows
    ]:
        raise InvalidTrainingDataError(
            f"Cannot train: values are missing in {', '.join(cols_with_nulls)}"
        )
    bucketizer = Bucketizer(
        splitsArray=[_compute_bin_edges(values) for values in quantiles],
        inputCols=list(features),
        outputCols=[f"{name}_bin" for name in features],
    )
    return bucketizer, num_rows, (min_label, max_label)


def get_num_partitions(num_rows: int) -> int:
    """Return the partition count for training. Each task shuffles a histogram per node it visits,
    so partition count and size both scale with the data, up to the maximum partition size.
    """
    min_rows, max_rows = _ROWS_PER_TASK
    return math.ceil(max(math.sqrt(num_rows / min_rows), num_rows / max_rows))


@contextmanager
def training_set(
    examples: DataFrame, features: Sequence[str], label: str, fold: str | None = None
) -> Iterator[TrainingSet]:
    """Bin the examples, repartition them evenly and cache them until the context exits."""
    bucketizer, num_rows, label_range = _fit_bins(examples, features, label)
    assembler = VectorAssembler(
        inputCols=bucketizer.getOutputCols(), outputCol="features"
    )
    input_df = examples.select(*features, label, *([fold] if fold else []))
    label_col = F.col(label).cast("double")
    fold_col = F.col(fold) if fold else F.lit(0)
    spark = examples.sparkSession
    num_partitions = get_num_partitions(num_rows)
    if num_rows > FEW_EXAMPLES:
        num_partitions = growth.task_count(
            num_rows, num_partitions, spark.sparkContext.defaultParallelism
        )
        cells_df = growth.partition_by_cell(
            bucketizer.transform(input_df),
            bucketizer.getOutputCols(),
            label_col,
            fold_col,
            num_partitions,
        )
        binned_df = growth.pack_into_blocks(cells_df)
    else:
        assembled_df = assembler.transform(
            bucketizer.transform(input_df.repartition(num_partitions))
        )
        labelled_df = assembled_df.select(
            "features", label_col.alias("label"), fold_col.alias("fold")
        )
        # Bucketizer marks bins as categorical. Clear the metadata so trees treat them as ordered.
        binned_df = labelled_df.withMetadata("features", {})
    missing_settings = {
        key: value
        for key, value in _BATCH_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, missing_settings), cached(binned_df) as cached_df:
        yield TrainingSet(cached_df, num_rows, label_range, bucketizer, assembler)


def get_subforest_sizes(*num_trees: int) -> list[int]:
    """Return subforest sizes such that each requested tree count is the sum of a prefix."""
    boundaries = sorted({*range(0, max(num_trees), TREES_PER_SUBFOREST), *num_trees})
    return [end - start for start, end in pairwise(boundaries)]


def _get_subforest_params(index: int, size: int, max_depth: int) -> dict[str, object]:
    return {
        "numTrees": size,
        "maxDepth": max_depth,
        "maxBins": NUM_BINS,
        "minInfoGain": EPSILON,
        "featureSubsetStrategy": "onethird",
        "predictionCol": f"grove_{index}",
    }


def fit_subforests(
    train_df: DataFrame, sizes: Sequence[int], max_depth: int, at_once: int
) -> list[RandomForestRegressionModel]:
    """Fit subforests on ``TrainingSet`` vectors. Each has its own ``grove_N`` prediction column."""
    regressors = (
        RandomForestRegressor(
            **_get_subforest_params(index, size, max_depth),
            cacheNodeIds=True,
            # MLlib adds the partition index to the seed, so space the subforest seeds far apart.
            seed=SEED + (index << 24),
        )
        for index, size in enumerate(sizes)
    )
    fit_fns = (partial(regressor.fit, train_df) for regressor in regressors)
    return run_concurrently(train_df.sparkSession, fit_fns, at_once)


class ArrayForest(Forest):
    """A forest trained by ``growth`` that is scored and saved directly from its tree arrays.

    MLlib holds several objects per node and serializes them all on every use, so the MLlib models
    are built lazily, on first access to ``stages``.
    """

    def __init__(self, data: TrainingSet, size: ForestSize, average: SQLTransformer):
        Model.__init__(self)
        self.bins = data.bins
        self._assembler = data.assembler
        self.average = average
        self._spark = data.rows.sparkSession
        self._at_once = data.groves_at_once(size.max_depth)
        self.depth = size.max_depth
        num_features = len(data.bins.getInputCols())
        (trees,) = growth.grow_forests(data.rows, num_features, *size).values()
        self._groves = [
            Subforest(
                self._spark,
                batch,
                num_features,
                _get_subforest_params(index, len(batch), self.depth),
            )
            for index, batch in enumerate(batched(trees, TREES_PER_SUBFOREST))
        ]
        self.trees = {
            subforest.settings["predictionCol"]: subforest.trees
            for subforest in self._groves
        }

    @cached_property
    def stages(self) -> list[Transformer]:
        load_fns = (subforest.as_model for subforest in self._groves)
        subforests = run_concurrently(self._spark, load_fns, self._at_once)
        return [self.bins, self._assembler, *subforests, self.average]

    def write(self) -> PipelineStagesWriter:
        return PipelineStagesWriter(
            self.uid, [self.bins, self._assembler, *self._groves, self.average]
        )


def _weighted_mean_sql(weights: Mapping[str, int]) -> str:
    weighted_sum = " + ".join(
        f"{weight} * {column}" for column, weight in weights.items()
    )
    return f"({weighted_sum}) / {sum(weights.values())}"


def mean_prediction_sql(subforests: Sequence[RandomForestRegressionModel]) -> str:
    """Return a SQL expression for the mean prediction across all trees in the subforests."""
    return _weighted_mean_sql(
        {
            subforest.getPredictionCol(): subforest.getNumTrees
            for subforest in subforests
        }
    )


def fit_forest(
    examples: DataFrame,
    features: Sequence[str] = ROW_FEATURES,
    label: str = "pm2_5",
    size: ForestSize = ForestSize(),
) -> PipelineModel:
    """Fit a forest and return it as a standard pipeline that takes the raw feature columns."""
    sizes = get_subforest_sizes(size.num_trees)
    mean_sql = _weighted_mean_sql(
        {f"grove_{index}": num_trees for index, num_trees in enumerate(sizes)}
    )
    with training_set(examples, features, label) as data:
        # Clamp predictions so that rounding errors cannot push them outside the label range.
        min_label, max_label = data.label_range
        prediction_sql = f"greatest({min_label!r}D, least({max_label!r}D, {mean_sql}))"
        average = SQLTransformer(
            statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
        )
        if data.is_spread:
            return ArrayForest(data, size, average)
        subforests = fit_subforests(
            data.rows, sizes, size.max_depth, data.groves_at_once(size.max_depth)
        )
    return Forest([data.bins, data.assembler, *subforests, average])


def add_model_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and the model's intermediate columns."""
    return model.score(df) if isinstance(model, Forest) else model.transform(df)


def predict(model: PipelineModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """Add the prediction column without intermediate columns. Supports streaming DataFrames."""
    input_df = df.drop("features", name)
    return add_model_predictions(model, input_df).select(
        *input_df.columns, F.col("prediction").alias(name)
    )


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Save the model to a directory. Fails if the path exists and ``overwrite`` is false."""
    (model.write().overwrite() if overwrite else model.write()).save(path)


def load_model(path: str) -> PipelineModel:
    """Load any pipeline model, returning a ``Forest`` if it was created by ``fit_forest``."""
    model = PipelineModel.load(path)
    subforests = get_subforests(model)
    expected_types = [
        Bucketizer,
        VectorAssembler,
        *map(type, subforests),
        SQLTransformer,
    ]
    if not subforests or [*map(type, model.stages)] != expected_types:
        return model
    bucketizer, assembler, *_ = model.stages
    is_forest = (
        all(
            subforest.getPredictionCol() == f"grove_{index}"
            for index, subforest in enumerate(subforests)
        )
        and bucketizer.isSet(bucketizer.outputCols)
        and bucketizer.getOutputCols() == assembler.getInputCols()
    )
    return Forest(model.stages) if is_forest else model


def get_bucketizer(model: PipelineModel) -> Bucketizer:
    """Return the pipeline stage that bins a forest's features."""
    return model.bins if isinstance(model, Forest) else model.stages[0]


def get_subforests(model: PipelineModel) -> list[RandomForestRegressionModel]:
    return [
        stage
        for stage in model.stages
        if isinstance(stage, RandomForestRegressionModel)
    ]


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by their share of each tree's squared error reduction, averaged over trees."""
    totals = sum(
        subforest.featureImportances.toArray() for subforest in get_subforests(model)
    )
    importances = zip(
        get_bucketizer(model).getInputCols(), (totals / (totals.sum() or 1)).tolist()
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    return create_small_dataframe(
        spark,
        [(*pair, rank) for rank, pair in enumerate(ranked, start=1)],
        "feature string, importance double, importance_rank int",
    )
