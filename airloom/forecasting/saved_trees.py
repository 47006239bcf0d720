"""Export trained trees to MLlib by writing its random forest persistence format."""

import json
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.forecasting.histograms import Tree
from airloom.session import run_concurrently
from airloom.sources.tables import create_small_dataframe
from airloom.storage import FileSystemClient, create_scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOREST = "RandomForestRegressionModel"
_TREE = "DecisionTreeRegressionModel"
_IMPURITY_PARAMS = {"impurity": "variance"}
_NODES_SCHEMA = "tree int, id int, left int, feature int, bin int, count double, mean double, gain double"


def _iter_node_batches(
    trees: Sequence[Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id in (
        tree_id for batch in batches for tree_id in batch["id"].to_pylist()
    ):
        tree = trees[tree_id]
        node_ids = np.arange(len(tree.left))
        left = tree.left
        counts = tree.counts
        means = tree.means
        right = left + (left != node_ids)
        scaled_mean_diffs = (means[left] - means[right]) / np.maximum(counts, 1)
        int_columns = (
            np.full_like(node_ids, tree_id),
            node_ids,
            left,
            tree.feature,
            tree.bin,
        )
        gains = counts[left] * counts[right] * scaled_mean_diffs**2
        columns = [
            *(values.astype(np.int32) for values in int_columns),
            counts,
            means,
            gains,
        ]
        yield pa.record_batch(columns, _NODES_SCHEMA.split()[::2])


def _build_node_table(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Build a DataFrame of tree nodes in MLlib's schema.

    Node impurity is set to NaN because neither predictions nor feature importances use it.
    """
    nodes_df = spark.range(0, len(trees), numPartitions=1).mapInArrow(
        partial(_iter_node_batches, trees), _NODES_SCHEMA
    )
    left = F.col("left")
    count = F.col("count")
    nan = F.lit(float("nan"))
    is_internal = left != F.col("id")
    threshold = F.when(is_internal, F.array(F.col("bin") + 0.5)).otherwise(F.array())
    split = F.struct(
        F.when(is_internal, F.col("feature")).otherwise(-1).alias("featureIndex"),
        threshold.alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id",
        F.col("mean").alias("prediction"),
        nan.alias("impurity"),
        F.array(count, count * F.col("mean"), nan).alias("impurityStats"),
        count.cast("long").alias("rawCount"),
        F.when(is_internal, F.col("gain")).otherwise(-1.0).alias("gain"),
        F.when(is_internal, left).otherwise(-1).alias("leftChild"),
        F.when(is_internal, left + 1).otherwise(-1).alias("rightChild"),
        split.alias("split"),
    )
    return nodes_df.select(F.col("tree").alias("treeID"), node.alias("nodeData"))


def _metadata(
    spark: SparkSession,
    kind: str,
    uid: str,
    params: Mapping[str, object],
    **extra_metadata: int,
) -> str:
    header = {"class": f"org.apache.spark.ml.{kind}", "sparkVersion": spark.version}
    param_maps = {"paramMap": params, "defaultParamMap": {}}
    return json.dumps(
        header | {"uid": uid, "timestamp": 0} | param_maps | extra_metadata
    )


def _write_metadata(spark: SparkSession, metadata: str, path: str) -> None:
    create_small_dataframe(spark, [[metadata]], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )


def _generate_uid(kind: str) -> str:
    return f"{kind}_{uuid.uuid4().hex[:12]}"


class Subforest:
    """Trained trees and the parameters of the equivalent MLlib model."""

    def __init__(
        self,
        spark: SparkSession,
        trees: Sequence[Tree],
        features: int,
        params: Mapping[str, object],
    ):
        self._spark = spark
        self._features = features
        self.trees = trees
        self.settings = params
        self.uid = _generate_uid(_FOREST)

    def save(self, path: str) -> None:
        spark, num_trees = self._spark, len(self.trees)
        params = {**_IMPURITY_PARAMS, **self.settings}
        extra_metadata = {"numFeatures": self._features, "numTrees": num_trees}
        forest_metadata = _metadata(
            spark, f"regression.{_FOREST}", self.uid, params, **extra_metadata
        )
        _write_metadata(spark, forest_metadata, path)
        tree_metadata = [
            (
                tree_id,
                _metadata(
                    spark, f"regression.{_TREE}", _generate_uid(_TREE), _IMPURITY_PARAMS
                ),
                1.0,
            )
            for tree_id in range(num_trees)
        ]
        tree_metadata_df = create_small_dataframe(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        _build_node_table(spark, self.trees).write.parquet(f"{path}/data")

    def as_model(self) -> RandomForestRegressionModel:
        self.save(path := create_scratch_dir(self._spark, "grove"))
        return RandomForestRegressionModel.load(path)


def as_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    features: int,
    params: Mapping[str, object],
) -> RandomForestRegressionModel:
    """Convert the trees to a standard MLlib model with the given parameters."""
    return Subforest(spark, trees, features, params).as_model()


class PipelineStagesWriter(MLWriter):
    """Saves stages concurrently as one ``PipelineModel``, without building tree nodes in the JVM."""

    def __init__(self, uid: str, stages: Sequence[Transformer | Subforest]):
        super().__init__()
        self._uid, self._stages = uid, stages

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        uids = [stage.uid for stage in self._stages]
        if FileSystemClient(spark, path).exists(path):
            raise FileExistsError(f"{path} exists; ask to overwrite it")
        get_stage_path = PipelineSharedReadWrite.getStagePath
        save_tasks = (
            partial(
                stage.save,
                get_stage_path(stage.uid, index, len(uids), f"{path}/stages"),
            )
            for index, stage in enumerate(self._stages)
        )
        run_concurrently(spark, save_tasks, spark.sparkContext.defaultParallelism)
        pipeline_metadata = _metadata(
            spark, "PipelineModel", self._uid, {"stageUids": uids}
        )
        _write_metadata(spark, pipeline_metadata, path)
