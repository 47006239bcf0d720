"""Tests for forest training on large datasets, checked against row-level aggregates."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.forecasting import branches, forest, growth, histograms, tuning
from airloom.forecasting.forest import ForestSize
from airloom.forecasting.saved_trees import as_model
from airloom.functions.statistics import rmse

INPUTS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def examples(spark):
    """Return skewed examples: a quarter fall in the same cell (combination of feature bins)."""
    feature_exprs = (
        f"if(id % 4 = 0, 0.5, rand({99 * i})) AS {name}"
        for i, name in enumerate(INPUTS)
    )
    df = spark.range(0, 130_000, 1, 4).selectExpr("id", *feature_exprs)
    return df.withColumn("label", F.expr("20 * a + 10 * b * c + randn(999)"))


@pytest.fixture
def no_row_by_row_fit(monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", Mock(side_effect=AssertionError))


def unpack_example_blocks(blocks: DataFrame) -> list[np.ndarray]:
    """Return arrays of each example's bins, fold, label and bootstrap bucket (`lot`)."""
    unpacked = histograms._blocks(blocks.toArrow().to_batches())
    parts = (
        (block.bins[block.cell], block.fold, block.label, block.lot)
        for block in unpacked
    )
    return [*map(np.concatenate, zip(*parts))]


def test_nodes_choose_best_split_for_bootstrap_sample(examples):
    folds_df = examples.withColumn("fold", (F.col("id") % 3).cast("int"))
    with forest.training_set(folds_df, INPUTS, "label", "fold") as data:
        trees = growth.grow_forests(data.rows, len(INPUTS), 2, 4, [0, 1, 2])[1]
        bins, fold, labels, buckets = unpack_example_blocks(data.rows)
    assert len(labels) == 130_000
    bins, labels, buckets = bins[fold != 1], labels[fold != 1], buckets[fold != 1]

    def split_sse(sample: np.ndarray, feature: int, threshold: int) -> float:
        goes_left = bins[sample, feature] <= threshold
        sides = labels[sample[goes_left]], labels[sample[~goes_left]]
        return sum(len(side) * side.var() for side in sides if len(side))

    for tree_index, tree in enumerate(trees):
        weights = histograms.times_drawn(tree_index)[buckets]
        assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.05)
        level = [(0, np.repeat(np.arange(len(buckets)), weights))]
        for depth in range(4):
            next_level = []
            candidates = growth._sample_level_features(
                tree_index, depth, len(level), len(INPUTS)
            )
            for (node, sample), features in zip(level, candidates):
                assert tree.counts[node] == len(sample)
                assert tree.means[node] == pytest.approx(labels[sample].mean())
                min_sse = min(
                    split_sse(sample, feature, threshold)
                    for feature in features
                    for threshold in range(32)
                )
                assert split_sse(
                    sample, tree.feature[node], tree.bin[node]
                ) == pytest.approx(min_sse)
                if (left := tree.left[node]) != node:
                    goes_left = bins[sample, tree.feature[node]] <= tree.bin[node]
                    next_level += [
                        (left, sample[goes_left]),
                        (left + 1, sample[~goes_left]),
                    ]
            level = next_level
        assert len(level) > 8


def test_splits_are_independent_of_block_size(examples, monkeypatch):
    with forest.training_set(examples, INPUTS, "label") as data:
        broadcast = Mock(value=growth.grow_forests(data.rows, len(INPUTS), 1, 2))
        bins, *columns = unpack_example_blocks(data.rows)
    cells = [bytes(cell).decode() for cell in bins]
    table = pa.table([cells, *columns], ["cell", "fold", "label", "lot"])

    def compute_splits() -> np.ndarray:
        blocks = histograms.pack(table.to_batches(700))
        partial_histograms = pa.Table.from_batches(
            histograms.histograms(broadcast, 2, blocks)
        )
        (packed,) = histograms.find_best_splits(broadcast, partial_histograms)[
            "splits"
        ].to_pylist()
        return np.frombuffer(packed, histograms.SPLIT_DTYPE)

    expected = compute_splits()
    monkeypatch.setattr(histograms, "ROWS_PER_BLOCK", 3_000)
    monkeypatch.setattr(histograms, "CELLS_PER_BLOCK", 500)
    actual = compute_splits()
    assert all(
        actual[name] == pytest.approx(expected[name]) for name in expected.dtype.names
    )


def test_distributed_forest_matches_mllib_accuracy(spark, examples):
    train_df = examples.filter("id % 5 > 0")
    test_df = examples.filter("id % 5 = 0")
    assembler = VectorAssembler(inputCols=INPUTS, outputCol="features")
    rmse_expr = rmse(F.col("label"), F.col("prediction"))
    regressor = RandomForestRegressor(numTrees=130, maxDepth=6, seed=1)
    baseline_df = regressor.fit(assembler.transform(train_df)).transform(
        assembler.transform(test_df)
    )
    model = forest.fit_forest(train_df, INPUTS, "label", ForestSize(130, 6))
    # With this many trees, RMSE varies by about 1% across seeds.
    assert (
        forest.predict(model, test_df).agg(rmse_expr).first()[0]
        < 1.03 * baseline_df.agg(rmse_expr).first()[0]
    )
    assert [
        tree.depth
        for subforest in forest.get_subforests(model)
        for tree in subforest.trees
    ] == [6] * 130
    ranked = forest.feature_importance(spark, model).collect()
    assert (ranked[0].feature, ranked[-1].feature) == ("a", "d") and ranked[
        0
    ].importance > 0.8


@pytest.mark.usefixtures("no_row_by_row_fit")
def test_large_dataset_trains_on_per_cell_aggregates(spark, tmp_path):
    df = spark.range(120_000).selectExpr(
        "id % 24 AS hour", "if(hour = 7, 140D, 20D) AS pm2_5"
    )
    for depth, expected in ((0, pytest.approx(25, abs=0.3)), (10, 140)):
        fitted = forest.fit_forest(df, ["hour"], size=ForestSize(7, depth))
        forest.save_model(fitted, str(tmp_path / "model"))
        model = forest.load_model(str(tmp_path / "model"))
        assert (
            forest.predict(model, df.filter("hour = 7")).first().prediction == expected
        )


@pytest.mark.usefixtures("no_row_by_row_fit")
def test_grid_search_runs_one_pass_per_level_of_deepest_tree(
    spark, examples, monkeypatch
):
    level_splits_spy = Mock(wraps=growth._level_splits)
    monkeypatch.setattr(growth, "_level_splits", level_splits_spy)
    errors = tuning.cross_validate(
        examples, INPUTS, "label", tuning.TuningGrid([2, 5], [2, 4], 2)
    )
    assert level_splits_spy.call_count == 4 and len(errors) == 4

    folds_df = tuning.assign_folds(examples.select(*INPUTS, "label"), 2)
    fold_errors = []
    with forest.training_set(folds_df, INPUTS, "label", "fold") as data:
        binned_df = data.bins.transform(folds_df)
        vectors_df = data.assembler.transform(binned_df)
        cells_df = growth.partition_by_cell(
            binned_df, data.bins.getOutputCols(), folds_df.label, folds_df.fold, 3
        )
        for fold in range(2):
            train_blocks = growth.pack_into_blocks(
                cells_df.filter(F.col("fold") != fold)
            )
            (trees,) = growth.grow_forests(train_blocks, len(INPUTS), 2, 2).values()
            model = as_model(spark, trees, len(INPUTS), {"numTrees": 2})
            scored_df = model.transform(vectors_df.filter(F.col("fold") == fold))
            fold_errors += scored_df.agg(
                rmse(F.col("label"), F.col("prediction"))
            ).first()
    assert errors[2, 2] == pytest.approx(np.mean(fold_errors))


def make_random_tree(depth: int, num_features: int, seed: int) -> histograms.Tree:
    """Build a random tree with leaves at varying depths and some unreachable nodes."""
    rng = np.random.default_rng(seed)
    tree = growth._create_leaves(
        0,
        np.zeros(1),
        np.zeros(1),
        growth._sample_level_features(seed, 0, 1, num_features),
    )
    for level in range(depth):
        splits = np.ones(len(tree.candidates), histograms.SPLIT_DTYPE)
        splits["feature"] = rng.integers(num_features, size=len(splits))
        splits["bin"] = rng.integers(31, size=len(splits))
        splits["sums"] = rng.normal(size=(len(splits), 2))
        split_indices = np.flatnonzero(
            rng.random(len(splits)) < (0.9 if level > 2 else 1)
        )
        candidates = growth._sample_level_features(
            seed, level + 1, 2 * len(split_indices), num_features
        )
        tree = growth._add_tree_level(tree, splits, split_indices, candidates)
    return tree


@pytest.mark.parametrize("depth", [0, 1, 6, 7, 14])
@pytest.mark.parametrize("used", [[32], [1, 2, 32, 32], [32] * 5, [1] * 5])
def test_leaf_router_skips_top_levels_and_matches_full_traversal(
    depth, used, monkeypatch
):
    bins = np.random.default_rng(1).integers(
        used, size=(5_000, len(used)), dtype=np.uint8
    )
    tree = make_random_tree(depth, len(used), seed=depth)
    cell_indices = np.arange(0, len(bins), 2)
    *_, expected = tree.paths(bins, cell_indices, depth)
    if depth <= 6:
        monkeypatch.setattr(histograms.Tree, "paths", Mock(side_effect=AssertionError))
    router = histograms.LeafRouter(tree, len(used), depth)
    assert (
        router.leaves(histograms.Cells(bins), cell_indices).tolist()
        == expected.tolist()
    )


def test_unsorted_examples_are_aggregated_once_per_cell_of_any_size():
    rng = np.random.default_rng(2)
    sizes = [1, 2, 16, 17, 17, 500, 3_000, 1]
    cells = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    fold, buckets = (
        rng.integers(high, size=len(cells), dtype=np.int16) for high in (3, 2**14)
    )
    label = rng.random(len(cells))
    table = pa.table(
        [[*map(chr, cells)], fold, label, buckets], ["cell", "fold", "label", "lot"]
    )
    (block,) = histograms._blocks(histograms.pack(table.to_batches(700)))
    assert block.sizes.tolist() == sorted(sizes, reverse=True)

    bootstrap_weights = np.stack([*map(histograms.times_drawn, range(3))])
    held_out = [2, growth.NO_FOLD]
    for tree_weights, totals in zip(
        bootstrap_weights,
        histograms._compute_bootstrap_totals(block, bootstrap_weights, held_out),
        strict=True,
    ):
        for held_out_fold, (counts, sums) in zip(held_out, totals, strict=True):
            weights = tree_weights[buckets] * (fold != held_out_fold)
            assert (
                counts.tolist()
                == np.bincount(cells, weights)[block.bins[:, 0]].tolist()
            )
            assert sums == pytest.approx(
                np.bincount(cells, weights * label)[block.bins[:, 0]]
            )


def test_each_level_broadcasts_only_tree_structure_once_per_core(spark, monkeypatch):
    broadcast_spy = Mock(wraps=growth._shared)
    monkeypatch.setattr(growth, "_shared", broadcast_spy)
    df = spark.range(700_000).selectExpr("id % 24 AS hour", "double(id % 7) AS label")
    with forest.training_set(df, ["hour"], "label") as data:
        assert data.rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        growth.grow_forests(data.rows, 1, 2, 2)
    trees = [
        tree
        for call in broadcast_spy.call_args_list
        for tree in call.args[1][growth.NO_FOLD]
    ]
    assert len(trees) == 4 and all(tree.counts is tree.sums is None for tree in trees)
    assert growth.task_count(10**9, forest.get_num_partitions(10**9), cores=12) == 500


@pytest.mark.parametrize(
    ("width", "kind"), [(1, "bigint"), (12, "bigint"), (13, "string")]
)
def test_cell_keys_use_bigint_when_they_fit_and_preserve_bins(spark, width, kind):
    bin_columns = [f"bin_{i}" for i in range(width)]
    df = spark.range(64).selectExpr(
        "id", *(f"(id + {i}) % 32 bin_{i}" for i in range(width))
    )
    cells_df = growth.partition_by_cell(
        df, bin_columns, df.id.cast("double"), F.lit(0), 2
    )
    assert dict(cells_df.dtypes)["cell"] == kind
    bins, _, labels, _ = unpack_example_blocks(growth.pack_into_blocks(cells_df))
    assert sorted(labels) == [*range(64)]
    assert bins.tolist() == ((labels[:, None] + np.arange(width)) % 32).tolist()


@pytest.mark.parametrize("draws_per_branch", [2_000_000, 30_000])
def test_lower_levels_of_deep_trees_train_in_one_pass(
    examples, draws_per_branch, monkeypatch
):
    level_splits_spy = Mock(wraps=growth._level_splits)
    monkeypatch.setattr(growth, "_level_splits", level_splits_spy)
    monkeypatch.setattr(growth, "DRAWS_PER_BRANCH", draws_per_branch)
    folds_df = examples.withColumn("fold", (F.col("id") % 3).cast("int"))
    with forest.training_set(folds_df, INPUTS, "label", "fold") as data:
        forests = growth.grow_forests(data.rows, len(INPUTS), 2, 15, [0, 2])
        bins, fold, labels, buckets = unpack_example_blocks(data.rows)
    assert level_splits_spy.call_count <= 8

    for held_out_fold, trees in forests.items():
        for tree_index, tree in enumerate(trees):
            weights = histograms.times_drawn(tree_index)[buckets] * (
                fold != held_out_fold
            )
            sample = np.repeat(np.arange(len(buckets)), weights)
            levels = [*tree.paths(bins, sample, 16)]
            assert (levels[14] != levels[15]).any() and (levels[15] == levels[16]).all()
            assert (
                np.bincount(levels[level_splits_spy.call_count]).max()
                <= draws_per_branch
            )
            for nodes in levels:
                visited, counts = np.unique(nodes, return_counts=True)
                assert tree.counts[visited].tolist() == counts.tolist()
                assert np.allclose(
                    tree.sums[visited], np.bincount(nodes, labels[sample])[visited]
                )


def test_subtree_nodes_choose_best_split():
    rng = np.random.default_rng(3)
    bins = rng.integers(32, size=(60, 4), dtype=np.uint8)
    labels = rng.random(60)
    columns = {"bins": bins, "counts": np.ones(60, np.uint32), "sums": labels}
    halves = (
        {name: values[offset::2].tobytes() for name, values in columns.items()}
        for offset in range(2)
    )
    parts = pa.Table.from_pylist(
        [{"fold": 0, "tree": 1, "node": 2, **half} for half in halves]
    )

    def split_rows(rows: np.ndarray, feature: int, threshold: int) -> list[np.ndarray]:
        return [
            rows[bins[rows, feature] <= threshold],
            rows[bins[rows, feature] > threshold],
        ]

    def split_sse(*split: object) -> float:
        return sum(
            len(side) * labels[side].var() for side in split_rows(*split) if len(side)
        )

    level = [np.arange(60)]
    for level_result in branches.grow(7, range(4, 11), 1e-9, parts).to_pylist():
        candidates = histograms.sample_candidate_features(
            [7, 1, level_result["depth"], 2], len(level), 4
        )
        splits = np.frombuffer(level_result["splits"], histograms.SPLIT_DTYPE)
        next_level = []
        for rows, features, split in zip(level, candidates, splits, strict=True):
            min_sse = min(
                split_sse(rows, feature, threshold)
                for feature in features
                for threshold in range(32)
            )
            assert split_sse(rows, split["feature"], split["bin"]) == pytest.approx(
                min_sse
            )
            next_level += (
                split_rows(rows, split["feature"], split["bin"])
                if split["gain"] >= 1e-9
                else []
            )
        level = next_level
    assert level_result["depth"] == 10
