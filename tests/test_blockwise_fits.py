"""Blockwise training on binned records, compared with `pyspark.ml` for deterministic settings."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator, JavaTransformer
from pyspark.sql.functions import col, lit, when

from tallygrove.jobs.classification import build_search_report
from tallygrove.models import anatomy, binning, growth, histograms, inspection, training
from tallygrove.models.classifier import Classifier, Featurizer
from tallygrove.models.ensembles import Boosting, Forest, build_param_grid
from tallygrove.models.resumable import resume_grid_search
from tallygrove.models.training import TrainingSet
from tallygrove.models.tuning import (
    CrossValidation,
    TuningResult,
    compute_metric,
    split_fold,
)
from tallygrove.session import create_small_dataframe
from tests.support import assert_rows_equal
from tests.test_models import FRUIT_SPEC, SCHEMA, scores

FOREST_WITHOUT_SAMPLING = Forest(2, feature_subset="all", max_depth=4, bootstrap=False)


@pytest.fixture(scope="module")
def orchard(spark):
    """Fruit records where ripeness depends on size and colour, with far more sizes than bins."""
    rng, rows = random.Random(5), []
    base_rates = {"red": 0.5, "green": 0.0, "yellow": 0.3, "brown": 0.2, None: 0.4}
    for line_id in range(6001):
        colour = rng.choice(list(base_rates))
        size = rng.random()
        is_ripe = rng.random() < base_rates[colour] + size / 2
        rows.append(
            (line_id, colour, size - 0.5, rng.randrange(5), FRUIT_SPEC.classes[is_ripe])
        )
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def prepared(orchard):
    return TrainingSet.prepare(orchard, FRUIT_SPEC)


@pytest.fixture
def fit_blockwise(prepared, monkeypatch):
    def fit(settings):
        with monkeypatch.context() as patch:
            patch.setattr(training, "MIN_BLOCKWISE_RECORDS", 1)
            patch.setattr(JavaEstimator, "_fit", None)
            return prepared.fit(settings)

    return fit


@pytest.fixture
def passes(monkeypatch):
    """Force blockwise training and record the frontier of each pass over the blocks."""
    frontiers = []
    sum_histograms = growth._sum_histograms

    def sum_histograms_spy(blocks, frontier, *args):
        frontiers.append(frontier)
        return sum_histograms(blocks, frontier, *args)

    monkeypatch.setattr(training, "MIN_BLOCKWISE_RECORDS", 1)
    monkeypatch.setattr(growth, "_sum_histograms", sum_histograms_spy)
    return frontiers


@pytest.fixture
def block():
    """A block of four randomly binned features, the last of which uses the full uint8 range."""
    rng = np.random.default_rng(7)
    labels, *bins = (
        rng.integers(n, size=20_001, dtype=np.uint8) for n in (2, 1, 9, 40, 256)
    )
    return histograms.Block((0, 0), labels, np.array(bins))


@pytest.fixture
def visits(monkeypatch):
    """Record the shape of the histogram built by each scan of a node's rows."""
    shapes = []
    sums_by_cell = histograms._sums_by_cell
    monkeypatch.setattr(
        histograms,
        "_sums_by_cell",
        lambda *args: shapes.append(args[1]) or sums_by_cell(*args),
    )
    return shapes


def get_leftmost_impurities(classifier):
    path = [classifier.trees._java_obj.trees()[1].rootNode()]
    while path[-1].numDescendants():
        path.append(path[-1].leftChild())
    return [node.impurity() for node in path]


def collect_scores(classifier, records):
    return [row.score for row in sorted(scores(classifier, records))]


@pytest.mark.parametrize(
    "settings",
    [
        FOREST_WITHOUT_SAMPLING,
        replace(
            FOREST_WITHOUT_SAMPLING,
            impurity="entropy",
            min_gain=0.005,
            min_child_records=200,
        ),
        Boosting(num_rounds=4, max_depth=3),
    ],
)
def test_blockwise_trees_match_spark_ml(
    spark, orchard, prepared, fit_blockwise, settings
):
    actual = fit_blockwise(settings)
    expected = prepared.fit(settings)
    assert collect_scores(actual, orchard) == pytest.approx(
        collect_scores(expected, orchard), abs=1e-6
    )
    importances = [
        model.trees.featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=1e-6)
    assert_rows_equal(
        *(
            inspection.get_model_params(spark, model).collect()
            for model in (actual, expected)
        )
    )
    assert get_leftmost_impurities(actual) == pytest.approx(
        get_leftmost_impurities(expected), abs=1e-5
    )
    if isinstance(settings, Forest):
        assert_rows_equal(
            *(
                anatomy.get_tree_nodes(spark, model).collect()
                for model in (actual, expected)
            )
        )


@pytest.mark.parametrize(("bootstrap", "variance"), [(True, 0.7), (False, 0.7 * 0.3)])
def test_each_tree_samples_records_and_features_independently(
    fit_blockwise, bootstrap, variance
):
    forest = fit_blockwise(Forest(60, 0.7, "1", max_depth=1, bootstrap=bootstrap)).trees
    sample_sizes = [
        tree.rootNode().impurityStats().count() for tree in forest._java_obj.trees()
    ]
    assert np.mean(sample_sizes) == pytest.approx(0.7 * 6001, rel=0.01)
    assert np.std(sample_sizes) == pytest.approx(np.sqrt(variance * 6001), rel=0.25)
    assert all(f"feature {slot} " in forest.toDebugString for slot in (0, 2))


@pytest.mark.parametrize("settings", [Forest(4, 0.5), Boosting(3, 2, "sqrt")])
def test_scores_are_unchanged_by_task_size_and_save_load(
    spark, orchard, fit_blockwise, monkeypatch, tmp_path, settings
):
    fit_blockwise(settings).save(spark, str(tmp_path / "model"))
    monkeypatch.setattr(binning, "_MAX_ROWS_PER_TASK", 1000)
    loaded = Classifier.load(spark, str(tmp_path / "model"))
    assert collect_scores(loaded, orchard) == collect_scores(
        fit_blockwise(settings), orchard
    )


@pytest.mark.parametrize(
    "settings", [Forest(4, 0.5, max_depth=3), Boosting(4, 2, "sqrt")]
)
def test_blockwise_scores_match_standard_model(
    orchard, prepared, fit_blockwise, settings
):
    classifier = fit_blockwise(settings)
    test_df = orchard.filter("line_id < 300").withColumn("size", col("size") * 2)
    test_df = test_df.replace("brown", "unseen")
    expected = [
        (row.label, size, row.score)
        for size in (2, 4)
        for row in scores(classifier.truncated(size), test_df)
    ]
    assert_rows_equal(
        classifier.score_sizes({2, 4}, prepared.featurizer.transform(test_df)), expected
    )


def test_large_dataset_uses_blockwise_training(spark, orchard, monkeypatch):
    replicated_df = orchard.crossJoin(spark.range(17))
    records = replicated_df.withColumn("line_id", 17 * col("line_id") + col("id"))
    monkeypatch.setattr(JavaEstimator, "_fit", None)
    forest = TrainingSet.prepare(records, FRUIT_SPEC).fit(FOREST_WITHOUT_SAMPLING).trees
    assert forest._java_obj.trees()[0].rootNode().impurityStats().count() == 17 * 6001


@pytest.mark.parametrize("metric", ["auc", "weighted_f1"])
def test_blockwise_grid_search_matches_spark_ml(orchard, monkeypatch, metric):
    validation = CrossValidation(FRUIT_SPEC, metric, n_folds=2)
    grids = [
        [replace(FOREST_WITHOUT_SAMPLING, max_depth=2)],
        [Boosting(1, 2), Boosting(2, 2)],
    ]
    expected_results = validation.tune_each(orchard, grids)
    monkeypatch.setattr(training, "MIN_BLOCKWISE_RECORDS", 1)
    monkeypatch.setattr(JavaEstimator, "_fit", None)
    for actual, expected in zip(
        validation.tune_each(orchard, grids), expected_results, strict=True
    ):
        assert actual.means == pytest.approx(expected.means)
        assert actual.best == expected.best


@pytest.mark.parametrize(
    "team",
    [
        [
            Forest(6, 0.5, max_depth=3),
            Forest(4, 0.6, max_depth=3),
            Forest(5, 0.7, bootstrap=False),
        ],
        [Boosting(3, 2), Boosting(2, 3, "sqrt", step_size=0.3)],
    ],
)
def test_joint_training_matches_individual_fits(prepared, fit_blockwise, team):
    for settings, ensemble in zip(team, prepared.grow_together(team), strict=True):
        expected = [
            (tree.splits, tree.steps()) for tree in fit_blockwise(settings).grown
        ]
        assert [(tree.splits, tree.steps()) for tree in ensemble.grown] == expected


def test_tuning_shares_passes_and_assembles_only_best_models(
    orchard, passes, monkeypatch
):
    assembled, assemble = [], training.assemble
    monkeypatch.setattr(
        training, "assemble", lambda *args: assembled.append(args[2]) or assemble(*args)
    )
    monkeypatch.setattr(Featurizer, "vectorize", None)
    grids = [
        build_param_grid(
            Forest(max_depth=1), num_trees=[2, 3], subsampling_rate=[0.5, 1.0]
        ),
        build_param_grid(Boosting(1, 1), feature_subset=["auto", "sqrt"]),
    ]
    results = CrossValidation(FRUIT_SPEC, n_folds=2).tune_each(orchard, grids)
    assert sorted(assembled, key=repr) == sorted(
        (result.best for result in results), key=repr
    )
    fold_passes, refit_passes = 2 * 2, 1 + 2
    assert len(passes) == fold_passes + refit_passes


def test_encoded_records_are_sorted_within_partitions(prepared):
    for partition in prepared.encoded.rdd.glom().collect():
        sort_keys = [
            (row.features[2], *row.features[:2], row.label) for row in partition
        ]
        assert sort_keys == sorted(sort_keys)


def test_smaller_forests_reuse_trees_of_largest_forest(orchard, passes):
    validation = CrossValidation(FRUIT_SPEC, "weighted_f1", n_folds=2)
    small, large = build_param_grid(Forest(max_depth=2), num_trees=[2, 5])
    joint_results = validation.evaluate(
        validation.fit_folds(orchard, {0: [small, large]})
    )
    assert [len(frontier) for frontier in passes] == [5, 5]
    (standalone_result,) = validation.evaluate(
        validation.fit_folds(orchard, {0: [small]})
    )
    assert standalone_result in joint_results


def test_resumed_blockwise_search_fits_only_missing_fold(orchard, passes, tmp_path):
    grid = build_param_grid(
        Forest(max_depth=1), num_trees=[2, 3], subsampling_rate=[0.5, 1.0]
    )
    search_args = (
        orchard,
        CrossValidation(FRUIT_SPEC, "accuracy", n_folds=2),
        grid,
        str(tmp_path / "search"),
    )
    partial_results = set(resume_grid_search(*search_args, folds=[0]).collect())
    assert (len(partial_results), len(passes)) == (4, 1)
    full_results = set(resume_grid_search(*search_args).collect())
    assert (len(full_results), len(passes)) == (8, 2)
    assert partial_results < full_results


def test_boosting_uses_fewer_partitions_than_forest(prepared, fit_blockwise):
    binned = replace(fit_blockwise(Boosting(1, 1)).binned, n_records=900_000)
    assert binned.blocks(light=True).getNumPartitions() == 1
    cores = prepared.encoded.sparkSession.sparkContext.defaultParallelism
    assert binned.blocks().getNumPartitions() == min(2, cores)


def test_boosting_on_all_features_builds_histogram_only_for_smaller_sibling(
    prepared, passes
):
    (ensemble,) = prepared.grow_together([Boosting(1, 2)])
    (tree,) = ensemble.grown
    smaller_sibling = min((2, 3), key=lambda node: tree.stats[node][0])
    assert [list(frontier[0, 0][1]) for frontier in passes] == [[1], [smaller_sibling]]
    assert tree.splits.keys() == {1, 2, 3}


@pytest.mark.parametrize(
    ("settings", "metric"),
    [(Forest(4, max_depth=2), "auc"), (Boosting(2, 2), "accuracy")],
)
def test_best_model_is_evaluated_blockwise(
    orchard, fit_blockwise, monkeypatch, settings, metric
):
    best_model = fit_blockwise(settings)
    unknown_class_df = orchard.filter("line_id < 9").withColumn("state", lit("rotten"))
    test_df = (
        orchard.filter("line_id < 300")
        .replace("brown", "unseen")
        .union(unknown_class_df)
    )
    expected = compute_metric(best_model.predict(test_df), metric).first()["value"]
    monkeypatch.setattr(JavaTransformer, "_transform", None)
    result = TuningResult(metric, {settings: 0.5}, settings, best_model, 6001)
    assert build_search_report(result, test_df, metric).first()[-1] == pytest.approx(
        expected, abs=1e-12
    )
    assert build_search_report(result, unknown_class_df, metric).first()[-1] is None


def test_per_fold_category_encodings_come_from_one_aggregation(
    orchard, passes, monkeypatch
):
    colour = when(col("line_id") % 6 == 0, "blue").otherwise(col("colour"))
    records = orchard.withColumn("colour", colour)
    train_dfs = [split_fold(records, 0, 2)[0], split_fold(records, 1, 2)[0], records]
    expected = [training.category_values(df, FRUIT_SPEC) for df in train_dfs]
    assert ["blue" in values["colour"] for values, _ in expected] == [False, True, True]

    calls = []
    training_sets = []
    field_cells = training.field_cells
    prepare = TrainingSet.prepare

    def prepare_spy(*args):
        training_sets.append(training_set := prepare(*args))
        return training_set

    monkeypatch.setattr(
        training, "field_cells", lambda *args: calls.append(1) or field_cells(*args)
    )
    monkeypatch.setattr(TrainingSet, "prepare", prepare_spy)
    validation = CrossValidation(FRUIT_SPEC, "accuracy", n_folds=2, hashed_folds=False)
    validation.tune(records, [Forest(2, max_depth=1)])
    assert len(calls) == 1
    assert {s.n_records: s.featurizer.values for s in training_sets} == {
        n: v for v, n in expected
    }


def test_large_node_histograms_are_built_in_feature_pairs(block, visits):
    frontier = {(0, 0): ({}, {1: [0, 1, 2, 3]})}
    ((_, counts),) = histograms.class_histograms(
        [(1.0, False)], 1, block, frontier, 256
    )
    assert visits == [[2, 1, 256], [2, 9, 40]]
    for bins, counts_by_label in zip(block.bins, counts, strict=True):
        expected = [
            np.bincount(bins[block.labels == label], minlength=256) for label in (0, 1)
        ]
        assert np.array_equal(counts_by_label, expected)


def test_boosting_aggregates_previous_round_residuals_in_feature_pairs(block, visits):
    updated = histograms.with_round(
        {0: ({1: (1, range(4), 0.1)}, {2: 0.3, 3: -0.2})}, block
    )
    signs = 2.0 * block.labels - 1
    margins = np.where(block.bins[1] < 4, 0.3, -0.2)
    residuals = np.rint(4 * signs / (1 + np.exp(2 * signs * margins)) * 2**20) / 2**20
    without_margins = updated._replace(
        cohorts={0: updated.cohorts[0]._replace(margins=None)}
    )
    frontier = {(0, 1): ({}, {1: [0, 1, 2, 3]})}
    ((_, histogram),) = histograms.residual_histograms(without_margins, frontier, 256)
    assert visits == [[1, 1, 256], [1, 9, 40]]
    for bins, (counts, sums, squares) in zip(block.bins, histogram, strict=True):
        assert np.array_equal(counts, np.bincount(bins, minlength=256))
        assert np.array_equal(sums, np.bincount(bins, residuals, minlength=256))
        assert squares.sum() == pytest.approx((residuals**2).sum())
