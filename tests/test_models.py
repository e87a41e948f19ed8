"""Tests for model fitting, persistence, tuning and resumable search on small synthetic tables."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, struct, to_json, xxhash64

from tallygrove.jobs.classification import compute_test_curves
from tallygrove.models import inspection, selection
from tallygrove.models.classifier import Classifier
from tallygrove.models.ensembles import (
    BOOSTING_GRID,
    FOREST_GRID,
    Boosting,
    Forest,
    build_param_grid,
)
from tallygrove.models.portable import fit_pipeline
from tallygrove.models.resumable import SearchChangedError, resume_grid_search
from tallygrove.models.training import MAX_FIELD_VALUES, TrainingSet, fit_classifier
from tallygrove.models.tuning import (
    CrossValidation,
    group_candidates_by_shared_fit,
    split_fold,
)
from tallygrove.session import create_small_dataframe
from tallygrove.sources.text_files import read_lines_with_ids, read_records
from tallygrove.spec import TableSpec
from tallygrove.streaming.intake import MessageScoring, ModelChangedError
from tests.support import assert_rows_equal, pairwise_auc, write_lines

FRUIT_SPEC = TableSpec(
    {"colour": "categorical", "size": "numeric", "noise": "numeric", "state": "label"},
    classes=["unripe", "ripe"],
)
SCHEMA = "line_id bigint, colour string, size double, noise double, state string"
SMALL_MODELS = [Forest(num_trees=5, max_depth=3), Boosting(num_rounds=3, max_depth=2)]


def generate_fruit_rows(n_rows):
    """Generate rows labelled ripe when size > 3 and colour is red or null, with 5% label noise."""
    rng, rows = random.Random(3), []
    for line_id in range(-50, n_rows - 50):
        colour = rng.choice(["red", "red", "green", "", None])
        size = rng.randrange(10)
        is_ripe = (colour in ("red", None) and size > 3) != (rng.random() < 0.05)
        rows.append(
            (line_id, colour, size, rng.randrange(5), FRUIT_SPEC.classes[is_ripe])
        )
    return rows


@pytest.fixture(scope="module")
def fruit(spark):
    return create_small_dataframe(spark, generate_fruit_rows(400), SCHEMA)


@pytest.fixture(scope="module")
def harvest(spark):
    """Return a fruit DataFrame large enough for a fit to span multiple tasks."""
    return create_small_dataframe(spark, generate_fruit_rows(30_000), SCHEMA)


@pytest.fixture
def fits(monkeypatch):
    """Record the settings passed to each `TrainingSet.fit` call during the test."""
    calls, original_fit = [], TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet, "fit", lambda self, s: calls.append(s) or original_fit(self, s)
    )
    return calls


def scores(classifier, records):
    return classifier.predict(records, ["line_id"]).collect()


def auc(rows):
    return pairwise_auc((row.label, row.score) for row in rows)


@pytest.mark.parametrize("settings", SMALL_MODELS)
def test_model_learns_rule_and_scores_match_after_reload(
    spark, fruit, tmp_path, settings
):
    train_df, validation_df = split_fold(fruit, 0, 3)
    classifier = fit_classifier(train_df, FRUIT_SPEC, settings)
    expected = scores(classifier, validation_df)
    assert auc(expected) > 0.88
    classifier.save(spark, str(tmp_path / "model"))
    loaded = Classifier.load(spark, str(tmp_path / "model"))
    assert loaded.featurizer == classifier.featurizer
    assert sorted(scores(loaded, validation_df)) == sorted(expected)


def test_fit_is_independent_of_input_partitioning(fruit):
    input_dfs = [fruit.coalesce(1), fruit.orderBy(desc("noise")).repartition(5)]
    first, second = (
        fit_classifier(df, FRUIT_SPEC, SMALL_MODELS[0]) for df in input_dfs
    )
    assert_rows_equal(scores(first, fruit), scores(second, fruit))


def test_forest_predicts_after_session_uses_observation(spark, fruit):
    session = spark.newSession()
    records = create_small_dataframe(session, fruit.collect(), SCHEMA)
    records.observe(Observation(), count("*")).collect()
    assert (
        len(scores(fit_classifier(records, FRUIT_SPEC, SMALL_MODELS[0]), records))
        == 400
    )


def test_only_missing_and_unseen_categories_share_a_code(spark, fruit):
    featurizer = TrainingSet.prepare(fruit, FRUIT_SPEC).featurizer
    assert sorted(featurizer.values["colour"]) == ["", "green", "red"]
    test_df = create_small_dataframe(
        spark, [(0, c, 1, 1, "ripe") for c in ("red", None, "unseen")], SCHEMA
    )
    assert [row.features[2] for row in featurizer.transform(test_df).collect()] == [
        0,
        3,
        3,
    ]


@pytest.mark.parametrize("settings", [Forest(), Boosting(num_rounds=2)])
def test_keeps_all_categories_when_cardinality_exceeds_max_bins(spark, settings):
    rows = [
        (i, f"shade {i % 150}", 1, i % 7, FRUIT_SPEC.classes[i % 150 % 2])
        for i in range(3000)
    ]
    records = create_small_dataframe(spark, rows, SCHEMA)
    classifier = fit_classifier(records, FRUIT_SPEC, settings)
    assert len(classifier.featurizer.values["colour"]) == 150
    assert all(row.prediction == row.label for row in scores(classifier, records))


@pytest.mark.parametrize("fit", [fit_classifier, fit_pipeline])
def test_cardinality_limit_error_includes_field_name(harvest, fit):
    colour = pmod("line_id", lit(MAX_FIELD_VALUES + 1)).cast("string")
    with pytest.raises(ValueError, match="colour has over"):
        fit(harvest.withColumn("colour", colour), FRUIT_SPEC, Forest())


def test_tree_params_are_passed_to_estimator(fruit):
    shared_params = {"min_gain": 0.01, "min_child_records": 7, "max_memory_mb": 64}
    model_settings = Forest(
        2, bootstrap=False, impurity="entropy", **shared_params
    ), Boosting(1, **shared_params)
    forest, boosted = (
        fit_classifier(fruit, FRUIT_SPEC, settings).trees for settings in model_settings
    )
    assert (forest.getBootstrap(), forest.getImpurity()) == (False, "entropy")
    for model in (forest, boosted):
        actual = (
            model.getMinInfoGain(),
            model.getMinInstancesPerNode(),
            model.getMaxMemoryInMB(),
        )
        assert actual == tuple(shared_params.values())


def test_scoring_stream_rejects_changed_model(spark, fruit, tmp_path):
    model_path = str(tmp_path / "model")
    state_path = str(tmp_path / "state")
    forest = fit_classifier(fruit, FRUIT_SPEC, SMALL_MODELS[0])
    forest.save(spark, model_path)
    for _ in range(2):
        assert (
            MessageScoring(spark, state_path, model_path).classifier.identity()
            == forest.identity()
        )
    forest.truncated(2).save(spark, model_path, overwrite=True)
    with pytest.raises(ModelChangedError):
        MessageScoring(spark, state_path, model_path)
    with pytest.raises(FileExistsError):
        forest.save(spark, state_path, overwrite=True)


def test_empty_test_set_returns_thresholds_and_curve_origins(fruit):
    classifier = fit_classifier(fruit, FRUIT_SPEC, SMALL_MODELS[0])
    empty_df = fruit.limit(0)
    rules = selection.compare_thresholds(classifier, fruit, empty_df).drop(
        "threshold", "train_f"
    )
    assert_rows_equal(
        rules, [(rule, 0, 0, 0, 0, 0, 0.0) for rule in ("default", "best_f")]
    )
    curves = compute_test_curves({"a": classifier, "b": classifier}, empty_df)
    assert_rows_equal(
        curves, [(model, None, 0, 0, 0, 0, None, None, None) for model in "ab"]
    )


@pytest.mark.parametrize("settings", SMALL_MODELS)
def test_fits_single_record_with_missing_category(spark, settings):
    records = create_small_dataframe(spark, [(1, None, 1, 1, "unripe")], SCHEMA)
    (row,) = scores(fit_classifier(records, FRUIT_SPEC, settings), records)
    assert row.prediction == 0


@pytest.mark.parametrize("ignored", [FRUIT_SPEC.numeric, FRUIT_SPEC.categorical])
def test_fits_with_only_categorical_or_only_numeric_features(fruit, ignored):
    classifier = fit_classifier(fruit, FRUIT_SPEC.ignoring(ignored), SMALL_MODELS[0])
    assert auc(scores(classifier, fruit)) > 0.7


def test_trees_treat_categories_as_unordered(fruit):
    debug_string = fit_classifier(
        fruit, FRUIT_SPEC, SMALL_MODELS[1]
    ).trees.toDebugString
    assert "feature 2 in {" in debug_string
    assert "feature 2 <=" not in debug_string


def test_fit_rejects_empty_input_and_non_binary_classes(fruit):
    with pytest.raises(ValueError, match="no usable records"):
        fit_classifier(fruit.limit(0), FRUIT_SPEC, Forest())
    with pytest.raises(ValueError, match="two classes"):
        fit_classifier(fruit, replace(FRUIT_SPEC, classes=["a", "b", "c"]), Forest())


def test_positive_class_defaults_to_minority_class(fruit):
    classifier = fit_classifier(fruit, replace(FRUIT_SPEC, classes=[]), SMALL_MODELS[0])
    assert classifier.spec.classes == ("unripe", "ripe")


def test_truncated_boosting_matches_fit_with_fewer_rounds(fruit):
    training_set = TrainingSet.prepare(fruit, FRUIT_SPEC)
    longer, shorter = (
        training_set.fit(Boosting(n, 2, feature_subset="sqrt")) for n in (4, 2)
    )
    assert_rows_equal(scores(longer.truncated(2), fruit), scores(shorter, fruit))


def test_truncated_forest_averages_probabilities_of_first_trees(fruit):
    training_set = TrainingSet.prepare(fruit, FRUIT_SPEC)
    forest = training_set.fit(SMALL_MODELS[0])
    sample_df = fruit.limit(8)
    expected = [
        (
            float(
                np.mean(
                    [
                        t.predictProbability(row.features)[1]
                        for t in forest.trees.trees[:2]
                    ]
                )
            ),
        )
        for row in training_set.featurizer.transform(sample_df).collect()
    ]
    assert_rows_equal(forest.truncated(2).predict(sample_df).select("score"), expected)


def test_mllib_pipeline_matches_classifier_scores(fruit):
    model = fit_pipeline(fruit, FRUIT_SPEC, SMALL_MODELS[1])
    expected = model.transform(fruit).select(
        "line_id", vector_to_array("probability")[1]
    )
    classifier = fit_classifier(fruit, FRUIT_SPEC, SMALL_MODELS[1])
    assert_rows_equal(
        [(row.line_id, row.score) for row in scores(classifier, fruit)],
        expected.collect(),
    )


def test_loss_history_matches_log_loss_of_truncated_models(fruit):
    training_set = TrainingSet.prepare(fruit, FRUIT_SPEC)
    boosted = training_set.fit(SMALL_MODELS[1])
    expected = [
        -np.mean(
            [np.log(r.score if r.label else 1 - r.score) for r in scores(model, fruit)]
        )
        for model in map(boosted.truncated, (1, 2, 3))
    ]
    assert inspection.compute_loss_history(
        boosted, training_set.vectors
    ) == pytest.approx(expected)


def test_param_grid_rejects_params_of_other_model_family():
    with pytest.raises(ValueError, match="num_rounds.*choose from"):
        build_param_grid(Forest(), num_rounds=[5])


def test_default_grid_candidates_are_grouped_by_shared_fit():
    assert [
        len(group) for group in group_candidates_by_shared_fit(FOREST_GRID, 14)
    ] == [3] * 9
    assert sorted(
        len(group) for group in group_candidates_by_shared_fit(BOOSTING_GRID, 14)
    ) == [3, 3, 3, 6, 6, 6]
    assert len(group_candidates_by_shared_fit(FOREST_GRID, 100)) == 18
    assert (
        len(
            group_candidates_by_shared_fit(
                [Forest(num_trees=1), Forest(num_trees=2)], 14
            )
        )
        == 2
    )


@pytest.mark.parametrize("metric", ["auc", "accuracy"])
@pytest.mark.parametrize(
    ("family", "size", "fits_per_fold"),
    [(Boosting(), "num_rounds", 2), (Forest(), "num_trees", 4)],
)
def test_grid_search_matches_brute_force_cross_validation(
    spark, fruit, fits, metric, family, size, fits_per_fold
):
    grid = build_param_grid(family, **{size: [2, 3]}, max_depth=[1, 2])
    result = CrossValidation(FRUIT_SPEC, metric, n_folds=2).tune(fruit, grid)
    assert len(fits) == 2 * fits_per_fold + 1

    expected = dict.fromkeys(grid, 0.0)
    for train_df, validation_df in (
        split_fold(fruit, fold, 2, hashed=True) for fold in (0, 1)
    ):
        training_set = TrainingSet.prepare(train_df, FRUIT_SPEC)
        for candidate in grid:
            rows = scores(training_set.fit(candidate), validation_df)
            accuracy = np.mean([row.label == row.prediction for row in rows])
            expected[candidate] += (auc(rows) if metric == "auc" else accuracy) / 2
    assert result.means == pytest.approx(expected)
    assert result.best == max(
        grid, key=lambda candidate: round(expected[candidate], 12)
    )
    assert (result.n_train, result.classifier.trees.getNumTrees) == (
        400,
        result.best.size,
    )
    expected_params = [
        (size, str(result.best.size)),
        ("max_depth", str(result.best.max_depth)),
    ]
    assert_rows_equal(result.best_params(spark), expected_params)


def test_empty_validation_fold_is_excluded_from_mean(fruit):
    cv = CrossValidation(FRUIT_SPEC, hashed_folds=False)
    result = cv.tune(fruit.filter("line_id % 3 <> 0"), SMALL_MODELS[:1])
    assert result.means[result.best] > 0.85


def test_grid_search_handles_ids_all_divisible_by_fold_count(fruit):
    records = fruit.withColumn("line_id", 3 * col("line_id"))
    result = CrossValidation(FRUIT_SPEC).tune(records, SMALL_MODELS[:1])
    assert result.means[result.best] > 0.85


def test_resumed_search_skips_completed_fits(fruit, tmp_path, fits):
    grid = build_param_grid(Forest(max_depth=2), num_trees=[2, 4])
    cv = CrossValidation(FRUIT_SPEC)
    path = str(tmp_path)
    first = resume_grid_search(fruit, cv, grid, path, folds=[1]).collect()
    assert (len(first), len(fits)) == (2, 2)
    second = resume_grid_search(fruit.repartition(3), cv, grid, path).collect()
    assert (len(second), len(fits)) == (6, 6)
    assert {row for row in second if row.run_no == 1} == set(first)
    assert_rows_equal(resume_grid_search(fruit, cv, grid, path), second)
    assert len(fits) == 6

    modified_df = fruit.withColumn(
        "size", col("size") + (col("line_id") == 7).cast("int")
    )
    for changed_args in [
        (modified_df, cv, grid),
        (fruit, cv, grid[:1]),
        (fruit, cv, SMALL_MODELS[1:]),
        (fruit, replace(cv, metric="accuracy"), grid),
    ]:
        with pytest.raises(SearchChangedError):
            resume_grid_search(*changed_args, path)


def test_detects_null_moved_between_columns_without_json_serialization(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "to_json", None)
    spec = replace(
        FRUIT_SPEC,
        fields={**FRUIT_SPEC.fields, "farm": "pass_through", "shop": "pass_through"},
    )
    schema = f"{SCHEMA}, farm string, shop string"
    original_df, swapped_df = (
        create_small_dataframe(
            spark, [(*row, *origin) for row in generate_fruit_rows(60)], schema
        )
        for origin in [("north", None), (None, "north")]
    )
    search_args = (
        CrossValidation(spec, "accuracy"),
        SMALL_MODELS[:1],
        str(tmp_path),
        [0],
    )
    assert resume_grid_search(original_df, *search_args).count() == 1
    monkeypatch.undo()
    with pytest.raises(SearchChangedError):
        resume_grid_search(swapped_df, *search_args)


def test_resumes_search_started_with_json_hashes(fruit, tmp_path, monkeypatch):
    search_args = (
        fruit,
        CrossValidation(FRUIT_SPEC, "accuracy", n_folds=2),
        SMALL_MODELS[:1],
        str(tmp_path),
    )
    json_hash = xxhash64(to_json(struct("line_id", *FRUIT_SPEC.names)))
    monkeypatch.setattr(
        "tallygrove.models.resumable._row_hashes", lambda *_: [json_hash]
    )
    resume_grid_search(*search_args, folds=[0])
    monkeypatch.undo()
    for _ in range(2):
        assert_rows_equal(
            resume_grid_search(*search_args).select("fold", "run_no"), [(0, 1), (1, 2)]
        )


def test_grid_search_is_independent_of_interruptions_and_parallelism(harvest, tmp_path):
    grid = build_param_grid(
        Forest(num_trees=3, max_depth=3), subsampling_rate=[0.5, 1.0]
    )
    parallel_cv, serial_cv = (
        CrossValidation(FRUIT_SPEC, n_folds=2, parallelism=n) for n in (9, 1)
    )
    uninterrupted = resume_grid_search(
        harvest, parallel_cv, grid, str(tmp_path / "straight")
    )
    resume_grid_search(
        harvest.repartition(3), serial_cv, grid, str(tmp_path / "resumed"), folds=[0]
    )
    resumed = resume_grid_search(harvest, serial_cv, grid, str(tmp_path / "resumed"))
    assert sorted(resumed.drop("run_no").collect()) == sorted(
        uninterrupted.drop("run_no").collect()
    )


def test_line_ids_and_resumed_search_are_stable_across_input_splits(
    spark, tmp_path, configure
):
    lines = [", ".join(map(str, row[1:])) for row in generate_fruit_rows(400)]
    for name, file_lines in (
        ("b.txt", lines[150:]),
        ("a.txt", lines[:150]),
        ("empty.txt", []),
    ):
        input_dir = write_lines(tmp_path / "fruit" / name, file_lines)

    def run_search(name, folds=None):
        assert_rows_equal(read_lines_with_ids(spark, input_dir), enumerate(lines, 1))
        records = read_records(spark, input_dir, FRUIT_SPEC)
        cv = CrossValidation(FRUIT_SPEC, n_folds=2)
        results = resume_grid_search(
            records, cv, SMALL_MODELS[:1], str(tmp_path / name), folds
        )
        return sorted(results.drop("run_no").collect())

    uninterrupted = run_search("straight")
    _ = run_search("resumed", folds=[0])
    configure("spark.sql.files.maxPartitionBytes", "700")
    assert run_search("resumed") == uninterrupted


def test_multiple_grids_reuse_prepared_folds(fruit, monkeypatch):
    calls, original_prepare = [], TrainingSet.prepare
    monkeypatch.setattr(
        TrainingSet, "prepare", lambda *args: calls.append(1) or original_prepare(*args)
    )
    results = CrossValidation(FRUIT_SPEC).tune_each(
        fruit, [[settings] for settings in SMALL_MODELS]
    )
    assert [result.best for result in results] == SMALL_MODELS
    assert len(calls) == 3 + 1


def test_partial_dependence_uses_exact_quantiles(fruit, harvest):
    classifier = fit_classifier(fruit, FRUIT_SPEC, SMALL_MODELS[0])
    records = harvest.withColumn("noise", col("line_id") + 51.0)
    dependence_df = inspection.partial_dependence(classifier, records, n_bins=3).filter(
        "feature = 'noise'"
    )
    assert_rows_equal(
        dependence_df.select("value"), [(1.0,), (10_000.0,), (20_000.0,), (30_000.0,)]
    )


def test_column_is_permuted_across_all_partitions(fruit, many_partitions):
    pairs = inspection.with_permuted_column(fruit, "line_id", seed=1).select(
        "line_id", "donated"
    )
    original_ids, permuted_ids = zip(*pairs.collect(), strict=True)
    assert sorted(original_ids) == sorted(permuted_ids) == list(range(-50, 350))
    assert abs(np.corrcoef(original_ids, permuted_ids)[0, 1]) < 0.15


def test_permutation_importance_is_undefined_with_one_class(fruit):
    classifier = fit_classifier(fruit, FRUIT_SPEC, SMALL_MODELS[0])
    importance_df = inspection.permutation_importance(
        classifier, fruit.filter("state = 'ripe'")
    )
    expected = [("colour", None, 1), ("noise", None, 2), ("size", None, 3)]
    assert_rows_equal(importance_df.select("feature", "auc_drop", "rank"), expected)


def test_partial_dependence_matches_rescoring_with_each_value(fruit):
    classifier = fit_classifier(fruit, FRUIT_SPEC, SMALL_MODELS[0])
    dependence_rows = inspection.partial_dependence(
        classifier, fruit, n_bins=2
    ).collect()
    assert {row.value for row in dependence_rows if row.feature == "size"} >= {0.0, 9.0}
    for feature, value, n_records, mean_score in dependence_rows:
        rows = scores(classifier, fruit.withColumn(feature, lit(value)))
        assert (n_records, mean_score) == pytest.approx(
            (400, np.mean([r.score for r in rows]))
        )


@pytest.mark.parametrize(("min_gain", "attempts"), [(1.0, [2]), (-1.0, [2, 4, 5])])
def test_early_stopping_adds_rounds_only_while_loss_improves(
    fruit, fits, min_gain, attempts
):
    best_model, history = selection.fit_with_early_stopping(
        *split_fold(fruit, 0, 3),
        FRUIT_SPEC,
        Boosting(5, max_depth=1),
        min_gain,
        first_attempt=2,
    )
    rows = sorted(history.collect())
    assert [settings.num_rounds for settings in fits] == attempts
    assert [row.iteration for row in rows] == list(range(1, attempts[-1] + 1))
    best_row = min(rows, key=lambda row: row.valid_loss)
    assert [row for row in rows if row.is_kept] == [best_row]
    assert best_model.trees.getNumTrees == best_row.iteration
