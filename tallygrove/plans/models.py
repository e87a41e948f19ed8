"""Queries that train classifiers, mostly for census income. Test data is never used to fit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, unix_date, when

from tallygrove.jobs.classification import (
    export_portable_model,
    compute_test_curves,
    score_latest_records,
    build_search_report,
)
from tallygrove.models import anatomy, inspection, selection
from tallygrove.models.classifier import Classifier
from tallygrove.models.ensembles import (
    BOOSTING_GRID,
    DEFAULT_BOOSTING,
    DEFAULT_FOREST,
    FOREST_GRID,
    Boosting,
    Forest,
    Settings,
)
from tallygrove.models.multiclass import fit_multiclass, predict_classes
from tallygrove.models.resumable import resume_grid_search
from tallygrove.models.training import TrainingSet, fit_classifier
from tallygrove.models.tuning import CrossValidation, split_fold
from tallygrove.operators.confusion import class_report
from tallygrove.operators.encoding import conform_to_spec
from tallygrove.operators.projection import rename_columns
from tallygrove.plans.inputs import read_held_out_records, read_training_records
from tallygrove.session import materialize, run_concurrently, new_scratch_path
from tallygrove.sources.tables import read_repartitioned_table
from tallygrove.spec import CENSUS, Role, TableSpec

# Disable bootstrap sampling so that node counts can be verified against the training data.
AUDITABLE_FOREST = Forest(
    bootstrap=False, impurity="entropy", min_gain=0.001, min_child_records=20
)

ORDER_STATUS = TableSpec(
    fields={
        "o_orderkey": Role.PASS_THROUGH,
        "o_totalprice": Role.NUMERIC,
        "order_day": Role.NUMERIC,
        "o_orderpriority": Role.CATEGORICAL,
        "o_orderstatus": Role.LABEL,
    }
)


def _materialize_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the training records to avoid parsing them again on every pass."""
    return materialize(read_training_records(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str, settings: Settings) -> Classifier:
    return fit_classifier(
        _materialize_training_records(spark, data_dir), CENSUS, settings
    )


def _prepare_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.prepare(_materialize_training_records(spark, data_dir), CENSUS)


def _tune_by_f1(
    spark: SparkSession, data_dir: str, grid: tuple[Settings, ...]
) -> DataFrame:
    tuning_result = CrossValidation(CENSUS, "weighted_f1").tune(
        _materialize_training_records(spark, data_dir), grid
    )
    report = build_search_report(
        tuning_result, read_held_out_records(spark, data_dir), "accuracy"
    )
    return rename_columns(report, {"mean_weighted_f1": "mean_f1"})


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default random forest's score and prediction for every test record."""
    forest = _fit(spark, data_dir, DEFAULT_FOREST)
    return forest.predict(read_held_out_records(spark, data_dir), ["line_id"])


def boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default boosting model's score and prediction for every test record."""
    boosting_model = _fit(spark, data_dir, DEFAULT_BOOSTING)
    return boosting_model.predict(read_held_out_records(spark, data_dir), ["line_id"])


def forest_tuning_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest grid search by weighted F1 and report the best model's test accuracy."""
    return _tune_by_f1(spark, data_dir, FOREST_GRID)


def boosting_tuning_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the boosting grid search by weighted F1 and report the best model's test accuracy."""
    return _tune_by_f1(spark, data_dir, BOOSTING_GRID)


def model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a forest and list the best model's parameters with their values and descriptions."""
    tuning_result = CrossValidation(CENSUS).tune(
        _materialize_training_records(spark, data_dir), FOREST_GRID
    )
    return inspection.get_model_params(spark, tuning_result.classifier)


def boosting_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test log loss per boosting round to show convergence and overfitting."""
    training_set = _prepare_training_set(spark, data_dir)
    test = read_held_out_records(spark, data_dir)
    boosting_model = training_set.fit(DEFAULT_BOOSTING)
    return inspection.compute_loss_curves(boosting_model, training_set, test)


def held_out_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC curves for the default forest and boosting models on the same test set."""
    training_set = _prepare_training_set(spark, data_dir)
    test = read_held_out_records(spark, data_dir)
    forest, boosting_model = run_concurrently(
        spark, training_set.fit, [DEFAULT_FOREST, DEFAULT_BOOSTING]
    )
    points = compute_test_curves({"forest": forest, "boosting": boosting_model}, test)
    # Each curve starts at (0, 0), even if a class has no test records.
    zero_at_origin = when(isnull("threshold"), 0.0)
    rates = [zero_at_origin.otherwise(col(rate)).alias(rate) for rate in ("fpr", "tpr")]
    return points.select("model", "threshold", "n_pos", "n_neg", *rates)


def forest_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest threshold that maximizes training F-measure with 0.5 on the test set."""
    train = _materialize_training_records(spark, data_dir)
    test = read_held_out_records(spark, data_dir)
    return selection.compare_thresholds(
        fit_classifier(train, CENSUS, DEFAULT_FOREST), train, test
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the default forest, reload it and score the latest version of each intake record."""
    scratch_dir = new_scratch_path(spark, "saved-model")
    _fit(spark, data_dir, DEFAULT_FOREST).save(spark, f"{scratch_dir}/model")
    messages = read_repartitioned_table(spark, data_dir, "census_intake").drop(
        "received_at"
    )
    return score_latest_records(
        messages, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold forest score for every training record."""
    return selection.compute_out_of_fold_scores(
        _materialize_training_records(spark, data_dir), CENSUS, DEFAULT_FOREST
    )


def resumable_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest grid search on fold 0, then resume it for the remaining folds."""
    records = _materialize_training_records(spark, data_dir)
    cross_validation = CrossValidation(CENSUS, hashed_folds=False)
    grid = [settings for settings in FOREST_GRID if settings.feature_subset == "auto"]
    checkpoint_path = new_scratch_path(spark, "forest-search")
    resume_grid_search(records, cross_validation, grid, checkpoint_path, folds=[0])
    return resume_grid_search(records, cross_validation, grid, checkpoint_path)


def forest_errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default forest's test errors by category to show where it underperforms."""
    forest = _fit(spark, data_dir, DEFAULT_FOREST)
    return inspection.compute_errors_by_category(
        forest, read_held_out_records(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the default forest's test ROC AUC when each feature is permuted."""
    forest = _fit(spark, data_dir, DEFAULT_FOREST)
    return inspection.permutation_importance(
        forest, read_held_out_records(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default forest's mean test score as a function of each numeric feature."""
    forest = _fit(spark, data_dir, DEFAULT_FOREST)
    return inspection.partial_dependence(forest, read_held_out_records(spark, data_dir))


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward feature elimination with forests, validating on a third of the training set."""
    train, validation = split_fold(
        _materialize_training_records(spark, data_dir), fold=0, n_folds=3
    )
    return selection.eliminate_features(train, validation, CENSUS, DEFAULT_FOREST)


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation loss history for up to 50 boosting rounds with early stopping."""
    train, validation = split_fold(
        _materialize_training_records(spark, data_dir), fold=0, n_folds=3
    )
    _, history = selection.fit_with_early_stopping(
        train, validation, CENSUS, Boosting(num_rounds=50)
    )
    return history


def portable_model_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Export the default forest as a standard pipeline, scoring the test set before and after."""
    train = read_training_records(spark, data_dir)
    test = read_held_out_records(spark, data_dir)
    return export_portable_model(
        train, test, model_path or new_scratch_path(spark, "portable-model")
    )


def forest_tree_nodes(
    spark: SparkSession, data_dir: str, settings: Forest = AUDITABLE_FOREST
) -> DataFrame:
    """List each forest node's split rule, training counts, impurity and gain for auditing."""
    return anatomy.get_tree_nodes(spark, _fit(spark, data_dir, settings))


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the default forest's test scores into a base rate and feature contributions."""
    forest = _fit(spark, data_dir, DEFAULT_FOREST)
    return anatomy.compute_feature_contributions(
        forest, read_held_out_records(spark, data_dir), ["line_id"]
    )


def order_status_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict order status from price, date and priority, and evaluate on a held-out third."""
    order_day = unix_date(col("o_orderdate").cast("date"))
    orders = read_repartitioned_table(spark, data_dir, "orders").withColumn(
        "order_day", order_day
    )
    records = conform_to_spec(orders, ORDER_STATUS).withColumn(
        "line_id", col("o_orderkey")
    )
    train, test = split_fold(records, fold=0, n_folds=3, hashed=True)
    forest = fit_multiclass(train, ORDER_STATUS, DEFAULT_FOREST)
    return class_report(predict_classes(forest, test), forest.spec.classes)
