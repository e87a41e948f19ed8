"""Classification jobs on headerless delimited files. Test data never affects fitting or tuning."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallygrove.functions.metrics import Confusion
from tallygrove.models.classifier import MODEL_ENTRIES, Classifier, with_prediction
from tallygrove.models.ensembles import (
    BOOSTING_GRID,
    DEFAULT_FOREST,
    FOREST_GRID,
    TUNED_FOREST,
    Forest,
    Settings,
)
from tallygrove.models.inspection import (
    build_curve_report,
    feature_importances,
    get_model_params,
)
from tallygrove.models.multiclass import fit_multiclass, predict_classes
from tallygrove.models.portable import fit_pipeline, save_pipeline, with_pipeline_score
from tallygrove.models.training import fit_classifier, resolve_binary_classes
from tallygrove.models.tuning import CrossValidation, TuningResult, compute_metric
from tallygrove.operators.comparison import compare_models
from tallygrove.operators.confusion import class_report
from tallygrove.operators.curves import model_curves
from tallygrove.operators.encoding import encode_declared_label
from tallygrove.operators.intake import newest_versions, validate_messages
from tallygrove.operators.records import OnMalformed, filter_accepted, parse_records
from tallygrove.session import materialize, run_concurrently
from tallygrove.sources.sinks import check_safe_to_overwrite, write_report, write_table
from tallygrove.sources.text_files import read_lines, read_records
from tallygrove.spec import CENSUS, TableSpec

STUDY_GRIDS = MappingProxyType({"forest": FOREST_GRID, "boosting": BOOSTING_GRID})


def union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-model DataFrames, adding a leading `model` column to identify each one."""
    tagged_dfs = [
        df.select(lit(name).alias("model"), "*") for name, df in dfs_by_model.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def build_search_report(
    result: TuningResult, test_df: DataFrame, test_metric: str
) -> DataFrame:
    """Return grid search results with `test_<test_metric>` populated only for the best model."""
    value = compute_metric(
        result.classifier.labelled_scores(test_df), test_metric
    ).first()["value"]
    metric_col = when(col("is_best"), lit(value).cast("double"))
    return result.table(test_df.sparkSession).withColumn(
        f"test_{test_metric}", metric_col
    )


def compute_test_curves(
    classifiers: Mapping[str, Classifier], test_df: DataFrame
) -> DataFrame:
    """Compute ROC and F-measure curves for each model on the same test set."""
    scored_df = union_by_model(
        {name: classifier.predict(test_df) for name, classifier in classifiers.items()}
    )
    return model_curves(scored_df, list(classifiers))


def _read_train_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    spec: TableSpec,
    on_malformed: OnMalformed,
) -> list[DataFrame]:
    """Parse both inputs eagerly so that an invalid test file fails before the grid search starts.

    Only the training records are assigned IDs.
    """
    readers = [
        lambda: read_records(spark, train_path, spec, on_malformed),
        lambda: parse_records(read_lines(spark, test_path), spec, on_malformed),
    ]
    return run_concurrently(spark, lambda reader: materialize(reader()), readers)


def tune_on_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    grid: Sequence[Settings],
    metric: str = "auc",
    spec: TableSpec = CENSUS,
    on_malformed: OnMalformed = "drop",
    model_path: str | None = None,
) -> DataFrame:
    """Cross-validate a grid on the training set and evaluate the refit best model on the test set.

    If `model_path` is set, the best model is saved there, overwriting any existing model.
    """
    if model_path:
        check_safe_to_overwrite(spark, model_path, MODEL_ENTRIES)
    train_df, test_df = _read_train_test(
        spark, train_path, test_path, spec, on_malformed
    )
    result = CrossValidation(spec, metric).tune(train_df, grid)
    if model_path:
        result.classifier.save(spark, model_path, overwrite=True)
    return build_search_report(result, test_df, metric)


def fit_on_files(
    spark: SparkSession,
    train_path: str,
    settings: Settings,
    spec: TableSpec = CENSUS,
    on_malformed: OnMalformed = "drop",
) -> Classifier:
    """Fit a single model on all training files."""
    return fit_classifier(
        read_records(spark, train_path, spec, on_malformed), spec, settings
    )


def rank_features(
    spark: SparkSession,
    train_path: str,
    settings: Settings = TUNED_FOREST,
    spec: TableSpec = CENSUS,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Fit a model on the training files and return ranked importances by feature name."""
    return feature_importances(
        spark, fit_on_files(spark, train_path, settings, spec, on_malformed)
    )


def compute_training_curves(
    spark: SparkSession,
    train_path: str,
    settings: Settings = DEFAULT_FOREST,
    spec: TableSpec = CENSUS,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Fit a model and compute its training-set ROC curve, AUC and F-measure by threshold."""
    train_df = materialize(read_records(spark, train_path, spec, on_malformed))
    return build_curve_report(fit_classifier(train_df, spec, settings), train_df)


def run_study(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str,
    grids: Mapping[str, Sequence[Settings]] = STUDY_GRIDS,
    spec: TableSpec = CENSUS,
    on_malformed: OnMalformed = "drop",
) -> dict[str, DataFrame]:
    """Tune each model family, then save, reload and evaluate its best model on the test files.

    The best models are saved to `<report_path>/models/<family>`. Reports are returned by name and
    written as CSV under `report_path`: `comparison`, `curves` (held-out ROC and F-measure),
    `best_params` (the selected grid values), `model_params` (all parameters) and `importances`.
    Existing models and reports are overwritten.
    """
    train_df, test_df = _read_train_test(
        spark, train_path, test_path, spec, on_malformed
    )
    tuning_results = CrossValidation(spec).tune_each(train_df, list(grids.values()))
    results_by_family = dict(zip(grids, tuning_results, strict=True))

    def save_and_reload(name: str) -> Classifier:
        results_by_family[name].classifier.save(
            spark, f"{report_path}/models/{name}", overwrite=True
        )
        return Classifier.load(spark, f"{report_path}/models/{name}")

    best_models = dict(
        zip(grids, run_concurrently(spark, save_and_reload, grids), strict=True)
    )

    def union_across_models(build_df: Callable[[str], DataFrame]) -> DataFrame:
        return union_by_model({name: build_df(name) for name in grids})

    scored_df = materialize(
        union_across_models(lambda name: best_models[name].predict(test_df))
    )
    comparison = compare_models(scored_df)
    n_test = Confusion.of_columns().total().alias("n_test")
    reports = {
        "comparison": comparison.select(
            "model", n_test, *comparison.drop("model").columns
        ),
        "curves": model_curves(scored_df, list(grids)),
        "best_params": union_across_models(
            lambda name: results_by_family[name].best_params(spark)
        ),
        "model_params": union_across_models(
            lambda name: get_model_params(spark, best_models[name])
        ),
        "importances": union_across_models(
            lambda name: feature_importances(spark, best_models[name])
        ),
    }
    saved_reports = run_concurrently(
        spark,
        lambda name: write_report(reports[name], f"{report_path}/{name}"),
        reports,
    )
    return dict(zip(reports, saved_reports, strict=True))


def score_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    on_malformed: OnMalformed = "drop",
    numbered: bool = False,
    labelled: bool = False,
) -> DataFrame:
    """Read records and add `score` and `prediction` from a saved model, without refitting.

    If `labelled` is set, the input must contain the label field and the result includes `label`.
    """
    classifier = Classifier.load(spark, model_path)
    spec = classifier.spec if labelled else classifier.spec.unlabelled()
    records = read_records(spark, input_path, spec, on_malformed, numbered)
    return classifier.predict(
        records, [name for name in records.columns if name != spec.label]
    )


def classify_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    spec: TableSpec,
    output_path: str,
    target: str | None = None,
    settings: Forest = DEFAULT_FOREST,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Fit a multiclass random forest and return its `class_report` on the test files.

    Writes each test record's predicted class and probabilities, overwriting `output_path`.
    The model predicts the spec's label unless `target` names a categorical field. In that case,
    records with a null target are skipped and the original label is used only to validate lines.
    """
    model_spec = spec.predicting(target) if target else spec
    train_df, test_df = (
        read_records(spark, path, spec, on_malformed).dropna(subset=model_spec.label)
        for path in (train_path, test_path)
    )
    forest = fit_multiclass(train_df, model_spec, settings)
    predictions = write_table(
        predict_classes(forest, test_df, ["line_id"]), output_path
    )
    return class_report(predictions, forest.spec.classes)


def export_portable_model(
    train_df: DataFrame,
    test_df: DataFrame,
    model_path: str,
    spec: TableSpec = CENSUS,
    settings: Settings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit and save a standard Spark ML pipeline, returning scores from before and after reloading.

    Each test record has its `fitted_score`, plus `score` and `prediction` from the reloaded model,
    so callers can verify the save/load round trip.
    """
    train_df = materialize(train_df)
    spec = resolve_binary_classes(spec, train_df)
    fitted_model = fit_pipeline(train_df, spec, settings)
    reloaded_model = save_pipeline(train_df.sparkSession, fitted_model, model_path)
    scored_df = with_pipeline_score(test_df, fitted_model, "fitted_score")
    scored_df = with_pipeline_score(scored_df, reloaded_model, "score")
    return with_prediction(
        scored_df.select(
            "line_id", encode_declared_label(spec), "fitted_score", "score"
        )
    )


def score_latest_records(
    messages: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score each record's latest valid message with a saved model, overwriting existing scores.

    Parsing and encoding are determined entirely by the saved model.
    """
    classifier = Classifier.load(messages.sparkSession, model_path)
    validated_df = validate_messages(messages, classifier.spec, require_record_id=True)
    scored_df = classifier.predict(
        newest_versions(filter_accepted(validated_df)), ["record_id", "message_id"]
    )
    return write_table(scored_df, output_path)
