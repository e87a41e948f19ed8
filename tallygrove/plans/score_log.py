"""Queries on the scoring log of deployed classifiers.

Each metric excludes rows that lack a 0/1 label or the finite score or 0/1 prediction it requires.
Records logged more than once are not deduplicated unless a query states otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.operators import calibration, comparison, confusion, curves
from tallygrove.operators.joins import join_lookup
from tallygrove.operators.sketches import sketched_roc_auc
from tallygrove.session import new_scratch_path
from tallygrove.sources.sinks import write_report
from tallygrove.sources.tables import read_table

_PER_MODEL = ("model",)


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(_read_score_log(spark, data_dir), _PER_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return curves.roc_auc(_threshold_counts(spark, data_dir), _PER_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model with a single-pass, bounded sketch, for logs too large to sort."""
    return sketched_roc_auc(_read_score_log(spark, data_dir), _PER_MODEL)


def roc_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC with its standard error and 95% confidence interval."""
    return curves.roc_auc_interval(_threshold_counts(spark, data_dir), _PER_MODEL)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision (PR AUC), useful when the positive class is rare."""
    return curves.average_precision(_threshold_counts(spark, data_dir), _PER_MODEL)


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative recall by score decile, highest scores first."""
    return curves.cumulative_gains(_threshold_counts(spark, data_dir), _PER_MODEL)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and class-weighted F1, precision, TPR and FPR."""
    return confusion.weighted_metrics(_read_score_log(spark, data_dir), _PER_MODEL)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class confusion counts, precision, recall and F1, which weighted averages hide."""
    return confusion.per_class_metrics(_read_score_log(spark, data_dir), _PER_MODEL)


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per model from 0/1 predictions, for when scores are missing or unreliable."""
    return confusion.hard_label_auc(_read_score_log(spark, data_dir), _PER_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each model's exact ROC curve."""
    points = curves.roc_points(_threshold_counts(spark, data_dir))
    return points.select("model", "threshold", "fpr", "tpr")


def thinned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to at most 1,000 points, enough for an accurate plot."""
    return curves.downsample_roc_points(_threshold_counts(spark, data_dir), _PER_MODEL)


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F-measure at every threshold."""
    return curves.f_measure_points(_threshold_counts(spark, data_dir), _PER_MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's maximum F-measure and the corresponding threshold."""
    return curves.best_threshold(_threshold_counts(spark, data_dir), _PER_MODEL)


def apply_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify every log entry, labelled or not, using its model's best threshold."""
    scores = _read_score_log(spark, data_dir).select("score_id", "model", "score")
    thresholds = best_threshold(spark, data_dir).select("model", "threshold")
    reclassified = curves.apply_threshold(
        join_lookup(scores, thresholds, "model"), col("threshold"), "new_prediction"
    )
    return reclassified.select("score_id", "model", "threshold", "new_prediction")


def logged_model_report(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Compare the forest and boosting models on their latest predictions for shared records.
    Write the report as CSV, then read it back and return it."""
    predictions = comparison.get_predictions_on_shared_records(
        _read_score_log(spark, data_dir), ["forest", "boosting"]
    )
    report = comparison.unpivot_metrics(comparison.compare_models(predictions))
    return write_report(report, report_path or new_scratch_path(spark, "model-report"))


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the forest and boosting ROC AUCs differ significantly (DeLong's test)."""
    return comparison.compute_auc_difference(
        _read_score_log(spark, data_dir), "forest", "boosting"
    )


def fold_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean ROC AUC across validation folds."""
    return comparison.rank_by_fold_auc(_read_score_log(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disagreement and correctness per model pair on each record's latest predictions."""
    return comparison.compute_pairwise_disagreement(_read_score_log(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed positive rate in ten score bins."""
    return calibration.compute_calibration_bins(
        _read_score_log(spark, data_dir), _PER_MODEL
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic score-to-probability curve per model so that thresholds are comparable."""
    return calibration.fit_logistic_curves(_read_score_log(spark, data_dir))
