"""Check metrics and curves against worked examples, their definitions and MLlib's evaluators."""

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tallygrove.functions.metrics import Confusion
from tallygrove.operators import confusion, curves
from tallygrove.operators.calibration import fit_logistic_curves
from tallygrove.plans import score_log, score_log_sql
from tallygrove.session import create_small_dataframe
from tests.support import assert_rows_equal, pairwise_auc, fetch_sql_rows

_RNG = random.Random(2)
NOISY_SCORES = [
    (float(i % 3 == 0), round(_RNG.random() + 0.3 * (i % 3 == 0), 2))
    for i in range(400)
]


def create_scores_df(spark, rows):
    return create_small_dataframe(spark, rows, "label double, score double")


def test_worked_example(spark):
    counts = curves.threshold_counts(
        create_scores_df(spark, [(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.1)])
    )
    assert_rows_equal(curves.roc_auc(counts), [(2, 2, 0.875)])
    assert_rows_equal(
        curves.roc_points(counts).select("threshold", "fpr", "tpr"),
        [(None, 0.0, 0.0), (0.9, 0.0, 0.5), (0.6, 0.5, 1.0), (0.1, 1.0, 1.0)],
    )
    assert_rows_equal(curves.best_threshold(counts), [(0.6, 0.8)])


@pytest.mark.parametrize(
    "rows", [NOISY_SCORES, [(1, 3), (0, 3)], [(1, 0.0), (0, -0.0)], [(1, 0.3)], []]
)
def test_roc_auc_matches_pairwise_definition(spark, many_partitions, rows):
    auc_df = curves.roc_auc(
        curves.threshold_counts(create_scores_df(spark, rows))
    ).select("auc")
    assert_rows_equal(auc_df, [(pairwise_auc(rows),)])


def test_roc_auc_does_not_overflow_at_trillions_of_rows(spark):
    n = 10**12
    counts = create_small_dataframe(
        spark, [(n, n, n), (0, n, n)], "pos bigint, neg bigint, tp bigint"
    )
    assert_rows_equal(curves.roc_auc(counts), [(n, 2 * n, 0.75)])


def test_metrics_match_mllib(spark):
    df = curves.apply_threshold(create_scores_df(spark, NOISY_SCORES), 0.7)
    metrics = ["accuracy", "f1", "weightedPrecision"]
    metrics += ["weightedTruePositiveRate", "weightedFalsePositiveRate"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in metrics
    ]
    assert_rows_equal(confusion.weighted_metrics(df), [(len(NOISY_SCORES), *expected)])
    for column, actual_df in {
        "score": curves.roc_auc(curves.threshold_counts(df)),
        "prediction": confusion.hard_label_auc(df),
    }.items():
        expected_auc = BinaryClassificationEvaluator(
            rawPredictionCol=column, numBins=0
        ).evaluate(df)
        assert_rows_equal(actual_df.select("auc"), [(expected_auc,)])


def test_applying_best_threshold_reproduces_its_f_measure(spark):
    scores_df = create_scores_df(spark, NOISY_SCORES)
    threshold, f_measure = curves.best_threshold(
        curves.threshold_counts(scores_df)
    ).first()
    counts = confusion.confusion_counts(curves.apply_threshold(scores_df, threshold))
    assert_rows_equal(counts.select(Confusion.of_columns().f1()), [(f_measure,)])


def test_f_measure_tie_selects_higher_threshold(spark):
    counts = curves.threshold_counts(
        create_scores_df(spark, [(1, 0.9), (0, 0.7), (0, 0.6), (1, 0.5)])
    )
    assert_rows_equal(curves.best_threshold(counts), [(0.9, 2 / 3)])


def test_downsampled_roc_curve_is_bounded_subset_close_to_full_curve(spark, data_dir):
    full = fetch_sql_rows(data_dir, score_log_sql.ROC_CURVE)
    downsampled = score_log.thinned_roc_curve(spark, data_dir).collect()
    assert set(downsampled) <= set(full)
    models = {row[0] for row in full} - {row[0] for row in full if None in row[2:]}
    assert {row.model for row in downsampled} == models
    for model in models:
        sampled_points, all_points = (
            [row[2:] for row in rows if row[0] == model] for rows in (downsampled, full)
        )
        assert len(set(sampled_points)) == len(sampled_points) <= 1000
        assert {(0.0, 0.0), (1.0, 1.0)} <= set(sampled_points)
        distances = np.abs(
            np.array(all_points)[:, None] - np.array(sampled_points)
        ).max(axis=2)
        assert distances.min(axis=1).max() <= 2 / 999


def assert_minimizes_penalized_loss(curve, rows):
    """Assert that the penalized loss has a near-zero gradient, which by convexity is its minimum."""
    labels, scores = np.array(rows).T
    logits = curve.slope * scores + curve.intercept
    residuals = np.exp(-np.logaddexp(0, -logits)) - labels
    assert curve.n_rows == len(rows)
    assert abs(residuals @ scores + curve.slope) <= 1e-7 * (
        1 + np.abs(residuals * scores).sum()
    )
    assert abs(residuals.sum() + curve.intercept) <= 1e-7 * len(rows)
    losses = np.logaddexp(0, np.where(labels == 1, -logits, logits))
    assert curve.log_loss == pytest.approx(losses.mean(), rel=1e-9)


def test_recalibration_of_logged_models(spark, data_dir):
    rows = fetch_sql_rows(
        data_dir, f"SELECT model, label, score FROM {score_log_sql.VALID_SCORES}"
    )
    fitted = score_log.score_recalibration(spark, data_dir).collect()
    assert sorted(curve.model for curve in fitted) == sorted({row[0] for row in rows})
    for curve in fitted:
        assert_minimizes_penalized_loss(
            curve, [row[1:] for row in rows if row[0] == curve.model]
        )


def test_recalibration_of_extreme_scores_in_model_batches(spark):
    scores_by_model = {
        "separable": [(1.0, 30.0), (0.0, -30.0)] * 50,
        "huge": [(label, score * 1e200) for label, score in NOISY_SCORES],
        "huge_constant": [(label, 1e12) for label, _ in NOISY_SCORES],
        "offset": [(label, score + 1e6) for label, score in NOISY_SCORES],
        "outlier": [*NOISY_SCORES, (1.0, 1e9)],
        "far_outlier": [*NOISY_SCORES, (1.0, 1e300)],
        "contrary_outlier": [*NOISY_SCORES, (0.0, 1e30)],
        "far_contrary_outlier": [*NOISY_SCORES, (0.0, 1e100)],
        "zeros": [(1.0, 0.0)],
    }
    rows = [
        (model, *row)
        for model, model_rows in scores_by_model.items()
        for row in model_rows
    ]
    scores_df = create_small_dataframe(
        spark, rows, "model string, label double, score double"
    )
    fitted = fit_logistic_curves(scores_df, models_per_pass=4).collect()
    assert sorted(curve.model for curve in fitted) == sorted(scores_by_model)
    for curve in fitted:
        assert_minimizes_penalized_loss(curve, scores_by_model[curve.model])
