"""Tests for statistical operators against hand-computed results on small datasets."""

from math import log, sqrt

import pytest

from tallygrove.operators import categories, comparison, curves, word_usage
from tallygrove.operators.drift import feature_drift
from tallygrove.session import create_small_dataframe
from tallygrove.spec import TableSpec
from tests.support import assert_rows_equal

# (label, score) pairs in descending score order: positive, negative, positive, negative.
RANKED_SCORES = [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)]


@pytest.fixture(scope="module")
def counts(spark):
    return curves.threshold_counts(
        create_small_dataframe(spark, RANKED_SCORES, "label double, score double")
    )


@pytest.fixture(scope="module")
def usage(spark):
    rows = [
        (1, "the", 5),
        (2, "the", 1),
        (3, "the", 2),
        (1, "um", 1),
        (2, "um", 4),
        (3, "owl", 2),
    ]
    return create_small_dataframe(spark, rows, "account int, word string, count bigint")


def test_roc_auc_with_confidence_interval(counts):
    # Each class has DeLong placement values 1 and 1/2, with sample variance 1/8,
    # so each contributes 1/16 to the AUC variance.
    std_error = sqrt(1 / 16 + 1 / 16)
    lower_bound = 0.75 - 1.959963984540 * std_error
    assert_rows_equal(
        curves.roc_auc_interval(counts), [(0.75, std_error, lower_bound, 1.0)]
    )


def test_average_precision(counts):
    assert_rows_equal(curves.average_precision(counts), [(0.5, (1 / 1 + 2 / 3) / 2)])


def test_cumulative_gains(counts):
    steps = [(1, 0.9, 1, 0.5, 2.0), (2, 0.8, 2, 0.5, 1.0), (3, 0.7, 3, 1.0, 4 / 3)]
    assert_rows_equal(
        curves.cumulative_gains(counts, n_steps=4), [*steps, (4, 0.1, 4, 1.0, 1.0)]
    )


def test_paired_auc_difference(spark):
    score_rows = [
        (model, record_id, record_id, label, score if model == "b" else label, 1)
        for model in "ab"
        for record_id, (label, score) in enumerate(RANKED_SCORES)
    ]
    schema = "model string, record_id int, score_id int, label double, score double, prediction int"
    # Model "a" is perfect; its placement values exceed those of "b" by 0 and 1/2 in each class.
    expected = ("a", "b", 4, 1.0, 0.75, 0.25, sqrt(1 / 8), 0.25 / sqrt(1 / 8))
    assert_rows_equal(
        comparison.compute_auc_difference(
            create_small_dataframe(spark, score_rows, schema), "a", "b"
        ),
        [expected],
    )


def test_cramers_v(spark):
    rows = [("x", "p")] * 3 + [("x", None), ("y", "p")] + [("y", None)] * 3
    df = create_small_dataframe(spark, rows, "one string, other string")
    # For a 2 x 2 contingency table, V = |ad - bc| / sqrt(product of the marginal totals).
    expected = ("one", "other", 8, (3 * 3 - 1 * 1) / sqrt(4**4))
    assert_rows_equal(categories.compute_cramers_v(df, df.columns), [expected])


def test_distinctive_words(usage):
    top_words_df = word_usage.distinctive_words(usage, "account", k=1).select(
        "account", "word", "tf_idf"
    )
    expected = [
        (1, "um", log(3 / 2)),
        (2, "um", 4 * log(3 / 2)),
        (3, "owl", 2 * log(3)),
    ]
    assert_rows_equal(
        top_words_df,
        [(account, word, round(tf_idf, 6)) for account, word, tf_idf in expected],
    )


def test_stop_word_candidates(spark, usage):
    stop_words_df = create_small_dataframe(spark, [("the",)], "word string")
    assert_rows_equal(
        word_usage.stop_word_candidates(usage, "account", stop_words_df),
        [("um", 5, 2, 2 / 3)],
    )


def test_feature_drift(spark):
    spec = TableSpec({"n": "numeric", "c": "categorical"})
    schema = "week int, n double, c string"
    baseline_df = create_small_dataframe(
        spark, [(0, 1, "a"), (0, 2, "a"), (0, 3, "b"), (0, 4, None)], schema
    )
    current_df = create_small_dataframe(
        spark, [(1, 3.5, None), (1, 9, "z"), (2, 1, "a")], schema
    )
    # For the numeric feature, 75% of the baseline values are below the week 1 minimum.
    expected = [(1, "n", 2, 4, 0.75), (1, "c", 2, 4, 0.75)]
    expected += [(2, "n", 1, 4, 0.75), (2, "c", 1, 4, 0.5)]
    assert_rows_equal(feature_drift(baseline_df, current_df, spec, ["week"]), expected)
    expected_without_baseline = [(*row[:3], 0, None) for row in expected]
    assert_rows_equal(
        feature_drift(baseline_df.limit(0), current_df, spec, ["week"]),
        expected_without_baseline,
    )
