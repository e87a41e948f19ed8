"""Check held-out quality and internal consistency of the named model queries on census tables."""

from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest

from tallygrove.plans import census_sql, models
from tallygrove.spec import CENSUS
from tests.support import assert_rows_equal, pairwise_auc, fetch_sql_rows

pytestmark = pytest.mark.slow

NOISE_FEATURES = {"fnlwgt", "race", "sex"}


@pytest.fixture(scope="module")
def run(spark, typical_dir):
    return lambda query: query(spark, typical_dir).collect()


@pytest.fixture(scope="module")
def train_labels(typical_dir):
    return dict(
        fetch_sql_rows(
            typical_dir, f"SELECT line_id, label FROM {census_sql.TRAINING_RECORDS}"
        )
    )


@pytest.fixture(scope="module")
def held_out_labels(typical_dir):
    return dict(
        fetch_sql_rows(
            typical_dir, f"SELECT line_id, label FROM {census_sql.HELD_OUT_RECORDS}"
        )
    )


@pytest.fixture(scope="module")
def forest_rows(run):
    return run(models.forest_predictions)


@pytest.fixture(scope="module")
def boosting_rows(run):
    return run(models.boosting_predictions)


def auc(rows):
    return pairwise_auc((row.label, row.score) for row in rows)


def test_predictions_cover_all_test_records_and_beat_baseline(
    forest_rows, boosting_rows, held_out_labels
):
    for rows in (forest_rows, boosting_rows):
        assert_rows_equal([row[:2] for row in rows], held_out_labels.items())
        assert all(
            0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in rows
        )
        assert 0.85 < auc(rows) < 0.95
        assert fmean(r.prediction == r.label for r in rows) > 1 - fmean(
            held_out_labels.values()
        )


def test_held_out_roc_curves_match_predictions(run, forest_rows, boosting_rows):
    points = run(models.held_out_roc_curves)
    for model, rows in {"forest": forest_rows, "boosting": boosting_rows}.items():
        curve = [point for point in points if point.model == model]
        fpr, tpr = zip(*sorted((point.fpr, point.tpr) for point in curve), strict=True)
        assert len(curve) == len({row.score for row in rows}) + 1
        assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1)
        assert np.trapezoid(tpr, fpr) == pytest.approx(auc(rows))


def test_boosting_loss_decreases_to_log_loss_of_predictions(
    run, boosting_rows, train_labels
):
    history = sorted(run(models.boosting_loss_history))
    sizes = (len(train_labels), len(boosting_rows))
    assert [row[:3] for row in history] == [(i, *sizes) for i in range(1, 21)]
    assert history[-1].train_loss < history[0].train_loss
    assert 0.25 < history[-1].test_loss < min(history[0].test_loss, 0.42)
    log_loss = -fmean(
        np.log(row.score if row.label else 1 - row.score) for row in boosting_rows
    )
    assert history[-1].test_loss == pytest.approx(log_loss)


def test_errors_by_group_match_predictions(run, forest_rows, typical_dir):
    predictions_by_id = {row.line_id: row for row in forest_rows}
    unpivot_sql = f"SELECT line_id, field, value FROM {census_sql.unpivot_categories_sql(census_sql.HELD_OUT_RECORDS)}"
    counts_by_group = {}
    for line_id, field, value in fetch_sql_rows(typical_dir, unpivot_sql):
        _, label, _, prediction = predictions_by_id[line_id]
        counts_by_group.setdefault((field, value), Counter())[label, prediction] += 1
    expected = []
    for group, counts in counts_by_group.items():
        n_pos = counts[1, 0] + counts[1, 1]
        n_neg = counts[0, 0] + counts[0, 1]
        tp = counts[1, 1]
        fp = counts[0, 1]
        rates = (tp / n_pos if n_pos else None, fp / n_neg if n_neg else None)
        expected.append(
            (*group, n_pos, n_neg, tp, fp, *rates, (tp + counts[0, 0]) / counts.total())
        )
    assert_rows_equal(run(models.forest_errors_by_group), expected)


def test_selected_threshold_improves_f_measure(run, forest_rows):
    best, default = sorted(run(models.forest_threshold_choice))
    assert (best.rule, default.rule, default.threshold) == ("best_f", "default", 0.5)
    assert best.train_f >= default.train_f > 0.3
    assert best.test_f > 0.55
    for rule in (best, default):
        counts = Counter(
            (row.label, row.score >= rule.threshold) for row in forest_rows
        )
        assert (rule.tp, rule.fp, rule.fn, rule.tn) == (
            counts[1, 1],
            counts[0, 1],
            counts[1, 0],
            counts[0, 0],
        )


def test_permutation_reduces_auc_only_for_informative_features(run, forest_rows):
    rows = sorted(run(models.permutation_importance), key=lambda row: row.rank)
    assert sorted(row.feature for row in rows) == sorted(CENSUS.features)
    assert rows == sorted(rows, key=lambda row: (-row.auc_drop, row.feature))
    assert (rows[0].n_test, rows[0].base_auc) == pytest.approx(
        (len(forest_rows), auc(forest_rows))
    )
    assert rows[0].auc_drop > 0.015
    assert all(
        abs(row.auc_drop) < 0.01 for row in rows if row.feature in NOISE_FEATURES
    )


def test_partial_dependence_increases_with_education_but_not_sampling_weight(run):
    rows = sorted(run(models.partial_dependence))
    education_scores, weight_scores = (
        [row.mean_score for row in rows if row.feature == name]
        for name in ("education_num", "fnlwgt")
    )
    assert (
        education_scores[-1] - education_scores[0]
        > 0.05
        > max(weight_scores) - min(weight_scores)
    )


def test_out_of_fold_scores(run, train_labels):
    rows = run(models.out_of_fold_scores)
    assert_rows_equal(
        [row[:3] for row in rows], [(i, i % 3, y) for i, y in train_labels.items()]
    )
    assert all(
        0.82 < auc(row for row in rows if row.fold == fold) < 0.95 for fold in range(3)
    )


def test_saved_model_scores_latest_version_of_each_record(run, typical_dir):
    latest_sql = f"SELECT record_id, message_id, marital_status FROM {census_sql.LATEST_MESSAGES}"
    status_by_key = {row[:2]: row[2] for row in fetch_sql_rows(typical_dir, latest_sql)}
    rows = run(models.saved_model_scoring)
    assert_rows_equal([row[:2] for row in rows], status_by_key)
    wedded_mean, single_mean = (
        fmean(row.score for row in rows if status_by_key[row[:2]] == s)
        for s in ("Wedded", "Single")
    )
    assert wedded_mean - single_mean > 0.15


@pytest.mark.parametrize(
    "query", [models.forest_tuning_by_f1, models.boosting_tuning_by_f1]
)
def test_grid_search_selects_best_mean_f1(run, train_labels, query):
    rows = run(query)
    best = max(rows, key=lambda row: row.mean_f1)
    assert len({row[:3] for row in rows}) == len(rows) == 27
    assert {row.n_train for row in rows} == {len(train_labels)}
    assert [row for row in rows if row.is_best or row.test_accuracy is not None] == [
        best
    ]
    assert min(best.mean_f1, best.test_accuracy) > 0.8


def test_model_parameters_describe_best_model(run):
    params = {row.param: row for row in run(models.model_parameters)}
    assert params["numTrees"].value in ("10", "50", "100")
    assert params["subsamplingRate"].value in ("0.5", "0.7", "1.0")
    assert (params["maxBins"].value, params["impurity"].value) == ("100", "gini")
    assert all(row.doc for row in params.values())


def test_resumable_search_completes_in_two_runs(run, train_labels):
    rows = run(models.resumable_forest_search)
    fold_sizes = Counter(line_id % 3 for line_id in train_labels)
    assert len({row[:3] for row in rows}) == len(rows) == 27
    for row in rows:
        assert (row.n_held_out, row.n_fit) == (
            fold_sizes[row.fold],
            fold_sizes.total() - fold_sizes[row.fold],
        )
        assert row.run_no == (1 if row.fold == 0 else 2)
        assert 0.82 < row.auc < 0.95


def test_backward_elimination_drops_noise_features_and_preserves_auc(run):
    rows = run(models.backward_feature_elimination)
    remaining = set(CENSUS.features)
    assert len(rows) == 56
    for round_no in range(1, 8):
        ranking = sorted(
            (r.importance, r.feature, r) for r in rows if r.round_no == round_no
        )
        importances, features, round_rows = zip(*ranking, strict=True)
        assert set(features) == remaining
        assert sum(importances) == pytest.approx(1)
        assert tuple(row.feature for row in round_rows if row.dropped) == features[:2]
        assert round_no > 4 or round_rows[0].valid_auc > 0.82
        assert round_no < 6 or not remaining & NOISE_FEATURES
        remaining = set(features[2:])


def test_boosting_stops_early_at_first_gain_below_tolerance(run):
    rows = sorted(run(models.boosting_early_stopping))
    *gains, last_gain = [a.valid_loss - b.valid_loss for a, b in pairwise(rows)]
    assert min(gains) >= 0.001
    assert last_gain < 0.001 or len(rows) == 50
    (selected_loss,) = [row.valid_loss for row in rows if row.is_kept]
    assert (
        0.25
        < selected_loss
        == min(row.valid_loss for row in rows)
        < min(rows[0].valid_loss, 0.45)
    )


def test_portable_model_scores_are_unchanged_after_reload(run, held_out_labels):
    rows = run(models.portable_model_job)
    assert_rows_equal([row[:2] for row in rows], held_out_labels.items())
    assert all(
        r.score == r.fitted_score and r.prediction == (r.score > 0.5) for r in rows
    )
    assert 0.85 < auc(rows) < 0.95


def test_split_rules_reproduce_node_statistics_on_training_records(run, typical_dir):
    nodes = {
        (node.tree_no, node.node_no): node for node in run(models.forest_tree_nodes)
    }
    records_sql = (
        f"SELECT label, {', '.join(CENSUS.features)} FROM {census_sql.TRAINING_RECORDS}"
    )
    n_records, n_pos = Counter(), Counter()
    for label, *values in fetch_sql_rows(typical_dir, records_sql):
        record = dict(zip(CENSUS.features, values, strict=True))
        for tree_no in range(20):
            key = (tree_no, 1)
            while node := nodes.get(key):
                n_records[key], n_pos[key] = n_records[key] + 1, n_pos[key] + label
                value = (
                    "?" if record.get(node.feature) is None else record[node.feature]
                )
                if node.threshold is None:
                    goes_left = value in (node.left_values or "").split(", ")
                else:
                    goes_left = value <= node.threshold
                key = (tree_no, 2 * node.node_no + (not goes_left))
    for (tree_no, node_no), node in nodes.items():
        key = tree_no, node_no
        assert (node.n_records, node.n_pos) == (n_records[key], n_pos[key])
        assert node.n_records >= 20
        class_probs = [
            n / node.n_records for n in (node.n_pos, node.n_records - node.n_pos) if n
        ]
        assert node.impurity == pytest.approx(-sum(p * np.log2(p) for p in class_probs))
        if node.feature:
            children = [nodes[tree_no, 2 * node_no + side] for side in (0, 1)]
            weighted_impurity = (
                sum(c.impurity * c.n_records for c in children) / node.n_records
            )
            assert (
                0.001 <= node.gain == pytest.approx(node.impurity - weighted_impurity)
            )


def test_feature_contributions_sum_to_forest_scores(run, forest_rows):
    rows = run(models.score_contributions)
    totals = Counter()
    importances = Counter()
    for row in rows:
        totals[row.line_id] += row.contribution
        importances[row.feature] += abs(row.contribution) / len(forest_rows)
    assert len({row[:2] for row in rows}) == len(rows) == 14 * len(forest_rows)
    expected = [(row.line_id, row.score) for row in forest_rows]
    assert_rows_equal({(row.line_id, row.score) for row in rows}, expected)
    assert_rows_equal(
        [(line_id, rows[0].base + total) for line_id, total in totals.items()], expected
    )
    assert (
        importances["marital_status"] + importances["relationship"]
        > 0.08
        > 8 * importances["fnlwgt"]
    )


def test_order_status_forest_is_evaluated_on_one_third_holdout(run, typical_dir):
    rows = run(models.order_status_forest)
    ((n_orders, n_classes),) = fetch_sql_rows(
        typical_dir, "SELECT count(*), count(DISTINCT o_orderstatus) FROM orders"
    )
    n_held_out = sum(row["count"] for row in rows)
    n_correct = sum(
        row["count"] for row in rows if row.true_class == row.predicted_class
    )
    assert len(rows) == n_classes**2 == 9
    assert n_held_out == pytest.approx(n_orders / 3, rel=0.05)
    assert rows[0].accuracy == pytest.approx(n_correct / n_held_out)
