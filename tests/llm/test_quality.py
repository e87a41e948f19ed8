"""Tests for positive-unlabelled learning on clean and corrupted synthetic text."""

import numpy as np
import pytest

from tallygrove.llm.quality import PositiveUnlabelledTrainer, non_negative_risk_gradient
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(15)),
]


def generate_sample_text(seed, is_high_quality):
    text = generate_text(seed, 40 + seed % 100)
    return text if is_high_quality else TEXT_CORRUPTIONS[seed % 3](text)


@pytest.fixture(scope="module")
def model(spark):
    trainer = PositiveUnlabelledTrainer()
    positive_df = create_documents_df(
        spark, [(i, generate_sample_text(i, True)) for i in range(400)]
    )
    unlabelled_df = create_documents_df(
        spark, [(i, generate_sample_text(i, i % 10 < 7)) for i in range(1000, 2000)]
    )
    return trainer.fit(trainer.describe(positive_df), trainer.describe(unlabelled_df))


def test_model_estimates_class_prior_and_classifies_held_out_texts(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.05)
    held_out_df = create_documents_df(
        spark, [(i, generate_sample_text(i, i % 2)) for i in range(5000, 5200)]
    )
    scores = model.score_documents(held_out_df).collect()
    assert np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in scores]) > 0.95


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.2, False), (0.95, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, is_clamped):
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.ones(3)

    def compute_risk(w):
        positive_score, unlabelled_score = (
            np.mean(1 / (1 + np.exp(-x @ w))) for x in (positives, unlabelled)
        )
        assert (unlabelled_score < prior * positive_score) == is_clamped
        return prior * (1 - positive_score) + max(
            0, unlabelled_score - prior * positive_score
        )

    numerical_gradient = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    analytic_gradient = non_negative_risk_gradient(
        weights, positives, unlabelled, prior
    )
    assert analytic_gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_edge_case_rows_get_valid_and_consistent_scores(spark, model):
    rows = model.score_documents(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert dict(rows)[1] == dict(rows)[2]
    assert_rows_equal(model.score_documents(create_documents_df(spark, [])), [])


def test_scores_default_to_one_half_without_positive_examples(spark):
    trainer = PositiveUnlabelledTrainer()
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:4])
    model = trainer.fit(
        trainer.describe(create_documents_df(spark, [])), trainer.describe(docs_df)
    )
    assert {row.score for row in model.score_documents(docs_df).collect()} == {0.5}
