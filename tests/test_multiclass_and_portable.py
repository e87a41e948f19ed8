"""Tests for multiclass forests and portable models that load with Spark alone."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tallygrove.jobs.classification import export_portable_model
from tallygrove.models.ensembles import Forest
from tallygrove.models.multiclass import fit_multiclass, predict_classes
from tallygrove.operators.confusion import class_report
from tallygrove.operators.encoding import TableEncoder, assemble_features
from tallygrove.session import create_small_dataframe
from tallygrove.spec import TableSpec
from tests.support import assert_rows_equal

BIRD_SPEC = TableSpec({"beak": "categorical", "span": "numeric", "kind": "label"})
SCHEMA = "line_id bigint, beak string, span double, kind string"
PREDICTION_SCHEMA = "true_class string, predicted_class string"


@pytest.fixture(scope="module")
def birds(spark):
    features = [(i, ["flat", "sharp", None][i % 3], i % 10) for i in range(300)]
    labels = [
        "duck" if beak == "flat" else ["wren", "hawk"][span > 6]
        for _, beak, span in features
    ]
    return create_small_dataframe(
        spark,
        [(*row, label) for row, label in zip(features, labels, strict=True)],
        SCHEMA,
    )


def test_forest_learns_three_classes(birds):
    forest = fit_multiclass(birds, BIRD_SPEC, Forest(num_trees=5))
    assert forest.spec.classes == ("wren", "duck", "hawk")
    for row in predict_classes(forest, birds).collect():
        assert row.predicted_class == row.true_class
        assert row.probabilities[row.true_class] == max(row.probabilities.values())
        assert sum(row.probabilities.values()) == pytest.approx(1)
    unlabelled_df = predict_classes(forest, birds.drop("kind"), ["line_id"])
    assert unlabelled_df.columns == ["line_id", "predicted_class", "probabilities"]
    with pytest.raises(ValueError, match="two classes"):
        forest.predict(birds)


def test_single_training_class_is_always_predicted(birds):
    forest = fit_multiclass(
        birds.filter("kind = 'duck'"), BIRD_SPEC, Forest(num_trees=2)
    )
    assert all(
        r.probabilities == {"duck": 1} for r in predict_classes(forest, birds).collect()
    )


def test_class_metrics_match_mllib(spark):
    rng = random.Random(5)
    # Class 3 is never predicted, and class 4 never appears as a true label.
    pairs = [
        (rng.choice([0, 0, 1, 2, 3]), rng.choice([0, 1, 1, 2, 4])) for _ in range(200)
    ]
    predictions_df = create_small_dataframe(
        spark, [tuple(map(str, pair)) for pair in pairs], PREDICTION_SCHEMA
    )
    rows = class_report(predictions_df, list("0124")).collect()
    expected = [
        (str(t), str(p), pairs.count((t, p))) for t in range(4) for p in (0, 1, 2, 4)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    encoded_df = create_small_dataframe(spark, pairs, "label double, prediction double")
    metric_names = [
        "accuracy",
        "f1",
        "weightedPrecision",
        "weightedRecall",
        "weightedFalsePositiveRate",
    ]
    metrics = [
        MulticlassClassificationEvaluator(metricName=n).evaluate(encoded_df)
        for n in metric_names
    ]
    assert all(list(row[4:]) == pytest.approx(metrics) for row in rows)


def test_class_metrics_handle_single_true_class_and_empty_input(spark):
    predictions_df = create_small_dataframe(
        spark, [("a", "a"), ("a", "b")], PREDICTION_SCHEMA
    )
    metrics = (2, 0.5, 2 / 3, 1.0, 0.5, None)
    assert_rows_equal(
        class_report(predictions_df, "ab"),
        [("a", "a", 1, *metrics), ("a", "b", 1, *metrics)],
    )
    assert_rows_equal(class_report(predictions_df.limit(0), "ab"), [])


def test_exported_model_scores_unlabelled_records_with_plain_spark(birds, tmp_path):
    binary_df = birds.filter("kind <> 'hawk'")
    path = tmp_path / "model"
    for num_trees in (2, 3):
        scored_df = export_portable_model(
            binary_df, binary_df, str(path), BIRD_SPEC, Forest(num_trees)
        )
    model = PipelineModel.load(str(path))
    assert all(type(stage).__module__.startswith("pyspark.") for stage in model.stages)
    assert not any(
        "tallygrove" in file.read_text() for file in path.glob("**/metadata/part-*")
    )
    assert model.stages[-1].getNumTrees == 3
    predictions = model.transform(binary_df.drop("kind")).collect()
    assert_rows_equal(
        scored_df.select("line_id", "score"),
        [(r[0], float(r.probability[1])) for r in predictions],
    )
    with pytest.raises(FileExistsError):
        export_portable_model(binary_df, binary_df, str(tmp_path), BIRD_SPEC, Forest(2))


def test_inlined_and_joined_encodings_have_same_nominal_metadata(birds):
    inlined_schema, joined_schema = (
        assemble_features(
            TableEncoder.fit(birds, BIRD_SPEC, limit).transform(birds), BIRD_SPEC
        ).schema
        for limit in (100, 0)
    )
    assert [field.metadata for field in inlined_schema] == [
        field.metadata for field in joined_schema
    ]
    assert joined_schema["beak"].metadata == {
        "ml_attr": {"type": "nominal", "num_vals": 3}
    }
