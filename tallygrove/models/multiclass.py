"""Multiclass classification with random forests."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    element_at,
    lit,
    map_from_arrays,
)

from tallygrove.models.classifier import Classifier
from tallygrove.models.ensembles import Forest
from tallygrove.models.training import TrainingSet
from tallygrove.operators.projection import with_pushdown_barrier
from tallygrove.session import materialize
from tallygrove.spec import TableSpec


def fit_multiclass(records: DataFrame, spec: TableSpec, settings: Forest) -> Classifier:
    """Fit a forest on all of `records`, inferring the classes if the spec does not declare them."""
    return TrainingSet.prepare(materialize(records), spec).fit(settings)


def predict_classes(
    forest: Classifier, records: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `keep_cols`, `true_class` (if labelled), `predicted_class` and per-class
    `probabilities`. The most probable class is predicted, with ties broken by class order.
    """
    spec = forest.spec
    label_cols = [spec.label] if spec.label in records.columns else []
    renamed = records.withColumnsRenamed(dict.fromkeys(label_cols, "true_class"))
    keep_cols = [*keep_cols, *(["true_class"] if label_cols else [])]
    scored = with_pushdown_barrier(
        forest.trees.transform(forest.featurizer.transform(renamed, keep_cols)),
        {"shares": vector_to_array(forest.trees.getProbabilityCol())},
    )
    classes = lit(list(spec.classes))
    probabilities = F.slice("shares", 1, len(spec.classes))
    argmax_position = array_position(probabilities, array_max(probabilities)).cast(
        "int"
    )
    return scored.select(
        *keep_cols,
        element_at(classes, argmax_position).alias("predicted_class"),
        map_from_arrays(classes, probabilities).alias("probabilities"),
    )
