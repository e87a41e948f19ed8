"""Scoring and persistence for fitted classifiers.

A classifier includes its spec and category codes, so it can score typed, unencoded records.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get

from tallygrove.models.ensembles import Trees, truncate_ensemble
from tallygrove.operators.encoding import encode_declared_label, encode_inline
from tallygrove.operators.projection import with_pushdown_barrier
from tallygrove.sources.sinks import check_safe_to_overwrite
from tallygrove.sources.storage import create_file, read_file
from tallygrove.spec import TableSpec

# Entries in a saved model directory, including checksum files.
MODEL_ENTRIES = (
    "trees",
    "spec.json",
    "model.json",
    ".spec.json.crc",
    ".model.json.crc",
)

_TREE_TYPES = {
    "forest": RandomForestClassificationModel,
    "boosting": GBTClassificationModel,
}


@dataclass(frozen=True)
class Featurizer:
    """Feature encoder defined by a spec and each field's known categories, ordered by code."""

    spec: TableSpec
    values: Mapping[str, Sequence[str]]

    @cached_property
    def _slots(self) -> Column:
        codes = [
            encode_inline(field, self.values[field]) for field in self.spec.categorical
        ]
        return array(*self.spec.numeric, *codes).alias("features")

    def encode(self, records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return `keep_cols`, `label` if present, and `features` as an array."""
        label_cols = (
            [encode_declared_label(self.spec)]
            if self.spec.label in records.columns
            else []
        )
        return records.select(*keep_cols, *label_cols, self._slots)

    def vectorize(self, encoded: DataFrame) -> DataFrame:
        """Convert `features` to vectors, marking categorical features as nominal in the metadata.

        Vectors are always dense because trees read individual elements, which is slow on sparse
        vectors.
        """
        slots = [
            {"idx": idx, "name": name} for idx, name in enumerate(self.spec.features)
        ]
        n_numeric = len(self.spec.numeric)
        nominal = [
            s | {"num_vals": len(self.values[s["name"]]) + 1} for s in slots[n_numeric:]
        ]
        attrs_by_type = {"numeric": slots[:n_numeric], "nominal": nominal}
        attributes = {
            attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
        }
        return encoded.withColumn("features", array_to_vector("features")).withMetadata(
            "features", {"ml_attr": {"attrs": attributes, "num_attrs": len(slots)}}
        )

    def transform(self, records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Encode and vectorize the records."""
        return self.vectorize(self.encode(records, keep_cols))


@dataclass(frozen=True)
class Classifier:
    """A fitted tree ensemble with the featurizer needed to score raw records."""

    featurizer: Featurizer
    trees: Trees

    @property
    def spec(self) -> TableSpec:
        return self.featurizer.spec

    def truncated(self, n_trees: int) -> "Classifier":
        """Return a classifier that uses only the first `n_trees` trees."""
        return replace(self, trees=truncate_ensemble(self.trees, n_trees))

    def predict(self, records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Score a batch or streaming DataFrame.

        Returns `keep_cols`, `label` if present, `score` (the positive-class probability) and
        `prediction` (1 if the score exceeds 0.5, otherwise 0).
        """
        return self.predict_encoded(self.featurizer.encode(records, keep_cols))

    def predict_encoded(self, encoded: DataFrame) -> DataFrame:
        """Like `predict`, but for rows already encoded by `Featurizer.encode`."""
        if len(self.spec.classes) != 2:
            raise ValueError(f"a score needs two classes, not {self.spec.classes}")
        scored = with_score(self.featurizer.vectorize(encoded), self.trees)
        return with_prediction(scored.drop("features"))

    def labelled_scores(self, records: DataFrame) -> DataFrame:
        """Return `(label, score)` for computing metrics, dropping records with no known class."""
        return self.predict(records).select("label", "score").dropna(subset="label")

    def identity(self) -> str:
        """Return a fingerprint that is unique to this fit and stable across save and load."""
        parts = [self.trees.toDebugString, self.spec.to_json(), self.featurizer.values]
        return hashlib.sha256(json.dumps(parts).encode()).hexdigest()

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Save the trees, category codes and spec to a new directory.

        With `overwrite`, an existing model is replaced, but the directory must hold nothing else.
        """
        family = next(
            name for name, cls in _TREE_TYPES.items() if isinstance(self.trees, cls)
        )
        writer = self.trees.write().session(spark)
        if overwrite:
            check_safe_to_overwrite(spark, path, MODEL_ENTRIES)
            writer.overwrite()
        writer.save(f"{path}/trees")
        create_file(spark, f"{path}/spec.json", self.spec.to_json(), overwrite)
        metadata = {"family": family, "category_values": self.featurizer.values}
        create_file(spark, f"{path}/model.json", json.dumps(metadata), overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        metadata = json.loads(read_file(spark, f"{path}/model.json"))
        spec = TableSpec.from_json(read_file(spark, f"{path}/spec.json"))
        trees = (
            _TREE_TYPES[metadata["family"]].read().session(spark).load(f"{path}/trees")
        )
        return cls(Featurizer(spec, metadata["category_values"]), trees)


def with_score(
    vectors: DataFrame, trees: Trees, output_col: str = "score"
) -> DataFrame:
    """Add the positive-class probability as `output_col`. Requires a `features` column."""
    prob_col = trees.getProbabilityCol()
    score = get(vector_to_array(prob_col), 1)
    return with_pushdown_barrier(trees.transform(vectors), {output_col: score}).drop(
        prob_col
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a `prediction` column with the more probable class; ties go to class 0."""
    return scored.withColumn("prediction", (col("score") > 0.5).cast("double"))
