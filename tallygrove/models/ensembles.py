"""The two model families, random forests and gradient-boosted trees, and their search grids."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from itertools import product
from math import ceil, log2, sqrt

from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

Trees = RandomForestClassificationModel | GBTClassificationModel


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters.

    Attributes:
        bootstrap: whether each tree samples records with replacement.
        impurity: 'gini' or 'entropy'.
        min_gain: minimum information gain required for a split.
        min_child_records: minimum number of records in each child after a split.
        max_memory_mb: histogram memory budget, which limits the number of nodes split per pass.
    """

    num_trees: int = 20
    subsampling_rate: float = 1.0
    feature_subset: str = "auto"
    max_depth: int = 5
    max_bins: int = 100
    seed: int = 42
    bootstrap: bool = True
    impurity: str = "gini"
    min_gain: float = 0.0
    min_child_records: int = 1
    max_memory_mb: int = 256

    @property
    def size(self) -> int:
        return self.num_trees

    def growth_rule(self, n_features: int) -> "Forest":
        """Return normalized settings that compare equal when they produce the same trees.

        Forests of different sizes produce different trees, since all trees share one RNG stream.
        """
        auto_strategy = "sqrt" if self.num_trees > 1 else "all"
        subset = _normalize_subset_strategy(
            self.feature_subset, auto_strategy, n_features
        )
        return replace(self, feature_subset=subset)

    def estimator(self) -> RandomForestClassifier:
        return _ForestEstimator(
            numTrees=self.num_trees,
            subsamplingRate=self.subsampling_rate,
            bootstrap=self.bootstrap,
            impurity=self.impurity,
            cacheNodeIds=True,
            **_to_spark_params(self),
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with logistic loss; see also `Forest`."""

    num_rounds: int = 20
    max_depth: int = 5
    feature_subset: str = "auto"
    step_size: float = 0.1
    max_bins: int = 100
    seed: int = 42
    min_gain: float = 0.0
    min_child_records: int = 1
    max_memory_mb: int = 256

    @property
    def size(self) -> int:
        return self.num_rounds

    def growth_rule(self, n_features: int) -> "Boosting":
        """Return normalized settings for comparison, ignoring the number of rounds."""
        subset = _normalize_subset_strategy(self.feature_subset, "all", n_features)
        return replace(self, num_rounds=0, feature_subset=subset)

    def estimator(self) -> GBTClassifier:
        return _BoostingEstimator(
            maxIter=self.num_rounds, stepSize=self.step_size, **_to_spark_params(self)
        )


Settings = Forest | Boosting


def _to_spark_params(settings: Settings) -> dict:
    """Map the settings shared by both model families to Spark ML parameter names."""
    return {
        "featureSubsetStrategy": settings.feature_subset,
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
        "minInfoGain": settings.min_gain,
        "minInstancesPerNode": settings.min_child_records,
        "maxMemoryInMB": settings.max_memory_mb,
    }


def build_param_grid(base: Settings, **options: Sequence) -> tuple[Settings, ...]:
    """Return a copy of `base` for each combination of options; the last option varies fastest."""
    known = [field.name for field in fields(base)]
    if unknown := [name for name in options if name not in known]:
        raise ValueError(f"unknown settings {unknown}; choose from {known}")
    combinations = product(*options.values())
    return tuple(
        replace(base, **dict(zip(options, row, strict=True))) for row in combinations
    )


FOREST_GRID = build_param_grid(
    Forest(),
    num_trees=[10, 50, 100],
    subsampling_rate=[0.5, 0.7, 1.0],
    feature_subset=["auto", "sqrt", "log2"],
)
BOOSTING_GRID = build_param_grid(
    Boosting(),
    num_rounds=[5, 10, 15],
    max_depth=[2, 4, 6],
    feature_subset=["auto", "sqrt", "log2"],
)
DEFAULT_FOREST = Forest()
DEFAULT_BOOSTING = Boosting()
TUNED_FOREST = Forest(num_trees=100, subsampling_rate=0.5)


def truncate_ensemble(model: Trees, size: int) -> Trees:
    """Return a standalone model containing the first `size` trees.

    This is valid because a forest's trees are independent and boosting never updates earlier trees.
    The copy also drops a forest's training summary, which references the session and can prevent
    serialization to executors. PySpark has no constructor for this, so the JVM constructor is used.
    """
    java_model = model._java_obj
    package = SparkContext.getOrCreate()._jvm.org.apache.spark.ml.classification
    if isinstance(model, RandomForestClassificationModel):
        truncated = _ForestModel(
            package.RandomForestClassificationModel(
                model.uid,
                java_model.trees()[:size],
                model.numFeatures,
                model.numClasses,
            )
        )
        size_param = model.numTrees
    else:
        truncated = _BoostingModel(
            package.GBTClassificationModel(
                model.uid,
                java_model.trees()[:size],
                java_model.treeWeights()[:size],
                model.numFeatures,
            )
        )
        size_param = model.maxIter
    for param, value in model.extractParamMap({size_param: size}).items():
        truncated.set(truncated.getParam(param.name), value)
    truncated._java_obj.set(java_model.getParam(size_param.name), size)
    return truncated


def get_feature_subset_size(settings: Settings, n_features: int) -> int:
    """Resolve a strategy name, count or fraction to the number of candidate features per split."""
    lowercased = replace(settings, feature_subset=settings.feature_subset.lower())
    subset = lowercased.growth_rule(n_features).feature_subset
    return (
        min(int(subset), n_features)
        if subset.isdigit()
        else ceil(float(subset) * n_features)
    )


def _normalize_subset_strategy(
    strategy: str, auto_strategy: str, n_features: int
) -> str:
    """Convert a named strategy to a feature count, since different names are often equivalent."""
    counts = {
        "all": n_features,
        "sqrt": ceil(sqrt(n_features)),
        "log2": max(1, ceil(log2(n_features))),
        "onethird": ceil(n_features / 3),
    }
    return str(counts.get(auto_strategy if strategy == "auto" else strategy, strategy))


# PySpark eagerly builds a Python wrapper for every tree when it wraps an ensemble, which can
# take longer than the fit. These subclasses build the wrappers lazily, when `trees` is accessed.


class _ForestModel(RandomForestClassificationModel):
    @property
    def trees(self):
        return super().trees


class _BoostingModel(GBTClassificationModel):
    @property
    def trees(self):
        return super().trees


class _ForestEstimator(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


class _BoostingEstimator(GBTClassifier):
    def _create_model(self, java_model) -> _BoostingModel:
        return _BoostingModel(java_model)
