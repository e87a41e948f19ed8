"""Grid search with k-fold cross-validation.

Candidates share a fit only when the results are identical to fitting them separately: either they
specify the same feature subset in different ways, or one is a prefix of the other's boosting
rounds. The default forest grid needs 9 fits per fold instead of 27, and the boosting grid needs 6.

With blockwise training on large datasets, a forest is also a prefix of a larger forest, and fits
on the same fold share passes over the data: 5 passes for the forest grid and 90 for boosting.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, fields, replace
from functools import partial, reduce
from math import ceil
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallygrove.functions.metrics import SUMMARY_METRICS, Confusion
from tallygrove.models.classifier import Classifier, with_prediction, with_score
from tallygrove.models.ensembles import Forest, Settings
from tallygrove.models.growth import group_compatible_fits
from tallygrove.models.training import (
    TrainingSet,
    get_max_concurrent_fits,
    count_field_values,
    resolve_binary_classes,
)
from tallygrove.operators.confusion import confusion_counts
from tallygrove.operators.curves import roc_auc, cumulative_counts, score_counts
from tallygrove.session import materialize, run_concurrently, create_small_dataframe
from tallygrove.spec import TableSpec

# The metrics that a search can maximize.
METRICS = ("auc", "accuracy", "weighted_f1", "weighted_precision")

_SQL_TYPES = {int: "int", float: "double", str: "string", bool: "boolean"}


def assign_fold(n_folds: int, hashed: bool = False) -> Column:
    """Return each record's validation fold, computed as `line_id` modulo `n_folds`.

    The assignment is deterministic across candidates and reruns. With `hashed`, the ID is hashed
    first, which balances the folds regardless of patterns in the IDs.
    """
    return pmod(xxhash64("line_id") if hashed else "line_id", lit(n_folds)).cast("int")


def split_fold(
    records: DataFrame, fold: int, n_folds: int, hashed: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split records into the training and validation sets for a fold."""
    is_held_out = assign_fold(n_folds, hashed) == fold
    return records.filter(~is_held_out), records.filter(is_held_out)


def compute_metric(
    scored_df: DataFrame, metric: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one of `METRICS` from `label` and `score`, returning `(*by, n_rows, value)`."""
    return _compute_metric_from_counts(
        _aggregate_metric_counts(metric, scored_df, by), metric, by
    )


def _aggregate_metric_counts(
    metric: str, scored_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate scored rows into per-score counts for AUC, or confusion counts otherwise."""
    if metric == "auc":
        return score_counts(scored_df, by)
    return confusion_counts(with_prediction(scored_df), by)


def _compute_metric_from_counts(
    counts: DataFrame, metric: str, by: Sequence[str]
) -> DataFrame:
    if metric == "auc":
        counts = roc_auc(cumulative_counts(counts, by), by)
        n_rows = col("n_pos") + col("n_neg")
        value = col("auc")
    else:
        matrix = Confusion.of_columns()
        n_rows = matrix.total()
        value = SUMMARY_METRICS[metric](matrix)
    return counts.select(*by, n_rows.alias("n_rows"), value.alias("value"))


class FoldFit(NamedTuple):
    """A single fit, the candidates that share it, and their validation counts by `size`."""

    candidates: Sequence[Settings]
    fold: int
    n_fit: int
    counts: DataFrame


class _FitGroup(NamedTuple):
    """Fits that run together on one fold, each mapped to the candidates that share it."""

    served: Mapping[Settings, Sequence[Settings]]
    fold: int
    blockwise: bool


class FoldResult(NamedTuple):
    """The result for one candidate on one fold; `value` is None if the metric is undefined."""

    candidate: Settings
    fold: int
    n_fit: int
    n_held_out: int
    value: float | None


@dataclass(frozen=True)
class TuningResult:
    """Grid search results and the best model, refitted on all records."""

    metric: str
    means: Mapping[Settings, float | None]
    best: Settings
    classifier: Classifier
    n_train: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate: tuned parameters, `n_train`, `mean_<metric>`, `is_best`."""
        rows = [
            (*astuple(candidate), self.n_train, mean, candidate == self.best)
            for candidate, mean in self.means.items()
        ]
        results_schema = f"n_train bigint, mean_{self.metric} double, is_best boolean"
        results_df = create_small_dataframe(
            spark, rows, f"{get_settings_schema(self.best)}, {results_schema}"
        )
        return results_df.drop(*get_constant_params(list(self.means)))

    def best_params(self, spark: SparkSession) -> DataFrame:
        """Return the best value of each tuned hyperparameter as `(param, value)`."""
        constant_params = get_constant_params(list(self.means))
        tuned_params = [
            field.name
            for field in fields(self.best)
            if field.name not in constant_params
        ]
        rows = [(name, str(getattr(self.best, name))) for name in tuned_params]
        return create_small_dataframe(spark, rows, "param string, value string")


def get_settings_schema(settings: Settings) -> str:
    """Return the DDL schema for a candidate's settings."""
    return ", ".join(
        f"{field.name} {_SQL_TYPES[field.type]}" for field in fields(settings)
    )


def get_constant_params(grid: Sequence[Settings]) -> list[str]:
    """Return the names of the hyperparameters that are constant across the grid."""
    names = [field.name for field in fields(grid[0])]
    return [
        name
        for name in names
        if len({getattr(candidate, name) for candidate in grid}) == 1
    ]


@dataclass(frozen=True)
class CrossValidation:
    """Evaluates candidates with k-fold cross-validation.

    Attributes:
        hashed_folds: whether to hash line IDs before assigning folds; see `assign_fold`.
        parallelism: the maximum number of concurrent fits. Each tree level is a short job, and
            other fits can use the idle time between jobs. Each running fit caches its own copy of
            the records, so concurrency is reduced as the data approaches cluster capacity.
            Does not affect results.
    """

    spec: TableSpec
    metric: str = "auc"
    n_folds: int = 3
    hashed_folds: bool = True
    parallelism: int = 9

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {self.metric!r}")
        if self.n_folds < 2:
            raise ValueError("cross-validation needs at least two folds")

    def tune(self, records: DataFrame, grid: Sequence[Settings]) -> TuningResult:
        """Select and refit the candidate with the highest mean metric; ties go to the earliest."""
        (result,) = self.tune_each(records, [grid])
        return result

    def tune_each(
        self, records: DataFrame, grids: Sequence[Sequence[Settings]]
    ) -> list[TuningResult]:
        """Tune several grids as in `tune`, sharing the prepared folds and one pool of fits."""
        if any(len(set(map(type, grid))) != 1 for grid in grids):
            raise ValueError("a grid needs candidates of exactly one model family")
        records = materialize(records)
        candidates = [candidate for grid in grids for candidate in grid]
        candidates_by_fold = dict.fromkeys(range(self.n_folds), candidates)
        resolved_cv = replace(self, spec=resolve_binary_classes(self.spec, records))
        value_counts = resolved_cv._fold_tallies(records)
        results = self.evaluate(
            resolved_cv.fit_folds(records, candidates_by_fold, tallies=value_counts)
        )
        training_set = TrainingSet.prepare(records, resolved_cv.spec, value_counts)

        def compute_mean_metric(candidate: Settings) -> float | None:
            values = [
                r.value
                for r in results
                if r.candidate == candidate and r.value is not None
            ]
            return fmean(values) if values else None

        def refit_best(grid: Sequence[Settings]) -> TuningResult:
            means = {candidate: compute_mean_metric(candidate) for candidate in grid}
            best = max(means, key=lambda candidate: means[candidate] or 0.0)
            return TuningResult(
                self.metric, means, best, training_set.fit(best), training_set.n_records
            )

        parallelism = self._fits_at_once(
            records, all(map(training_set.fits_blockwise, candidates))
        )
        return run_concurrently(records.sparkSession, refit_best, grids, parallelism)

    def _fits_at_once(self, records: DataFrame, blockwise: bool) -> int:
        return min(self.parallelism, get_max_concurrent_fits(records, blockwise))

    def _fold_tallies(self, records: DataFrame) -> DataFrame:
        """Run `count_field_values` per `fold`, so counts can be summed over any set of folds."""
        with_fold_df = records.withColumn(
            "fold", assign_fold(self.n_folds, self.hashed_folds)
        )
        encoded_fields = [*self.spec.categorical, self.spec.label]
        return materialize(count_field_values(with_fold_df, encoded_fields, ["fold"]))

    def fit_folds(
        self,
        records: DataFrame,
        candidates_by_fold: Mapping[int, Sequence[Settings]],
        on_fitted: Callable[[FoldFit], object] = lambda fit: None,
        tallies: DataFrame | None = None,
    ) -> list[FoldFit]:
        """Fit each fold's candidates on its training set and score its validation set.

        Each fold learns its own category codes from the other folds' value counts (`tallies`).
        `on_fitted` is called as each fit completes, possibly from multiple threads concurrently.
        """
        spark = records.sparkSession
        # Resolve classes before splitting so that every fold has the same positive class.
        spec = resolve_binary_classes(self.spec, records)

        def prepare_fold(fold: int) -> tuple[TrainingSet, DataFrame]:
            train_df, validation_df = split_fold(
                records, fold, self.n_folds, self.hashed_folds
            )
            training_set = TrainingSet.prepare(
                train_df, spec, tallies.filter(col("fold") != fold)
            )
            # Use few partitions, since every scoring task has to deserialize the models.
            n_partitions = ceil(
                training_set.encoded.rdd.getNumPartitions() / self.n_folds
            )
            encoded = training_set.featurizer.encode(
                validation_df.coalesce(n_partitions)
            )
            if all(map(training_set.fits_blockwise, candidates_by_fold[fold])):
                return training_set, encoded
            return training_set, materialize(training_set.featurizer.vectorize(encoded))

        folds = sorted(
            fold for fold, candidates in candidates_by_fold.items() if candidates
        )
        if folds and tallies is None:
            tallies = self._fold_tallies(records)
        prepared_folds = dict(
            zip(folds, run_concurrently(spark, prepare_fold, folds), strict=True)
        )
        fit_groups = [
            group
            for fold, (training_set, _) in prepared_folds.items()
            for group in _group_concurrent_fits(
                fold, candidates_by_fold[fold], training_set
            )
        ]
        # Schedule the longest fits first to avoid stragglers.
        fit_groups.sort(
            key=lambda group: max(s.size * s.max_depth for s in group.served),
            reverse=True,
        )

        def run_fit_group(group: _FitGroup) -> list[FoldFit]:
            training_set, validation_df = prepared_folds[group.fold]
            if group.blockwise:
                scorers = [
                    ensemble.score_sizes
                    for ensemble in training_set.grow_together(list(group.served))
                ]
            else:
                scorers = [
                    partial(_score_by_tree_count, training_set.fit(s))
                    for s in group.served
                ]
            fits = []
            for candidates, scorer in zip(group.served.values(), scorers, strict=True):
                scores = scorer(
                    {candidate.size for candidate in candidates}, validation_df
                )
                counts = materialize(
                    _aggregate_metric_counts(self.metric, scores, ["size"])
                )
                fits.append(
                    FoldFit(candidates, group.fold, training_set.n_records, counts)
                )
                on_fitted(fits[-1])
            return fits

        parallelism = self._fits_at_once(
            records, all(group.blockwise for group in fit_groups)
        )
        return [
            fit
            for fits in run_concurrently(spark, run_fit_group, fit_groups, parallelism)
            for fit in fits
        ]

    def evaluate(self, fits: Sequence[FoldFit]) -> list[FoldResult]:
        """Compute the metric for every candidate in `fits` with a single grouped query."""
        indexed_counts = [
            fit.counts.withColumn("fit", lit(fit_id)) for fit_id, fit in enumerate(fits)
        ]
        counts = reduce(DataFrame.union, indexed_counts)
        rows = _compute_metric_from_counts(
            counts, self.metric, ["fit", "size"]
        ).collect()
        metrics = {
            (fit_id, size): (n_rows, value) for fit_id, size, n_rows, value in rows
        }
        return [
            FoldResult(
                candidate,
                fit.fold,
                fit.n_fit,
                *metrics.get((fit_id, candidate.size), (0, None)),
            )
            for fit_id, fit in enumerate(fits)
            for candidate in fit.candidates
        ]


def _group_concurrent_fits(
    fold: int, candidates: Sequence[Settings], training_set: TrainingSet
) -> list[_FitGroup]:
    """Group compatible blockwise fits together, and put each `pyspark.ml` fit in its own group."""
    n_features = len(training_set.featurizer.spec.features)
    blockwise_candidates = list(filter(training_set.fits_blockwise, candidates))
    mllib_candidates = [
        candidate for candidate in candidates if candidate not in blockwise_candidates
    ]
    candidates_by_fit = {
        group[0]: group
        for group in group_candidates_by_shared_fit(
            blockwise_candidates, n_features, blockwise=True
        )
    }
    return [
        *(
            _FitGroup({s: candidates_by_fit[s] for s in fit_group}, fold, True)
            for fit_group in group_compatible_fits(list(candidates_by_fit))
        ),
        *(
            _FitGroup({group[0]: group}, fold, False)
            for group in group_candidates_by_shared_fit(mllib_candidates, n_features)
        ),
    ]


def _score_by_tree_count(
    classifier: Classifier, sizes: set[int], vectors: DataFrame
) -> DataFrame:
    """Return `(label, size, score)` using the first `size` trees, for all `sizes` in one pass."""
    for size in sizes:
        model = classifier if size == max(sizes) else classifier.truncated(size)
        vectors = with_score(vectors, model.trees, str(size))
    scores = vectors.unpivot("label", [str(size) for size in sizes], "size", "score")
    return scores.withColumn("size", col("size").cast("int"))


def group_candidates_by_shared_fit(
    candidates: Sequence[Settings], n_features: int, blockwise: bool = False
) -> list[list[Settings]]:
    """Group candidates that can share a fit, with the largest ensemble first in each group.

    In a `blockwise` fit, a tree's random sampling depends on its index, not on the forest size.
    """
    groups: dict[Settings, list[Settings]] = {}
    for candidate in sorted(
        dict.fromkeys(candidates), key=lambda c: c.size, reverse=True
    ):
        group_key = candidate.growth_rule(n_features)
        if blockwise and isinstance(group_key, Forest) and group_key.num_trees > 1:
            group_key = replace(group_key, num_trees=1)
        groups.setdefault(group_key, []).append(candidate)
    return list(groups.values())
