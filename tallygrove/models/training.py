"""Classifier training on typed records.

Records contain a unique `line_id` and the spec's fields, as returned by `parse_records`. A fit
depends only on the records and its settings, not on file splits, core count or concurrent fits.

`pyspark.ml` scans every record for each tree and level, and caches arrays per record. To avoid
that cost, large binary fits aggregate blocks of binned records instead; see `models.growth`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil, sqrt
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from tallygrove.models.assembly import assemble
from tallygrove.models.binning import MAX_BINS, BinnedRecords
from tallygrove.models.classifier import Classifier, Featurizer
from tallygrove.models.ensembles import Settings, truncate_ensemble
from tallygrove.models.growth import Tree, grow_trees, score_blocks
from tallygrove.operators.encoding import field_cells
from tallygrove.session import materialize
from tallygrove.spec import TableSpec

# Limit cardinality: the model stores every category, and each needs a bin in every tree node.
MAX_FIELD_VALUES = 5_000

# Each task builds and sends a full set of histograms per tree level, so very small partitions add
# overhead, while very large ones do not stay cached.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 250_000

# Blockwise aggregation is only faster when each node in a level has many rows per block.
MIN_BLOCKWISE_RECORDS = 100_000
_MAX_BLOCKWISE_DEPTH = 8
_BINNED_ROWS_PER_CORE = 10_000_000


class TooManyValuesError(ValueError):
    """Raised when a field has more distinct values than a model supports."""


@dataclass(frozen=True)
class GrownEnsemble:
    """Fitted trees and their training bins, which allow scoring without a Spark model."""

    grown: Sequence[Tree]
    binned: BinnedRecords
    settings: Settings

    def score_sizes(self, sizes: set[int], vectors: DataFrame) -> DataFrame:
        """Return `(label, size, score)` for vectors reused across fits on one training set."""
        return score_blocks(
            self.grown, self.settings, sizes, self.binned.binned_alike(vectors)
        )


@dataclass(frozen=True)
class BlockwiseClassifier(GrownEnsemble, Classifier):
    """A classifier that retains its training bins for blockwise scoring."""

    def labelled_scores(self, records: DataFrame) -> DataFrame:
        """Score records in blocks, avoiding Spark's per-record traversal of every tree.

        Records are materialized first: parsing and encoding are much slower in one stage than two.
        """
        encoded = self.featurizer.encode(materialize(records)).dropna(subset="label")
        return self.score_sizes({self.trees.getNumTrees}, encoded).drop("size")


@dataclass(frozen=True)
class TrainingSet:
    """Training records that are encoded once and reused across fits."""

    featurizer: Featurizer
    encoded: DataFrame
    n_records: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "_binnings", {})
        object.__setattr__(self, "_lock", Lock())

    @classmethod
    def prepare(
        cls, records: DataFrame, spec: TableSpec, tallies: DataFrame | None = None
    ) -> "TrainingSet":
        """Learn category codes from `records` only, and materialize the labels and features.
        Pass precomputed `count_field_values` output as `tallies` to avoid an extra scan.

        Sorting by feature values makes adjacent rows follow the same tree paths, which reduces
        random forest training time by about 25%.
        """
        spec = resolve_classes(spec, records)
        values, n_records = category_values(records, spec, tallies)
        featurizer = Featurizer(spec, values)
        encoded = featurizer.encode(records, ["line_id"])
        packed_codes, remaining_keys = _build_sort_keys(featurizer)
        order = ["_codes", *remaining_keys, "label"]
        sorted_df = repartition_and_sort(
            encoded.withColumn("_codes", packed_codes), n_records, order
        )
        return cls(
            featurizer, materialize(sorted_df.select("label", "features")), n_records
        )

    @property
    def vectors(self) -> DataFrame:
        """The records as `pyspark.ml` vectors, materialized lazily. Unused by blockwise fits."""
        with self._lock:
            return self._vectors

    @cached_property
    def _vectors(self) -> DataFrame:
        return materialize(self.featurizer.vectorize(self.encoded))

    def restricted_to(self, features: Sequence[str]) -> "TrainingSet":
        """Return a training set with only the given features, without re-encoding the records."""
        all_features = self.featurizer.spec.features
        spec = self.featurizer.spec.ignoring(set(all_features) - set(features))
        selected = array(
            *[get("features", all_features.index(name)) for name in spec.features]
        )
        encoded = self.encoded.withColumn("features", selected)
        return TrainingSet(replace(self.featurizer, spec=spec), encoded, self.n_records)

    def fit(self, settings: Settings) -> Classifier:
        """Fit one model. It outputs only the probability, because each extra output column of a
        `pyspark.ml` model requires another conversion of every row."""
        settings = ensure_enough_bins(settings, self.featurizer.values)
        estimator = settings.estimator().setRawPredictionCol("").setPredictionCol("")
        if self.fits_blockwise(settings):
            # Copying the estimator triggers Spark's parameter validation.
            estimator = estimator.copy()
            binned = self._binned(settings)
            (fitted_trees,) = grow_trees(binned, [settings], leaf_impurities=True)
            model = truncate_ensemble(
                assemble(fitted_trees, binned, settings, estimator), settings.size
            )
            return BlockwiseClassifier(
                self.featurizer, model, fitted_trees, binned, settings
            )
        model = estimator.fit(self.vectors)
        return Classifier(self.featurizer, model).truncated(settings.size)

    def grow_together(self, fit_group: Sequence[Settings]) -> list[GrownEnsemble]:
        """Fit one group from `group_compatible_fits` blockwise, sharing passes over the data."""
        fit_group = [
            ensure_enough_bins(settings, self.featurizer.values)
            for settings in fit_group
        ]
        for settings in fit_group:
            # Copying the estimator triggers Spark's parameter validation.
            settings.estimator().copy()
        binned = self._binned(fit_group[0])
        fits = zip(
            grow_trees(binned, fit_group, leaf_impurities=False), fit_group, strict=True
        )
        return [
            GrownEnsemble(fitted_trees, binned, settings)
            for fitted_trees, settings in fits
        ]

    def fits_blockwise(self, settings: Settings) -> bool:
        """Return whether a fit with these settings uses blockwise training."""
        return (
            self.n_records >= MIN_BLOCKWISE_RECORDS
            and len(self.featurizer.spec.classes) == 2
            and 0 < settings.max_depth <= _MAX_BLOCKWISE_DEPTH
            and ensure_enough_bins(settings, self.featurizer.values).max_bins
            <= MAX_BINS
        )

    def _binned(self, settings: Settings) -> BinnedRecords:
        """Return the binned records, cached by `max_bins` and `seed`."""
        key = settings.max_bins, settings.seed
        values = self.featurizer.values
        spec = self.featurizer.spec
        with self._lock:
            if key not in self._binnings:
                n_codes = [len(values[field]) + 1 for field in spec.categorical]
                self._binnings[key] = BinnedRecords.of(
                    self.encoded, self.n_records, n_codes, *key
                )
            return self._binnings[key]


def _build_sort_keys(featurizer: Featurizer) -> tuple[Column, list[Column]]:
    """Build sort keys for categorical, then numeric features. Sorting is fastest on the first key,
    so as many category codes as possible are packed into it."""
    spec = featurizer.spec
    names = spec.categorical + spec.numeric
    feature_cols = {name: get("features", spec.features.index(name)) for name in names}
    packed_codes = lit(0).cast("bigint")
    n_combinations = 1
    for name in spec.categorical:
        n_codes = len(featurizer.values[name]) + 1
        n_combinations *= n_codes
        if n_combinations < 2**63:
            packed_codes = packed_codes * n_codes + feature_cols.pop(name).cast(
                "bigint"
            )
    return packed_codes, list(feature_cols.values())


def repartition_and_sort(
    records: DataFrame, n_records: int, order: Sequence[Column | str]
) -> DataFrame:
    """Repartition by `line_id` based on the record count, and sort within each partition.

    Bootstrap samples depend on row placement. Once this layout is materialized, a fit produces the
    same trees on any cluster, even after executor loss. Partition count and size both scale with
    the square root of `n_records`, until the size reaches its limit.
    """
    n_partitions = max(
        sqrt(n_records / _MIN_ROWS_PER_TASK), n_records / _MAX_ROWS_PER_TASK
    )
    return records.repartition(ceil(n_partitions), "line_id").sortWithinPartitions(
        *order
    )


def get_max_concurrent_fits(records: DataFrame, blockwise: bool = False) -> int:
    """Estimate how many concurrent fits can each keep a cached copy of `records` on the cluster."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    rows_per_core = _BINNED_ROWS_PER_CORE if blockwise else _MAX_ROWS_PER_TASK
    return max(1, cores * rows_per_core // max(records.count(), 1))


def ensure_enough_bins(
    settings: Settings, values: Mapping[str, Sequence[str]]
) -> Settings:
    """Return `settings` with enough bins for the highest-cardinality field plus its extra code."""
    n_codes = max(map(len, values.values()), default=0) + 1
    return replace(settings, max_bins=max(settings.max_bins, n_codes))


def resolve_classes(spec: TableSpec, records: DataFrame) -> TableSpec:
    """Validate the spec against `records` and infer its classes if none are declared. Inferred
    classes are ordered by descending frequency, so a binary label's minority class is positive.
    """
    spec.require_columns(records.columns)
    if not spec.label:
        raise ValueError("a classifier needs a spec with a label")
    if spec.classes:
        return spec
    counts = _collect_value_counts(
        count_field_values(records, [spec.label]), [spec.label]
    )
    return replace(spec, classes=list(counts[spec.label]))


def resolve_binary_classes(spec: TableSpec, records: DataFrame) -> TableSpec:
    """Call `resolve_classes` and require two classes, as needed for scores, curves and searches."""
    spec = resolve_classes(spec, records)
    if len(spec.classes) != 2:
        raise ValueError(
            f"a binary classifier needs a label with two classes, not {spec.classes}"
        )
    return spec


def count_field_values(
    records: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value of each field, returning `(*by, field, value, count)`."""
    cells = field_cells(records, fields, by).filter(col("value").isNotNull())
    return cells.groupBy(*by, "field", "value").count()


def category_values(
    records: DataFrame, spec: TableSpec, tallies: DataFrame | None = None
) -> tuple[dict[str, list[str]], int]:
    """Return each categorical field's distinct values in encoding order, and the record count."""
    fields = [*spec.categorical, spec.label]
    counts = _collect_value_counts(
        count_field_values(records, fields) if tallies is None else tallies, fields
    )
    n_records = sum(counts[spec.label].values())
    if not n_records:
        raise ValueError("there are no usable records to fit a model on")
    return {field: list(counts[field]) for field in spec.categorical}, n_records


def _collect_value_counts(
    tallies: DataFrame, fields: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Collect value counts per field by descending count, then code point. No values are merged."""
    totals = tallies.groupBy("field", "value").agg(F.sum("count").alias("count"))
    # If this truncates the result, at least one field still exceeds the limit in the returned rows.
    rows = totals.take(len(fields) * MAX_FIELD_VALUES + 1)
    counts: dict[str, dict[str, int]] = {field: {} for field in fields}
    for field, value, count in sorted(
        rows, key=lambda row: (-row["count"], row["value"])
    ):
        counts[field][value] = count
    if high_cardinality_fields := [
        field for field in fields if len(counts[field]) > MAX_FIELD_VALUES
    ]:
        raise TooManyValuesError(
            f"{', '.join(high_cardinality_fields)} has over {MAX_FIELD_VALUES} values; "
            "group them first, or make the field pass_through"
        )
    return counts


def fit_classifier(
    records: DataFrame, spec: TableSpec, settings: Settings
) -> Classifier:
    """Fit a binary random forest or boosted tree model, depending on `settings`, on all records."""
    records = materialize(records)
    return TrainingSet.prepare(records, resolve_binary_classes(spec, records)).fit(
        settings
    )
