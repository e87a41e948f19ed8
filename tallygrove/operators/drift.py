"""Exact feature drift between groups of new records and a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallygrove.operators.ranking import with_running_sums
from tallygrove.session import materialize
from tallygrove.spec import TableSpec


def feature_drift(
    baseline: DataFrame, records: DataFrame, spec: TableSpec, by: Sequence[str]
) -> DataFrame:
    """Compute the distance from the baseline distribution for each group and feature.

    Returns `(*by, feature, n_records, n_baseline, distance)`; `distance` is null if the baseline
    is empty. Numeric features use the Kolmogorov-Smirnov distance. Categorical features use the
    total variation distance, treating null as a category. Both only need evaluating at the values
    a group contains, which avoids replicating the baseline values for every group.
    """
    group_counts = materialize(_value_counts(records, spec, by))
    padded_baseline = _value_counts(baseline, spec).union(
        group_counts.select("feature", "value", lit(0))
    )
    baseline_counts = padded_baseline.groupBy("feature", "value").agg(
        F.sum("count").alias("base")
    )
    joined = with_running_sums(
        group_counts, ["value"], ["count"], [*by, "feature"]
    ).join(
        with_running_sums(baseline_counts, ["value"], ["base"], ["feature"]).hint(
            "merge"
        ),
        ["feature", "value"],
    )
    cdf_diff, pmf_diff = (
        col(f"{prefix}count") / col("total_count")
        - try_divide(f"{prefix}base", "total_base")
        for prefix in ("running_", "")
    )
    # The CDF difference is highest at one of the group's values and lowest just before one.
    ks_distance = F.max(greatest(cdf_diff, pmf_diff - cdf_diff))
    # Both distributions sum to 1, so positive differences are half the total absolute difference.
    total_variation = F.sum((pmf_diff + F.abs(pmf_diff)) / 2)
    is_numeric = col("feature").isin(spec.numeric)
    return joined.groupBy(*by, "feature").agg(
        F.max("total_count").alias("n_records"),
        F.max("total_base").alias("n_baseline"),
        when(is_numeric, ks_distance).otherwise(total_variation).alias("distance"),
    )


def _value_counts(
    records: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Return `(*by, feature, value, count)`. `value` is a struct, so it is a null-safe join key."""

    def build_feature_struct(name: str) -> Column:
        number = col(name) if name in spec.numeric else lit(0.0)
        text = col(name) if name in spec.categorical else lit("")
        return struct(
            lit(name).alias("feature"), number.alias("number"), text.alias("text")
        )

    unpivoted = records.select(
        *by, inline(array(*map(build_feature_struct, spec.features)))
    )
    counts = unpivoted.groupBy(*unpivoted.columns).count()
    return counts.select(
        *by, "feature", struct("number", "text").alias("value"), "count"
    )
