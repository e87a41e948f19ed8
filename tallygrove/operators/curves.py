"""Exact ROC and F-measure curves for a DataFrame with `label` and `score`.

`threshold_counts` does the distributed work: it counts rows per distinct score and computes
cumulative sums in descending score order. Every curve, AUC and threshold is derived cheaply from
its result. Scores are neither rounded nor binned.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc_nulls_first,
    explode,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallygrove.functions.fields import is_finite
from tallygrove.functions.metrics import is_binary_label
from tallygrove.operators.ranking import with_running_sums
from tallygrove.session import create_small_dataframe


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with label 0 or 1 and a finite score."""
    return scored.filter(is_binary_label("label") & is_finite(col("score")))


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positive and negative rows per distinct score as `(*by, score, pos, neg)`."""
    return (
        filter_valid_scores(scored)
        .groupBy(*by, "score")
        .agg(
            count_if(col("label") == 1).alias("pos"),
            count_if(col("label") == 0).alias("neg"),
        )
    )


def threshold_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return class counts per group, using each distinct score as a `threshold`.

    `pos` and `neg` count rows exactly at the threshold, `tp` and `fp` count rows at or above it,
    and `n_pos` and `n_neg` are the group totals.
    """
    return cumulative_counts(score_counts(scored, by), by)


def cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `threshold_counts` from `score_counts` output. A null score ranks highest."""
    running_sums = with_running_sums(
        counts, [desc_nulls_first("score")], ["pos", "neg"], by
    )
    return running_sums.withColumnsRenamed(
        {
            "score": "threshold",
            "running_pos": "tp",
            "running_neg": "fp",
            "total_pos": "n_pos",
            "total_neg": "n_neg",
        }
    )


def f_measure() -> Column:
    """Return the F1 score of the positive class for a `threshold_counts` row."""
    return try_divide(2 * col("tp"), col("tp") + col("fp") + col("n_pos"))


def area_under_roc() -> Column:
    """Aggregate a group's `threshold_counts` into the trapezoidal AUC; null if a class is absent.

    This is the fraction of correctly ranked (positive, negative) pairs, with ties counting as
    half. The products use doubles because 64-bit integers overflow at a few billion rows.
    """
    concordant_pairs = F.sum(col("neg") * (col("tp") - col("pos") / 2))
    return try_divide(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))


def roc_auc(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `(*by, n_pos, n_neg, auc)` from `threshold_counts`."""
    return counts.groupBy(*by).agg(
        zeroifnull(F.sum("pos")).alias("n_pos"),
        zeroifnull(F.sum("neg")).alias("n_neg"),
        area_under_roc().alias("auc"),
    )


def placement_values() -> tuple[Column, Column]:
    """Return the positive and negative placement values for a `threshold_counts` row.

    These are the fraction of negatives below this score and the fraction of positives above it,
    with ties counting as half. Each averages to the AUC.
    """
    return (
        1 - try_divide(col("fp") - col("neg") / 2, "n_neg"),
        try_divide(col("tp") - col("pos") / 2, "n_pos"),
    )


def roc_auc_interval(
    counts: DataFrame, by: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Compute the AUC and its confidence interval from `threshold_counts`.

    Returns `(*by, auc, std_error, lower, upper)`. The standard error follows DeLong, DeLong and
    Clarke-Pearson (1988) and needs no resampling. It is null unless each class has at least two
    rows.
    """
    auc = area_under_roc()
    pos_variance, neg_variance = (
        try_divide(try_divide(F.sum(n * placement**2), F.sum(n)) - auc**2, F.sum(n) - 1)
        for n, placement in zip(
            (col("pos"), col("neg")), placement_values(), strict=True
        )
    )
    # Floating-point error can make a zero variance slightly negative.
    std_error = sqrt(F.abs(pos_variance + neg_variance))
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * col("std_error")
    lower = col("auc") - margin
    upper = col("auc") + margin
    return (
        counts.groupBy(*by)
        .agg(auc.alias("auc"), std_error.alias("std_error"))
        .withColumn("lower", when(lower < 0, 0.0).otherwise(lower))
        .withColumn("upper", when(upper > 1, 1.0).otherwise(upper))
    )


def average_precision(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `(*by, positive_rate, average_precision)` from `threshold_counts`.

    Average precision is the step-wise area under the precision-recall curve, and the positive
    rate is its no-skill baseline. It is null if there are no positive rows.
    """
    precision = col("tp") / (col("tp") + col("fp"))
    return counts.groupBy(*by).agg(
        (F.sum("pos") / (F.sum("pos") + F.sum("neg"))).alias("positive_rate"),
        try_divide(F.sum(col("pos") * precision), F.sum("pos")).alias(
            "average_precision"
        ),
    )


def cumulative_gains(
    counts: DataFrame, by: Sequence[str] = (), n_steps: int = 10
) -> DataFrame:
    """Build a cumulative gains and lift table from `threshold_counts`.

    Each step has the highest `threshold` that flags at least `step / n_steps` of the rows (ties
    are never split), with its `n_flagged`, `recall` and `lift` (precision / positive rate).
    """
    n_flagged = col("tp") + col("fp")
    n_rows = col("n_pos") + col("n_neg")
    step = floor(n_flagged * n_steps / n_rows).cast("int")
    prev_step = floor((n_flagged - col("pos") - col("neg")) * n_steps / n_rows).cast(
        "int"
    )
    recall = try_divide("tp", "n_pos")
    return counts.filter(step > prev_step).select(
        *by,
        explode(sequence(prev_step + 1, step)).alias("step"),
        "threshold",
        n_flagged.alias("n_flagged"),
        recall.alias("recall"),
        (recall * n_rows / n_flagged).alias("lift"),
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """Add `fpr` and `tpr` to `threshold_counts`; each is null if its class is absent.

    Also adds an origin row per group, with a null threshold and zero counts and rates.
    """
    is_max_threshold = (col("tp") == col("pos")) & (col("fp") == col("neg"))
    origin_flags = when(is_max_threshold, lit([True, False])).otherwise(lit([False]))
    is_origin = col("_is_origin")
    values = {name: col(name) for name in ("pos", "neg", "tp", "fp")}
    values |= {"fpr": try_divide("fp", "n_neg"), "tpr": try_divide("tp", "n_pos")}
    return (
        counts.withColumn("_is_origin", explode(origin_flags))
        .withColumns(
            {name: when(is_origin, 0).otherwise(c) for name, c in values.items()}
        )
        .withColumn("threshold", when(~is_origin, col("threshold")))
        .drop("_is_origin")
    )


def model_curves(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute ROC and F-measure curves for each of `models`, identified by the `model` column.

    Returns one row per distinct score plus an origin row with a null threshold, even for a model
    with no input rows. Rates with a zero denominator are null.
    """
    columns = ["model", "threshold", "n_pos", "n_neg", "tp", "fp"]
    origin_rows = create_small_dataframe(
        scored.sparkSession,
        [(model, None, 0, 0) for model in models],
        "model string, score double, pos bigint, neg bigint",
    )
    counts = cumulative_counts(
        score_counts(scored, ["model"]).union(origin_rows), ["model"]
    )
    return counts.select(
        *columns,
        try_divide("tp", "n_pos").alias("tpr"),
        try_divide("fp", "n_neg").alias("fpr"),
        f_measure().alias("f_measure"),
    )


def downsample_roc_points(
    counts: DataFrame, by: Sequence[str] = (), max_points: int = 1000
) -> DataFrame:
    """Downsample each ROC curve to at most `max_points` exact `(*by, threshold, fpr, tpr)` rows.

    Groups that lack a class are dropped. `fpr + tpr` increases from 0 to 2 along a curve. That
    range is split into equal-width buckets and the last point of each is kept, so every dropped
    point is within `2 / (max_points - 1)` of a kept one on both axes. The origin has its own
    bucket.
    """
    if max_points < 2:
        raise ValueError("a curve needs at least its two end points")
    points = roc_points(counts.filter((col("n_pos") > 0) & (col("n_neg") > 0)))
    bucket = ceil((col("fpr") + col("tpr")) / 2 * (max_points - 1))
    last_point = F.min(struct("threshold", "fpr", "tpr")).alias("point")
    return points.groupBy(*by, bucket).agg(last_point).select(*by, "point.*")


def f_measure_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `(*by, threshold, precision, recall, f_measure)` from `threshold_counts`."""
    return counts.select(
        *by,
        "threshold",
        (col("tp") / (col("tp") + col("fp"))).alias("precision"),
        try_divide("tp", "n_pos").alias("recall"),
        f_measure().alias("f_measure"),
    )


def best_threshold(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the threshold in `threshold_counts` that maximizes F1.

    Returns `(*by, threshold, max_f_measure)`. Ties go to the higher threshold.
    """
    best = F.max(struct(f_measure().alias("max_f_measure"), "threshold")).alias("best")
    return (
        counts.groupBy(*by)
        .agg(best)
        .select(*by, "best.threshold", "best.max_f_measure")
    )


def apply_threshold(
    scored: DataFrame, threshold: Column | float, output_col: str = "prediction"
) -> DataFrame:
    """Set `output_col` to 1 if `score >= threshold`, else 0; null unless the score is finite."""
    score = col("score")
    return scored.withColumn(
        output_col, when(is_finite(score), (score >= threshold).cast("double"))
    )
