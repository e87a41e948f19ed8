"""Confusion matrix metrics for hard predictions.

`confusion_counts` makes a single pass over a DataFrame with `label` and `prediction`; the other
functions work on its small aggregated result. `class_report` supports multiclass predictions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from tallygrove.functions.metrics import SUMMARY_METRICS, Confusion, is_binary_label
from tallygrove.session import materialize

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def filter_valid_predictions(scored: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1."""
    return scored.filter(is_binary_label("label") & is_binary_label("prediction"))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `(*by, tp, fp, fn, tn)`, treating 1 as the positive class."""
    cell_counts = [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return filter_valid_predictions(scored).groupBy(*by).agg(*cell_counts)


def with_summary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and the class-weighted F1, precision, true and false positive rates."""
    matrix = Confusion.of_columns()
    return counts.withColumns(
        {name: metric(matrix) for name, metric in SUMMARY_METRICS.items()}
    )


def weighted_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_rows` and the metrics from `with_summary_metrics` for each group."""
    n_rows = Confusion.of_columns().total().alias("n_rows")
    return with_summary_metrics(confusion_counts(scored, by)).select(
        *by, n_rows, *SUMMARY_METRICS
    )


def per_class_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return counts, precision, recall and F1 per group, one row for each `label` as positive."""
    matrix = Confusion.of_columns()
    class_metrics = [
        struct(
            lit(label).alias("label"),
            *[getattr(class_matrix, cell).alias(cell) for cell in CONFUSION_CELLS],
            class_matrix.precision().alias("precision"),
            class_matrix.recall().alias("recall"),
            class_matrix.f1().alias("f1"),
        )
        for label, class_matrix in ((0.0, matrix.flipped()), (1.0, matrix))
    ]
    return confusion_counts(scored, by).select(*by, inline(array(*class_metrics)))


def hard_label_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `(*by, tpr, fpr, auc)` from hard predictions; null if a required class is absent."""
    matrix = Confusion.of_columns()
    return confusion_counts(scored, by).select(
        *by,
        matrix.tpr().alias("tpr"),
        matrix.fpr().alias("fpr"),
        matrix.hard_label_auc().alias("auc"),
    )


def class_report(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Build the multiclass confusion matrix of `true_class` against `predicted_class`.

    `predicted_class` must be one of `classes`. Each observed true class gets one row per class,
    with the cell's `count` and the true class's total, `n_true`. The metrics from
    `with_summary_metrics` are repeated on every row. Precision is 0 for a class that is never
    predicted, and the false positive rate is null if there is only one true class.
    """
    counts = materialize(predictions.groupBy("true_class", "predicted_class").count())
    true_counts = counts.groupBy("true_class").agg(
        F.sum("count").alias("n_true"),
        map_from_entries(collect_list(struct("predicted_class", "count"))).alias("row"),
    )
    predicted_counts = counts.groupBy(col("predicted_class").alias("true_class")).agg(
        F.sum("count").alias("n_called")
    )
    n_true = col("n_true")
    total = counts.agg(F.sum("count")).first()[0] or 0
    tp = zeroifnull(try_element_at("row", col("true_class")))
    fp = zeroifnull("n_called") - tp
    one_vs_rest = Confusion(tp, fp, n_true - tp, total - n_true - fp)
    rates = {
        "accuracy": one_vs_rest.recall(),
        "weighted_f1": one_vs_rest.f1(),
        "weighted_precision": one_vs_rest.precision(),
        "weighted_tpr": one_vs_rest.tpr(),
        "weighted_fpr": one_vs_rest.fpr(),
    }
    weighted_means = [
        try_divide(F.sum(n_true * rate), lit(total)) for rate in rates.values()
    ]
    metrics = (
        true_counts.join(predicted_counts, "true_class", "left")
        .agg(*weighted_means)
        .first()
    )
    return true_counts.withColumn(
        "predicted_class", explode(lit(list(classes)))
    ).select(
        "true_class",
        "predicted_class",
        zeroifnull(try_element_at("row", col("predicted_class"))).alias("count"),
        "n_true",
        *[
            lit(v).cast("double").alias(name)
            for name, v in zip(rates, metrics, strict=True)
        ],
    )
