"""Compare models whose predictions share one table, identified by the `model` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tallygrove.functions.metrics import SUMMARY_METRICS
from tallygrove.operators.confusion import (
    filter_valid_predictions,
    confusion_counts,
    with_summary_metrics,
)
from tallygrove.operators.curves import (
    placement_values,
    filter_valid_scores,
    roc_auc,
    threshold_counts,
)
from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ranking import (
    desc_with_tiebreakers,
    latest_per_key,
    with_rank,
)
from tallygrove.session import materialize


def get_latest_predictions(score_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the row with the highest `score_id` per model and `record_id`."""
    entries = score_log.select("model", "record_id", "score_id", *columns)
    return latest_per_key(entries, ["model", "record_id"], ["score_id"]).drop(
        "score_id"
    )


def get_predictions_on_shared_records(
    score_log: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return each model's latest valid prediction for records where all `models` have one."""
    valid = filter_valid_scores(
        filter_valid_predictions(score_log.filter(col("model").isin(*models)))
    )
    predictions = get_latest_predictions(valid, ["label", "score", "prediction"])
    # After deduplication a record has at most one row per model, so counting rows counts models.
    counted = predictions.withColumn(
        "n_models", count("*").over(Window.partitionBy("record_id"))
    )
    return counted.filter(col("n_models") == len(set(models))).drop("n_models")


def compare_models(scored: DataFrame) -> DataFrame:
    """Return one row per model with confusion counts, summary metrics and the exact `auc`."""
    scored = materialize(scored.select("model", "label", "score", "prediction"))
    aucs = roc_auc(threshold_counts(scored, ["model"]), ["model"]).select(
        "model", "auc"
    )
    return with_summary_metrics(confusion_counts(scored, ["model"])).join(
        aucs, "model", "left"
    )


def unpivot_metrics(comparison: DataFrame) -> DataFrame:
    """Unpivot `compare_models` output to `(model, metric, value)`; undefined metrics stay null."""
    return comparison.unpivot("model", ["auc", *SUMMARY_METRICS], "metric", "value")


def compute_auc_difference(
    score_log: DataFrame, model_a: str, model_b: str
) -> DataFrame:
    """Run DeLong's paired test on the difference in ROC AUC between two models.

    Uses the records from `get_predictions_on_shared_records` that have the same label for both
    models. Returns one row with `n_records`, `auc_a`, `auc_b`, their `difference`, its
    `std_error`, and `z`. The difference is significant at the 5% level if `abs(z) > 1.96`.
    """
    shared = get_predictions_on_shared_records(score_log, [model_a, model_b])
    n_same_label = count("*").over(Window.partitionBy("record_id", "label"))
    predictions = materialize(
        shared.withColumn("n_alike", n_same_label).filter(col("n_alike") == 2)
    )

    pos_placement, neg_placement = placement_values()
    placements = threshold_counts(predictions, ["model"]).select(
        "model",
        col("threshold").alias("score"),
        pos_placement.alias("as_positive"),
        neg_placement.alias("as_negative"),
    )
    placement = when(col("label") == 1, col("as_positive")).otherwise(
        col("as_negative")
    )
    paired_placements = (
        join_lookup(predictions, placements, "model", "score")
        .groupBy("record_id", "label")
        .agg(
            F.max(when(col("model") == model_a, placement)).alias("a"),
            F.max(when(col("model") == model_b, placement)).alias("b"),
        )
    )
    class_diffs = [when(col("label") == label, col("a") - col("b")) for label in (0, 1)]
    std_error = sqrt(
        sum(try_divide(var_samp(diff), count(diff)) for diff in class_diffs)
    )
    difference = avg("a") - avg("b")
    return paired_placements.agg(
        lit(model_a).alias("model_a"),
        lit(model_b).alias("model_b"),
        count("*").alias("n_records"),
        avg("a").alias("auc_a"),
        avg("b").alias("auc_b"),
        difference.alias("difference"),
        std_error.alias("std_error"),
        try_divide(difference, std_error).alias("z"),
    )


def compute_pairwise_disagreement(score_log: DataFrame) -> DataFrame:
    """Compare the latest predictions of each model pair on the records that both scored.

    To avoid a self-join, each record is aggregated into an outcome pattern with one entry per
    model. Identical patterns are counted, and only distinct ones are exploded into model pairs.
    """
    predictions = get_latest_predictions(
        filter_valid_predictions(score_log), ["label", "prediction"]
    )
    is_correct = (col("prediction") == col("label")).alias("is_right")
    outcomes = sort_array(collect_list(struct("model", "prediction", is_correct)))
    patterns = (
        predictions.groupBy("record_id")
        .agg(outcomes.alias("pattern"))
        .groupBy("pattern")
        .count()
    )

    remaining_outcomes = F.slice("pattern", col("position") + 2, size("pattern"))
    exploded = patterns.select("*", posexplode("pattern").alias("position", "a"))
    pairs = exploded.select("count", "a", explode(remaining_outcomes).alias("b"))

    a_correct = col("a.is_right")
    b_correct = col("b.is_right")
    conditions = {
        "n_records": lit(True),
        "n_disagree": col("a.prediction") != col("b.prediction"),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        *[
            F.sum(cond.cast("int") * col("count")).alias(name)
            for name, cond in conditions.items()
        ]
    )


def rank_by_fold_auc(score_log: DataFrame) -> DataFrame:
    """Rank models by the unweighted mean of their per-`fold` ROC AUC, as in cross-validation.

    Folds in which a model lacks a class are excluded. Ties are broken by ascending model name.
    """
    by = ["model", "fold"]
    fold_aucs = roc_auc(
        threshold_counts(score_log.filter(col("fold").isNotNull()), by), by
    )
    # Decimal sums are order-independent, so equal AUCs produce equal means.
    mean_auc = F.sum(col("auc").cast("decimal(26, 25)")).cast("double") / count("*")
    summary = (
        fold_aucs.filter(col("auc").isNotNull())
        .groupBy("model")
        .agg(
            count("*").cast("int").alias("n_folds"),
            mean_auc.alias("mean_auc"),
            F.min("auc").alias("min_auc"),
            F.max("auc").alias("max_auc"),
        )
    )
    ranked = with_rank(summary, desc_with_tiebreakers("mean_auc", "model"))
    return ranked.withColumn("rank", col("rank").cast("int"))
