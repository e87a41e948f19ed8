"""Model selection on held-out data: feature elimination, early stopping and decision thresholds."""

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, min_by, struct

from tallygrove.functions.metrics import Confusion
from tallygrove.models.classifier import Classifier
from tallygrove.models.ensembles import Boosting, Settings
from tallygrove.models.inspection import get_importance_by_feature, compute_loss_history
from tallygrove.models.training import (
    TrainingSet,
    get_max_concurrent_fits,
    resolve_binary_classes,
)
from tallygrove.models.tuning import assign_fold, compute_metric, split_fold
from tallygrove.operators.confusion import CONFUSION_CELLS, confusion_counts
from tallygrove.operators.curves import (
    apply_threshold,
    best_threshold,
    f_measure,
    threshold_counts,
)
from tallygrove.session import materialize, run_concurrently, create_small_dataframe
from tallygrove.spec import TableSpec


def compute_out_of_fold_scores(
    records: DataFrame, spec: TableSpec, settings: Settings, n_folds: int = 3
) -> DataFrame:
    """Return `(line_id, fold, label, score)`, scoring each fold with a model fit on the others."""
    records = materialize(records.withColumn("fold", assign_fold(n_folds)))
    spec = resolve_binary_classes(spec, records)

    def score_fold(fold: int) -> DataFrame:
        train_df, validation_df = split_fold(records, fold, n_folds)
        classifier = TrainingSet.prepare(train_df, spec).fit(settings)
        return classifier.predict(validation_df, ["line_id", "fold"]).drop("prediction")

    parallelism = min(n_folds, get_max_concurrent_fits(records))
    fold_scores = run_concurrently(
        records.sparkSession, score_fold, range(n_folds), parallelism
    )
    return reduce(DataFrame.union, fold_scores)


def eliminate_features(
    train_df: DataFrame,
    validation_df: DataFrame,
    spec: TableSpec,
    settings: Settings,
    step: int = 2,
) -> DataFrame:
    """Run recursive feature elimination, dropping the `step` least important features per round.

    Returns one row per round and remaining feature: `round_no`, `feature`, `importance`, `dropped`
    (removed after this round, with ties broken by name), `n_valid` and the round's `valid_auc`.
    """
    spark = train_df.sparkSession
    training_set = TrainingSet.prepare(train_df, resolve_binary_classes(spec, train_df))
    rounds, remaining = [], spec.features
    while remaining:
        classifier = training_set.restricted_to(remaining).fit(settings)
        importances = get_importance_by_feature(classifier)
        dropped = sorted(
            remaining, key=lambda name, scores=importances: (scores[name], name)
        )[:step]
        rounds.append((classifier, importances, dropped))
        remaining = [name for name in remaining if name not in dropped]

    validation_df = materialize(validation_df)
    auc_rows = run_concurrently(
        spark,
        lambda classifier: compute_metric(
            classifier.predict(validation_df), "auc"
        ).first(),
        [classifier for classifier, _, _ in rounds],
    )
    rows = [
        (round_no, name, importance, name in dropped, *auc_row)
        for round_no, (_, importances, dropped), auc_row in zip(
            count(1), rounds, auc_rows, strict=False
        )
        for name, importance in importances.items()
    ]
    schema = (
        "round_no int, feature string, importance double, dropped boolean, n_valid bigint, "
        "valid_auc double"
    )
    return create_small_dataframe(spark, rows, schema)


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    spec: TableSpec,
    settings: Boosting,
    min_gain: float = 0.001,
    first_attempt: int = 20,
) -> tuple[Classifier, DataFrame]:
    """Boost until validation loss improves by less than `min_gain`, up to `settings.num_rounds`.

    Returns the model with the lowest loss up to that point, and the loss history: `iteration`,
    `n_fit`, `n_valid`, `valid_loss` and `is_kept`.

    Spark cannot warm-start a fit or report the round at which its own early stopping triggered, so
    this trains `first_attempt` rounds and refits with twice as many while the loss keeps improving.
    """
    training_set = TrainingSet.prepare(train_df, resolve_binary_classes(spec, train_df))
    validation_vectors = materialize(training_set.featurizer.transform(validation_df))
    n_valid = validation_vectors.count()
    if not n_valid:
        raise ValueError("early stopping needs validation records")
    for attempt in count():
        n_rounds = min(first_attempt * 2**attempt, settings.num_rounds)
        classifier = training_set.fit(replace(settings, num_rounds=n_rounds))
        losses = compute_loss_history(classifier, validation_vectors)
        stopping_round = find_early_stopping_round(losses, min_gain)
        if stopping_round or n_rounds == settings.num_rounds:
            break
    losses = losses[:stopping_round]
    best_round = losses.index(min(losses)) + 1
    history = create_small_dataframe(
        train_df.sparkSession,
        [
            (i, training_set.n_records, n_valid, loss, i == best_round)
            for i, loss in enumerate(losses, 1)
        ],
        "iteration int, n_fit bigint, n_valid bigint, valid_loss double, is_kept boolean",
    )
    return classifier.truncated(best_round), history


def find_early_stopping_round(losses: list[float], min_gain: float) -> int | None:
    """Return the first round (1-based) that improves the loss by less than `min_gain`, if any."""
    plateau_rounds = (
        i + 1 for i in range(1, len(losses)) if losses[i - 1] - losses[i] < min_gain
    )
    return next(plateau_rounds, None)


def compare_thresholds(
    classifier: Classifier, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compare the 0.5 threshold ('default') with the one maximizing training F-measure ('best_f').

    Returns one row per `rule` with its `threshold`, `train_f`, test confusion counts and `test_f`.
    The test set is not used to select the threshold. If it is empty, all test metrics are 0.
    """
    counts = materialize(threshold_counts(classifier.predict(train_df)))
    default_f_df = counts.filter(col("threshold") >= 0.5).agg(
        min_by(f_measure(), "threshold")
    )
    rules = [
        ("default", 0.5, default_f_df.first()[0] or 0.0),
        ("best_f", *best_threshold(counts).first()),
    ]
    exploded_rules = inline(array(*[struct(*map(lit, rule[:2])) for rule in rules]))
    scored_df = classifier.predict(test_df).select(
        "*", exploded_rules.alias("rule", "threshold")
    )
    confusion_df = confusion_counts(
        apply_threshold(scored_df, col("threshold")), ["rule"]
    )
    rules_df = create_small_dataframe(
        train_df.sparkSession, rules, "rule string, threshold double, train_f double"
    )
    matrix = Confusion.of_columns()
    return (
        rules_df.join(confusion_df, "rule", "left")
        .fillna(0, list(CONFUSION_CELLS))
        .select(
            *rules_df.columns,
            matrix.total().alias("n_test"),
            *CONFUSION_CELLS,
            matrix.f1().alias("test_f")
        )
    )
