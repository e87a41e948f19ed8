"""Model inspection and diagnostics for fitted classifiers."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tallygrove.functions.metrics import Confusion
from tallygrove.models.classifier import Classifier
from tallygrove.models.training import TrainingSet
from tallygrove.models.tuning import compute_metric
from tallygrove.operators.confusion import confusion_counts
from tallygrove.operators.curves import (
    area_under_roc,
    f_measure,
    roc_points,
    threshold_counts,
)
from tallygrove.operators.encoding import field_cells
from tallygrove.operators.profiling import exact_quantiles
from tallygrove.operators.ranking import desc_with_tiebreakers, top_k, with_rank
from tallygrove.session import (
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)


def get_model_params(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return `(param, value, doc)` for every model parameter; `value` is null if unset."""
    model = classifier.trees
    values = {
        param.name: str(value) for param, value in model.extractParamMap().items()
    }
    rows = [(param.name, values.get(param.name), param.doc) for param in model.params]
    return create_small_dataframe(spark, rows, "param string, value string, doc string")


def get_importance_by_feature(classifier: Classifier) -> dict[str, float]:
    """Return each feature's normalized impurity-based importance, in feature vector order."""
    importances = classifier.trees.featureImportances.toArray().tolist()
    return dict(zip(classifier.spec.features, importances, strict=True))


def feature_importances(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return `(feature, slot, importance, rank)` by descending importance, breaking ties by slot."""
    importances = get_importance_by_feature(classifier)
    features = classifier.spec.features
    ranking = sorted(features, key=lambda name: -importances[name])
    rows = [
        (name, features.index(name), importances[name], i)
        for i, name in enumerate(ranking, 1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, slot int, importance double, rank int"
    )


def compute_loss_history(classifier: Classifier, vectors: DataFrame) -> list[float]:
    """Compute mean log loss on labelled feature vectors after each boosting round, in one pass."""
    # Spark reports the deviance, which is twice the negative log-likelihood.
    return [
        deviance / 2 for deviance in classifier.trees.evaluateEachIteration(vectors)
    ]


def compute_loss_curves(
    classifier: Classifier, training: TrainingSet, test_df: DataFrame
) -> DataFrame:
    """Return `(iteration, n_train, n_test, train_loss, test_loss)` for every boosting round."""
    test_vectors = materialize(classifier.featurizer.transform(test_df))
    n_test = test_vectors.count()
    losses = zip_longest(
        compute_loss_history(classifier, training.vectors),
        compute_loss_history(classifier, test_vectors) if n_test else [],
    )
    return create_small_dataframe(
        test_df.sparkSession,
        [(i, training.n_records, n_test, *pair) for i, pair in enumerate(losses, 1)],
        "iteration int, n_train bigint, n_test bigint, train_loss double, test_loss double",
    )


def build_curve_report(classifier: Classifier, records: DataFrame) -> DataFrame:
    """Compute ROC and F-measure curves on `records`; each row repeats `auc` and `max_f_measure`."""
    counts = materialize(threshold_counts(classifier.predict(records)))
    auc, max_f_measure = counts.agg(area_under_roc(), F.max(f_measure())).first()
    return roc_points(counts).select(
        *("threshold", "n_pos", "n_neg", "tp", "fp", "tpr", "fpr"),
        f_measure().alias("f_measure"),
        lit(auc).cast("double").alias("auc"),
        lit(max_f_measure).cast("double").alias("max_f_measure"),
    )


def compute_errors_by_category(classifier: Classifier, records: DataFrame) -> DataFrame:
    """Compute confusion counts and rates per categorical field and value, including missing values."""
    fields = classifier.spec.categorical
    unpivoted = field_cells(
        classifier.predict(records, fields), fields, ["label", "prediction"]
    )
    matrix = Confusion.of_columns()
    return confusion_counts(unpivoted, ["field", "value"]).select(
        "field",
        "value",
        (matrix.tp + matrix.fn).alias("n_pos"),
        (matrix.fp + matrix.tn).alias("n_neg"),
        "tp",
        "fp",
        matrix.tpr().alias("tpr"),
        matrix.fpr().alias("fpr"),
        matrix.accuracy().alias("accuracy"),
    )


def partial_dependence(
    classifier: Classifier, records: DataFrame, n_bins: int = 5
) -> DataFrame:
    """Compute partial dependence for numeric features as `(feature, value, n_records, mean_score)`.

    `mean_score` is the average score with the feature set to `value` in every record. Unlike
    importances, this shows the direction of a feature's effect. The grid consists of the feature's
    minimum, maximum and the exact boundaries of its `n_bins` equal-frequency bins.
    """
    spec, records = classifier.spec, materialize(records)
    grid_points = [
        struct(*map(lit, (name, spec.features.index(name), value)))
        for name, value in exact_quantiles(records, spec.numeric, n_bins).collect()
    ]
    if not grid_points:
        raise ValueError("partial dependence needs records")
    variants = classifier.featurizer.encode(records).select(
        "features", inline(array(*grid_points)).alias("feature", "slot", "value")
    )
    return (
        _predict_with_slot_replaced(classifier, variants, col("value"))
        .groupBy("feature", "value")
        .agg(count("*").alias("n_records"), avg("score").alias("mean_score"))
    )


def _predict_with_slot_replaced(
    classifier: Classifier, encoded: DataFrame, replacement: Column
) -> DataFrame:
    """Score encoded rows after replacing the feature at each row's `slot` index."""
    feature_cols = [
        when(col("slot") == slot, replacement).otherwise(get("features", slot))
        for slot in range(len(classifier.spec.features))
    ]
    return classifier.predict_encoded(
        encoded.withColumn("features", array(*feature_cols))
    )


def with_permuted_column(records: DataFrame, column: str, seed: int) -> DataFrame:
    """Add `donated`, a random permutation of `column` that uses each record's value exactly once.

    Records are ranked by a seeded hash of `line_id`, and values are cyclically shifted by one rank.
    This permutes the whole table with one sort and a one-to-one join.
    """
    records = materialize(records)
    hashed = records.withColumn("lot", xxhash64("line_id", lit(seed)))
    ranked = with_rank(hashed, ["lot", "line_id"])
    next_rank = col("rank") % records.count() + 1
    shifted = ranked.select(next_rank.alias("rank"), col(column).alias("donated"))
    return ranked.join(shifted.hint("merge"), "rank").drop("lot", "rank")


def permutation_importance(
    classifier: Classifier, records: DataFrame, seed: int = 42
) -> DataFrame:
    """Compute the drop in ROC AUC on `records` when each feature is permuted.

    Each record is scored once unchanged and once per permuted feature, all in one pass.
    Features are ranked by descending `auc_drop`, with ties broken by name.
    """
    features = classifier.spec.features
    encoded = classifier.featurizer.encode(records, ["line_id"])
    # Repartition explicitly: Spark sizes tasks by bytes, and this small input is compute-heavy.
    permuted = with_permuted_column(encoded, "features", seed).repartition(
        get_shuffle_partitions(records.sparkSession), "line_id"
    )
    variants = permuted.withColumn("slot", explode(lit([None, *range(len(features))])))
    scored = _predict_with_slot_replaced(classifier, variants, get("donated", "slot"))
    auc_rows = compute_metric(scored, "auc", ["slot"]).collect()
    n_test = auc_rows[0]["n_rows"] if auc_rows else 0
    auc = {row["slot"]: row["value"] for row in auc_rows}
    results = create_small_dataframe(
        records.sparkSession,
        [
            (name, n_test, auc.get(None), auc.get(slot))
            for slot, name in enumerate(features)
        ],
        "feature string, n_test bigint, base_auc double, shuffled_auc double",
    )
    auc_drops = results.withColumn("auc_drop", col("base_auc") - col("shuffled_auc"))
    return top_k(auc_drops, desc_with_tiebreakers("auc_drop", "feature"), len(features))
