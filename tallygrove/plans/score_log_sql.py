"""DuckDB SQL equivalents of the scoring log queries, run on a view named after the source table."""

VALID_SCORES = "(SELECT * FROM model_scores WHERE label IN (0, 1) AND isfinite(score))"
VALID_PREDICTIONS = (
    "(SELECT * FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"
)

_IS_LATEST = (
    "row_number() OVER (PARTITION BY model, record_id ORDER BY score_id DESC) = 1"
)


def _roc_auc_sql(relation: str, per: str = "model") -> str:
    """Build a query that computes ROC AUC with the rank-sum (Mann-Whitney U) formula."""
    return f"""
        SELECT {per}, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
               (sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
        FROM (
            SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
            FROM {relation} WINDOW by_score AS (PARTITION BY {per} ORDER BY score))
        GROUP BY {per}"""


def _per_class_counts_sql(relation: str) -> str:
    return f"""
        SELECT model, CAST(class AS DOUBLE) AS label,
               count(*) FILTER (truth = class AND prediction = class) AS tp,
               count(*) FILTER (truth <> class AND prediction = class) AS fp,
               count(*) FILTER (truth = class AND prediction <> class) AS fn,
               count(*) FILTER (truth <> class AND prediction <> class) AS tn
        FROM (SELECT model, label AS truth, prediction, unnest([0, 1]) AS class FROM {relation})
        GROUP BY model, class"""


def _weighted_metrics_sql(relation: str) -> str:
    return f"""
        SELECT model, n_rows, sum(tp / n_rows) AS accuracy,
               sum(n / n_rows * 2 * tp / (n + p)) AS weighted_f1,
               sum(n / n_rows * coalesce(tp / nullif(p, 0), 0)) AS weighted_precision,
               sum(n / n_rows * tp / n) AS weighted_tpr,
               sum(n / n_rows * fp / nullif(n_rows - n, 0)) AS weighted_fpr
        FROM (
            SELECT *, tp + fn AS n, tp + fp AS p, tp + fp + fn + tn AS n_rows
            FROM ({_per_class_counts_sql(relation)}))
        WHERE n > 0 GROUP BY model, n_rows"""


_THRESHOLDS = f"""(
    SELECT DISTINCT model, score AS threshold,
           sum(label) OVER at_least AS tp, sum(1 - label) OVER at_least AS fp,
           sum(label) OVER whole AS n_pos, sum(1 - label) OVER whole AS n_neg
    FROM {VALID_SCORES}
    WINDOW at_least AS (PARTITION BY model ORDER BY score DESC), whole AS (PARTITION BY model))"""

ROC_AUC = _roc_auc_sql(VALID_SCORES)


def _placement_values_sql(relation: str) -> str:
    """Build a subquery adding each row's DeLong placement value (its share of concordant pairs)."""
    return f"""(
        SELECT *, CASE label WHEN 1 THEN below ELSE 1 - below END AS place
        FROM (
            SELECT *, (rank() OVER overall + count(*) OVER overall
                       - rank() OVER own - count(*) OVER own) / 2
                      / nullif(count(*) OVER (PARTITION BY model)
                               - count(*) OVER (PARTITION BY model, label), 0) AS below
            FROM {relation}
            WINDOW overall AS (PARTITION BY model ORDER BY score),
                   own AS (PARTITION BY model, label ORDER BY score)))"""


def _standard_error_sql(value: str) -> str:
    variances = (
        f"var_samp({value}) FILTER (label = {label}) / count(*) FILTER (label = {label})"
        for label in (0, 1)
    )
    return f"sqrt({' + '.join(variances)})"


ROC_AUC_INTERVAL = f"""
    SELECT * EXCLUDE (margin),
           CASE WHEN margin > auc THEN 0 ELSE auc - margin END AS lower,
           CASE WHEN auc + margin > 1 THEN 1 ELSE auc + margin END AS upper
    FROM (
        SELECT model, avg(place) AS auc, {_standard_error_sql("place")} AS std_error,
               1.959963984540054 * std_error AS margin
        FROM {_placement_values_sql(VALID_SCORES)} GROUP BY model)"""

AVERAGE_PRECISION = f"""
    SELECT model, avg(label) AS positive_rate, avg(so_far) FILTER (label = 1) AS average_precision
    FROM (
        SELECT *, avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS so_far
        FROM {VALID_SCORES})
    GROUP BY model"""

CUMULATIVE_GAINS = f"""
    SELECT model, CAST(step AS INTEGER) AS step, threshold, CAST(tp + fp AS BIGINT) AS n_flagged,
           tp / nullif(n_pos, 0) AS recall,
           (tp / (tp + fp)) / nullif(n_pos / (n_pos + n_neg), 0) AS lift
    FROM (SELECT *, unnest(range(1, 11)) AS step FROM {_THRESHOLDS})
    WHERE 10 * (tp + fp) >= step * (n_pos + n_neg)
    QUALIFY row_number() OVER (PARTITION BY model, step ORDER BY threshold DESC) = 1"""

WEIGHTED_METRICS = _weighted_metrics_sql(VALID_PREDICTIONS)

PER_CLASS_METRICS = f"""
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM ({_per_class_counts_sql(VALID_PREDICTIONS)})"""

HARD_LABEL_AUC = f"""
    SELECT model, avg(prediction) FILTER (label = 1) AS tpr,
           avg(prediction) FILTER (label = 0) AS fpr, (1 + tpr - fpr) / 2 AS auc
    FROM {VALID_PREDICTIONS} GROUP BY model"""

ROC_CURVE = f"""
    SELECT model, threshold, fp / nullif(n_neg, 0) AS fpr, tp / nullif(n_pos, 0) AS tpr
    FROM {_THRESHOLDS}
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM {VALID_SCORES}"""

F_MEASURE_BY_THRESHOLD = f"""
    SELECT model, threshold, tp / (tp + fp) AS "precision", tp / nullif(n_pos, 0) AS recall,
           2 * tp / (tp + fp + n_pos) AS f_measure
    FROM {_THRESHOLDS}"""

BEST_THRESHOLD = f"""
    SELECT model, threshold, f_measure AS max_f_measure FROM ({F_MEASURE_BY_THRESHOLD})
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY f_measure DESC, threshold DESC) = 1"""

APPLY_BEST_THRESHOLD = f"""
    SELECT score_id, model, threshold,
           CASE WHEN isfinite(score) THEN CAST(score >= threshold AS DOUBLE) END AS new_prediction
    FROM model_scores LEFT JOIN ({BEST_THRESHOLD}) USING (model)"""

_SHARED_PREDICTIONS = f"""
    latest AS (
        SELECT * FROM {VALID_PREDICTIONS} WHERE isfinite(score) AND model IN ('forest', 'boosting')
        QUALIFY {_IS_LATEST}),
    shared AS (
        SELECT * FROM latest
        WHERE record_id IN (SELECT record_id FROM latest GROUP BY ALL HAVING count(*) = 2))"""

PAIRED_AUC_TEST = f"""
    WITH {_SHARED_PREDICTIONS},
    agreed AS (SELECT * FROM shared QUALIFY avg(label) OVER (PARTITION BY record_id) = label),
    placed AS {_placement_values_sql("agreed")}
    SELECT 'forest' AS model_a, 'boosting' AS model_b, count(*) AS n_records,
           avg(a.place) AS auc_a, avg(b.place) AS auc_b, auc_a - auc_b AS difference,
           {_standard_error_sql("a.place - b.place")} AS std_error,
           difference / nullif(std_error, 0) AS z
    FROM placed AS a JOIN placed AS b USING (record_id, label)
    WHERE a.model = 'forest' AND b.model = 'boosting'"""

LOGGED_MODEL_REPORT = f"""
    WITH {_SHARED_PREDICTIONS}
    SELECT model, metric, value
    FROM (
        SELECT * FROM ({_roc_auc_sql("shared")}) JOIN ({_weighted_metrics_sql("shared")}) USING (model))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (
        auc, accuracy, weighted_f1, weighted_precision, weighted_tpr, weighted_fpr))"""

FOLD_MODEL_SELECTION = f"""
    SELECT model, CAST(count(*) AS INTEGER) AS n_folds, avg(auc) AS mean_auc,
           min(auc) AS min_auc, max(auc) AS max_auc,
           CAST(row_number() OVER (ORDER BY avg(auc) DESC, model) AS INTEGER) AS rank
    FROM ({_roc_auc_sql(VALID_SCORES, per="model, fold")})
    WHERE fold IS NOT NULL AND auc IS NOT NULL GROUP BY model"""

MODEL_DISAGREEMENT = f"""
    WITH latest AS (SELECT *, prediction = label AS ok FROM {VALID_PREDICTIONS} QUALIFY {_IS_LATEST})
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_records,
           count(*) FILTER (a.prediction <> b.prediction) AS n_disagree,
           count(*) FILTER (a.ok AND b.ok) AS both_right,
           count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
           count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
           count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
    FROM latest AS a JOIN latest AS b ON a.record_id = b.record_id AND a.model < b.model
    GROUP BY ALL"""

SCORE_CALIBRATION = f"""
    SELECT model, CAST(least(floor(10 * score), 9) AS INTEGER) AS band, count(*) AS n_rows,
           count(*) FILTER (label = 1) AS n_pos, avg(score) AS mean_score,
           n_pos / n_rows AS positive_rate
    FROM {VALID_SCORES} WHERE score BETWEEN 0 AND 1 GROUP BY model, band"""
