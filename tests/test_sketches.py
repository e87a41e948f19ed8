"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, randn

from tallygrove.operators import curves, sketches
from tallygrove.plans import (
    census,
    census_sql,
    score_log,
    score_log_sql,
    text,
    text_sql,
)
from tallygrove.spec import CENSUS
from tests.support import fetch_sql_rows


def test_frequent_terms(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in fetch_sql_rows(data_dir, text_sql.EXACT_TERM_COUNTS)
    }
    estimated = text.approx_frequent_terms(spark, data_dir).collect()
    frequent_terms = {
        term for term, (count, total) in exact.items() if count >= total / 2000
    }
    assert frequent_terms <= {row[:2] for row in estimated}
    for kind, term, estimate, total in estimated:
        count, exact_total = exact[kind, term]
        assert total == exact_total
        assert count >= total / 4000
        assert abs(estimate - count) <= total / 4000


def test_vocabulary_by_week(spark, data_dir):
    exact = sorted(fetch_sql_rows(data_dir, text_sql.EXACT_VOCABULARY_BY_WEEK))
    estimated = sorted(text.approx_vocabulary_by_week(spark, data_dir).collect())
    for row, exact_row in zip(estimated, exact, strict=True):
        assert row[:2] == exact_row[:2]
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def assert_auc_close(estimated, exact):
    for row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert row[:3] == exact_row[:3]
        assert row[3] == pytest.approx(exact_row[3], abs=0.002)


def test_roc_auc_of_logged_models(spark, data_dir):
    estimated = score_log.approx_roc_auc(spark, data_dir).collect()
    assert_auc_close(estimated, fetch_sql_rows(data_dir, score_log_sql.ROC_AUC))


def test_roc_auc_with_extreme_score_ranges_and_ties(spark):
    label = (col("id") % 50 == 0).cast("double")
    df = spark.range(200_000).select(
        label.alias("label"), (randn(1) + label).alias("x")
    )
    distributions_df = df.select(
        "label",
        exp(100 * col("x")).alias("wide"),
        (0.5 + col("x") * 1e-12).alias("narrow"),
        greatest("x", lit(1.0)).alias("tied"),
    )
    scored_df = distributions_df.unpivot("label", None, "shape", "score")
    exact = curves.roc_auc(curves.threshold_counts(scored_df, ["shape"]), ["shape"])
    assert_auc_close(
        sketches.sketched_roc_auc(scored_df, ["shape"]).collect(), exact.collect()
    )


def assert_balanced_cuts(cuts, values):
    values = sorted(values)
    assert [cut.cut_no for cut in cuts] == (list(range(1, 100)) if values else [])
    assert [cut.cut_value for cut in cuts] == sorted(cut.cut_value for cut in cuts)
    for _, cut_no, cut_value, n_records in cuts:
        n_below = bisect_left(values, cut_value)
        n_at_or_below = bisect_right(values, cut_value)
        assert n_records == len(values)
        assert n_below < n_at_or_below
        assert (
            n_below / n_records - 0.002
            <= cut_no / 100
            <= n_at_or_below / n_records + 0.002
        )


def test_numeric_bins(spark, data_dir):
    cuts = sorted(census.approx_numeric_bins(spark, data_dir).collect())
    numeric_sql = (
        f"SELECT {', '.join(CENSUS.numeric)} FROM {census_sql.TRAINING_RECORDS}"
    )
    rows = fetch_sql_rows(data_dir, numeric_sql)
    for i, feature in enumerate(CENSUS.numeric):
        assert_balanced_cuts(
            [c for c in cuts if c.feature == feature], [row[i] for row in rows]
        )


def test_quantile_cuts_when_input_exceeds_sketch_capacity(spark):
    records = spark.range(300_000).select(F.pow("id", 2).alias("x"))
    cuts = sorted(sketches.quantile_cuts(records, ["x"]).collect())
    assert_balanced_cuts(cuts, [float(i) ** 2 for i in range(300_000)])
