"""Data profiling for delimited files: record widths and per-field statistics."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    min_by,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tallygrove.functions.fields import null_if_missing_marker, parse_decimal
from tallygrove.operators.curves import area_under_roc, threshold_counts
from tallygrove.operators.encoding import encode_declared_label, field_cells
from tallygrove.operators.ranking import with_running_sums
from tallygrove.operators.records import drop_blank_lines, split_fields
from tallygrove.session import create_small_dataframe
from tallygrove.spec import TableSpec


def profile_record_widths(
    lines: DataFrame, delimiter: str = ", ", by: Sequence[str] = ()
) -> DataFrame:
    """Profile the number of fields per record for each group of `(line_id, value)` lines.

    `n_fields` is the most common width, or the smallest on a tie. Also reports the width of the
    first line, which may be a banner or header, and how many lines differ from `n_fields`.
    """
    width = regexp_count("value", lit(re.escape(delimiter))) + 1
    width_counts = (
        drop_blank_lines(lines)
        .groupBy(*by, width.alias("width"))
        .agg(count("*").alias("count"), F.min("line_id").alias("first_line"))
    )
    return width_counts.groupBy(*by).agg(
        F.sum("count").alias("n_lines"),
        min_by("width", struct(-col("count"), "width")).alias("n_fields"),
        min_by("width", "first_line").alias("first_line_fields"),
        (F.sum("count") - F.max("count")).alias("n_other_width"),
    )


def profile_fields(
    lines: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count absent cells, missing-value markers and distinct other values per group and field.

    Numeric fields also get a count of unparseable cells and the min, max and mean of the rest.
    Cells are grouped by value first, so each distinct string is parsed only once.
    """
    cells = field_cells(
        split_fields(drop_blank_lines(lines), spec.names, spec.delimiter),
        spec.names,
        by,
    )
    is_numeric = col("field").isin(*spec.numeric)
    value_counts = (
        cells.groupBy(*by, "field", "value")
        .count()
        .withColumn("text", null_if_missing_marker(col("value"), spec.missing_markers))
        .withColumn("number", when(is_numeric, parse_decimal(col("text"))))
    )
    return value_counts.groupBy(*by, "field").agg(
        (F.sum("count") - _count_non_null_cells("value")).alias("n_absent"),
        (_count_non_null_cells("value") - _count_non_null_cells("text")).alias(
            "n_marked"
        ),
        count("text").alias("n_distinct"),
        when(
            is_numeric, _count_non_null_cells("text") - _count_non_null_cells("number")
        ).alias("n_bad"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        try_divide(
            F.sum(col("number") * col("count")), _count_non_null_cells("number")
        ).alias("mean_value"),
    )


def compute_feature_auc(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `(feature, n_values, auc)`: the exact ROC AUC of each numeric feature as a score."""
    numeric_df = records.select(encode_declared_label(spec), *spec.numeric)
    counts = threshold_counts(
        numeric_df.unpivot("label", None, "feature", "score"), ["feature"]
    )
    auc_df = counts.groupBy("feature").agg(
        count("*").alias("n_values"), area_under_roc().alias("auc")
    )
    features = create_small_dataframe(
        records.sparkSession, [(n,) for n in spec.numeric], "feature string"
    )
    return features.join(auc_df, "feature", "left").fillna({"n_values": 0})


def _count_non_null_cells(column: str) -> Column:
    """Sum the cell counts of the rows where `column` is not null."""
    return F.sum(when(col(column).isNotNull(), col("count")).otherwise(0))


def exact_quantiles(
    records: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Return `(field, value)` for each numeric feature's minimum and exact quantiles: the values
    at which the cumulative share of records reaches a new multiple of `1 / n_bins`."""
    counts = field_cells(records, features).groupBy("field", "value").count()
    sums = with_running_sums(counts, ["value"], ["count"], ["field"])
    n_up_to = col("running_count")
    n_below = col("running_count") - col("count")
    bin_no, prev_bin_no = (
        floor(n * n_bins / col("total_count")) for n in (n_up_to, n_below)
    )
    return sums.filter((n_below == 0) | (bin_no > prev_bin_no)).select("field", "value")
