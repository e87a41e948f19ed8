"""Categorical field and label reports: per-fold codes, drift, class rates and association."""

from collections.abc import Sequence
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    quote,
    sqrt,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from tallygrove.operators.encoding import field_cells, with_codes
from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ranking import desc_with_tiebreakers, with_running_sums
from tallygrove.operators.records import label_class, split_fields
from tallygrove.session import materialize
from tallygrove.spec import TableSpec


def union_with_source(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both DataFrames, adding a leading `source` column set to 'train' or 'test'."""
    return train.select(lit("train").alias("source"), "*").unionByName(
        test.select(lit("test").alias("source"), "*")
    )


def _max_for_source(source: str, column: str) -> Column:
    return F.max(when(col("source") == source, col(column)))


def build_label_codes(
    train_lines: DataFrame, test_lines: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each label class with its train and test counts and its code by training frequency.

    Only lines with all their fields are counted. Missing labels form the null class. The code is
    null for that class and for classes absent from the training data.
    """
    parsed = split_fields(
        union_with_source(train_lines, test_lines), spec.names, spec.delimiter
    )
    counts = (
        parsed.filter(col(spec.names[-1]).isNotNull())
        .groupBy(lit(spec.label).alias("field"), label_class(spec).alias("value"))
        .agg(
            *[
                count_if(col("source") == s).alias(f"{s}_count")
                for s in ("train", "test")
            ]
        )
    )
    is_train_class = col("value").isNotNull() & (col("train_count") > 0)
    return with_codes(counts, "train_count").select(
        col("value").alias(spec.label),
        "train_count",
        "test_count",
        when(is_train_class, col("code")).alias("code"),
    )


def build_fold_codes(records: DataFrame, spec: TableSpec, n_folds: int) -> DataFrame:
    """Build each fold's category codes by fitting on the other folds.

    `records` must have a `fold` column. Values that occur only in a fold's held-out records all
    get that fold's fallback code.
    """
    unpivoted = field_cells(records, spec.categorical, ["fold"]).filter(
        col("value").isNotNull()
    )
    held_out_counts = array(*[count_if(col("fold") == fold) for fold in range(n_folds)])
    counts = (
        unpivoted.groupBy("field", "value")
        .agg(count("*").alias("count"), held_out_counts.alias("held_out"))
        .select(
            "field",
            "value",
            "count",
            posexplode("held_out").alias("fold", "held_out_count"),
        )
        .withColumn("fit_count", col("count") - col("held_out_count"))
        .withColumn("coded", (col("fit_count") > 0).cast("int"))
    )
    running_sums = with_running_sums(
        counts,
        desc_with_tiebreakers("fit_count", "value"),
        ["coded"],
        ["fold", "field"],
    )
    code = (col("running_coded") - col("coded")).cast("double")
    return running_sums.select(
        "fold", "field", "value", "fit_count", "held_out_count", code.alias("code")
    )


def compute_code_drift(train: DataFrame, test: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare each category's counts and codes when train and test are encoded independently.

    `status` is 'unseen' for test-only values, 'vanished' for train-only values, and otherwise
    'same' or 'moved'. Because codes can differ, a model must reuse the training codes.
    """
    unpivoted = field_cells(
        union_with_source(train, test), spec.categorical, ["source"]
    )
    counts = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("source", "field", "value")
        .count()
    )
    status = (
        when(col("train_code").isNull(), "unseen")
        .when(col("test_code").isNull(), "vanished")
        .when(col("train_code") == col("test_code"), "same")
        .otherwise("moved")
    )
    return (
        with_codes(counts, by=["source"])
        .groupBy("field", "value")
        .agg(
            *[
                zeroifnull(_max_for_source(s, "count")).alias(f"{s}_count")
                for s in ("train", "test")
            ],
            *[_max_for_source(s, "code").alias(f"{s}_code") for s in ("train", "test")],
        )
        .withColumn("status", status)
    )


def compute_class_rates(
    records: DataFrame, spec: TableSpec, label: str, weight_col: str
) -> DataFrame:
    """Compute the unweighted and weighted rate of class `label` for each category.

    Missing values form their own category. The weighted rate uses only positive weights.
    """
    flagged = records.withColumns(
        {
            "_hit": col(spec.label) == label,
            "_weight": when(col(weight_col) > 0, col(weight_col)),
        }
    )
    label_weight = zeroifnull(F.sum(when(col("_hit"), col("_weight"))))
    return (
        field_cells(flagged, spec.categorical, ["_hit", "_weight"])
        .groupBy("field", "value")
        .agg(
            count("*").alias("n_records"),
            count_if("_hit").alias(f"n_{label}"),
            (count_if("_hit") / count("*")).alias(f"{label}_rate"),
            (label_weight / F.sum("_weight")).alias(f"weighted_{label}_rate"),
        )
    )


def compute_cramers_v(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute `(field_a, field_b, n_records, cramers_v)` for each pair of `fields` in one pass.

    Cramér's V ranges from 0 for independent fields to 1 if one determines the other. Null is
    treated as a value, and V is null if either field has only one distinct value.
    """
    stack_args = [
        column for a, b in combinations(fields, 2) for column in (lit(a), lit(b), a, b)
    ]
    pair_keys = ["field_a", "field_b"]
    stacked = records.select(
        stack(lit(comb(len(fields), 2)), *stack_args).alias(*pair_keys, "a", "b")
    )
    # Nulls become empty strings in the join keys; quoting prevents collisions with real values.
    null_safe_keys = {side: coalesce(quote(side), lit("")) for side in ("a", "b")}
    contingency = counts = materialize(
        stacked.groupBy(*stacked.columns).count().withColumns(null_safe_keys)
    )
    for side in ("a", "b"):
        marginals = counts.groupBy(*pair_keys, side).agg(
            F.sum("count").alias(f"count_{side}")
        )
        contingency = join_lookup(contingency, marginals, *pair_keys, side)

    share_of_a = col("count") / col("count_a")
    share_of_b = col("count") / col("count_b")
    phi_squared = greatest(F.sum(share_of_a * share_of_b) - 1, lit(0.0))
    # Each value's shares sum to 1, so the overall sum is the number of distinct values.
    min_dof = F.round(least(F.sum(share_of_a), F.sum(share_of_b))) - 1
    return contingency.groupBy(*pair_keys).agg(
        F.sum("count").alias("n_records"),
        sqrt(try_divide(phi_squared, min_dof)).alias("cramers_v"),
    )
