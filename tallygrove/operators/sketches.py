"""Single-pass estimates from fixed-size sketches, for when exact tables are too large to store.

Only sketches are shuffled. They are merged in two stages, so no task has to read a sketch from
every input split.
"""

from collections.abc import Callable, Mapping, Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallygrove.functions.text import DEFAULT_TOKENIZER, Tokenizer, join_words
from tallygrove.operators.curves import filter_valid_scores
from tallygrove.operators.tokens import explode_word_pairs
from tallygrove.session import get_shuffle_partitions

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8192


class _MergeableAggregate(NamedTuple):
    """A partial aggregate expression and the function that merges its results."""

    build: Column
    merge: Callable[[str], Column]


def _summarize(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, _MergeableAggregate]
) -> DataFrame:
    n_buckets = isqrt(get_shuffle_partitions(df.sparkSession)) * 4
    return (
        df.groupBy(*by, spark_partition_id() % n_buckets)
        .agg(*[aggregate.build.alias(name) for name, aggregate in aggregates.items()])
        .groupBy(*by)
        .agg(
            *[
                aggregate.merge(name).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
    )


def _count(column: Column | str) -> _MergeableAggregate:
    return _MergeableAggregate(count(column), F.sum)


def _distinct_sketch(column: Column | str) -> _MergeableAggregate:
    return _MergeableAggregate(
        hll_sketch_agg(column, _HLL_LOG_REGISTERS), hll_union_agg
    )


def _quantile_sketch(column: Column | str) -> _MergeableAggregate:
    return _MergeableAggregate(
        kll_sketch_agg_double(column, _KLL_SIZE),
        lambda sketch_col: kll_merge_agg_double(sketch_col, _KLL_SIZE),
    )


def _frequency_sketch(column: Column | str, n_counters: int) -> _MergeableAggregate:
    return _MergeableAggregate(
        call_function("approx_top_k_accumulate", column, lit(n_counters)),
        lambda sketch_col: call_function(
            "approx_top_k_combine", sketch_col, lit(n_counters)
        ),
    )


def _quantiles(sketch_col: str, probabilities: Sequence[float]) -> Column:
    literals = ", ".join(f"{probability!r}D" for probability in probabilities)
    return kll_sketch_get_quantile_double(sketch_col, expr(f"array({literals})"))


def frequent_terms(
    lines: DataFrame, one_in: int = 2000, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `(kind, term, estimate, total)` for frequent terms of kind 'word' and 'bigram'.

    Every term with a relative frequency of at least `1 / one_in` within its kind is reported. The
    Misra-Gries sketch never underestimates, and it has enough counters to overestimate by less
    than half that threshold, so much rarer terms are excluded.
    """
    pairs = explode_word_pairs(lines, tokenizer).withColumn(
        "bigram", join_words("word", "next_word")
    )
    terms = pairs.unpivot([], ["word", "bigram"], "kind", "term").filter(
        col("term").isNotNull()
    )
    sketches = _summarize(
        terms,
        ["kind"],
        {"sketch": _frequency_sketch("term", 8 * one_in), "total": _count("term")},
    )
    candidates = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return sketches.select(
        "kind", inline(candidates).alias("term", "estimate"), "total"
    ).filter(col("estimate") >= col("total") / one_in)


def vocabulary_growth(
    lines: DataFrame, period_col: str, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return, per calendar period, the exact `n_words` and estimates of `distinct_words`,
    `distinct_bigrams` and `words_so_far` (cumulative distinct words through that period).
    """
    sketches = _summarize(
        explode_word_pairs(lines, tokenizer, [period_col]),
        [period_col],
        {
            "n_words": _count("word"),
            "words": _distinct_sketch("word"),
            "bigrams": _distinct_sketch(join_words("word", "next_word")),
        },
    )
    # The unpartitioned window is safe: it has one row per period, regardless of text volume.
    window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        period_col,
        "n_words",
        hll_sketch_estimate("words").alias("distinct_words"),
        hll_sketch_estimate("bigrams").alias("distinct_bigrams"),
        hll_sketch_estimate(hll_union_agg("words").over(window)).alias("words_so_far"),
    )


def quantile_cuts(
    records: DataFrame, features: Sequence[str], n_bins: int = 100
) -> DataFrame:
    """Return `(feature, cut_no, cut_value, n_records)`: cut points that split each numeric feature
    into `n_bins` roughly equal-frequency bins. Frequent values can produce duplicate cuts.
    """
    aggregates = {name: _quantile_sketch(name) for name in features} | {
        "_records": _count("*")
    }
    sketches = _summarize(records, [], aggregates).filter(col("_records") > 0)
    cuts = _quantiles("sketch", [cut_no / n_bins for cut_no in range(1, n_bins)])
    return (
        sketches.unpivot("_records", list(features), "feature", "sketch")
        .select("feature", posexplode(cuts).alias("cut_no", "cut_value"), "_records")
        .withColumn("cut_no", col("cut_no") + 1)
        .withColumnRenamed("_records", "n_records")
    )


def sketched_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), n_points: int = 1000
) -> DataFrame:
    """Estimate ROC AUC without sorting all scores, returning `(*by, n_pos, n_neg, auc)`.

    Each class is approximated by `n_points` evenly spaced score quantiles, and the AUC is computed
    exactly on those. Quantiles adapt to any range, skew or ties, and the error is at most
    `1 / n_points` plus twice the sketch's rank error. `auc` is null if either class is absent.
    """
    sketches = _summarize(
        filter_valid_scores(scored_df),
        [*by, "label"],
        {"sketch": _quantile_sketch("score"), "n": _count("*")},
    )
    midpoints = _quantiles("sketch", [(i + 0.5) / n_points for i in range(n_points)])
    points = sketches.select(*by, "label", "n", explode(midpoints).alias("score"))

    is_positive = col("label") == 1
    asc_window, desc_window = (
        Window.partitionBy(*by).orderBy(key("score")) for key in (asc, desc)
    )
    negatives_at_or_below = count_if(~is_positive).over(asc_window)
    negatives_below = n_points - count_if(~is_positive).over(desc_window)
    concordance = when(
        is_positive, (negatives_below + negatives_at_or_below) / (2 * n_points)
    )
    return (
        points.withColumn("beaten", concordance)
        .groupBy(*by)
        .agg(
            zeroifnull(F.max(when(is_positive, col("n")))).alias("n_pos"),
            zeroifnull(F.max(when(~is_positive, col("n")))).alias("n_neg"),
            when(bool_or(~is_positive), avg("beaten")).alias("auc"),
        )
    )
