"""Phrase statistics computed from bigram counts, `(word, next_word, count)`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ranking import desc_with_tiebreakers, top_k_per_group
from tallygrove.operators.stop_words import filter_content_pairs
from tallygrove.session import materialize


def top_next_words(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Return each word's `k` most frequent next words with their conditional `probability`.

    The top `k` are selected before joining the totals, so the join has no hot keys. Both sides
    are already partitioned by word.
    """
    top_pairs = top_k_per_group(
        pairs, ["word"], desc_with_tiebreakers("count", "next_word"), k
    )
    probability = col("count") / col("total")
    return top_pairs.join(_totals(pairs, "word", "total").hint("merge"), "word").select(
        "word", "next_word", "count", probability.alias("probability"), "rank"
    )


def collocations(
    pairs: DataFrame, stop_words: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return content word pairs with their `lift`: the ratio of the observed count to the count
    expected if the two words were independent.

    `first_count`, `second_count` and the grand total are computed over all pairs, unfiltered.
    """
    pairs = materialize(pairs)
    total = pairs.agg(F.sum("count")).scalar()
    phrases = filter_content_pairs(pairs.filter(col("count") >= min_count), stop_words)
    for key_col, total_col in ("word", "first_count"), ("next_word", "second_count"):
        # A word's total is at least the count of any of its pairs, so rare words can be pruned.
        totals = _totals(pairs, key_col, total_col).filter(col(total_col) >= min_count)
        phrases = join_lookup(phrases, totals, key_col)
    observed = col("count").cast("double") * total
    expected = col("first_count").cast("double") * col("second_count")
    return phrases.select(
        *pairs.columns,
        "first_count",
        "second_count",
        (observed / expected).alias("lift")
    )


def _totals(pairs: DataFrame, key_col: str, total_col: str) -> DataFrame:
    return pairs.groupBy(key_col).agg(F.sum("count").alias(total_col))
