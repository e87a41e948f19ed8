"""TF-IDF and document frequency across groups of lines, from `(<group>, word, count)`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ranking import desc_with_tiebreakers, top_k_per_group
from tallygrove.operators.stop_words import remove_stop_words
from tallygrove.session import materialize


def distinctive_words(counts: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return each group's top `k` words by `tf_idf`, computed as
    `count * ln(total groups / n_groups)`, where `n_groups` counts the groups using the word.
    """
    counts = materialize(counts)
    group_frequencies = _with_group_frequency(counts, group_col).drop("count")
    # Round so that mathematically equal scores, like 2 ln 3 and ln 9, tie in floating point too.
    tf_idf = F.round(-col("count") * log("group_share"), 6)
    scored_df = join_lookup(counts, group_frequencies, "word").select(
        group_col, "word", "count", "n_groups", tf_idf.alias("tf_idf")
    )
    return top_k_per_group(
        scored_df, [group_col], desc_with_tiebreakers("tf_idf", "word"), k
    )


def stop_word_candidates(
    counts: DataFrame, group_col: str, stop_words: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Return `(word, count, n_groups, group_share)` for words that occur in at least `min_share`
    of the groups but are not in the stop list, such as "dont" when the list has "don't".
    """
    common = _with_group_frequency(materialize(counts), group_col).filter(
        col("group_share") >= min_share
    )
    return remove_stop_words(common, stop_words)


def _with_group_frequency(counts: DataFrame, group_col: str) -> DataFrame:
    total_groups = counts.select(group_col).distinct().agg(count("*")).scalar()
    word_stats = counts.groupBy("word").agg(
        F.sum("count").alias("count"), count("*").alias("n_groups")
    )
    return word_stats.withColumn("group_share", col("n_groups") / total_groups)
