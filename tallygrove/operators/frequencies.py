"""Exact frequency tables of letters, words and n-grams.

Most counts are a single aggregation that shuffles only map-side partial counts, so skewed terms
or groups add no cost. When few terms repeat within a task, partial aggregation would hold nearly
all of them in memory, so the text is first repartitioned into small partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    datediff,
    explode,
    lag,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    substring_index,
    when,
    zeroifnull,
)

from tallygrove.functions.dates import get_week_start
from tallygrove.functions.text import (
    DEFAULT_TOKENIZER,
    WHITE_SPACE,
    Tokenizer,
    join_words,
)
from tallygrove.operators.partitioning import (
    estimate_task_count,
    repartition_with_salt,
    exceeds_one_task,
    find_hot_keys,
    repartition_large_splits,
)
from tallygrove.operators.ranking import (
    desc_with_tiebreakers,
    top_k,
    top_k_per_group,
    with_running_sums,
)
from tallygrove.operators.stop_words import remove_stop_words
from tallygrove.operators.tokens import (
    explode_chars,
    keep_letters,
    tokenize_with_positions,
    explode_ngrams,
)

# Fraction of lines sampled to detect skew. Affects only the query plan, never the counts.
_SKEW_SAMPLE_FRACTION = 0.01


def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the `count` column per key."""
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def letter_counts(lines: DataFrame) -> DataFrame:
    """Return `(letter, count)` for each letter a-z that occurs, ignoring case."""
    return (
        keep_letters(explode_chars(lines)).groupBy(col("char").alias("letter")).count()
    )


def word_counts(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, by: Sequence[str] = ()
) -> DataFrame:
    """Return `(*by, word, count)` for every word."""
    return tokenize_with_positions(lines, tokenizer, by).groupBy(*by, "word").count()


def content_word_counts(
    lines: DataFrame,
    stop_words: DataFrame,
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `(*by, word, count)` for every word that is not a stop word."""
    return remove_stop_words(word_counts(lines, tokenizer, by), stop_words)


def pair_counts(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `(word, next_word, count)` for every ordered pair of adjacent words."""
    return (
        explode_ngrams(lines, ["word", "next_word"], tokenizer)
        .groupBy("word", "next_word")
        .count()
    )


def ngram_counts(
    lines: DataFrame,
    n: int,
    output_col: str = "ngram",
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Return `(<output_col>, count)` for every word n-gram within a line, joined by spaces."""
    if n < 1:
        raise ValueError(f"an n-gram needs at least one word, not {n}")
    if n > 2 and tokenizer.separator == " " and exceeds_one_task(lines):
        return _long_ngram_counts(lines, n, output_col, tokenizer)
    word_cols = [f"word_{i}" for i in range(n)]
    return (
        explode_ngrams(lines, word_cols, tokenizer)
        .groupBy(join_words(*word_cols).alias(output_col))
        .count()
    )


def _long_ngram_counts(
    lines: DataFrame, n: int, output_col: str, tokenizer: Tokenizer
) -> DataFrame:
    """Count long n-grams after the shuffle, as they repeat too rarely for map-side aggregation.

    N-grams whose anchor is a hot key would skew a partition, so they are aggregated map-side in
    a separate pass. Words must not contain spaces.
    """
    n_tasks = estimate_task_count(lines)
    sample = _anchored_phrases(
        lines.sample(_SKEW_SAMPLE_FRACTION, seed=0), n, tokenizer
    )
    hot_keys = [
        row.anchor for row in find_hot_keys(sample, ["anchor"], 2 / n_tasks).collect()
    ]
    is_hot_key = col("anchor").isin(hot_keys)
    phrases = _anchored_phrases(
        repartition_large_splits(lines.select("value"), n_tasks), n, tokenizer
    )
    repartitioned = (
        phrases.filter(~is_hot_key)
        .select(pmod("anchor", lit(n_tasks)).alias("_task"), "phrase")
        .repartitionById(n_tasks, "_task")
    )
    counts = _count_ngrams_in_phrases(repartitioned, n, output_col, ["_task"]).drop(
        "_task"
    )
    return (
        counts.union(
            _count_ngrams_in_phrases(phrases.filter(is_hot_key), n, output_col)
        )
        if hot_keys
        else counts
    )


def _anchored_phrases(lines: DataFrame, n: int, tokenizer: Tokenizer) -> DataFrame:
    """Return `(anchor, phrase)` rows that cover each n-gram occurrence exactly once.

    The anchor is a partition key shared by identical n-grams: the hash of the words excluding the
    shorter end word, or the last word in a tie. Adjacent n-grams with the same anchor share a
    phrase to reduce shuffle size: "a quiet street in" covers both "a quiet street" and
    "quiet street in".
    """
    anchor_cols = [f"word_{i}" for i in range(n - 1)]
    windows = explode_ngrams(
        lines, ["before", *anchor_cols, "after"], tokenizer, padded=True
    )
    include_before = octet_length("before") < octet_length(anchor_cols[-1])
    include_after = octet_length("after") <= octet_length(anchor_cols[0])
    before = when(include_before, col("before"))
    after = when(include_after, col("after"))
    return windows.filter(include_before | include_after).select(
        F.hash(*anchor_cols).alias("anchor"),
        concat_ws(" ", before, join_words(*anchor_cols), after).alias("phrase"),
    )


def _count_ngrams_in_phrases(
    phrases: DataFrame, n: int, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `(*by, <output_col>, count)` for the n-grams in phrases of `n` or `n + 1` words."""
    first, last = (substring_index("phrase", " ", count) for count in (n, -n))
    second = when(first != col("phrase"), last)
    pairs = phrases.select(*by, first.alias("first"), second.alias("second"))
    ngrams = pairs.select(*by, explode(array("first", "second")).alias("run"))
    return (
        ngrams.filter(col("run").isNotNull())
        .groupBy(*by, col("run").alias(output_col))
        .count()
    )


def bigram_counts(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return `(bigram, count)`. Bigrams overlap and can span sentences, but never lines."""
    return ngram_counts(lines, 2, "bigram", tokenizer)


def top_k_terms(counts: DataFrame, term_col: str, k: int) -> DataFrame:
    """Return the `k` most frequent terms with their `rank`, breaking ties by ascending term."""
    return top_k(counts, desc_with_tiebreakers("count", term_col), k)


def sort_by_count(counts: DataFrame, term_col: str) -> DataFrame:
    """Add each term's `rank` and `cumulative_share`, computed in descending count order."""
    order = desc_with_tiebreakers("count", term_col)
    running_sums = with_running_sums(
        counts.withColumn("terms", lit(1)), order, ["terms", "count"]
    )
    return running_sums.select(
        *counts.columns,
        col("running_terms").alias("rank"),
        (col("running_count") / col("total_count")).alias("cumulative_share"),
    )


def text_profile(
    lines: DataFrame,
    stop_words: DataFrame,
    by: Sequence[str],
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Count lines, letters, words, distinct words, content words and bigrams per group.

    The text is scanned once. Each line yields exactly one token row with no preceding word, which
    gives the line count; every other row ends a bigram. Lines are repartitioned by group before
    tokenizing, so a group's vocabulary is counted locally unless it is salted across partitions.
    """
    repartitioned = repartition_with_salt(lines.select(*by, "value"), by)
    words = posexplode_outer(tokenizer.words("value")).alias("pos", "word")
    tokens = repartitioned.select(*by, "_shard", words)
    vocabulary = tokens.groupBy(*by, "_shard", "word").agg(
        F.count("word").alias("count"),
        count_if(zeroifnull("pos") == 0).alias("opened_lines"),
        count_if(col("pos") > 0).alias("ended_bigrams"),
    )
    stop_word_flags = stop_words.select("word", lit(True).alias("is_stop")).distinct()
    word_length = zeroifnull(length(regexp_replace("word", f"[{WHITE_SPACE}]", "")))
    content_count = when(col("is_stop"), 0).otherwise(col("count"))
    # Unsalted groups aggregate to one row. Salted groups keep one row per word, because the same
    # word can occur in several shards.
    salted_group_word = when(col("_shard").isNotNull(), col("word")).alias(
        "_shared_word"
    )
    partial_counts = (
        vocabulary.join(stop_word_flags, "word", "left")
        .groupBy(*by, salted_group_word)
        .agg(
            F.sum("opened_lines").alias("n_lines"),
            F.sum(col("count") * word_length).alias("n_letters"),
            F.sum("count").alias("n_words"),
            F.count(when(col("_shard").isNull(), col("word"))).alias("unshared_words"),
            F.sum(content_count).alias("n_content_words"),
            F.sum("ended_bigrams").alias("n_bigrams"),
        )
    )
    return partial_counts.groupBy(*by).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_letters").alias("n_letters"),
        F.sum("n_words").alias("n_words"),
        (zeroifnull(F.sum("unshared_words")) + F.count("_shared_word")).alias(
            "n_distinct_words"
        ),
        F.sum("n_content_words").alias("n_content_words"),
        F.sum("n_bigrams").alias("n_bigrams"),
    )


def with_week(lines: DataFrame, timestamp_col: str) -> DataFrame:
    """Drop rows with a null timestamp and add `week_start`, the Monday of the timestamp's week."""
    return lines.filter(col(timestamp_col).isNotNull()).withColumn(
        "week_start", get_week_start(timestamp_col)
    )


def rising_words(weekly_counts: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's `k` largest week-over-week increases from `(week_start, word, count)`."""
    word_window = Window.partitionBy("word").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(word_window)) == 7
    )
    previous_count = when(
        is_consecutive_week, lag("count").over(word_window)
    ).otherwise(0)
    increases = (
        weekly_counts.withColumn("previous_count", previous_count)
        .withColumn("rise", col("count") - col("previous_count"))
        .filter(col("rise") > 0)
    )
    return top_k_per_group(
        increases, ["week_start"], desc_with_tiebreakers("rise", "word"), k
    )
