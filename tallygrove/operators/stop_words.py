"""Stop word filtering and list expansion. Entries are matched exactly as stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tallygrove.functions.text import capitalize


def remove_stop_words(
    df: DataFrame, stop_words: DataFrame, column: str = "word", per: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose `column` is a stop word; `per` adds join keys for per-group stop lists.

    Call this on counts rather than on tokens. If the list is small enough to broadcast, Spark
    pushes the anti join below the aggregation; a larger list is joined with the aggregated
    counts, where a frequent word is no longer a hot key.
    """
    entries = stop_words.select(*per, col("word").alias(column))
    return df.join(entries, [*per, column], "left_anti").select(*df.columns)


def filter_content_pairs(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Keep the pairs in which neither `word` nor `next_word` is a stop word."""
    return remove_stop_words(
        remove_stop_words(pairs, stop_words), stop_words, "next_word"
    )


def expand_stop_words(stop_words: DataFrame) -> DataFrame:
    """Return the non-empty stop words and their capitalized variants, deduplicated."""
    entries = stop_words.filter(col("word") != "")
    return entries.withColumn(
        "word", explode(array("word", capitalize("word")))
    ).distinct()
