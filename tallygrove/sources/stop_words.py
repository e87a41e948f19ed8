"""Stop word loaders, each returning a DataFrame with a single `word` column."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.session import create_small_dataframe


def load_builtin_stop_words(
    spark: SparkSession, language: str = "english"
) -> DataFrame:
    """Load Spark's default stop words by full language name, such as "english" or "french"."""
    words = sorted(set(StopWordsRemover.loadDefaultStopWords(language)))
    return create_small_dataframe(spark, [(word,) for word in words], "word string")


def read_stop_words_file(spark: SparkSession, path: str) -> DataFrame:
    """Read stop words from a text file with one entry per line."""
    return spark.read.text(path).toDF("word")


def get_stop_words_for_language(stop_words: DataFrame, lang: str) -> DataFrame:
    """Select the stop words for `lang` from a `(lang, word)` DataFrame."""
    return stop_words.filter(col("lang") == lang).select("word")
