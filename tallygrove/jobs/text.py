"""Frequency analysis jobs for directories of plain text files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallygrove.functions.text import join_words
from tallygrove.operators.frequencies import (
    bigram_counts,
    content_word_counts,
    letter_counts,
    top_k_terms,
    sum_counts,
    word_counts,
)
from tallygrove.operators.stop_words import remove_stop_words
from tallygrove.operators.tokens import (
    drop_unpaired,
    explode_chars,
    keep_letters,
    explode_word_pairs,
)
from tallygrove.session import materialize, run_concurrently
from tallygrove.sources.sinks import write_table
from tallygrove.sources.text_files import read_lines

_ALPHABET_SIZE = 26

# Number of top terms from each table to include in the combined report.
REPORT_TOP_N = {"letters": 30, "words": 30, "bigrams": 30, "content_words": 20}


def compute_letter_frequency(spark: SparkSession, input_path: str) -> DataFrame:
    """Return `(letter, count, rank)` for each letter a-z in the input, ignoring case."""
    return top_k_terms(
        letter_counts(read_lines(spark, input_path)), "letter", _ALPHABET_SIZE
    )


def compute_word_frequency(
    spark: SparkSession, input_path: str, top_n: int = 30
) -> DataFrame:
    """Return `(word, count, rank)` for the most frequent words, ignoring case and punctuation."""
    return top_k_terms(word_counts(read_lines(spark, input_path)), "word", top_n)


def compute_bigram_frequency(
    spark: SparkSession, input_path: str, top_n: int = 30
) -> DataFrame:
    """Return `(bigram, count, rank)` for the most frequent pairs of adjacent words."""
    return top_k_terms(bigram_counts(read_lines(spark, input_path)), "bigram", top_n)


def get_top_content_words(
    spark: SparkSession, input_path: str, stop_words: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return `(word, count, rank)` for the most frequent words, excluding stop words."""
    counts = content_word_counts(read_lines(spark, input_path), stop_words)
    return top_k_terms(counts, "word", top_n)


def build_frequency_report(
    lines: DataFrame, stop_words: DataFrame, output_path: str
) -> DataFrame:
    """Write four full `(term, count)` tables under `output_path`, overwriting existing ones, and
    return the top terms of each as `(report, term, count, rank)`.

    The text is scanned once to count `(word, next_word)` pairs. Bigram and word counts are derived
    from the pair counts, and letter and content-word counts are derived from the word counts.
    """
    pairs = materialize(explode_word_pairs(lines).groupBy("word", "next_word").count())
    words = materialize(sum_counts(pairs, "word"))
    letters = keep_letters(
        explode_chars(words.withColumnRenamed("word", "value"), ["count"])
    )
    tables = {
        "letters": sum_counts(letters, "char"),
        "words": words,
        "bigrams": drop_unpaired(pairs).select(
            join_words("word", "next_word"), "count"
        ),
        "content_words": remove_stop_words(words, stop_words),
    }

    def save_and_rank(name: str) -> DataFrame:
        saved_df = write_table(
            tables[name].toDF("term", "count"), f"{output_path}/{name}"
        )
        top_terms = top_k_terms(saved_df, "term", REPORT_TOP_N[name])
        return top_terms.select(lit(name).alias("report"), "*")

    return reduce(
        DataFrame.union, run_concurrently(lines.sparkSession, save_and_rank, tables)
    )
