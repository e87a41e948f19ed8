"""Text analytics queries over posts, uploaded files and documents.

Unless a query states otherwise, lines are tokenized by lowercasing, removing everything except
a-z and whitespace, and splitting on spaces. Input rows are not deduplicated by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.text import (
    CASE_SENSITIVE_TOKENIZER,
    UNICODE_TOKENIZER,
    to_lowercase,
    strip_non_letters,
)
from tallygrove.jobs.text import build_frequency_report
from tallygrove.operators import frequencies, phrases, sketches, word_usage
from tallygrove.operators.keyword_graph import rank_keywords
from tallygrove.operators.ranking import desc_with_tiebreakers, top_k_per_group
from tallygrove.operators.stop_words import (
    filter_content_pairs,
    expand_stop_words,
    remove_stop_words,
)
from tallygrove.operators.tokens import (
    explode_lines_balanced,
    explode_chars,
    tokenize_with_next_word,
    explode_numbered_lines,
    with_line_id,
)
from tallygrove.plans.inputs import (
    read_document_lines,
    read_english_stop_words,
    post_lines,
    read_uploaded_lines,
)
from tallygrove.session import new_scratch_path
from tallygrove.sources.stop_words import load_builtin_stop_words
from tallygrove.sources.tables import read_repartitioned_table, read_table


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of each uploaded file, with its line number and line ID."""
    lines = with_line_id(read_uploaded_lines(spark, data_dir))
    return lines.select("file_id", "line_no", "line_id", "value")


def token_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize deduplicated post lines, returning each word with its position and next word."""
    # Rows with the same ID are duplicates. Deduplicating also repartitions them for tokenization.
    lines = (
        read_table(spark, data_dir, "post_lines").select("line_id", "value").distinct()
    )
    return tokenize_with_next_word(lines, keep=["line_id"])


def numbered_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document lines with deterministic IDs that do not depend on input partitioning."""
    return explode_numbered_lines(
        read_table(spark, data_dir, "documents"), "text", "doc_id"
    )


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize post lines as the word counts do: lowercase, then strip non-letters."""
    lowercased = post_lines(spark, data_dir).select(
        "line_id", to_lowercase("value").alias("folded")
    )
    return lowercased.withColumn("stripped", strip_non_letters("folded"))


def character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every character in lowercased posts, including those the other counts ignore."""
    return explode_chars(post_lines(spark, data_dir)).groupBy("char").count()


def letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each letter a-z in the documents."""
    return frequencies.letter_counts(read_document_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the documents."""
    return frequencies.word_counts(read_document_lines(spark, data_dir))


def top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent document words, excluding Spark's default English stop words."""
    counts = remove_stop_words(
        word_counts(spark, data_dir), load_builtin_stop_words(spark)
    )
    return frequencies.top_k_terms(counts, "word", 20)


def word_counts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in posts by frequency, with their cumulative share of occurrences."""
    return frequencies.sort_by_count(
        frequencies.word_counts(post_lines(spark, data_dir)), "word"
    )


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each bigram in posts."""
    return frequencies.bigram_counts(post_lines(spark, data_dir))


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each trigram in the documents. Trigrams do not span lines."""
    return frequencies.ngram_counts(read_document_lines(spark, data_dir), 3, "trigram")


def content_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in posts, excluding English stop words."""
    stop_words = read_english_stop_words(spark, data_dir)
    return frequencies.content_word_counts(post_lines(spark, data_dir), stop_words)


def expanded_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stop words for each language, plus their capitalized variants."""
    return expand_stop_words(read_table(spark, data_dir, "stop_words"))


def cased_content_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in posts case-sensitively, so proper nouns are counted separately.

    Stop words and their capitalized variants are excluded.
    """
    stop_words = expand_stop_words(read_english_stop_words(spark, data_dir))
    return frequencies.content_word_counts(
        post_lines(spark, data_dir), stop_words, CASE_SENSITIVE_TOKENIZER
    )


def text_files_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write letter, word, bigram and content word counts for uploads and return their top rows."""
    return build_frequency_report(
        explode_lines_balanced(
            read_repartitioned_table(spark, data_dir, "post_files"), "content"
        ),
        read_english_stop_words(spark, data_dir),
        output_path or new_scratch_path(spark, "text-report"),
    )


def top_words_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent content words per account. Null account IDs form one group."""
    counts = frequencies.content_word_counts(
        post_lines(spark, data_dir),
        read_english_stop_words(spark, data_dir),
        by=["account_id"],
    )
    return top_k_per_group(
        counts, ["account_id"], desc_with_tiebreakers("count", "word"), 20
    )


def distinctive_words_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per account by TF-IDF."""
    counts = frequencies.word_counts(post_lines(spark, data_dir), by=["account_id"])
    return word_usage.distinctive_words(counts, "account_id")


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words used by at least half of all accounts that are not English stop words."""
    counts = frequencies.word_counts(post_lines(spark, data_dir), by=["account_id"])
    stop_words = read_english_stop_words(spark, data_dir)
    return word_usage.stop_word_candidates(counts, "account_id", stop_words)


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per document language, preserving accents.

    Each language is filtered by its own stop word list.
    """
    counts = frequencies.word_counts(
        read_document_lines(spark, data_dir), UNICODE_TOKENIZER, ["lang"]
    )
    content_counts = remove_stop_words(
        counts, read_table(spark, data_dir, "stop_words"), per=["lang"]
    )
    return top_k_per_group(
        content_counts, ["lang"], desc_with_tiebreakers("count", "word"), 20
    )


def account_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return letter, word, bigram and content word totals and vocabulary size per account."""
    stop_words = read_english_stop_words(spark, data_dir)
    return frequencies.text_profile(
        post_lines(spark, data_dir), stop_words, ["account_id"]
    )


def next_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent next words for each word in posts, with probabilities."""
    return phrases.top_next_words(frequencies.pair_counts(post_lines(spark, data_dir)))


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations in posts by scoring content word bigrams by lift (observed / expected)."""
    pairs = frequencies.pair_counts(post_lines(spark, data_dir))
    return phrases.collocations(pairs, read_english_stop_words(spark, data_dir))


def weekly_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 content words per posting week by week-over-week increase in count."""
    lines = frequencies.with_week(post_lines(spark, data_dir), "posted_at")
    stop_words = read_english_stop_words(spark, data_dir)
    counts = frequencies.content_word_counts(lines, stop_words, by=["week_start"])
    return frequencies.rising_words(counts)


def keyword_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by weighted PageRank on the graph of adjacent content words."""
    pairs = frequencies.pair_counts(post_lines(spark, data_dir))
    return rank_keywords(
        filter_content_pairs(pairs, read_english_stop_words(spark, data_dir))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words and bigrams with a frequency of at least 1 in 2,000, without an exact count."""
    return sketches.frequent_terms(post_lines(spark, data_dir))


def approx_vocabulary_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words, distinct bigrams and cumulative vocabulary per posting week."""
    lines = frequencies.with_week(post_lines(spark, data_dir), "posted_at")
    return sketches.vocabulary_growth(lines, "week_start")
