"""Explode text into rows of lines, characters, words and n-grams.

A DataFrame of lines has its text in `value`. `keep` lists the columns passed through to each
output row. Adjacent words are paired within each line's array, so tokenizing never shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_size,
    arrays_zip,
    col,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from tallygrove.functions.text import (
    DEFAULT_TOKENIZER,
    Tokenizer,
    to_lowercase,
    join_words,
    split_at_line_breaks,
)
from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ranking import with_running_sums
from tallygrove.session import materialize


def explode_lines(
    texts: DataFrame, text_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line, including blank lines, with a 0-based `line_no` and `value`.

    As in Spark's text reader, a trailing line break does not produce an extra line.
    """
    split_df = texts.select(*keep, split_at_line_breaks(col(text_col)).alias("_pieces"))
    exploded = posexplode(F.slice("_pieces", 1, _line_count("_pieces")))
    lines = split_df.select(*keep, exploded.alias("line_no", "value"))
    return lines.withColumn("line_no", col("line_no").cast("bigint"))


def explode_lines_balanced(
    texts: DataFrame, text_col: str, threshold_bytes: int = 2**20
) -> DataFrame:
    """Apply `explode_lines` to texts of skewed size, rebalancing only the lines of large texts."""
    is_large = octet_length(text_col) > threshold_bytes
    small_df, large_df = (
        explode_lines(texts.filter(cond), text_col) for cond in (~is_large, is_large)
    )
    return small_df.union(large_df.hint("rebalance"))


def _line_count(array_col: str) -> Column:
    return zeroifnull(
        array_size(array_col) - (element_at(array_col, -1) == "").cast("int")
    )


def with_line_id(lines: DataFrame) -> DataFrame:
    """Add a unique `line_id`. This needs no shuffle, but the IDs depend on the file splits."""
    return lines.withColumn("line_id", monotonically_increasing_id())


def explode_numbered_lines(texts: DataFrame, text_col: str, key: str) -> DataFrame:
    """Return `(key, line_no, line_id, value)`, with 1-based IDs ordered by the unique text `key`.

    The IDs are deterministic and cheap: only per-text line counts are materialized and sorted.
    """
    split_df = texts.select(key, split_at_line_breaks(col(text_col)).alias("_pieces"))
    counts = materialize(split_df.select(key, _line_count("_pieces").alias("lines")))
    first_id = (col("running_lines") - col("lines") + 1).alias("_first_id")
    offsets_df = with_running_sums(counts, [key], ["lines"]).select(key, first_id)
    joined_df = join_lookup(texts.select(key, text_col), offsets_df, key)
    line_id = (col("_first_id") + col("line_no")).alias("line_id")
    lines = explode_lines(joined_df, text_col, [key, "_first_id"])
    return lines.select(key, "line_no", line_id, "value")


def explode_chars(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one `char` row per character of the lowercased line."""
    chars = lines.select(*keep, explode(split(to_lowercase("value"), "")).alias("char"))
    return chars.filter(col("char") != "")


def keep_letters(chars: DataFrame) -> DataFrame:
    """Keep only the characters a to z."""
    return chars.filter(col("char").between("a", "z"))


def explode_tokens(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token, including empty tokens, with a 0-based `pos` and `word`."""
    return lines.select(
        *keep, posexplode(tokenizer.pieces("value")).alias("pos", "word")
    )


def drop_blank_tokens(tokens: DataFrame) -> DataFrame:
    """Drop empty tokens, leaving gaps in the positions."""
    return tokens.filter(col("word") != "")


def tokenize_with_positions(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `word` occurrence; `pos` is its index in the line, counting blanks."""
    return drop_blank_tokens(explode_tokens(lines, tokenizer, keep))


def explode_ngrams(
    lines: DataFrame,
    names: Sequence[str],
    tokenizer: Tokenizer = DEFAULT_TOKENIZER,
    keep: Sequence[str] = (),
    padded: bool = False,
) -> DataFrame:
    """Return one row per n-gram of `len(names)` words in a line, with a column for each word.

    If `padded`, a null is added before each line's first word and after its last.
    """
    words = tokenizer.words("value")
    padding = array(lit(None))
    if padded:
        words = concat(padding, words, padding)
    tokenized = lines.select(*keep, words.alias("_words"))
    n_ngrams = greatest(size("_words") - (len(names) - 1), lit(0))
    slices = [
        F.slice("_words", start, n_ngrams).alias(name)
        for start, name in enumerate(names, 1)
    ]
    return tokenized.select(*keep, inline(arrays_zip(*slices)))


def tokenize_with_next_word(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, keep: Sequence[str] = ()
) -> DataFrame:
    """Tokenize like `tokenize_with_positions`, plus `next_word` and `bigram` (null at line end)."""
    split_df = lines.select(*keep, tokenizer.pieces("value").alias("_pieces"))
    positions = array_compact(
        transform("_pieces", lambda word, pos: when(word != "", pos))
    )
    words = array_remove("_pieces", "")
    next_words = F.slice(words, 2, size("_pieces"))
    zipped = arrays_zip(
        positions.alias("pos"), words.alias("word"), next_words.alias("next_word")
    )
    tokens = split_df.select(*keep, inline(zipped))
    return tokens.withColumn("bigram", join_words("word", "next_word"))


def explode_word_pairs(
    lines: DataFrame, tokenizer: Tokenizer = DEFAULT_TOKENIZER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return every `word` occurrence with its `next_word`, which is null at the end of a line.

    Word and bigram statistics can both be computed from these rows in a single pass over the text.
    """
    tokenized = lines.select(*keep, tokenizer.words("value").alias("word"))
    next_words = F.slice("word", 2, size("word")).alias("next_word")
    return tokenized.select(*keep, inline(arrays_zip("word", next_words)))


def drop_unpaired(pairs: DataFrame) -> DataFrame:
    """Drop each line's last word, which has no `next_word`."""
    return pairs.filter(col("next_word").isNotNull())
