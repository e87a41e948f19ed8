"""Column expressions that several corpus operators share."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    transform,
    translate,
    when,
)

# Words as runs of anything but ASCII white space.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Words as runs of a-z, digits and anything outside ASCII.
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def null_to_empty(text: Column | str = "text") -> Column:
    """The text, with null as the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else. `lower` is much faster, where it does the same."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def words(text: Column | str, pattern: str = WHITESPACE_WORD_PATTERN) -> Column:
    """The matches of `pattern` after `lower_ascii`; null has none."""
    return regexp_extract_all(lower_ascii(null_to_empty(text)), lit(pattern), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once.

    An expression that is mentioned inside an array lambda is otherwise computed per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The array 0, 1, ..., `count` - 1, which is empty unless `count` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def hash_string_array(items: Column) -> Column:
    """The SHA-256, in hex, of an array of strings joined by commas."""
    return sha2(array_join(items, ","), 256)
