"""Text normalization, line splitting and tokenization."""

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    upper,
    when,
)

# Regex character class contents. Characters are listed explicitly so the JVM can match them with
# a single table lookup, which is up to ten times faster than a chain of range checks.
ASCII_LETTERS = string.ascii_letters
WHITE_SPACE = r" \t\n\x0B\f\r"
UNICODE_LETTERS = r"\p{L}"

_BYTE_ORDER_MARK = "\ufeff"


def to_lowercase(text: Column | str) -> Column:
    """Lowercase text using Unicode case rules, without Unicode normalization."""
    return lower(text)


def capitalize(word: Column | str) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return concat(upper(left(word, lit(1))), substr(word, lit(2)))


def strip_non_letters(text: Column | str, letters: str = ASCII_LETTERS) -> Column:
    """Remove everything except letters and whitespace, so "e-mail" becomes "email"."""
    return regexp_replace(text, f"[^{WHITE_SPACE}{letters}]+", "")


def join_words(first: Column | str, *others: Column | str) -> Column:
    """Join words with single spaces, returning null if any word is null."""
    return concat(first, *[part for word in others for part in (lit(" "), word)])


def split_at_line_breaks(content: Column) -> Column:
    """Strip any leading byte order mark and split on CRLF, CR and LF.

    Literal replacements and a single-character split are several times faster than a regex.
    """
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    normalized = replace(without_bom.otherwise(content), lit("\r\n"), lit("\n"))
    return split(replace(normalized, lit("\r"), lit("\n")), "\n")


@dataclass(frozen=True)
class Tokenizer:
    """A configurable word tokenizer.

    Attributes:
        ignore_case: whether to lowercase the text first.
        letters: the character class to keep in addition to whitespace.
        separator: the regex to split on. The default splits on spaces only, so tabs remain
            part of a token.
    """

    ignore_case: bool = True
    letters: str = ASCII_LETTERS
    separator: str = " "

    def normalize(self, text: Column | str) -> Column:
        """Lowercase the text if configured, then keep only letters and whitespace."""
        return strip_non_letters(
            to_lowercase(text) if self.ignore_case else text, self.letters
        )

    def pieces(self, text: Column | str) -> Column:
        """Normalize the text and split it into tokens, including empty ones."""
        return split(self.normalize(text), self.separator)

    def words(self, text: Column | str) -> Column:
        """Return the non-empty tokens in order."""
        return array_remove(self.pieces(text), "")


DEFAULT_TOKENIZER = Tokenizer()
CASE_SENSITIVE_TOKENIZER = Tokenizer(ignore_case=False)
UNICODE_TOKENIZER = Tokenizer(letters=UNICODE_LETTERS, separator=f"[{WHITE_SPACE}]")
