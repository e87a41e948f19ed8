"""Small test corpora. All texts, insults, people and credentials in them are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tallygrove.session import create_small_dataframe

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we ño zü".split()
_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "document row score spans label word term position fingerprint text_hash values".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_rng = random.Random(int(vocab_size ** rng.random()))
        return "".join(word_rng.choices(_SYLLABLES, k=word_rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return (
        "".join(generate_word() + separator for separator in separators)
        .strip()
        .capitalize()
    )


# Covers null and duplicate ids; null, empty, blank and very long texts; duplicate texts and rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "ÉCLAIR Éclair İ K é a b \U0001f600\U0001f600 日本語\x00x \x1c \x85"),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (6, generate_text(60, 30)),
    (7, generate_text(6, 80)),
    (None, generate_text(8, 40)),
    (None, generate_text(9, 40)),
    (None, None),
    (-(2**63), "x" * 3000),
    (2**63 - 1, generate_text(10, 40_000)),
]
ROWS = EDGE_CASE_ROWS + [
    (100 + i, generate_text(100 + i, 5 + 7 * i)) for i in range(40)
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of `(doc_id, text, n_chars)` and `CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    extra_cols = {
        name: lit(None if len(name) % 2 else name).cast("string")
        for name in CONFLICTING_COLUMNS
    }
    return df.withColumns({"n_chars": length("text").cast("bigint"), **extra_cols})


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString())
