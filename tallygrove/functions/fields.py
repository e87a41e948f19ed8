"""Helpers for parsing numbers, missing values and labels from delimited text."""

import json
import math
import re
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    from_json,
    lit,
    nullif,
    regexp_replace,
    rlike,
    split,
    trim,
    when,
    zeroifnull,
)

# Matches a decimal number with optional sign, decimal point, exponent and surrounding spaces.
# A plain cast would also accept "12d", "NaN" and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or contains only spaces."""
    return line.isNull() | (trim(line) == "")


def is_finite(col: Column) -> Column:
    """Return false for NaN and infinity, using a range check for Parquet predicate pushdown."""
    return col.between(-sys.float_info.max, sys.float_info.max)


def split_cells(line: Column | str, delimiter: str, limit: int = -1) -> Column:
    """Split a line on a literal delimiter. With `limit`, the last field holds the remainder."""
    return split(line, re.escape(delimiter), limit)


def parse_decimal(col: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for any other value."""
    parsed = col.try_cast("double")
    return when(
        rlike(col, lit(_DECIMAL_PATTERN)), when(F.abs(parsed) < math.inf, parsed)
    )


def null_if_missing_marker(col: Column, markers: Sequence[str]) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    if len(markers) == 1:
        return nullif(col, lit(markers[0]))
    return when(~col.isin(*markers), col) if markers else col


def strip_suffix(col: Column, suffix: str) -> Column:
    """Remove one trailing occurrence of `suffix`, if present."""
    return regexp_replace(col, re.escape(suffix) + r"\z", "") if suffix else col


def position_in(col: Column, values: Sequence[str]) -> Column:
    """Return the value's 1-based index in `values`, or 0 if it is null or not found."""
    # One JSON literal, constant-folded into an array, is much faster to build than one per value.
    values_array = from_json(lit(json.dumps(list(values))), "array<string>")
    return zeroifnull(array_position(values_array, col))
