"""Helpers for adding and renaming columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, stack


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown of later filters on them.

    Spark pushes a filter below a projection by inlining the expression at every reference, which
    would split a line or score a record repeatedly. It cannot inline generator output, so the
    columns are produced by a single-row generator.
    """
    return df.select("*", stack(lit(1), *columns.values()).alias(*columns))


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Drop and rename columns in one step. Unlike Spark's methods, raise on unknown columns."""
    if unknown := [name for name in (*mapping, *drop) if name not in df.columns]:
        raise ValueError(f"the table has no columns named {unknown}")
    pruned_df = df.drop(*drop)
    return pruned_df.toDF(*[mapping.get(name, name) for name in pruned_df.columns])
