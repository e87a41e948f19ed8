"""Helpers for comparing results with expected rows and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, whitespace

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallygrove.session import create_small_dataframe

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the Parquet tables in `data_dir` with DuckDB and return Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def _sort_key(row: Sequence) -> list:
    """Build a sort key with non-float values first, so rounding errors do not reorder rows."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)
        for value in values
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert is_equal, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def pairwise_auc(rows: Iterable[tuple[float, float]]) -> float | None:
    """Compute the ROC AUC of `(label, score)` rows by comparing every positive-negative pair."""
    rows = list(rows)
    positives = [score for label, score in rows if label == 1]
    negatives = [score for label, score in rows if label == 0]
    if not positives or not negatives:
        return None
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def words_of(line: str | None) -> list[str]:
    """Split a line into words using a pure Python equivalent of the default tokenizer."""
    valid_chars = [
        char for char in (line or "").lower() if char in ascii_lowercase + whitespace
    ]
    return [word for word in "".join(valid_chars).split(" ") if word]


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a `(line_id, value)` DataFrame with IDs starting at 0."""
    return create_small_dataframe(
        spark, enumerate(lines), "line_id bigint, value string"
    )


def write_lines(path: Path, lines: Iterable[str | None]) -> str:
    """Write the non-null lines to a text file and return the path of its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines if line is not None), encoding="utf-8"
    )
    return str(path.parent)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if every executor had been replaced."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
