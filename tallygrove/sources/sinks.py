"""Writers for result tables and reports."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.sources.storage import list_names

# File name prefixes expected in a Spark output directory.
_TABLE_FILE_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    ".part-",
    "._SUCCESS",
    ".spark-staging",
)

# Preserve leading and trailing whitespace, quotes and line breaks across a CSV round trip.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Override nullValue so quoted empty strings are not read as null. Unquoted empty fields still are.
_CSV_READ_OPTIONS = _CSV_WRITE_OPTIONS | {"nullValue": "\0"}


def check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_prefixes: tuple[str, ...]
) -> None:
    """Raise FileExistsError unless every entry in `path` starts with one of `allowed_prefixes`."""
    if unexpected := [
        name
        for name in list_names(spark, path)
        if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier result: it holds {unexpected[0]}"
        )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to `path`, overwriting previous output, and return the data read back from it.

    Only Spark output is overwritten. A path containing anything else raises FileExistsError, so a
    mistyped argument cannot delete an unrelated directory.
    """
    spark = df.sparkSession
    check_safe_to_overwrite(spark, path, _TABLE_FILE_PREFIXES)
    is_csv = file_format == "csv"
    df.write.save(
        path, file_format, mode="overwrite", **(_CSV_WRITE_OPTIONS if is_csv else {})
    )
    return spark.read.load(
        path, file_format, df.schema, **(_CSV_READ_OPTIONS if is_csv else {})
    )


def write_report(df: DataFrame, path: str, file_format: str = "csv") -> DataFrame:
    """Write a human-readable report with `write_table`, rebalancing to minimize the file count."""
    return write_table(df.hint("rebalance"), path, file_format)
