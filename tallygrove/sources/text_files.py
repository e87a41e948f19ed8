"""Readers that load plain text files as DataFrames of lines or typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    split,
)

from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ranking import with_running_sums
from tallygrove.operators.records import OnMalformed, parse_records
from tallygrove.session import store
from tallygrove.sources.tables import spread
from tallygrove.spec import TableSpec


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into one `value` row per line, including blank lines."""
    return spread(spark.read.text(path))


def read_lines_with_ids(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read text files into one `(line_id, value)` row per line.

    With `numbered`, each line must start with its ID and a tab (the `cat -n` format), so results
    can be traced back to their source. Otherwise, sequential IDs are assigned from 1 across all
    files in path order, regardless of how the files are split.
    """
    raw_df = spark.read.text(path)
    if numbered:
        parts = split("value", r"\t", 2)
        line_id = get(parts, 0).try_cast("bigint")
        parse_error = raise_error(concat(lit("line without a number: "), "value"))
        lines = raw_df.filter(col("value") != "").select(
            coalesce(line_id, parse_error).alias("line_id"),
            coalesce(get(parts, 1), parse_error).alias("value"),
        )
    else:
        lines = _number_lines(raw_df)
    return spread(lines)


def _number_lines(raw_df: DataFrame) -> DataFrame:
    """Assign each line an ID: its position in its split plus the line count of earlier splits."""
    split_keys = ["file_path", "file_block_start"]
    # Spark may split the files differently each time it plans a scan, so read them only once.
    indexed_df = store(
        raw_df.select(
            *[col("_metadata")[name].alias(name) for name in split_keys],
            monotonically_increasing_id().alias("place"),
            "value",
        ),
        "lines",
    )
    split_stats = indexed_df.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("place").alias("last")
    )
    offset = (col("running_lines") - col("last")).alias("shift")
    offsets_df = with_running_sums(split_stats, split_keys, ["lines"]).select(
        *split_keys, offset
    )
    line_id = (col("place") + col("shift")).alias("line_id")
    return join_lookup(indexed_df, offsets_df, *split_keys).select(line_id, "value")


def read_records(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    on_malformed: OnMalformed = "drop",
    numbered: bool = False,
) -> DataFrame:
    """Parse valid lines of headerless delimited files into `line_id` and typed `spec` fields."""
    return parse_records(read_lines_with_ids(spark, path, numbered), spec, on_malformed)
