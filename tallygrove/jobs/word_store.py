"""A persistent word-count table updated through incremental batch loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, to_date, trunc

from tallygrove.operators.tokens import tokenize_with_positions
from tallygrove.sources.incremental import IncrementalTable


def open_word_store(spark: SparkSession, path: str) -> IncrementalTable:
    """Open the table of word counts and first/last seen dates at `path`. A new table is empty."""
    schema = "word string, count bigint, first_seen date, last_seen date"
    return IncrementalTable(spark, path, schema, _merge_words)


def merge_load(store: IncrementalTable, load_name: str, lines: DataFrame) -> bool:
    """Upsert word counts from `(received_at, value)` lines and return whether the load was applied.
    If `load_name` is already recorded, the load is skipped without reading its data.

    Only the words in this load are written. The table merges them with existing data on read and
    compacts every few loads.
    """
    received_date = to_date("received_at")
    occurrences = tokenize_with_positions(lines, keep=["received_at"]).select(
        "word",
        lit(1).alias("count"),
        received_date.alias("first_seen"),
        received_date.alias("last_seen"),
    )
    return store.apply(load_name, _merge_words(occurrences))


def split_loads_by_month(lines: DataFrame) -> dict[str, DataFrame]:
    """Split lines into monthly loads by `received_at`, oldest first, with keys like "2025-01".

    Each load name is applied only once, so merge a month only when it is complete. Each load uses
    a range filter so that the scan can skip files and row groups from other months.
    """
    month = trunc(to_date("received_at"), "month")
    loads = {}
    for (month_start,) in sorted(lines.select(month).distinct().collect()):
        start, end = (
            add_months(lit(month_start), n).cast("timestamp_ntz") for n in (0, 1)
        )
        in_month = (col("received_at") >= start) & (col("received_at") < end)
        loads[f"{month_start:%Y-%m}"] = lines.filter(in_month)
    return loads


def _merge_words(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("count").alias("count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
