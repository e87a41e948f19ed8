"""Schemas and readers for the Parquet tables used by the named queries and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_CENSUS_LINES_SCHEMA = "line_id bigint, file_name string, value string"

SCHEMAS = {
    "post_lines": (
        "line_id bigint, account_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, "
        "value string"
    ),
    "post_files": "file_id bigint, file_name string, content string",
    "documents": "doc_id bigint, text string, lang string",
    "stop_words": "lang string, word string",
    "census_train": _CENSUS_LINES_SCHEMA,
    "census_test": _CENSUS_LINES_SCHEMA,
    "census_intake": (
        "message_id bigint, record_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "value string"
    ),
    "model_scores": (
        "score_id bigint, model string, record_id bigint, fold int, scored_at timestamp_ntz, "
        "label double, score double, prediction double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table and repartition it if needed, for queries with expensive per-row work.

    Spark plans one split per core for a small Parquet table even if it has a single row group.
    For such tables only non-empty splits are counted, which reads just the file footers.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if parallelism / 2 < n_splits <= 2 * parallelism:
        n_splits = df.select(spark_partition_id()).distinct().count()
    return spread(df, n_splits=n_splits)


def spread(df: DataFrame, n_splits: int | None = None) -> DataFrame:
    """Repartition a scan across all cores, unless its splits already use more than half of them.

    A compressed text file or a Parquet row group is read by a single task, which would otherwise
    also do all the parsing. Large inputs already have enough splits and are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if n_splits is None:
        n_splits = df.rdd.getNumPartitions()
    return df if n_splits > parallelism / 2 else df.repartition(parallelism)
