"""Readers that load tables from a data directory as inputs for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.records import parse_records
from tallygrove.operators.tokens import explode_lines
from tallygrove.sources.stop_words import get_stop_words_for_language
from tallygrove.sources.tables import read_repartitioned_table, read_table
from tallygrove.spec import CENSUS


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested lines of short posts."""
    return read_repartitioned_table(spark, data_dir, "post_lines")


def read_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded files as one `(file_id, line_no, value)` row per line."""
    return explode_lines(
        read_table(spark, data_dir, "post_files"), "content", ["file_id"]
    )


def read_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents as one `(doc_id, lang, line_no, value)` row per line."""
    documents = read_repartitioned_table(spark, data_dir, "documents")
    return explode_lines(documents, "text", ["doc_id", "lang"])


def read_english_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored English stop words."""
    return get_stop_words_for_language(read_table(spark, data_dir, "stop_words"), "en")


def read_census_lines(
    spark: SparkSession, data_dir: str, source: str, *extra_cols: str
) -> DataFrame:
    """Read raw census lines as `(line_id, *extra_cols, value)`; `source` is 'train' or 'test'."""
    return read_repartitioned_table(spark, data_dir, f"census_{source}").select(
        "line_id", *extra_cols, "value"
    )


def read_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training table and parse it into typed records."""
    return parse_records(read_census_lines(spark, data_dir, "train"), CENSUS)


def read_held_out_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test table and parse it into typed records."""
    return parse_records(read_census_lines(spark, data_dir, "test"), CENSUS)
