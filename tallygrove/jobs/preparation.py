"""Validation and numeric encoding jobs for raw delimited files and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.categories import union_with_source
from tallygrove.operators.encoding import TableEncoder, conform_to_spec
from tallygrove.operators.records import (
    OnMalformed,
    filter_accepted,
    drop_blank_lines,
    filter_rejected,
    validate,
)
from tallygrove.session import cached
from tallygrove.sources.sinks import write_table
from tallygrove.sources.text_files import read_records
from tallygrove.spec import CENSUS, TableSpec


def prepare_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    spec: TableSpec = CENSUS,
    on_malformed: OnMalformed = "drop",
    numbered: bool = False,
) -> DataFrame:
    """Encode both datasets as one numeric table with `source`, `line_id`, features and `label`.

    The encoder is fitted on the training data only, so both datasets share the same category codes.
    """
    train_df = read_records(spark, train_path, spec, on_malformed, numbered)
    test_df = read_records(spark, test_path, spec, on_malformed, numbered)
    return TableEncoder.fit(train_df, spec).transform(
        union_with_source(train_df, test_df)
    )


def prepare_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform a DataFrame to the spec and encode it based on its own category frequencies."""
    records = conform_to_spec(df, spec)
    return TableEncoder.fit(records, spec).transform(records)


def quarantine(lines: DataFrame, spec: TableSpec, output_path: str) -> DataFrame:
    """Validate non-blank lines, overwrite the `accepted` (typed) and `rejected` (raw, with the
    rejection reason) tables under `output_path`, and return the rejected lines."""
    key_cols = [name for name in lines.columns if name != "value"]
    with cached(validate(drop_blank_lines(lines), spec)) as validated_df:
        write_table(filter_accepted(validated_df), f"{output_path}/accepted")
        return write_table(
            filter_rejected(validated_df, key_cols), f"{output_path}/rejected"
        )
