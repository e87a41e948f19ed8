"""Queries that profile, validate and encode the raw census lines.

A valid record has all expected fields, a finite decimal in every numeric field and a known label.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.dates import get_week_start
from tallygrove.jobs.preparation import prepare_table, quarantine
from tallygrove.models.tuning import assign_fold
from tallygrove.operators import categories, encoding, profiling
from tallygrove.operators.drift import feature_drift
from tallygrove.operators.intake import validate_messages
from tallygrove.operators.projection import rename_columns
from tallygrove.operators.records import (
    filter_accepted,
    drop_blank_lines,
    split_fields,
    with_typed_fields,
)
from tallygrove.operators.sketches import quantile_cuts
from tallygrove.plans.inputs import (
    read_census_lines,
    read_held_out_records,
    read_training_records,
)
from tallygrove.session import new_scratch_path
from tallygrove.sources.tables import read_table
from tallygrove.spec import CENSUS, Role, TableSpec

ORDERS = TableSpec(
    fields={
        "o_orderkey": Role.PASS_THROUGH,
        "o_totalprice": Role.NUMERIC,
        "o_orderpriority": Role.CATEGORICAL,
        "o_custkey": Role.CATEGORICAL,
        "o_orderstatus": Role.LABEL,
    }
)


def _read_all_lines(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    train, test = (
        read_census_lines(spark, data_dir, source, *keep)
        for source in ("train", "test")
    )
    return categories.union_with_source(train, test)


def record_width_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's record width, i.e. the number of fields its spec must declare."""
    return profiling.profile_record_widths(
        _read_all_lines(spark, data_dir), CENSUS.delimiter, ["source"]
    )


def positional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training lines into string columns `col0`, `col1`, ..., using the most common
    field count. Useful for exploring files that have no spec yet."""
    lines = drop_blank_lines(read_census_lines(spark, data_dir, "train"))
    n_fields = (
        profiling.profile_record_widths(lines, CENSUS.delimiter).first()["n_fields"]
        or 0
    )
    return split_fields(
        lines, [f"col{i}" for i in range(n_fields)], CENSUS.delimiter
    ).drop("value")


def record_width_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's most common field count and the field count of its first line."""
    lines = _read_all_lines(spark, data_dir, "file_name")
    return profiling.profile_record_widths(
        lines, CENSUS.delimiter, ["source", "file_name"]
    )


def census_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank lines into named, typed columns, with nulls for missing or invalid values."""
    return with_typed_fields(
        drop_blank_lines(_read_all_lines(spark, data_dir)), CENSUS
    ).drop("value")


def census_rejects(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write valid records and quarantined lines; return the latter with their rejection reasons."""
    output_path = output_path or new_scratch_path(spark, "census-validation")
    return quarantine(_read_all_lines(spark, data_dir), CENSUS, output_path)


def census_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, invalid and distinct counts and the value range per table and field."""
    return profiling.profile_fields(
        _read_all_lines(spark, data_dir), CENSUS, ["source"]
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each categorical field's value-to-code mapping by descending training frequency."""
    return encoding.fit_category_codes(
        read_training_records(spark, data_dir), CENSUS.categorical
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels by training frequency, also reporting missing and unseen labels."""
    train, test = (
        read_census_lines(spark, data_dir, source) for source in ("train", "test")
    )
    return categories.build_label_codes(train, test, CENSUS)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test feature vectors, one row per slot, using an encoder fit on the training set."""
    encoder = encoding.TableEncoder.fit(read_training_records(spark, data_dir), CENSUS)
    encoded = encoder.transform(read_held_out_records(spark, data_dir))
    return encoding.explode_features(
        encoding.assemble_features(encoded, CENSUS), CENSUS, ["line_id"]
    )


def fold_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category codes for three cross-validation folds, each fit on the other two folds."""
    records = read_training_records(spark, data_dir).withColumn("fold", assign_fold(3))
    return categories.build_fold_codes(records, CENSUS, n_folds=3)


def category_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories are new in the test set, are absent from it or would change code."""
    train = read_training_records(spark, data_dir)
    test = read_held_out_records(spark, data_dir)
    return categories.compute_code_drift(train, test, CENSUS)


def income_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-income rate per category, with and without census sampling weights."""
    return categories.compute_class_rates(
        read_training_records(spark, data_dir), CENSUS, "high", "fnlwgt"
    )


def numeric_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate ROC AUC as a baseline for models."""
    return profiling.compute_feature_auc(read_training_records(spark, data_dir), CENSUS)


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V per categorical feature pair; associated features share importance."""
    return categories.compute_cramers_v(
        read_training_records(spark, data_dir), CENSUS.categorical
    )


def approx_numeric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cut points that split each numeric feature into 100 approximate quantile bins."""
    return quantile_cuts(read_training_records(spark, data_dir), CENSUS.numeric)


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly feature drift of valid intake messages against the training set."""
    intake = read_table(spark, data_dir, "census_intake")
    # Rows with the same message_id are duplicates.
    messages = intake.select(
        "message_id", get_week_start("received_at").alias("week"), "value"
    )
    records = filter_accepted(validate_messages(messages.distinct(), CENSUS))
    drift = feature_drift(
        read_training_records(spark, data_dir), records, CENSUS, ["week"]
    )
    return rename_columns(drift, {"n_records": "n_messages", "n_baseline": "n_train"})


def orders_prepare_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode orders numerically, with customer as a categorical feature and status as the label."""
    prepared = prepare_table(read_table(spark, data_dir, "orders"), ORDERS)
    return rename_columns(
        prepared, {"o_orderpriority": "priority_code", "o_custkey": "customer_code"}
    )
