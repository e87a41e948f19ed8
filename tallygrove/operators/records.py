"""Parse raw delimited lines in `value` into typed, validated records without a shuffle.

Other input columns, such as line IDs, are passed through.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import Literal, get_args

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    raise_error,
    when,
)

from tallygrove.functions.fields import (
    is_blank,
    null_if_missing_marker,
    parse_decimal,
    split_cells,
    strip_suffix,
)
from tallygrove.operators.projection import with_pushdown_barrier
from tallygrove.spec import TableSpec

OnMalformed = Literal["drop", "error"]

_CELLS = "_cells"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are null, empty or only spaces."""
    return lines.filter(~is_blank(col("value")))


def split_fields(
    lines: DataFrame, names: Sequence[str], delimiter: str = ", "
) -> DataFrame:
    """Add one string column per name. Missing fields are null; extra fields are ignored."""
    cells = {name: get(_CELLS, position) for position, name in enumerate(names)}
    return _with_cells(lines, len(names), delimiter).withColumns(cells).drop(_CELLS)


def nullify_missing_markers(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str]
) -> DataFrame:
    """Replace missing-value markers in `columns` with null, keeping all rows."""
    return df.replace(list(markers), None, list(columns)) if markers and columns else df


def cast_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double; values that are not finite decimal numbers become null."""
    return df.withColumns({name: parse_decimal(col(name)) for name in columns})


def with_typed_fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the spec's fields as typed columns, with null for missing or unparseable values."""
    return _with_typed_cells(lines, spec).drop(_CELLS)


def label_class(spec: TableSpec) -> Column:
    """Return the label without its optional suffix, or null if it is a missing-value marker."""
    return null_if_missing_marker(
        strip_suffix(col(spec.label), spec.label_suffix), spec.missing_markers
    )


def is_valid_class(label: Column, spec: TableSpec) -> Column:
    """Check that `label` is a declared class, or is non-null if the spec declares none."""
    return label.isin(*spec.classes) if spec.classes else label.isNotNull()


def validate(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse like `with_typed_fields`, normalize the label and add each line's first error.

    `reason` is null for a valid line, otherwise 'too_few_fields', 'bad_number' or 'bad_label'.
    For the last two, `field` names the invalid field.
    """
    typed_df = _with_typed_cells(lines, spec)
    if spec.label:
        typed_df = typed_df.withColumn(spec.label, label_class(spec))
    _, validation_cols = _parsing_columns(spec, lines.sparkSession.sparkContext)
    return with_pushdown_barrier(typed_df, validation_cols).drop(_CELLS)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated_df.filter(col("reason").isNull()).drop("value", "reason", "field")


def filter_rejected(validated_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return `(*keep, reason, field, value)` for the lines that failed validation."""
    return validated_df.filter(col("reason").isNotNull()).select(
        *keep, "reason", "field", "value"
    )


def parse_records(
    lines: DataFrame, spec: TableSpec, on_malformed: OnMalformed = "drop"
) -> DataFrame:
    """Parse lines into typed records, skipping blank lines. Malformed lines are dropped or,
    with `on_malformed="error"`, fail the job with the rejection reason and raw text."""
    if on_malformed not in get_args(OnMalformed):
        raise ValueError(
            f"on_malformed must be 'drop' or 'error', not {on_malformed!r}"
        )
    validated_df = validate(drop_blank_lines(lines), spec)
    if on_malformed == "error":
        message = concat_ws(": ", lit("malformed line"), "reason", "field", "value")
        validated_df = validated_df.withColumn(
            "reason", when(col("reason").isNotNull(), raise_error(message))
        )
    return filter_accepted(validated_df)


def _with_cells(lines: DataFrame, n_fields: int, delimiter: str) -> DataFrame:
    """Split each line into cells, stopping after `n_fields` even if a malformed line has more."""
    return with_pushdown_barrier(
        lines, {_CELLS: split_cells("value", delimiter, n_fields + 1)}
    )


def _with_typed_cells(lines: DataFrame, spec: TableSpec) -> DataFrame:
    split_df = _with_cells(lines, len(spec.fields), spec.delimiter)
    field_cols, _ = _parsing_columns(spec, lines.sparkSession.sparkContext)
    return with_pushdown_barrier(split_df, field_cols)


@lru_cache(maxsize=16)
def _parsing_columns(
    spec: TableSpec, _context: SparkContext
) -> tuple[Mapping[str, Column], ...]:
    """Return the field and validation expressions, cached to save about 0.5s per micro-batch.
    They are JVM objects, so the Spark context is part of the cache key."""
    return _field_columns(spec), _validation_columns(spec)


def _field_columns(spec: TableSpec) -> Mapping[str, Column]:
    cells = {
        name: null_if_missing_marker(get(_CELLS, position), spec.missing_markers)
        for position, name in enumerate(spec.names)
    }
    return cells | {name: parse_decimal(cells[name]) for name in spec.numeric}


def _validation_columns(spec: TableSpec) -> Mapping[str, Column]:
    checks = [when(isnull(name), name) for name in spec.numeric]
    if spec.label:
        checks.append(
            when(is_valid_class(col(spec.label), spec), None).otherwise(spec.label)
        )
    invalid_field = coalesce(*checks) if checks else lit(None).cast("string")
    has_too_few_fields = isnull(get(_CELLS, len(spec.fields) - 1))
    reason = (
        when(has_too_few_fields, "too_few_fields")
        .when(isnull(invalid_field), None)
        .when(invalid_field == spec.label, "bad_label")
        .otherwise("bad_number")
    )
    return {"reason": reason, "field": when(~has_too_few_fields, invalid_field)}
