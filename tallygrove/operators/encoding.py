"""Encode categories and labels as numeric codes, ordered by descending training frequency.

Dictionaries are `(field, value, count, code)` DataFrames that are never fully collected to the
driver, so a field may have any cardinality. Each field also has a null-value row holding its last
code, which is the fallback for missing values and values not seen in training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullifzero, pmod, posexplode

from tallygrove.functions.fields import is_finite, position_in
from tallygrove.operators.frequencies import sum_counts
from tallygrove.operators.joins import join_lookup
from tallygrove.operators.ranking import desc_with_tiebreakers, with_rank
from tallygrove.operators.records import (
    cast_numeric,
    is_valid_class,
    label_class,
    nullify_missing_markers,
)
from tallygrove.session import materialize, create_small_dataframe
from tallygrove.spec import TableSpec

# Dictionaries with at most this many values are inlined as literals; larger ones are joined.
INLINE_VALUES_LIMIT = 100


def field_cells(
    records: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `fields` to `(*keep, field, value)` rows so they can be processed in one pass."""
    if not fields:
        null_str = lit(None).cast("string")
        return records.select(
            *keep, null_str.alias("field"), null_str.alias("value")
        ).limit(0)
    return records.unpivot(list(keep), list(fields), "field", "value")


def with_codes(
    counts: DataFrame, count_col: str = "count", by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `code` per field by descending `count_col`, then value, with nulls last."""
    order = [col("value").isNull(), *desc_with_tiebreakers(count_col, "value")]
    ranked = with_rank(counts, order, [*by, "field"])
    return ranked.select(
        *counts.columns, (col("rank") - 1).cast("double").alias("code")
    )


def fit_category_codes(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build the dictionaries for `fields`. The null row counts missing values, possibly 0."""
    counts = field_cells(records, fields).withColumn("count", lit(1))
    fallback_rows = create_small_dataframe(
        records.sparkSession,
        [(field, None, 0) for field in fields],
        "field string, value string, count int",
    )
    return with_codes(sum_counts(counts.union(fallback_rows), "field", "value"))


def encode_inline(field: str, values: Sequence[str]) -> Column:
    """Encode `field` using a small dictionary, given as its `values` in code order.

    The column is marked as nominal so that tree models treat the codes as unordered.
    """
    n_codes = len(values) + 1
    # Missing and unseen values have position 0, which wraps around to the last code.
    code = pmod(position_in(col(field), values) - 1, lit(n_codes)).cast("double")
    return code.alias(field, metadata=_nominal_metadata(n_codes))


def encode_declared_label(spec: TableSpec) -> Column:
    """Return a `label` column with the index of each record's class in `spec.classes`."""
    code = nullifzero(position_in(col(spec.label), spec.classes)) - 1.0
    # Spark classifiers require at least two classes, even if only one occurs.
    return code.alias("label", metadata=_nominal_metadata(max(len(spec.classes), 2)))


def _nominal_metadata(n_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


@dataclass(frozen=True)
class TableEncoder:
    """Encoder that applies codes fitted on training data to any records with the same spec."""

    spec: TableSpec
    codes: DataFrame
    inline_values: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        spec: TableSpec,
        inline_limit: int = INLINE_VALUES_LIMIT,
    ) -> "TableEncoder":
        spec.require_columns(records.columns)
        codes = materialize(fit_category_codes(records, _fields_to_encode(spec)))
        top_values = _values_in_code_order(codes.filter(col("code") <= inline_limit))
        inline_values = {
            field: values[:-1]
            for field, values in top_values.items()
            if values[-1] is None
        }
        return cls(spec, codes, inline_values)

    def transform(self, records: DataFrame) -> DataFrame:
        """Return passthrough columns, encoded features as doubles in vector order, then `label`."""
        spec = self.spec
        spec.require_columns(records.columns)
        inline_exprs = {
            field: encode_inline(field, values)
            for field, values in self.inline_values.items()
        }
        encoded = records.select(
            *[inline_exprs.get(name, name) for name in records.columns]
        )
        for field in _fields_to_encode(spec):
            if field not in self.inline_values:
                encoded = self._join_codes(encoded, field)
        columns = [
            name for name in records.columns if name not in (*spec.features, spec.label)
        ]
        columns += spec.features
        if spec.label:
            fitted_label = col(spec.label).alias("label")
            columns.append(
                encode_declared_label(spec) if spec.classes else fitted_label
            )
        return encoded.select(*columns)

    def _join_codes(self, records: DataFrame, field: str) -> DataFrame:
        field_codes = self.codes.filter(col("field") == field)
        fallback_code = field_codes.filter(col("value").isNull()).first()["code"]
        lookup = field_codes.select(
            col("value").alias(field), col("code").alias("_code")
        )
        code = coalesce("_code", lit(fallback_code))
        encoded = (
            join_lookup(records, lookup, field).withColumn(field, code).drop("_code")
        )
        return encoded.withMetadata(field, _nominal_metadata(int(fallback_code) + 1))


def _values_in_code_order(top_codes: DataFrame) -> dict[str, list[str | None]]:
    """Collect each field's values in code order from size-limited dictionaries.

    A list that ends in None holds the field's complete dictionary.
    """
    values: dict[str, list[str | None]] = {}
    for field, _, value in sorted(top_codes.select("field", "code", "value").collect()):
        values.setdefault(field, []).append(value)
    return values


def _fields_to_encode(spec: TableSpec) -> list[str]:
    """Return the categorical fields, plus the label unless its classes are declared."""
    return spec.categorical + ([spec.label] if spec.label and not spec.classes else [])


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a structured DataFrame to the schema of `spec` and drop invalid rows.

    This is the equivalent of `parse_records` for stored tables: categorical fields become strings,
    numeric fields become doubles, and rows with a null or non-finite number or an invalid label
    are dropped.
    """
    spec.require_columns(df.columns)
    label_cols = [spec.label] if spec.label else []
    records = df.select(*spec.names).withColumns(
        {name: col(name).cast("string") for name in spec.categorical + label_cols}
    )
    string_cols = [name for name, dtype in records.dtypes if dtype == "string"]
    records = nullify_missing_markers(records, string_cols, spec.missing_markers)
    records = cast_numeric(
        records, [name for name in spec.numeric if name in string_cols]
    )
    records = records.withColumns(
        {name: col(name).cast("double") for name in spec.numeric}
    )
    for name in spec.numeric:
        records = records.filter(is_finite(col(name)))
    for name in label_cols:
        records = records.withColumn(name, label_class(spec))
        records = records.filter(is_valid_class(col(name), spec))
    return records


def assemble_features(encoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the `features` vector to an encoded table; a null feature is an error."""
    return VectorAssembler(inputCols=spec.features, outputCol="features").transform(
        encoded
    )


def explode_features(
    assembled: DataFrame, spec: TableSpec, keep: Sequence[str]
) -> DataFrame:
    """Explode each feature vector into `(*keep, slot, feature, value)` rows, including zeros."""
    exploded = assembled.select(
        *keep, posexplode(vector_to_array("features")).alias("slot", "value")
    )
    feature_name = lit(spec.features)[col("slot")]
    return exploded.select(*keep, "slot", feature_name.alias("feature"), "value")
