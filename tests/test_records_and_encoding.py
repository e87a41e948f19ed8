"""Specs, parsing and category codes. The damaged lines are made up for the tests."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import StringIndexer

from tallygrove.jobs.preparation import prepare_table
from tallygrove.operators import records
from tallygrove.operators.encoding import (
    TableEncoder,
    assemble_features,
    explode_features,
)
from tallygrove.plans.census import positional_fields
from tallygrove.plans.inputs import read_held_out_records, read_training_records
from tallygrove.session import create_small_dataframe
from tallygrove.spec import CENSUS, TableSpec
from tests.awkward import NON_NUMBERS, NUMBERS, make_census_line
from tests.support import assert_rows_equal, create_lines_df, fetch_sql_rows

PET_SPEC = TableSpec(
    {
        "kind": "categorical",
        "weight-kg": "numeric",
        "note": "pass_through",
        "home(Label)": "label",
    },
    delimiter="|",
    missing_markers=["?", "-1"],
    label_suffix=".",
)


def parse_pet_records(spark, *lines):
    return records.parse_records(create_lines_df(spark, lines), PET_SPEC)


def test_spec_json_round_trip_preserves_field_order():
    restored = TableSpec.from_json(CENSUS.to_json())
    assert restored == CENSUS
    assert restored.names == CENSUS.names
    assert replace(CENSUS, fields=dict(reversed(CENSUS.fields.items()))) != CENSUS
    assert PET_SPEC.features == ["weight-kg", "kind"]


@pytest.mark.parametrize(
    "arguments",
    [
        {"fields": {"a": "label", "b": "label"}},
        {"fields": {"a": "colour"}},
        {"fields": {"score": "numeric"}},
        {"fields": {"a.b": "numeric"}},
        {"fields": {"a": "numeric"}, "delimiter": ""},
        {"fields": {"a": "label"}, "classes": ["x", "x"]},
    ],
)
def test_rejects_invalid_specs(arguments):
    with pytest.raises(ValueError):
        TableSpec(**arguments)


def test_cast_numeric_accepts_only_finite_decimals(spark):
    parsed_df = records.cast_numeric(
        create_lines_df(spark, NUMBERS + NON_NUMBERS + ["4\n"]), ["value"]
    )
    expected = [*map(float, NUMBERS), *[None] * len(NON_NUMBERS), None]
    assert_rows_equal(parsed_df, enumerate(expected))


def test_split_pads_short_lines_and_ignores_extra_fields(spark):
    split_df = records.split_fields(
        create_lines_df(spark, ["a", "a.", "a.b.c.d"]), ["x", "y"], "."
    )
    assert_rows_equal(split_df.select("x", "y"), [("a", None), ("a", ""), ("a", "b")])


def test_missing_markers_require_exact_match(spark):
    cleaned_df = records.nullify_missing_markers(
        create_lines_df(spark, ["?", "what?", " ?"]), ["value"], ["?"]
    )
    assert_rows_equal(cleaned_df, enumerate([None, "what?", " ?"]))


def test_validate_reports_first_error_per_line(spark):
    cases = [
        ("cat|4|x|flat.", None, None),
        ("?|4||house|extra", None, None),
        ("cat|x", "too_few_fields", None),
        (None, "too_few_fields", None),
        ("cat|-1|x|?", "bad_number", "weight-kg"),
        ("cat|4|x|?.", "bad_label", "home(Label)"),
    ]
    validated_df = records.validate(
        create_lines_df(spark, [line for line, *_ in cases]), PET_SPEC
    )
    assert_rows_equal(validated_df.select("value", "reason", "field"), cases)


def test_strict_parsing_skips_blank_lines_and_raises_on_malformed_lines(spark):
    valid_lines = [make_census_line(), "", "  ", None]
    assert (
        records.parse_records(
            create_lines_df(spark, valid_lines), CENSUS, "error"
        ).count()
        == 1
    )
    malformed_df = create_lines_df(spark, [*valid_lines, make_census_line(age="4O")])
    with pytest.raises(
        SparkRuntimeException, match="malformed line: bad_number: age: 4O"
    ):
        records.parse_records(malformed_df, CENSUS, "error").count()
    with pytest.raises(ValueError):
        records.parse_records(malformed_df, CENSUS, "ignore")


@pytest.mark.parametrize("inline_limit", [100, 3, 2, 0])
def test_encoder_uses_training_codes_whether_inlined_or_joined(spark, inline_limit):
    train_df = parse_pet_records(
        spark, *[f"{kind}|1||flat" for kind in "bacc???"], "c|1||house"
    )
    test_df = parse_pet_records(spark, "a|2|n|house.", "z|3|n|flat", "?|4|n|boat")
    encoded_df = TableEncoder.fit(train_df, PET_SPEC, inline_limit).transform(test_df)
    assert encoded_df.columns == ["line_id", "note", "weight-kg", "kind", "label"]
    assert_rows_equal(
        encoded_df,
        [(0, "n", 2.0, 1.0, 1.0), (1, "n", 3.0, 3.0, 0.0), (2, "n", 4.0, 3.0, 2.0)],
    )


def test_encodes_table_without_categorical_features(spark):
    spec = replace(PET_SPEC.ignoring(["kind"]), classes=["flat", "house"])
    df = parse_pet_records(spark, "cat|4|x|house")
    assert_rows_equal(
        TableEncoder.fit(df, spec).transform(df), [(0, "cat", "x", 4.0, 1.0)]
    )


def test_category_codes_match_string_indexer(spark, typical_dir):
    train_df = read_training_records(spark, typical_dir)
    test_df = read_held_out_records(spark, typical_dir)
    code_cols = [f"{field}_code" for field in CENSUS.categorical]
    indexer = StringIndexer(
        inputCols=CENSUS.categorical, outputCols=code_cols, handleInvalid="keep"
    )
    expected = indexer.fit(train_df).transform(test_df).select("line_id", *code_cols)
    encoded_df = TableEncoder.fit(train_df, CENSUS).transform(test_df)
    assert_rows_equal(
        encoded_df.select("line_id", *CENSUS.categorical), expected.collect()
    )


def test_vectors_put_numeric_features_first_and_mark_categoricals_nominal(spark):
    df = parse_pet_records(spark, "cat|0||flat", "dog|7||flat", "cat|2||flat")
    assembled_df = assemble_features(
        TableEncoder.fit(df, PET_SPEC).transform(df), PET_SPEC
    )
    nominal_attrs = assembled_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert [(attr["idx"], attr["num_vals"]) for attr in nominal_attrs] == [(1, 3)]
    exploded_df = explode_features(assembled_df.filter("line_id = 0"), PET_SPEC, [])
    assert_rows_equal(exploded_df, [(0, "weight-kg", 0.0), (1, "kind", 0.0)])


def test_prepare_table_applies_same_rules_as_line_parsing(spark):
    rows = [
        (10, "1.5", "a", "y."),
        (9, "2", "b", "y"),
        (9, "?", "c", "n"),
        (None, "3", "d", "n"),
    ]
    schema = "kind int, `weight-kg` string, note string, `home(Label)` string"
    df = create_small_dataframe(spark, rows, schema)
    expected = [("a", 1.5, 0.0, 0.0), ("b", 2.0, 1.0, 0.0), ("d", 3.0, 2.0, 1.0)]
    assert_rows_equal(prepare_table(df, PET_SPEC), expected)
    with pytest.raises(ValueError, match="lacks.*note"):
        prepare_table(df.drop("note"), PET_SPEC)


def test_positional_fields(spark, awkward_dir):
    lines = fetch_sql_rows(awkward_dir, "SELECT line_id, value FROM census_train")
    expected = [
        (line_id, *(line.split(", ") + [None] * 15)[:15])
        for line_id, line in lines
        if line and line.strip(" ")
    ]
    assert_rows_equal(positional_fields(spark, awkward_dir), expected)
