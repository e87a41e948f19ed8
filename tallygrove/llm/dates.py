"""Spark expressions for date parsing and format-preserving date permutation.

All formats share one permutation, so 2024-12-31, 12/31/2024 and 31 Dec 2024 map to the same
pseudonymized date. Some formats constrain the result: `5 March 2024` needs a one-digit day and a
five-letter month, and `31/12/2024` needs a day that cannot be parsed as a month. For these, the
permutation is reapplied until the date fits, which is itself a permutation (cycle walking; Black
and Rogaway, 2002). Such dates stay linkable within the same format, and their field widths leak.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    date_add,
    datediff,
    day,
    floor,
    get,
    left,
    lit,
    printf,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    year,
)

from tallygrove.llm.columns import bind_once
from tallygrove.llm.feistel import Permute

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

# In priority order: a date is parsed with the first format that round-trips it.
_DATE_FORMATS = (
    "{y}-{mm}-{dd}",
    "{y}/{mm}/{dd}",
    "{mm}/{dd}/{y}",
    "{dd}/{mm}/{y}",
    "{m}/{d}/{y}",
    "{d}/{m}/{y}",
    "{dd}.{mm}.{y}",
    "{d}.{m}.{y}",
    "{dd}-{mm}-{y}",
    "{mm}-{dd}-{y}",
    "{dd} {mon} {y}",
    "{d} {mon} {y}",
    "{dd} {month} {y}",
    "{d} {month} {y}",
    "{mon} {dd}, {y}",
    "{mon} {d}, {y}",
    "{month} {dd}, {y}",
    "{month} {d}, {y}",
)
# `printf` specifier for each field, given the arguments (year, month, day, month name).
_FORMAT_SPECIFIERS = dict(
    y="%1$d", m="%2$d", mm="%2$02d", d="%3$d", dd="%3$02d", mon="%4$.3s", month="%4$s"
)

# The 73,049 days from 1900 through 2099 are encoded as two mixed-radix digits.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = [17, 4297]
# Over 2% of dates fit any format and widths, so a longer cycle walk has probability below 1e-17.
_MAX_STEPS = 2048

_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = f"(?=[A-Z])(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
DATE = (
    rf"{ISO_DATE_PATTERN}|{_YEAR_PATTERN}/\d\d/\d\d|"
    rf"(?:\d\d?/\d\d?/|\d\d?\.\d\d?\.|\d\d-\d\d-|\d\d? {_MONTH_PATTERN} |{_MONTH_PATTERN} \d\d?, ){_YEAR_PATTERN}"
)


def permute_date(value: Column, permute: Permute) -> Column:
    """Permute a `DATE` match, preserving format and widths. Invalid dates yield null."""

    def cycle_walk(parsed: Column) -> Column:
        def build_state(date: Column) -> Column:
            def validate_format(text: Column) -> Column:
                is_valid = (_get_width_mask(text) == _get_width_mask(value)) & (
                    _parse_date(text).layout == parsed.layout
                )
                return when(is_valid, text)

            text = bind_once(_format_date(date, parsed.layout), validate_format)
            return struct(date.alias("day"), text.alias("text"))

        def step(state: Column, _: Column) -> Column:
            next_state = bind_once(_permute_date(state.day, permute), build_state)
            return when(state.text.isNull(), next_state).otherwise(state)

        initial_state = struct(
            parsed.day.alias("day"), lit(None).cast("string").alias("text")
        )
        steps = array_repeat(lit(0), _MAX_STEPS)
        return when(parsed.isNotNull(), aggregate(steps, initial_state, step).text)

    return bind_once(_parse_date(value), cycle_walk)


def _parse_date(text: Column) -> Column:
    """Return a `(layout, day)` struct for the first format that round-trips `text`, or null."""

    def build_format_spec(template: str) -> Column:
        field_order = [field[0] for field in template.split("{")[1:]]
        positions = lit([field_order.index(part) for part in "ymd"]).alias("places")
        return struct(
            lit(template.format(**_FORMAT_SPECIFIERS)).alias("layout"), positions
        )

    def parse_field(field: Column) -> Column:
        month = array_position(lit(_SHORT_MONTHS), left(field, lit(3)))
        return coalesce(field.try_cast("bigint"), month).cast("string")

    def find_first_match(fields: Column) -> Column:
        def try_format(acc: Column, spec: Column) -> Column:
            def validate_round_trip(date: Column) -> Column:
                parsed = struct(spec.layout.alias("layout"), date.alias("day"))
                return when(
                    date.isNotNull() & (_format_date(date, spec.layout) == text), parsed
                )

            iso_date = array_join(transform(spec.places, lambda i: get(fields, i)), "-")
            return coalesce(
                acc, bind_once(iso_date.try_cast("date"), validate_round_trip)
            )

        no_match = lit(None).cast("struct<layout: string, day: date>")
        return aggregate(
            array(*map(build_format_spec, _DATE_FORMATS)), no_match, try_format
        )

    return bind_once(
        transform(regexp_extract_all(text, lit(r"\w+"), 0), parse_field),
        find_first_match,
    )


def _format_date(date: Column, format_string: Column) -> Column:
    month_name = get(lit(_MONTHS), F.month(date) - 1)
    return printf(format_string, year(date), F.month(date), day(date), month_name)


def _get_width_mask(text: Column) -> Column:
    return regexp_replace(text, r"\w", "_")


def _permute_date(date: Column, permute: Permute) -> Column:
    day_index = datediff(date, lit(_FIRST_DAY))
    low_radix = _DAY_RADICES[1]
    permuted = permute(
        array(floor(day_index / low_radix), day_index % low_radix), lit(_DAY_RADICES)
    )
    offset = bind_once(
        permuted, lambda digits: get(digits, 0) * low_radix + get(digits, 1)
    )
    return date_add(lit(_FIRST_DAY), offset.cast("int"))
