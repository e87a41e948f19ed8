"""Tests that pseudonyms are valid, consistent and reversible. All PII values are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

from pyspark.sql.functions import col, lit

from tallygrove.llm.feistel import FeistelCipher
from tallygrove.llm.pseudonyms import pseudonymize, restore
from tallygrove.session import materialize, create_small_dataframe
from tests.llm.brute_force import is_card_number
from tests.llm.support import EDGE_CASE_ROWS, assert_no_python_udfs, create_documents_df
from tests.support import assert_rows_equal

KEY = "a key made up for the test"
VALID_IDENTIFIERS = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ssn": [f"{area:03d}-45-6789" for area in range(1, 900, 3)],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
    "ipv4": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "phone": ["+1 (988) 555-0142", "988-555-0142", "+49 30 901820", "+12345678"],
    "email": ["Ann.Lee42@mail.example.com", "someone@example.org"],
}
INVALID_IDENTIFIERS = (
    "4111111111111112 GB83WEST12345698765432 666-45-6789 123-00-6789 2023-02-29 31.04.2020 "
    "256.1.1.1 01.2.3.4 1.2.3.4.5 v4111111111111111 version 2.0. 12345 a@b "
    "13/13/2020, 30 February 2020, Apr 31, 2021, 0.5.2020, 5 Marches 2020"
)
DATE_FORMATS = (
    "%Y-%m-%dT12:00|%Y/%m/%d|%m/%d/%Y|%d/%m/%Y|%-m/%-d/%Y|%-d/%-m/%Y|%d.%m.%Y|%-d.%-m.%Y|%d-%m-%Y|"
    "%m-%d-%Y|%d %b %Y|%-d %b %Y|%d %B %Y|%-d %B %Y|%b %d, %Y|%b %-d, %Y|%B %d, %Y|%B %-d, %Y"
).split("|")


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def matches_date_format(text, fmt):
    try:
        return datetime.strptime(text, fmt.replace("%-", "%")).strftime(fmt) == text
    except ValueError:
        return False


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_feistel_cipher_permutes_entire_mixed_radix_domain(spark):
    domain = [list(digits) for digits in product(range(3), range(10), range(7))]
    plaintext_df = create_small_dataframe(spark, zip(domain), "plain array<int>")
    radices = lit([3, 10, 7])
    permuted_df = plaintext_df.withColumn(
        "moved", FeistelCipher(KEY).permute(col("plain"), radices, "d")
    )
    rows = permuted_df.select(
        "*", FeistelCipher(KEY, True).permute(col("moved"), radices, "d")
    ).collect()
    assert sorted(row.moved for row in rows) == domain
    assert all(row[2] == row.plain for row in rows)
    assert sum(row.moved == row.plain for row in rows) < 6


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    identifiers = [
        (pii_type, value)
        for pii_type, examples in VALID_IDENTIFIERS.items()
        for value in examples
    ]
    docs_df = create_documents_df(
        spark, enumerate(f"É \U0001f600 ({value})." for _, value in identifiers)
    )
    rows = sorted(pseudonymize(docs_df, KEY).collect())
    pseudonyms = {pii_type: [] for pii_type in VALID_IDENTIFIERS}
    for (pii_type, value), row in zip(identifiers, rows, strict=True):
        assert (row.text[:5], row.text[-2:]) == ("É \U0001f600 (", ").")
        pseudonyms[pii_type].append(row.text[5:-2])
        assert (
            shape(pseudonyms[pii_type][-1]),
            row[f"n_{pii_type}"],
            sum(row[2:]),
        ) == (shape(value), 1, 1)
        assert pseudonyms[pii_type][-1] != value

    assert all(map(is_card_number, pseudonyms["card"]))
    for iban in pseudonyms["iban"]:
        assert (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
            == 1
        )
    assert all(
        re.match(r"(?!000|666|9)...-(?!00)..-(?!0000)", ssn)
        for ssn in pseudonyms["ssn"]
    )
    assert all(map(IPv4Address, pseudonyms["ipv4"]))
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    pseudonyms["date"],
                    ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"],
                )
            )
        )
        == 1
    )
    assert extract_digits(pseudonyms["card"][1]) == pseudonyms["card"][0]
    assert extract_digits(pseudonyms["phone"][0]) == "1" + extract_digits(
        pseudonyms["phone"][1]
    )
    assert pseudonyms["email"][0].endswith("@mail.example.com")


def test_date_pseudonyms_preserve_format_and_width_and_are_reversible(spark):
    days = [date(1900, 1, 1) + timedelta(n) for n in range(0, 73_049, 1733)]
    formatted_dates = [(fmt, day.strftime(fmt)) for fmt in DATE_FORMATS for day in days]
    rows = list(enumerate(text for _, text in formatted_dates))
    pseudonymized_df = materialize(pseudonymize(create_documents_df(spark, rows), KEY))
    results = sorted(pseudonymized_df.collect())
    for (fmt, text), row in zip(formatted_dates, results, strict=True):
        assert (shape(row.text), row.n_date) == (shape(text), 1)
        assert any(
            matches_date_format(row.text, candidate_fmt)
            for candidate_fmt in [fmt, *DATE_FORMATS]
        )
    assert len({row.text for row in results}) == len(
        {text for _, text in formatted_dates}
    )
    assert sum(row[:2] in rows for row in results) < 3
    assert_rows_equal(restore(pseudonymized_df, KEY).select("doc_id", "text"), rows)


def test_date_pseudonyms_are_consistent_across_fixed_width_formats(spark):
    formats = [
        "%Y-%m-%d",
        "%Y-%m-%dT08:30:00Z",
        "%Y/%m/%d",
        "%d-%m-%Y",
        "%d %b %Y",
        "%b %d, %Y",
    ]
    docs_df = create_documents_df(
        spark, enumerate(map(date(1987, 6, 23).strftime, formats))
    )
    texts = [row.text for row in sorted(pseudonymize(docs_df, KEY).collect())]
    (day,) = set(map(datetime.strptime, texts, formats))
    assert day != datetime(1987, 6, 23)


def test_restore_requires_correct_key(spark):
    days = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 211)]
    rows = list(
        enumerate(
            f"{', '.join(v)}; {INVALID_IDENTIFIERS}"
            for v in [*VALID_IDENTIFIERS.values(), days]
        )
    )
    pseudonymized_df = pseudonymize(create_documents_df(spark, rows), KEY)
    assert_rows_equal(restore(pseudonymized_df, KEY).select("doc_id", "text"), rows)
    assert not {
        row[:2] for row in restore(pseudonymized_df, "another key").collect()
    } & set(rows)


def test_invalid_identifiers_and_edge_case_rows_are_unchanged(spark):
    rows = [*EDGE_CASE_ROWS, (9, INVALID_IDENTIFIERS)]
    result_df = pseudonymize(create_documents_df(spark, rows), KEY)
    assert_rows_equal(
        result_df, [(*row, *[0] * len(VALID_IDENTIFIERS)) for row in rows]
    )
    assert_no_python_udfs(result_df)
    assert KEY not in result_df._jdf.queryExecution().toString()
    assert_rows_equal(pseudonymize(create_documents_df(spark, []), KEY), [])
