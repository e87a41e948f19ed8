"""Format-preserving pseudonymization of PII: identification numbers, dates and email addresses.

Each value that passes its format's validation is mapped by a keyed permutation to another valid
value with the same length and punctuation. Equal values therefore get the same pseudonym across
documents, distinct values never collide, and the mapping is reversible with the key. It needs no
lookup table or shuffle, and uses only built-in Spark functions.

As with any permutation, a value maps to itself with probability 1 / (its format's domain size).
Key-derived values appear in query plans, so treat plans and event logs as secrets too.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallygrove.llm.columns import bind_once, null_to_empty
from tallygrove.llm.dates import DATE, ISO_DATE_PATTERN, permute_date
from tallygrove.llm.feistel import FeistelCipher, Permute
from tallygrove.operators.projection import with_pushdown_barrier

_ALPHABETS = (digits, ascii_uppercase, ascii_lowercase)
# Areas 001 to 899 excluding 666, groups 01 to 99 and serials 0001 to 9999.
_SSN_RADICES, _UNUSED_AREA = [898, 99, 9999], 666
# Minimum value and number of possible values for one-, two- and three-digit octets.
_OCTET_FLOORS = [0, 10, 100]
_OCTET_RADICES = [10, 90, 156]
_NATIONAL_DIGITS = 10


@dataclass(frozen=True)
class PiiFormat:
    """Detection pattern and rewrite function for one type of PII.

    Attributes:
        pattern: a Java regex without capturing groups.
        rewrite: returns the pseudonym for a match, or null if the match fails validation.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def _numbers(value: Column, pattern: str = r"\d+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `value` with the corresponding array element."""
    segments = zip_with(
        split(value, pattern),
        replacements,
        lambda prefix, new: concat_ws("", prefix, new),
    )
    return array_join(segments, "")


def _permute_alphanumerics(value: Column, permute: Permute) -> Column:
    """Permute the digits and ASCII letters of a string, preserving each character's class."""

    def map_alphabet(code: Column, func: Callable[[str], int]) -> Column:
        numeric, upper, lower = map(func, _ALPHABETS)
        return (
            when(code < ord("A"), numeric).when(code < ord("a"), upper).otherwise(lower)
        )

    def get_base_code(code: Column) -> Column:
        return map_alphabet(code, lambda alphabet: ord(alphabet[0]))

    def permute_codes(codes: Column) -> Column:
        indices = transform(codes, lambda code: code - get_base_code(code))
        permuted = permute(
            indices, transform(codes, lambda code: map_alphabet(code, len))
        )
        return zip_with(
            codes, permuted, lambda code, index: F.char(get_base_code(code) + index)
        )

    pattern = "[0-9A-Za-z]"
    codes = transform(
        regexp_extract_all(value, lit(pattern), 0), lambda char: F.ascii(char)
    )
    return _replace_matches(value, pattern, bind_once(codes, permute_codes))


def _compute_luhn_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for an array of digits."""
    terms = transform(
        reverse(payload),
        lambda d, i: when(i % 2 == 1, d)
        .when(d < 5, 2 * d)
        .otherwise(2 * d - 9)
        .cast("int"),
    )
    return pmod(-aggregate(terms, lit(0), lambda total, term: total + term), lit(10))


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number. Keep the first (network) digit and recompute the check digit."""

    def rewrite(number: Column) -> Column:
        n = size(number)
        middle = permute(F.slice(number, 2, n - 2), array_repeat(lit(10), n - 2))
        pseudonym = bind_once(
            concat(F.slice(number, 1, 1), middle.cast("array<int>")),
            lambda payload: array_append(payload, _compute_luhn_digit(payload)),
        )
        is_valid = _compute_luhn_digit(F.slice(number, 1, n - 1)) == get(number, n - 1)
        return when(is_valid, _replace_matches(value, r"\d", pseudonym))

    return bind_once(_numbers(value, r"\d"), rewrite)


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IBAN. Keep the country code and recompute the check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        chars = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\S"), 0)
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, bban)

    return when(
        build_iban(account) == value,
        bind_once(_permute_alphanumerics(account, permute), build_iban),
    )


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    def rewrite(parts: Column) -> Column:
        area, group, serial = (get(parts, i) for i in range(3))
        is_valid = (
            area.between(1, 899) & (area != _UNUSED_AREA) & (group > 0) & (serial > 0)
        )
        indices = array(
            area - 1 - (area > _UNUSED_AREA).cast("int"), group - 1, serial - 1
        )
        return when(
            is_valid, bind_once(permute(indices, lit(_SSN_RADICES)), format_ssn)
        )

    def format_ssn(indices: Column) -> Column:
        area, group, serial = (get(indices, i) + 1 for i in range(3))
        area += (area >= _UNUSED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, group, serial)

    return bind_once(_numbers(value), rewrite)


def _pseudonymize_ipv4(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def rewrite(octets: Column) -> Column:
        def get_by_width(table: list[int]) -> Column:
            return transform(octets, lambda o: get(lit(table), length(o) - 1))

        floors = get_by_width(_OCTET_FLOORS)
        permuted = permute(
            zip_with(octets, floors, lambda o, f: o - f), get_by_width(_OCTET_RADICES)
        )
        is_valid = (array_max(octets) < 256) & (
            _replace_matches(value, r"\d+", octets) == value
        )
        pseudonym = _replace_matches(
            value, r"\d+", zip_with(permuted, floors, lambda o, f: o + f)
        )
        return when(is_valid, pseudonym)

    return bind_once(_numbers(value), rewrite)


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """Permute the last ten digits, so pseudonyms match with or without a country code."""

    def rewrite(number: Column) -> Column:
        n_prefix = greatest(
            size(number) - _NATIONAL_DIGITS, value.startswith("+").cast("int")
        )
        n_suffix = size(number) - n_prefix
        permuted = permute(
            F.slice(number, n_prefix + 1, n_suffix), array_repeat(lit(10), n_suffix)
        )
        return _replace_matches(
            value, r"\d", concat(F.slice(number, 1, n_prefix), permuted)
        )

    return bind_once(_numbers(value, r"\d"), rewrite)


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part = _permute_alphanumerics(substring_index(value, "@", 1), permute)
    return concat_ws("@", local_part, substring_index(value, "@", -1))


def _build_standalone_pattern(pattern: str, lookahead: str = r"(?!\w|[./-]\d)") -> str:
    """Add lookarounds so `pattern` cannot match inside a word or a longer, punctuated number."""
    return rf"(?<![\w+])(?<!\d[./-])(?:{pattern}){lookahead}"


# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9.-]{1,250}\.[A-Za-z]{2,}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        _build_standalone_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _build_standalone_pattern(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiFormat("ssn", _build_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "date",
        _build_standalone_pattern(DATE)
        + "|"
        + _build_standalone_pattern(ISO_DATE_PATTERN, r"(?=T\d\d)"),
        permute_date,
    ),
    PiiFormat(
        "ipv4",
        _build_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "phone",
        _build_standalone_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\d){7,14}"
        ),
        _pseudonymize_phone,
    ),
)

_ANY_PII_PATTERN = "|".join(f"(?:{fmt.pattern})" for fmt in PII_FORMATS)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Return `(doc_id, text, n_<kind> ...)` per row: pseudonymized text and replacement counts.

    Text length is preserved, so existing offsets remain valid. Matches that fail validation are
    left unchanged. Null text stays null and, like empty text, has counts of 0.
    """
    return _rewrite_pii(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize` using the same key. The output schema is the same."""
    return _rewrite_pii(docs, FeistelCipher(key, is_inverse=True))


def _rewrite_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def rewrite_match(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            new = fmt.rewrite(value, partial(cipher.permute, domain=fmt.kind))
            result = struct(
                lit(fmt.kind).alias("kind"), value.alias("old"), new.alias("new")
            )
            return when(value.rlike(rf"\A(?:{fmt.pattern})\z"), result)

        return coalesce(*map(try_format, PII_FORMATS))

    def count_replaced(kind: str) -> Column:
        replaced = F.filter(
            "values", lambda value: (value.kind == kind) & value.new.isNotNull()
        )
        return size(replaced).cast("bigint").alias(f"n_{kind}")

    # Every format contains a digit or "@", so prefilter on those; it is far cheaper than the full regex.
    candidate_text = when(null_to_empty().rlike(r"[\d@]"), col("text")).otherwise("")
    matches = transform(
        regexp_extract_all(candidate_text, lit(_ANY_PII_PATTERN), 0), rewrite_match
    )
    matches_df = with_pushdown_barrier(
        docs.select("doc_id", "text"), {"values": matches}
    )
    replacements = transform("values", lambda value: coalesce(value.new, value.old))
    text = when(
        size("values") > 0,
        _replace_matches(col("text"), _ANY_PII_PATTERN, replacements),
    )
    return matches_df.select(
        "doc_id",
        coalesce(text, "text").alias("text"),
        *[count_replaced(fmt.kind) for fmt in PII_FORMATS],
    )
