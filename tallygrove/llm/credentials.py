"""Detect leaked credentials, including those only identifiable from a combination of parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of strong
rules are always reported. Matches of weak rules, such as a username, a URL or 40 random
characters, are reported only if an interval join finds a complementary part nearby in the same
scope. A secret complements an identifier or an endpoint, and vice versa.
Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from tallygrove.llm.columns import bind_once
from tallygrove.llm.documents import (
    document_key,
    pack_keyed_rows,
    select_keyed_texts,
    replace_text,
)
from tallygrove.operators.joins import broadcast_if_small
from tallygrove.session import materialize


@dataclass(frozen=True)
class CredentialRule:
    """Detection rule for one kind of credential part. Matches are leftmost and non-overlapping.

    Attributes:
        value: Java regex for the reported span.
        prefix: regex for the text before the value. Neither regex may have capturing groups.
        min_length: minimum value length. Matches with a shorter value are dropped.
        is_weak: whether a match needs a complementary part to be reported.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint", "boundary"]
    value: str
    prefix: str = ""
    min_length: int = 1
    is_weak: bool = False


def _build_assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?"""


_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]+"
_WORD_START_PATTERN = r"(?<![A-Za-z0-9])"

STRONG_RULES = (
    CredentialRule(
        "assign",
        "secret",
        _VALUE_PATTERN,
        _build_assignment_pattern("password|passwd|secret|token|api_?key"),
        6,
    ),
    CredentialRule("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    CredentialRule("hex", "secret", r"[0-9a-f]{24,}"),
)
WEAK_RULES = (
    CredentialRule(
        "key_id",
        "identifier",
        rf"{_WORD_START_PATTERN}(?:ASIA|AIDA|AROA)[A-Z0-9]{{16}}\b",
        is_weak=True,
    ),
    CredentialRule(
        "account",
        "identifier",
        r"[A-Za-z0-9@_.+-]+",
        _WORD_START_PATTERN
        + _build_assignment_pattern(
            "user(?:_?name)?|login|(?:client|account|app|key)_?id"
        ),
        min_length=2,
        is_weak=True,
    ),
    CredentialRule(
        "passphrase",
        "secret",
        r"""[^\s"',;]+""",
        _WORD_START_PATTERN
        + _build_assignment_pattern(
            "pwd|pass(?:phrase)?|auth|(?:access|secret|private)_?key"
        ),
        min_length=4,
        is_weak=True,
    ),
    CredentialRule(
        "blob",
        "secret",
        r"(?<![\w+/])(?=[A-Za-z0-9+/]{40}(?![\w+/=]))(?=\D{0,39}\d)(?=[^A-Z]{0,39}[A-Z]).{40}",
        is_weak=True,
    ),
    CredentialRule(
        "url_password", "secret", r"[^\s/@]++(?=@)", r"://[^\s/:@]*+:", is_weak=True
    ),
    CredentialRule(
        "url_host",
        "endpoint",
        r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::\d{1,5})?",
        r"://(?:[^\s/@]*+@)?",
        is_weak=True,
    ),
    CredentialRule(
        "host",
        "endpoint",
        r"[A-Za-z0-9.-]++(?!://)(?::\d{1,5})?",
        _WORD_START_PATTERN
        + _build_assignment_pattern("host(?:name)?|server|endpoint"),
        min_length=3,
        is_weak=True,
    ),
)
RULES = STRONG_RULES + WEAK_RULES

# A scope ends at a blank line, a `[section]` header or a `---` line.
_SCOPE_BOUNDARY_RULE = CredentialRule(
    "boundary", "boundary", r"\n(?=[\x20\t\r]*+\n|\[[^\]\n]*+\]\r?\n|---)"
)

MAX_GAP = 256


def find_credentials(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return `(document, kind, role, start, end, match_start, is_linked)` per reported part.

    `start` is the offset of the value, and `match_start` that of the full match, including any
    prefix such as `token=`. Offsets are in code points and `end` is exclusive. `is_linked` is true
    if the same scope has a complementary part within `max_gap` characters. Overlapping parts are
    not linked, so a string cannot corroborate itself. Duplicate rows are reported once.
    """
    matches = materialize(_find_scoped_matches(docs, rules))
    bin_width = max_gap + 1
    is_secret = col("role") == "secret"

    def explode_bins(start: Column, end: Column) -> Column:
        return explode(sequence(floor(start / bin_width), floor(end / bin_width)))

    # Binning bounds the number of matches per join key, regardless of scope or document length.
    search_bins = matches.withColumn(
        "bin", explode_bins(col("start") - max_gap, col("end") + max_gap)
    )
    candidates = matches.select(
        "document",
        "scope",
        (~is_secret).alias("suits_secret"),
        struct("start", "end").alias("other"),
        explode_bins(col("start"), col("end")).alias("bin"),
    )
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    linked = (
        search_bins.withColumn("suits_secret", is_secret)
        .join(
            candidates.hint("merge"),
            ["document", "scope", "bin", "suits_secret"],
            "left",
        )
        .groupBy("document", "kind", "role", "start", "end", "match_start")
        .agg(coalesce(bool_or(gap.between(0, max_gap)), lit(False)).alias("is_linked"))
    )
    strong_kinds = [rule.kind for rule in rules if not rule.is_weak]
    return linked.filter(col("is_linked") | col("kind").isin(strong_kinds))


def scan_documents(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return `(doc_id, spans)` for every row, with spans sorted by start, then by rule order.

    Each span has `start`, `end`, `match_start`, `kind`, `role` and `is_linked`. Null or empty text
    yields no spans.
    """
    spans = _collect_spans_by_document(docs, rules, max_gap)
    return (
        docs.select(document_key())
        .join(spans, "document", "left")
        .select("document.doc_id", coalesce("spans", array()).alias("spans"))
    )


def redact_credentials(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    rules: Sequence[CredentialRule] = RULES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Replace each reported credential part with `mask`, preserving all rows and columns.

    Overlapping parts share one mask. Texts without credentials, including nulls, are unchanged.
    """
    spans = _collect_spans_by_document(docs, rules, max_gap)
    return replace_text(
        pack_keyed_rows(docs).join(spans, "document", "left"),
        lambda text: when(isnull("spans"), text).otherwise(
            _mask_spans(text, col("spans"), mask)
        ),
    )


def _find_scoped_matches(docs: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return `(document, kind, role, start, end, match_start, scope)` per valid-length match."""
    if len({rule.kind for rule in (*rules, _SCOPE_BOUNDARY_RULE)}) <= len(rules):
        raise ValueError("every rule needs a kind of its own")
    text = col("text")
    # Only scan for scope boundaries in the few texts that match a rule.
    matches = bind_once(
        concat(*[_find_rule_matches(text, rule) for rule in rules]),
        lambda parts: when(
            size(parts) > 0,
            concat(parts, _find_rule_matches(text, _SCOPE_BOUNDARY_RULE)),
        ),
    )
    match_rows = select_keyed_texts(docs).select("document", inline(matches)).distinct()
    end = F.sum("advance").over(
        Window.partitionBy("document", "kind").orderBy("number")
    )
    with_offsets = (
        match_rows.withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
    )
    is_boundary = col("role") == _SCOPE_BOUNDARY_RULE.role
    scope = count_if(is_boundary).over(Window.partitionBy("document").orderBy("start"))
    return (
        with_offsets.withColumn("scope", scope)
        .filter(col("is_valid") & ~is_boundary)
        .select("document", "kind", "role", "start", "end", "match_start", "scope")
    )


def _find_rule_matches(text: Column, rule: CredentialRule) -> Column:
    """Return a rule's matches with their value `length` and `advance` from the previous match end.

    Spark has no function for match offsets, so the gaps are derived by splitting on the pattern.
    """
    pattern = lit(f"{rule.prefix}({rule.value})")

    def build_match_structs(matches: Column) -> Column:
        segments = arrays_zip(
            F.slice(split(text, pattern), 1, size(matches)).alias("gap"),
            matches.alias("whole"),
            regexp_extract_all(text, pattern, 1).alias("value"),
        )
        return transform(
            segments,
            lambda segment, index: struct(
                lit(rule.kind).alias("kind"),
                lit(rule.role).alias("role"),
                index.alias("number"),
                (length(segment.gap) + length(segment.whole)).alias("advance"),
                length(segment.value).alias("length"),
                length(segment.whole).alias("match_length"),
                (length(segment.value) >= rule.min_length).alias("is_valid"),
            ),
        )

    return bind_once(
        regexp_extract_all(text, pattern, 0),
        lambda matches: when(size(matches) > 0, build_match_structs(matches)).otherwise(
            array()
        ),
    )


def _collect_spans_by_document(
    docs: DataFrame, rules: Sequence[CredentialRule], max_gap: int
) -> DataFrame:
    """Return `(document, spans)` per flagged document. `covered_to` is the max preceding `end`."""
    rule_position = array_position(lit([rule.kind for rule in rules]), col("kind"))
    window_spec = Window.partitionBy("document").orderBy("start", "rule_no")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        "start",
        "rule_no",
        "end",
        "kind",
        "role",
        "is_linked",
        "covered_to",
        "match_start",
    )
    return broadcast_if_small(
        find_credentials(docs, rules, max_gap)
        .withColumn("rule_no", rule_position)
        .withColumn("covered_to", prev_max_end)
        .groupBy("document")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _mask_spans(
    text: Column, spans: Column, mask: str, chunk_size: int = 1024
) -> Column:
    """Replace each group of overlapping or adjacent spans with a single mask.

    Seeking to a code point scans from the start of the string, so the text is chunked first.
    """

    def build_masked_text(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk = floor(start / chunk_size)
            covering_chunks = F.slice(
                chunks,
                (first_chunk + 1).cast("int"),
                (end / chunk_size - first_chunk + 1).cast("int"),
            )
            return substring(
                array_join(covering_chunks, ""), start % chunk_size + 1, end - start
            )

        group_starts = F.filter(
            spans, lambda s: s.covered_to.isNull() | (s.start > s.covered_to)
        )
        unmasked_segments = transform(
            group_starts, lambda s: slice_text(zeroifnull(s.covered_to), s.start)
        )
        suffix = slice_text(array_max(spans["end"]), length(text))
        return array_join(array_append(unmasked_segments, suffix), mask)

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{chunk_size}}}"), 0), build_masked_text
    )
