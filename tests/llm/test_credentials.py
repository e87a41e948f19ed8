"""Credential parts, their links and their masks. Every credential here is made up for the test."""

import random
import re

from tallygrove.llm.credentials import RULES, redact_credentials, scan_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

ACCESS = "AKIA" + "MADEUP23" * 2
HEX = "0123456789abcdef" * 2
BLOB = "MadeUp1/" * 5
SNIPPETS = [
    *(
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
        BLOB,
        f'Token" : "{HEX}"',
        "secret=token: abcdefgh",
    ),
    *("API_KEY=abcde", "user=ann", "pwd: hunter2", "host=db.example.com:5432"),
    *(
        "ftp://ann:opensesame@example.org/x",
        "\n\n",
        "\n[other]\n",
        "é\U0001f600" * 9,
        "and so on",
    ),
]


def expected_spans(text, max_gap):
    scope_boundaries = [
        m.start() for m in re.finditer(r"\n(?=[ \t\r]*\n|\[.*\]\n|---)", text)
    ]
    matches = [
        (
            m.start(1),
            rule_index,
            m.end(1),
            rule,
            sum(offset <= m.start(1) for offset in scope_boundaries),
        )
        for rule_index, rule in enumerate(RULES)
        for m in re.finditer(f"{rule.prefix}({rule.value})", text, re.ASCII)
        if len(m[1]) >= rule.min_length
    ]
    spans = []
    for start, _, end, rule, scope in sorted(matches):
        is_linked = any(
            (rule.role == "secret") != (other_rule.role == "secret")
            and scope == other_scope
            and 0 <= max(other_start - end, start - other_end) <= max_gap
            for other_start, _, other_end, other_rule, other_scope in matches
        )
        if is_linked or not rule.is_weak:
            spans.append((rule.kind, start, end, is_linked))
    return spans


def scan_credentials(spark, rows, **options):
    result = scan_documents(create_documents_df(spark, rows), **options)
    assert_no_python_udfs(result)
    result_rows = result.collect()
    return [
        (i, [(s.kind, s.start, s.end, s.is_linked) for s in spans])
        for i, spans in result_rows
    ]


def test_interval_join_matches_pairwise_comparison(spark, many_partitions):
    rng = random.Random(2)
    fragments = [snippet + separator for snippet in SNIPPETS for separator in " ,\n"]
    texts = ["".join(rng.choices(fragments, k=k)) for k in range(50)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 100),
        (149, texts[49]),
        (149, texts[9]),
        (None, texts[30]),
    ]
    expected = [(doc_id, expected_spans(text or "", 40)) for doc_id, text in rows]
    assert_rows_equal(scan_credentials(spark, rows, max_gap=40), expected)
    assert {span[0] for _, spans in expected for span in spans} >= {
        "blob",
        "url_host",
        "account",
    }


def test_weak_match_requires_nearby_counterpart_in_same_scope(spark):
    cases = {
        f"{BLOB} pwd=hunter2": [],
        "user=ann at https://example.org": [],
        f"{ACCESS} {BLOB}": ["access", "blob"],
        f"{ACCESS}\n\n{BLOB}": ["access"],
        f"{ACCESS}{' ' * 256}{BLOB}": ["access", "blob"],
        f"{ACCESS}{' ' * 257}{BLOB}": ["access"],
        "user=ann\npwd=hunter2\n[next]\nhost=example.org": ["account", "passphrase"],
        f"user={HEX}": ["hex"],
        f"token={HEX}": ["assign", "hex"],
    }
    actual = sorted(scan_credentials(spark, enumerate(cases)))
    assert [[span[0] for span in spans] for _, spans in actual] == list(cases.values())


def test_redaction_masks_only_credential_spans(spark):
    template = (
        f"{{0}} \U0001f600 token={{1}}\n{generate_text(1, 500)} " * 40
        + "user={2}, pwd={3}"
    )
    credential_rows = [
        (8, template.format(ACCESS, f"x{HEX}-{ACCESS}", "ann", "hunter2"))
    ] * 2
    masked_rows = [(8, template.format(*["#"] * 4))] * 2
    result = redact_credentials(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *credential_rows, (None, HEX)]),
        mask="#",
    )
    assert_rows_equal(
        result,
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, *masked_rows, (None, "#")]
        ).collect(),
    )


def test_empty_table(spark):
    assert scan_credentials(spark, []) == []
    assert_rows_equal(redact_credentials(create_documents_df(spark, [])), [])
