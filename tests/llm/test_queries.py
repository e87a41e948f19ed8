"""Tests for the named corpus queries on the typical dataset, against Python, SQL and labels."""

import hashlib
import re
import zlib
from collections import Counter
from math import log10
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallygrove.llm import queries
from tallygrove.llm.__main__ import QUERIES, main
from tallygrove.llm.queries_sql import BENCHMARK_CONTAMINATION
from tallygrove.session import create_small_dataframe
from tests.llm.brute_force import (
    cluster_by_hamming_distance,
    compute_simhash,
    is_card_number,
)
from tests.llm.support import words_of
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    pairwise_auc,
    fetch_sql_rows,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def texts(typical_dir):
    return dict(
        fetch_sql_rows(typical_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    )


@pytest.fixture(scope="module")
def run(spark, typical_dir):
    return lambda query: query(spark, typical_dir).collect()


def expected_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_packing_covers_every_token_once(run, texts):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    token_ids = {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for i, t in texts.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(
        run(queries.hilbert_packing), key=lambda row: (row.sequence_id, row.offset)
    ):
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(chunk_tokens),
            len(token_ids[chunk.doc_id]),
        )
        assert (chunk.start, chunk.offset) == (
            doc_lengths[chunk.doc_id],
            sequence_lengths[chunk.sequence_id],
        )
        doc_lengths[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert set(list(sequence_lengths.values())[:-1]) == {2048}


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(run, texts):
    tokens_by_doc = {doc_id: [*words_of(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for i, tokens in tokens_by_doc.items()
        if expected_fold(i, 10)
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        baseline_score = sum(
            log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                expected_fold(doc_id, 10) == 0,
                len(tokens),
                n_known,
                total,
                baseline_score,
            )
        )
    rows = run(queries.bloom_lm_scores)
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert fmean(row.base_score < row.score < 0 for row in rows if row.held_out) > 0.9


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
        (queries.quality_scores, "quality", 3, 1, 0.5),
    ],
)
def test_classifier_accuracy_and_auc_on_held_out_labels(
    spark, data_root, query, label, n_folds, fold, threshold
):
    data_dir = str(data_root / "sf0.1")
    labels = dict(fetch_sql_rows(data_dir, f"SELECT doc_id, {label} FROM labels"))
    rows = query(spark, data_dir).collect()
    assert_rows_equal(
        [row[:1] for row in rows],
        fetch_sql_rows(data_dir, "SELECT doc_id FROM documents"),
    )
    for row in rows:
        assert row.held_out == (expected_fold(row.doc_id, n_folds) == fold)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= threshold)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert fmean(row.predicted == labels[row.doc_id] for row in eval_rows) > 0.97
    assert pairwise_auc((labels[row.doc_id], row.score) for row in eval_rows) > 0.94


def test_contamination_matches_reference_sql(spark, typical_dir):
    report_df = queries.benchmark_contamination(spark, typical_dir)
    assert_matches_sql(report_df, typical_dir, BENCHMARK_CONTAMINATION)


def test_pseudonymization_replaces_all_pii_and_skips_invalid_identifiers(
    run, texts, configure
):
    def extract_pii(text):
        matches = re.findall(
            r"\w+\.\d+@|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}", text
        )
        return [
            value for value in matches if not value.isdigit() or is_card_number(value)
        ]

    configure(queries.PSEUDONYM_KEY_CONF, "made up for the test")
    rows = run(queries.pseudonymized_documents)
    assert any(row.n_card for row in rows)
    for row in rows:
        before = extract_pii(texts[row.doc_id])
        after = extract_pii(row.text)
        assert sum(row[2:]) == len(before) == len(after)
        assert len(row.text) == len(texts[row.doc_id])
        assert (row.text != texts[row.doc_id]) == bool(before)
        assert not set(before) & set(after)


def test_simhash_groups_match_brute_force(run, texts):
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    expected = []
    for group in cluster_by_hamming_distance(fingerprints.values()):
        members = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        expected += [
            (i, f"{fingerprints[i] % 2**64:016x}", min(members)) for i in members
        ]
    assert_rows_equal(run(queries.simhash_groups), expected)


def test_high_confidence_credential_spans_match_reference_regexes(run, texts):
    key_pattern = "(?i:password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    expected = []
    for doc_id, text in texts.items():
        spans = sorted(
            (m.start(), rule_index, f"{rule_name}:{m.start()}:{m.end()}")
            for rule_index, (rule_name, pattern, min_length) in enumerate(rules)
            for m in re.finditer(pattern, text, re.ASCII)
            if len(m[1]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans)
            for rule_index in range(len(rules))
        ]
        serialized_spans = ",".join(span[2] for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal([row[:5] for row in run(queries.credential_spans)], expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = {
        "\U0001f600 Token = 'madeup' token=short": "assign:2:17",
        "secret=" + "ab" * 12: "assign:0:31,hex:7:31",
        "f" * 23 + "apikey:madeup": "hex:0:24,assign:23:36",
    }
    docs_df = create_small_dataframe(
        spark, enumerate(cases), "doc_id bigint, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.credential_spans(spark, str(tmp_path)).select(
        "spans", "base_sha256"
    )
    assert_rows_equal(
        result_df, [(s, hashlib.sha256(s.encode()).hexdigest()) for s in cases.values()]
    )


def test_cli_writes_query_result(spark, typical_dir, texts, tmp_path):
    main(["viterbi_token_counts", typical_dir, str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path)).select("doc_id", "n_bytes")
    assert_rows_equal(
        output_df, [(doc_id, len(text.encode())) for doc_id, text in texts.items()]
    )


@pytest.fixture(scope="module")
def barren_dir(spark, tmp_path_factory):
    """Return a directory of mostly null tables, with one deliberately invalid UTF-8 text."""
    data_dir = tmp_path_factory.mktemp("barren")
    raw_df = create_small_dataframe(
        spark, [(None, None), (1, None), (2, b"a\xff b")], "id bigint, text binary"
    )
    text_df = raw_df.withColumn("text", col("text").cast("string"))
    labels = [(None, 1, 1), (1, 1, 0), (2, None, 1), (2, None, 1)]
    tables = {
        "documents": text_df.toDF("doc_id", "text"),
        "benchmark": text_df.toDF("item_id", "text"),
        "labels": create_small_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_one_row_per_document_for_null_and_malformed_input(
    spark, barren_dir, configure, query
):
    configure(queries.PSEUDONYM_KEY_CONF, "made up for the test")
    assert_rows_equal(
        [row[:1] for row in query(spark, barren_dir).collect()], [(None,), (1,), (2,)]
    )
