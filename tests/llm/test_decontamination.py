"""Tests for phrase search and contamination reports against a brute-force scan."""

import random
import re
from dataclasses import replace

import pytest

from tallygrove.llm.columns import ALPHANUMERIC_WORD_PATTERN
from tallygrove.llm.decontamination import build_contamination_report, drop_contaminated
from tallygrove.llm.phrase_index import PhraseIndex, hash_terms
from tallygrove.session import create_small_dataframe
from tests.llm.support import (
    ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, get_executed_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_PASSAGE = generate_text(77, 25)
BENCHMARK_ROWS = [
    (2, BENCHMARK_PASSAGE),
    (2, BENCHMARK_PASSAGE),
    (10, " ".join(BENCHMARK_PASSAGE.split()[5:20])),
    (3, "Éclair İ"),
    (4, None),
    (5, " ... "),
    (None, " ".join(generate_text(8, 40).split()[:10])),
    (6, " ".join(generate_text(6, 80).split()[-12:])),
]
CONTAMINATED_ROWS = [
    *ROWS,
    (
        20,
        f"{generate_text(1, 30)} {BENCHMARK_PASSAGE.replace(' ', ' -- ').replace('a', 'A')} {generate_text(2, 9)}",
    ),
    (21, f"{BENCHMARK_PASSAGE} {BENCHMARK_PASSAGE}"),
    (22, " ".join(BENCHMARK_PASSAGE.split()[:9])),
]


def expected_report(doc_id, text):
    words = words_of(text, ALPHANUMERIC_WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ROWS:
        item_words = words_of(item_text, ALPHANUMERIC_WORD_PATTERN)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize(("slop", "broadcast_limit"), [(0, -1), (2, 2**20)])
def test_search_finds_all_exact_and_proximity_matches(
    spark, tmp_path, slop, broadcast_limit
):
    rng = random.Random(slop)
    texts = [rng.choices("abcd", [8, 4, 2, 1], k=60) for _ in range(8)]
    phrases = [
        *(rng.choices("abcd", k=k) for k in range(7) for _ in range(3)),
        list("aaa"),
    ]
    phrases.append(["a", "absent"])
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        for doc_id, words in enumerate(texts):
            for start in (
                i for i in range(len(words)) if words[i : i + 1] == phrase[:1]
            ):
                remaining = list(phrase)
                for end, word in enumerate(
                    words[start : start + len(phrase) + slop], start + 1
                ):
                    if remaining[:1] == [word] and not (remaining := remaining[1:]):
                        expected.append((phrase_id, doc_id, start, end))

    path = str(tmp_path / "index")
    PhraseIndex.build(create_documents_df(spark, enumerate(map(" ".join, texts))), path)
    index = replace(PhraseIndex.open(spark, path), broadcast_limit=broadcast_limit)
    queries_df = create_small_dataframe(
        spark, enumerate(map(" ".join, phrases)), "phrase_id int, text string"
    )
    matches = index.search(queries_df.withColumn("terms", hash_terms("text")), slop)
    assert_rows_equal(
        matches.select("phrase_id", "document.doc_id", "start", "end"), expected
    )


def test_report_matches_full_scan(spark):
    report = build_contamination_report(
        create_documents_df(spark, CONTAMINATED_ROWS),
        create_small_dataframe(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA),
    )
    assert_rows_equal(report, [expected_report(*row) for row in CONTAMINATED_ROWS])
    assert_no_python_udfs(report)


def test_report_is_unchanged_when_benchmark_exceeds_broadcast_limit(spark, tmp_path):
    docs = create_documents_df(spark, CONTAMINATED_ROWS)
    index = replace(
        PhraseIndex.build(docs, str(tmp_path / "index")), broadcast_limit=-1
    )
    unmatched_item = (99, " ".join(f"word{i}" for i in range(300)))
    report = build_contamination_report(
        docs,
        create_small_dataframe(
            spark, [*BENCHMARK_ROWS, unmatched_item], BENCHMARK_SCHEMA
        ),
        index=index,
    )
    assert_rows_equal(report, [expected_report(*row) for row in CONTAMINATED_ROWS])


def test_search_avoids_shuffling_on_single_skewed_key(spark, tmp_path):
    docs = create_documents_df(spark, [(i, BENCHMARK_PASSAGE) for i in range(30)])
    index = replace(
        PhraseIndex.build(docs, str(tmp_path / "index")), broadcast_limit=-1
    )
    texts = [BENCHMARK_PASSAGE, *(f"word{i}" for i in range(300))]
    phrases = create_small_dataframe(
        spark, enumerate(texts), "phrase_id int, text string"
    )
    matches = index.search(phrases.withColumn("terms", hash_terms("text")))
    skewed_shuffle_pattern = (
        r"hashpartitioning\([^,]*(term|phrase_id|text_hash)[^,]*, \d"
    )
    assert not re.search(skewed_shuffle_pattern, get_executed_plan(matches))
    assert_rows_equal(
        matches.select("document.doc_id", "start", "end"),
        [(i, 0, 25) for i in range(30)],
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [row for row in CONTAMINATED_ROWS if not expected_report(*row)[-1]]
    decontaminated_df = drop_contaminated(
        create_documents_df(spark, CONTAMINATED_ROWS),
        create_small_dataframe(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA),
    )
    assert len(CONTAMINATED_ROWS) - len(clean_rows) == 7
    assert_rows_equal(
        decontaminated_df, create_documents_df(spark, clean_rows).collect()
    )


def test_empty_tables(spark):
    assert_rows_equal(
        build_contamination_report(
            create_documents_df(spark, []),
            create_small_dataframe(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA),
        ),
        [],
    )
    report = build_contamination_report(
        create_documents_df(spark, [(1, "a b")]),
        create_small_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert_rows_equal(report, [(1, 2, 0, [], False)])
