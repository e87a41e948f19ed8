"""Tests for tokenization and counting against hand-computed values and plain Python references."""

import re
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram
from pyspark.sql.functions import explode

from tallygrove.functions.text import (
    CASE_SENSITIVE_TOKENIZER,
    DEFAULT_TOKENIZER,
    UNICODE_TOKENIZER,
    Tokenizer,
)
from tallygrove.operators import frequencies, tokens
from tallygrove.operators.keyword_graph import rank_keywords
from tallygrove.operators.stop_words import expand_stop_words
from tallygrove.plans import text, text_sql
from tallygrove.session import create_small_dataframe
from tallygrove.sources.stop_words import load_builtin_stop_words
from tests.awkward import TEXTS
from tests.support import assert_rows_equal, create_lines_df, fetch_sql_rows, words_of


def create_stop_words_df(spark, *words):
    return create_small_dataframe(spark, [(word,) for word in words], "word string")


@pytest.mark.parametrize(
    ("tokenizer", "line", "expected"),
    [
        (DEFAULT_TOKENIZER, "Don't e-mail 42 cafés!", ["dont", "email", "cafs"]),
        (DEFAULT_TOKENIZER, "red\tblue  \t ", ["red\tblue", "\t"]),
        (DEFAULT_TOKENIZER, "\u0130z \u212aa no\u00a0break", ["iz", "ka", "nobreak"]),
        (DEFAULT_TOKENIZER, "?! 42", []),
        (CASE_SENSITIVE_TOKENIZER, "The \u212aa END", ["The", "a", "END"]),
        (UNICODE_TOKENIZER, "L'ÉTÉ\tchaud 42", ["lété", "chaud"]),
        (Tokenizer(letters="a-z0-9'"), "Don't pay 42!", ["don't", "pay", "42"]),
    ],
)
def test_tokenizer_extracts_words(spark, tokenizer, line, expected):
    assert (
        create_lines_df(spark, [line]).select(tokenizer.words("value")).first()[0]
        == expected
    )


def test_letter_word_bigram_and_content_word_counts(spark):
    lines_df = create_lines_df(
        spark, ["A  @bee, a BEE; be", "bee ebb", None, "", "..."]
    )
    assert_rows_equal(
        frequencies.letter_counts(lines_df), [("a", 2), ("b", 6), ("e", 8)]
    )
    assert_rows_equal(
        frequencies.word_counts(lines_df), [("a", 2), ("bee", 3), ("be", 1), ("ebb", 1)]
    )
    assert_rows_equal(
        frequencies.bigram_counts(lines_df),
        [("a bee", 2), ("bee a", 1), ("bee be", 1), ("bee ebb", 1)],
    )
    content_counts_df = frequencies.content_word_counts(
        lines_df, load_builtin_stop_words(spark)
    )
    assert_rows_equal(content_counts_df, [("bee", 3), ("ebb", 1)])


def test_bigrams_span_dropped_tokens_but_not_lines(spark):
    lines_df = create_lines_df(spark, ["up 99 down. Next", "one", "two"])
    assert_rows_equal(
        frequencies.bigram_counts(lines_df), [("up down", 1), ("down next", 1)]
    )


def test_positions_preserve_gaps_from_dropped_tokens(spark):
    lines_df = create_lines_df(spark, ["up 99 down"])
    assert_rows_equal(
        tokens.explode_tokens(lines_df), [(0, "up"), (1, ""), (2, "down")]
    )
    assert_rows_equal(
        tokens.tokenize_with_positions(lines_df), [(0, "up"), (2, "down")]
    )
    pairs_df = tokens.tokenize_with_next_word(lines_df)
    assert_rows_equal(pairs_df, [(0, "up", "down", "up down"), (2, "down", None, None)])
    assert_rows_equal(tokens.drop_unpaired(pairs_df), [(0, "up", "down", "up down")])


@pytest.mark.parametrize("n", [1, 2, 4])
def test_ngram_counts_match_mllib(spark, n):
    lines_df = create_lines_df(spark, TEXTS)
    words_df = lines_df.dropna().select(DEFAULT_TOKENIZER.words("value").alias("words"))
    ngrams_df = NGram(n=n, inputCol="words", outputCol="runs").transform(words_df)
    expected_df = ngrams_df.select(explode("runs")).groupBy("col").count()
    assert_rows_equal(frequencies.ngram_counts(lines_df, n), expected_df.collect())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.text("aAbB \t\v'.9é\u0130", max_size=25), max_size=30
    ),
    partitions=st.integers(1, 5),
)
def test_counts_match_python_reference_for_any_partitioning(spark, texts, partitions):
    lines_df = create_lines_df(spark, texts).repartition(partitions)
    words_by_line = [words_of(line) for line in texts]
    all_words = [word for line in words_by_line for word in line]
    assert_rows_equal(frequencies.word_counts(lines_df), Counter(all_words).items())
    letters = re.findall("[a-z]", "".join(all_words))
    assert_rows_equal(frequencies.letter_counts(lines_df), Counter(letters).items())
    bigrams = [" ".join(pair) for line in words_by_line for pair in pairwise(line)]
    assert_rows_equal(frequencies.bigram_counts(lines_df), Counter(bigrams).items())


def test_long_line_is_not_truncated(spark):
    lines_df = create_lines_df(spark, ["to and fro " * 100_000 + "end"])
    expected = {"to and": 100_000, "and fro": 100_000, "fro to": 99_999, "fro end": 1}
    assert_rows_equal(frequencies.bigram_counts(lines_df), expected.items())
    pairs_df = tokens.drop_unpaired(tokens.tokenize_with_next_word(lines_df))
    assert_rows_equal(pairs_df.groupBy("bigram").count(), expected.items())


def test_stop_word_filter_matches_exactly_and_ignores_nulls(spark):
    lines_df = create_lines_df(spark, ["the well we'll up"])
    stop_words_df = create_stop_words_df(spark, "the", "the", None, "we'll", "up ")
    assert_rows_equal(
        frequencies.content_word_counts(lines_df, stop_words_df),
        [("well", 2), ("up", 1)],
    )
    assert (
        frequencies.content_word_counts(lines_df, create_stop_words_df(spark)).count()
        == 3
    )


def test_expand_stop_words_is_idempotent(spark):
    expanded_df = expand_stop_words(
        create_stop_words_df(spark, "as well", "aKa", "'tis", "été", "", None)
    )
    expected = [
        (w,) for w in ("as well", "As well", "aKa", "AKa", "'tis", "été", "Été")
    ]
    assert_rows_equal(expanded_df, expected)
    assert_rows_equal(expand_stop_words(expanded_df), expected)


def test_ties_are_ranked_in_code_point_order(spark):
    counts = [("🙂", 1), ("\uff5e", 1), ("z", 1), ("b", 2)]
    top_terms_df = frequencies.top_k_terms(
        create_small_dataframe(spark, counts, "t string, count int"), "t", 3
    )
    assert top_terms_df.collect() == [("b", 2, 1), ("z", 1, 2), ("\uff5e", 1, 3)]


def test_file_lines(spark, data_dir):
    expected = []
    for file_id, content in fetch_sql_rows(
        data_dir, "SELECT file_id, content FROM post_files"
    ):
        raw_lines = (content or "").removeprefix("\ufeff").encode().splitlines()
        expected += [
            (file_id, line_no, raw_line.decode())
            for line_no, raw_line in enumerate(raw_lines)
        ]
    rows = text.file_lines(spark, data_dir).collect()
    assert_rows_equal([(row.file_id, row.line_no, row.value) for row in rows], expected)
    assert len({row.line_id for row in rows} - {None}) == len(rows)


def test_top_content_words_of_documents(spark, typical_dir):
    stop_words = {row.word for row in load_builtin_stop_words(spark).collect()}
    counts = fetch_sql_rows(
        typical_dir, f"{text_sql.WORD_COUNTS} ORDER BY count DESC, word"
    )
    top_words = [row for row in counts if row[0] not in stop_words][:20]
    expected = [(*row, rank) for rank, row in enumerate(top_words, 1)]
    assert_rows_equal(text.top_content_words(spark, typical_dir), expected)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"broadcast_limit": 0, "shard_size": 4},
        {"broadcast_limit": 2, "shard_size": 1},
    ],
)
def test_keyword_scores_match_python_reference_on_skewed_graph(
    spark, many_partitions, options
):
    pairs = [("hub", f"w{i}", 1 + i % 3) for i in range(30)]
    pairs += [("w1", "hub", 2), ("w1", "w2", 5), ("hub", "hub", 9), ("far", "off", 1)]
    edge_weights = Counter()
    weighted_degree = Counter()
    for first, second, count in pairs:
        for edge in {(first, second), (second, first)} - {(first, first)}:
            edge_weights[edge] += count
            weighted_degree[edge[0]] += count
    scores = dict.fromkeys(weighted_degree, 1.0)
    for _ in range(3):
        previous_scores, scores = scores, dict.fromkeys(weighted_degree, 0.15)
        for (source, target), weight in edge_weights.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / weighted_degree[source]
            )

    pairs_df = create_small_dataframe(
        spark, pairs, "word string, next_word string, count bigint"
    )
    expected = [(word, weighted_degree[word], score) for word, score in scores.items()]
    assert_rows_equal(rank_keywords(pairs_df, iterations=3, **options), expected)


def test_hub_edges_are_not_reshuffled_when_vocabulary_exceeds_broadcast_limit(
    spark, many_partitions
):
    pairs = [
        (f"hub{i}", f"hub{j}", 1 + i * j % 7) for i in range(400) for j in range(i)
    ]
    pairs.append(("hub0", "rare", 1))
    pairs_df = create_small_dataframe(
        spark, pairs, "word string, next_word string, count bigint"
    )
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle(iterations, limit):
        bytes_before = get_total_shuffle_bytes()
        rank_keywords(pairs_df, iterations, broadcast_limit=limit)
        return get_total_shuffle_bytes() - bytes_before

    with_broadcast, without_broadcast = (
        measure_shuffle(3, limit) - measure_shuffle(1, limit) for limit in (400, 0)
    )
    assert with_broadcast < without_broadcast / 2
