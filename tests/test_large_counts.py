"""Counts that repartition large text inputs into small tasks: correctness and low-memory plans.

All input lines are synthetic.
"""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tallygrove.functions.text import Tokenizer
from tallygrove.operators import frequencies, partitioning
from tallygrove.plans import text, text_sql
from tallygrove.session import get_shuffle_partitions, create_small_dataframe, store
from tests.awkward import TEXTS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    create_lines_df,
    words_of,
)

VARIED_LINES = list(
    map(" ".join, product(["a", "i", "to", "up", "the", "rain"], repeat=4))
)


@pytest.fixture
def large_files(monkeypatch):
    """Plan every query as if its input files totalled 40 MB."""
    monkeypatch.setattr(partitioning, "_file_bytes", lambda df: 40 * 2**20)


def count_ngrams(texts, n):
    lines = map(words_of, texts)
    ngrams = (words[i : i + n] for words in lines for i in range(len(words) - n + 1))
    return Counter(map(" ".join, ngrams)).items()


def test_large_scan_does_not_aggregate_trigrams_before_shuffle(spark, data_root):
    counts = text.trigram_counts(spark, str(data_root / "sf0.1"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    count_stage, scan_stage = re.split("- Exchange (?!RoundRobin)", plan)
    assert "Aggregate" in count_stage and "Aggregate" not in scan_stage
    assert plan.count("lower(") == 1
    assert not re.search("Python|Pandas|Arrow|Sort", plan)


@pytest.mark.parametrize("n", [3, 4, 5])
def test_long_ngram_counts_match_python_reference(spark, large_files, n):
    texts = [
        *TEXTS,
        *TEXTS,
        None,
        "",
        "one",
        "one two",
        "a \t b c",
        " ".join(VARIED_LINES),
    ]
    texts += VARIED_LINES
    assert_rows_equal(
        frequencies.ngram_counts(create_lines_df(spark, texts), n),
        count_ngrams(texts, n),
    )


def test_repartitioned_trigram_counts_match_sql(spark, large_files, data_dir):
    assert_matches_sql(
        text.trigram_counts(spark, data_dir), data_dir, text_sql.TRIGRAM_COUNTS
    )


def test_hot_trigram_is_partially_aggregated_before_shuffle(spark, large_files):
    texts = ["buy it now"] * 5_000 + ["buy it later", "do buy it", *VARIED_LINES]
    counts = frequencies.ngram_counts(create_lines_df(spark, texts), 3)
    assert_rows_equal(counts, count_ngrams(texts, 3))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_count", get_executed_plan(counts)
    )


@pytest.mark.parametrize(
    ("tasks", "splits", "is_dealt"), [(201, 1, True), (201, 3, False), (20, 1, False)]
)
def test_large_splits_are_repartitioned_only_before_buffered_shuffle(
    spark, large_files, configure, tasks, splits, is_dealt
):
    configure("spark.sql.shuffle.partitions", str(tasks))
    texts = ["buy it now"] * 500 + [None, *TEXTS, *VARIED_LINES]
    counts = frequencies.ngram_counts(
        create_lines_df(spark, texts).repartition(splits), 3
    )
    assert_rows_equal(counts, count_ngrams(texts, 3))
    assert get_executed_plan(counts).count("SPARK_PARTITION_ID") == is_dealt


def test_tokens_containing_spaces_are_not_split_again(spark, large_files):
    lines = create_lines_df(spark, ["a b\tc\td", "a\tb c\td\te"])
    counts = frequencies.ngram_counts(lines, 3, tokenizer=Tokenizer(separator="\t"))
    assert_rows_equal(counts, [("a b c d", 2), ("b c d e", 1)])


def test_task_count_scales_with_input_size(spark, monkeypatch):
    def estimate_tasks(size_bytes):
        monkeypatch.setattr(partitioning, "_file_bytes", lambda df: size_bytes)
        return partitioning.estimate_task_count(spark.range(0))

    assert (
        estimate_tasks(0)
        == get_shuffle_partitions(spark)
        < estimate_tasks(2**27)
        < estimate_tasks(3 * 2**30)
    )
    assert estimate_tasks(300 * 2**30) == 100 * estimate_tasks(3 * 2**30)


def test_join_size_estimate_uses_file_sizes_not_their_product(spark):
    lines = store(create_lines_df(spark, VARIED_LINES), "lines")
    assert not partitioning.exceeds_one_task(
        lines.join(lines, "line_id").join(lines, "line_id")
    )


def test_account_profile_shuffles_by_account_before_exploding_words(spark, typical_dir):
    plan = get_executed_plan(text.account_text_profile(spark, typical_dir))
    assert re.search(
        r"(?s)Generate posexplode.*Exchange hashpartitioning\(account_id", plan
    )
    assert not re.search(r"Exchange hashpartitioning\(.*\bword#", plan)


def expected_profile(texts, stop_words):
    lines = list(map(words_of, texts))
    words = [word for line in lines for word in line]
    letters = re.findall("[a-z]", "".join(words))
    n_content = sum(word not in stop_words for word in words)
    n_bigrams = sum(len(line[1:]) for line in lines)
    return len(lines), len(letters), len(words), len(set(words)), n_content, n_bigrams


@pytest.mark.parametrize("heavy", [None, 1])
def test_salted_and_unsalted_account_profiles_match_python_reference(
    spark, many_partitions, heavy
):
    accounts = {
        None: [None, "the end"],
        1: ["up up"] * 2,
        2: [None],
        3: ["", "42"],
        4: ["a\tb \t"],
    }
    accounts |= {
        5: [None, "?!"] * 200,
        6: VARIED_LINES,
        heavy: [*TEXTS, *VARIED_LINES] * 2,
    }
    rows = [(account, line) for account, texts in accounts.items() for line in texts]
    lines = create_small_dataframe(spark, rows, "account_id bigint, value string")
    stop_words = create_small_dataframe(
        spark, [("the",), ("the",), ("a",), ("",), (None,)], "word string"
    )
    assert_rows_equal(
        frequencies.text_profile(lines, stop_words, ["account_id"]),
        [
            (account, *expected_profile(texts, {"the", "a"}))
            for account, texts in accounts.items()
        ],
    )
    expected_overall = expected_profile([line for _, line in rows], {"the", "a"})
    assert_rows_equal(
        frequencies.text_profile(lines, stop_words, []), [expected_overall]
    )


@pytest.mark.parametrize("value", ["id", "0"])
def test_salting_splits_only_skewed_key_across_partitions(spark, large_files, value):
    account = when(col("id") % 2 == 0, col("id") % 1000).alias("account")
    df = spark.range(20_000, numPartitions=40).select(
        account, expr(value).alias("value")
    )
    salted_df = partitioning.repartition_with_salt(df, ["account"])
    assignments = salted_df.select(
        "account", spark_partition_id().alias("task")
    ).collect()
    assert len(assignments) == 20_000
    assert max(Counter(row.task for row in assignments).values()) < 3_000
    assert len({row for row in assignments if row.account is not None}) == 500
