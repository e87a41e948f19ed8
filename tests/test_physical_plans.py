"""Tests for the query plan properties the library relies on to scale to large inputs."""

import re

import pytest

from tallygrove.operators import frequencies
from tallygrove.plans import census, score_log, text
from tallygrove.plans.inputs import read_training_records
from tallygrove.sources.tables import read_table, spread
from tests.support import get_executed_plan


def count_shuffles(plan: str) -> int:
    """Count hash and range shuffles, ignoring round-robin repartitioning of small inputs."""
    return len(re.findall(r"- Exchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (text.file_lines, 0),
        (text.letter_counts, 1),
        (text.word_counts, 1),
        (text.bigram_counts, 1),
        (text.trigram_counts, 1),
        (text.content_word_counts, 1),
        (text.top_content_words, 1),
        (text.token_successors, 1),
        (text.top_words_per_account, 2),
        (census.census_typed_fields, 0),
        (census.income_rate_by_category, 1),
        (score_log.weighted_metrics, 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, typical_dir, query, expected
):
    plan = get_executed_plan(query(spark, typical_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        text.bigram_counts,
        text.content_word_counts,
        text.next_word_table,
        text.account_text_profile,
        text.weekly_rising_words,
        text.approx_frequent_terms,
        text.approx_vocabulary_by_week,
    ],
)
def test_text_is_scanned_and_tokenized_once(spark, typical_dir, query):
    plan = get_executed_plan(query(spark, typical_dir))
    assert plan.count("lower(") == 1
    assert "received_at" not in plan


def test_token_successors_tokenizes_once(spark, typical_dir):
    plan = (
        text.token_successors(spark, typical_dir)._jdf.queryExecution().optimizedPlan()
    )
    assert plan.toString().count("lower(") == 1


def test_census_lines_are_split_once(spark, typical_dir):
    assert (
        get_executed_plan(read_training_records(spark, typical_dir)).count("split(")
        == 1
    )


def test_small_dictionaries_are_inlined_instead_of_joined(spark, typical_dir):
    plan = get_executed_plan(census.feature_vectors(spark, typical_dir))
    assert not re.search(r"from_json|Join\b", plan)


def test_top_k_limit_is_applied_before_shuffle(spark, typical_dir):
    for query in (
        text.next_word_table,
        text.top_words_per_account,
        text.weekly_rising_words,
    ):
        assert re.search(
            "WindowGroupLimit.*Partial", get_executed_plan(query(spark, typical_dir))
        )
    assert "TakeOrderedAndProject" in get_executed_plan(
        text.top_content_words(spark, typical_dir)
    )


@pytest.mark.parametrize(
    ("threshold", "filters_first"), [("10MB", True), ("-1", False)]
)
def test_stop_words_are_filtered_before_aggregation_only_if_broadcast(
    spark, typical_dir, configure, threshold, filters_first
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = get_executed_plan(text.content_word_counts(spark, typical_dir))
    assert (plan.index("LeftAnti") > plan.index("partial_count")) == filters_first


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, typical_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(score_log.score_calibration(spark, typical_dir))
    assert re.search(r"PushedFilters: \[.*In\(label.*GreaterThanOrEqual\(score", plan)
    assert "ReadSchema: struct<model:string,label:double,score:double>" in plan


def test_input_with_enough_splits_is_not_repartitioned(spark, typical_dir, configure):
    configure("spark.sql.files.maxPartitionBytes", "1KB")
    lines = spread(read_table(spark, typical_dir, "post_lines"))
    assert "RoundRobin" not in str(frequencies.word_counts(lines)._jdf.queryExecution())


def test_line_numbering_does_not_checkpoint_or_sort_text(
    spark, typical_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed.append(df) or checkpoint(df),
    )
    plan = get_executed_plan(text.numbered_document_lines(spark, typical_dir))
    assert {dtype for df in checkpointed for _, dtype in df.dtypes} == {"int", "bigint"}
    assert (count_shuffles(plan), "Sort" in plan) == (0, False)
