"""Check that query results are unchanged by repeated loss of all executor state."""

import pytest
from pyspark.sql.functions import lit, reflect

from tallygrove.plans import census, models, score_log, text
from tallygrove.session import cached
from tests.support import assert_rows_equal, simulate_executor_loss


def test_simulated_executor_loss_forces_recomputation(spark):
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime"))
    with cached(spark.range(1).select(nano_time).repartition(2)) as cached_df:
        initial_rows = cached_df.collect()
        assert cached_df.collect() == initial_rows
        simulate_executor_loss(spark)
        assert cached_df.collect() != initial_rows


@pytest.mark.slow
@pytest.mark.parametrize(
    "query",
    [
        text.word_counts_ranked,
        text.keyword_graph_rank,
        census.orders_prepare_by_spec,
        score_log.roc_curve,
        models.permutation_importance,
    ],
)
def test_recovers_from_executor_loss_after_each_checkpoint(
    spark, awkward_dir, many_partitions, monkeypatch, query
):
    baseline_df = query(spark, awkward_dir)
    expected = baseline_df.collect()
    checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    result_df = query(spark, awkward_dir)
    assert_rows_equal(result_df, expected)
    simulate_executor_loss(spark)
    assert_rows_equal(result_df, expected)
