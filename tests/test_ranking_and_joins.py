"""Tests for skew-resistant operators, using data with one hot key spread over many partitions."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tallygrove.operators.joins import join_lookup
from tallygrove.operators.projection import rename_columns
from tallygrove.operators.ranking import (
    desc_with_tiebreakers,
    latest_per_key,
    top_k,
    top_k_per_group,
    with_rank,
    with_running_sums,
)
from tallygrove.session import create_small_dataframe
from tests.support import assert_rows_equal, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

_RNG = random.Random(1)
ROWS = [
    (_RNG.choice(["hot", "hot", "hot", None, "a", f"k{i}"]), i, _RNG.randrange(9))
    for i in range(600)
]
SCHEMA = "key string, id int, n bigint"
ORDERED_GROUPS = [
    list(group)
    for _, group in groupby(
        sorted(ROWS, key=lambda r: (str(r[0]), -r[2], r[1])), lambda r: r[0]
    )
]


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_sums_accumulate_across_partitions(spark):
    expected = [
        (*row, running_sum, sum(r[2] for r in group))
        for group in ORDERED_GROUPS
        for row, running_sum in zip(group, accumulate(r[2] for r in group), strict=True)
    ]
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    sums_df = with_running_sums(df, desc_with_tiebreakers("n", "id"), ["n"], ["key"])
    assert_rows_equal(
        sums_df.select("key", "id", "n", "running_n", "total_n"), expected
    )


def test_global_ranking_is_distributed_across_partitions(spark):
    ranked_df = with_rank(spark.range(20_000), [desc("id")])
    assert ranked_df.filter(col("id") + col("rank") != 20_000).isEmpty()
    assert largest_partition_share(ranked_df.filter(col("rank") > 0)) < 0.2


@pytest.mark.parametrize("k", [0, 7, 5000])
def test_top_k_preserves_ranks_after_downstream_transformations(spark, k):
    top_df = top_k(
        create_small_dataframe(spark, ROWS, SCHEMA), desc_with_tiebreakers("n", "id"), k
    )
    expected = enumerate(
        [row[1] for row in sorted(ROWS, key=lambda r: (-r[2], r[1]))][:k], 1
    )
    aggregated_df = top_df.filter("id % 2 = 0").groupBy("rank").agg(F.max("id"))
    assert_rows_equal(
        aggregated_df, [(rank, row_id) for rank, row_id in expected if row_id % 2 == 0]
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_per_group_with_and_without_window_group_limit(
    spark, configure, threshold
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    top_df = top_k_per_group(
        create_small_dataframe(spark, ROWS, SCHEMA),
        ["key"],
        desc_with_tiebreakers("n", "id"),
        5,
    )
    expected = [
        (*row, i) for group in ORDERED_GROUPS for i, row in enumerate(group[:5], 1)
    ]
    assert_rows_equal(top_df, expected)
    assert dict(top_df.dtypes)["rank"] == "int"


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 2, None),
        ("a", 1, 1, "z"),
        ("b", None, 1, "y"),
    ]
    df = create_small_dataframe(
        spark, rows, "key string, time int, id int, payload string"
    )
    assert_rows_equal(latest_per_key(df, ["key"], ["time", "id"]), [rows[1], rows[3]])


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_join_keeps_every_row_once(spark, limit, join):
    names = {"hot": "Hot", "k3": "Three", "unused": "None"}
    lookup_df = create_small_dataframe(
        spark, [*names.items(), (None, "Null")], "key string, name string"
    )
    joined_df = join_lookup(
        create_small_dataframe(spark, ROWS, SCHEMA),
        lookup_df,
        "key",
        broadcast_limit=limit,
    )
    assert_rows_equal(joined_df, [(*row, names.get(row[0])) for row in ROWS])
    assert join in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_non_broadcast_lookup_join_matches_plain_join(spark, how):
    lookup_rows = [("hot", "Hot"), ("hot", "Warm"), ("k3", "Three"), (None, "Null")]
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    lookup_df = create_small_dataframe(spark, lookup_rows, "key string, name string")
    joined_df = join_lookup(df, lookup_df, "key", how=how, broadcast_limit=0)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    join_key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), lit("x").alias("name")
    )
    assert (
        largest_partition_share(join_lookup(df, lookup_df, "key", broadcast_limit=0))
        < 0.25
    )


def test_rename_columns_supports_swaps_and_rejects_unknown_columns(spark):
    df = create_small_dataframe(spark, ROWS[:1], SCHEMA)
    assert rename_columns(df, {"id": "n", "n": "id"}, drop=["key"]).columns == [
        "n",
        "id",
    ]
    with pytest.raises(ValueError, match="typo"):
        rename_columns(df, {"typo": "x"})
