"""Partitioning helpers that keep per-task hash tables small on large or skewed input."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    equal_null,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallygrove.session import get_shuffle_partitions

# Input file bytes per aggregation task. Counts can be over 20x the size of the compressed text.
_PREFERRED_TASK_BYTES = 2 * 2**20
_LARGEST_TASK_BYTES = 6 * 2**20
# Input file bytes for a task that does not aggregate but must buffer its shuffle output.
_BUFFERED_SPLIT_BYTES = 16 * 2**20

# Shards are hash-partitioned, so each task needs several of them for the load to balance.
_SHARDS_PER_TASK = 8

_MAX_HOT_KEYS = 10_000
_UNKNOWN_SIZE = 2**63 - 1


def exceeds_one_task(df: DataFrame) -> bool:
    """Return whether the input files of `df` exceed the preferred size for one task."""
    return _file_bytes(df) > _PREFERRED_TASK_BYTES


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to aggregate `df` from the size of its input files.

    The session's shuffle partition count is both the minimum and the default for non-file input.
    """
    spark, size = df.sparkSession, _file_bytes(df)
    # Grow tasks to their maximum size before exceeding the bypass merge threshold.
    preferred = min(
        math.ceil(size / _PREFERRED_TASK_BYTES), _get_bypass_merge_threshold(spark)
    )
    return max(
        preferred, math.ceil(size / _LARGEST_TASK_BYTES), get_shuffle_partitions(spark)
    )


def repartition_large_splits(df: DataFrame, n_tasks: int) -> DataFrame:
    """Prepare `df` for a step that explodes its rows and shuffles them to `n_tasks` tasks.

    If Spark must buffer that shuffle, large splits are repartitioned first, while still compact.
    """
    n_splits = math.ceil(_file_bytes(df) / _BUFFERED_SPLIT_BYTES)
    if (
        n_tasks > _get_bypass_merge_threshold(df.sparkSession)
        and df.rdd.getNumPartitions() < n_splits
    ):
        return df.repartition(n_splits, _salt(df))
    return df


def _get_bypass_merge_threshold(spark: SparkSession) -> int:
    """Return the partition count above which shuffle output is buffered, not streamed to files."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def _salt(df: DataFrame) -> Column:
    """Hash each row with its input partition ID so that duplicate rows are spread too."""
    return xxhash64(spark_partition_id(), *df.columns)


def _file_bytes(df: DataFrame) -> int:
    """Return the total input file size from Spark's existing file listing, without a scan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        leaf.relation().sizeInBytes()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(size for size in sizes if size != _UNKNOWN_SIZE)


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Return `(*keys, _share)` for the keys that account for over `min_share` of the rows.

    The threshold is at least `1 / _MAX_HOT_KEYS`, so the result is small for any input.
    """
    counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    share = col("_rows") / counts.agg(F.sum("_rows")).scalar()
    shares = counts.select(*keys, share.alias("_share"))
    return shares.filter(col("_share") > max(min_share, 1 / _MAX_HOT_KEYS))


def repartition_with_salt(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group into small partitions, salting hot keys across several of them.

    The result is partitioned by `by` and a new `_shard` column, which is null for unsalted groups.
    """
    n_tasks = estimate_task_count(df)
    n_shards = _SHARDS_PER_TASK * n_tasks
    hot_keys = find_hot_keys(df, by, 1 / n_shards).toDF(
        *[f"_heavy_{key}" for key in by], "_share"
    )
    join_conditions = [equal_null(key, f"_heavy_{key}") for key in by]
    joined_df = df.join(
        broadcast(hot_keys), reduce(and_, join_conditions, lit(True)), "left"
    )
    shard = pmod(_salt(df), ceil(col("_share") * n_shards)).alias("_shard")
    return joined_df.select(*df.columns, shard).repartition(n_tasks, *by, "_shard")
