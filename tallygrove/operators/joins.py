"""Join helpers that handle lookup tables of any size and skewed join keys."""

from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallygrove.session import materialize, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 2**20

_BYTES_PER_CELL = 16
# Shards are hash-partitioned, so each task needs many of them for the load to balance.
_SHARDS_PER_TASK = 32


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: Literal["left", "inner", "semi", "anti"] = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join `df` to a lookup table that has one or a few rows per join key.

    The lookup is materialized first. If its estimated size is within `broadcast_limit` bytes, it
    is broadcast to avoid shuffling `df`; otherwise both sides are shuffled with hot keys salted.
    The salt is a hash of the row, so include a row ID in `df` to spread duplicate rows.
    """
    lookup_df = materialize(lookup_df)
    if size_in_bytes(lookup_df) <= broadcast_limit:
        return df.join(broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, list(keys), how)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it fits in `max_bytes`, else sort-merge."""
    df = materialize(df)
    return df.hint("broadcast" if size_in_bytes(df) <= max_bytes else "merge")


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`. Nested values are sized by their string form."""
    byte_lengths = [
        zeroifnull(octet_length(col(name).cast("string")))
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_size = sum(byte_lengths, lit(_BYTES_PER_CELL * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join by salting each hot key across shards and replicating its lookup rows to each one."""
    n_shards = _SHARDS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(on).count()
    share = col("count") / counts.agg(F.sum("count")).scalar()
    # Safe to broadcast: fewer than `n_shards` keys can each hold over 1/n_shards of the rows.
    hot_keys = counts.select(*on, ceil(share * n_shards).alias("_shards")).filter(
        "_shards > 1"
    )
    hot_keys = broadcast(materialize(hot_keys))
    # Null keys never match, so their rows can be spread across all shards.
    has_null_key = reduce(or_, map(isnull, on))
    shard_count = when(has_null_key, n_shards).otherwise(coalesce("_shards", lit(1)))
    salted_df = df.join(hot_keys, on, "left").select(
        *df.columns, pmod(xxhash64(*df.columns), shard_count).alias("_shard")
    )
    replicated_df = lookup_df.join(hot_keys, on, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), shard_count - 1)).alias("_shard")
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_shard"], how).drop(
        "_shard"
    )
