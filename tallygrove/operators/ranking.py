"""Ranks, top-k and running sums that avoid shuffling an entire group into one partition.

`order_by` is always a list of sort keys that must leave no ties within a group.
"""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallygrove.session import materialize, create_small_dataframe

Order = Sequence[Column | str]

_SLICE = "_slice"
_OFFSET = "_opening"


def desc_with_tiebreakers(metric_col: str, *tiebreakers: str) -> list[Column]:
    """Order by `metric_col` descending, then `tiebreakers` ascending (strings by code point)."""
    return [desc(metric_col), *map(asc, tiebreakers)]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank`. Each task emits only its local top `k`."""
    # The top rows are in a single sorted partition, so their row IDs are 0, 1, 2, ...
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark limits each group to `k` rows per task before the shuffle, so skewed groups add no cost.
    This only applies up to `windowGroupLimitThreshold`; for larger `k`, all rows are ranked.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked_df = with_rank(df, order_by, by)
    return ranked_df.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("int")
    )


def latest_per_key(
    df: DataFrame, by: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `version_cols` (nulls sort lowest).

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*by, *version_cols)]
    latest_df = df.groupBy(*by).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_latest")
    )
    return latest_df.select(*by, "_latest.*").select(*df.columns)


def with_rank(df: DataFrame, order_by: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add a bigint `rank` column with the 1-based row number within each group."""
    numbered_df = with_running_sums(
        df.withColumn("_row", lit(1)), order_by, ["_row"], by
    )
    return numbered_df.select(*df.columns, col("running__row").alias("rank"))


def with_running_sums(
    df: DataFrame, order_by: Order, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<c>` (up to and including the row) and `total_<c>` for each count column.

    Rows are range-partitioned into slices of similar size, so a large group spans many tasks.
    In each slice, every group gets a leading offset row with its sums from earlier slices, so a
    window within the slice yields exact sums. Counts must be non-null integers.
    """
    # Range boundaries are sampled randomly, so both uses below must read one materialized copy.
    sliced_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, spark_partition_id())
    )
    sums_df = sliced_df.groupBy(_SLICE, *by).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets_df = _compute_slice_offsets(sums_df, count_cols, by).withColumn(
        _OFFSET, lit(True)
    )
    window = (
        Window.partitionBy(_SLICE, *by)
        .orderBy(asc_nulls_last(_OFFSET), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # One task per slice. Use at least two so that small and large inputs get the same plan.
    n_tasks = max(sliced_df.rdd.getNumPartitions(), 2)
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(n_tasks, _SLICE)
        .withColumns(
            {
                **{f"running_{name}": F.sum(name).over(window) for name in count_cols},
                **{
                    f"total_{name}": first(f"total_{name}").over(window)
                    for name in count_cols
                },
            }
        )
        .filter(col(_OFFSET).isNull())
        .drop(_SLICE, _OFFSET)
    )


def _compute_slice_offsets(
    sums_df: DataFrame, count_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace each group's per-slice sums with exclusive prefix sums and add the group totals.

    `sums_df` has at most one row per group and slice, regardless of group size.
    """
    if by:
        window = Window.partitionBy(*by).orderBy(_SLICE)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {f"total_{name}": F.sum(name).over(unbounded) for name in count_cols}
        return sums_df.withColumns(
            totals | {name: F.sum(name).over(preceding) for name in count_cols}
        )

    offsets, running_sums = [], [0] * len(count_cols)
    for slice_id, *slice_sums in sorted(sums_df.collect()):
        offsets.append((slice_id, *running_sums))
        running_sums = list(map(add, running_sums, slice_sums))
    columns = [
        f"{prefix}{name} bigint" for prefix in ("", "total_") for name in count_cols
    ]
    rows = [(*offset, *running_sums) for offset in offsets]
    return create_small_dataframe(
        sums_df.sparkSession, rows, ", ".join([f"{_SLICE} int", *columns])
    )
