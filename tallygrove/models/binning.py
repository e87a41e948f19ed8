"""Discretize training records into blocks of bin indices, using one byte per feature."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallygrove.models.histograms import MAX_BLOCK_ROWS, Block, deserialize_block
from tallygrove.session import materialize

MAX_BINS = 256

_MIN_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_LIGHT_TASK = 1_000_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BinnedRecords:
    """Materialized blocks of binned records.

    Numeric features, which have `thresholds`, precede the categorical features.
    """

    table: DataFrame
    thresholds: Sequence[Sequence[float]]
    n_codes: Sequence[int]
    n_records: int
    _others: dict[DataFrame, DataFrame] = field(default_factory=dict)
    _lock: Lock = field(default_factory=Lock)

    @classmethod
    def of(
        cls,
        encoded: DataFrame,
        n_records: int,
        n_codes: Sequence[int],
        max_bins: int,
        seed: int,
    ) -> "BinnedRecords":
        """Bin all encoded records. As in `pyspark.ml`, bin edges are computed from a sample of
        about 10,000 or `max_bins` squared records, whichever is larger."""
        fraction = min(1.0, max(max_bins**2, 10_000) / n_records)
        sample = np.array(
            [row.features for row in encoded.sample(fraction, seed).collect()]
        )
        numeric_features = sample.T[: sample.shape[1] - len(n_codes)]
        thresholds = [
            _compute_bin_thresholds(values, max_bins) for values in numeric_features
        ]
        return cls(
            _serialize_blocks(encoded, thresholds), thresholds, n_codes, n_records
        )

    @property
    def n_bins(self) -> list[int]:
        return [*(len(edges) + 1 for edges in self.thresholds), *self.n_codes]

    def blocks(self, light: bool = False) -> RDD[Block]:
        """Return the blocks as an RDD, coalesced because each task emits a full set of histograms.

        `light` passes process only a few trees, so they need more rows to justify task overhead.
        """
        rdd = self.table.rdd
        min_rows = _MIN_ROWS_PER_LIGHT_TASK if light else _MIN_ROWS_PER_TASK
        parallelism = min(
            rdd.context.defaultParallelism, self.n_records // min_rows + 1
        )
        n_tasks = max(parallelism, self.n_records // _MAX_ROWS_PER_TASK)
        return rdd.coalesce(n_tasks).map(lambda row: deserialize_block(*row))

    def binned_alike(self, vectors: DataFrame) -> DataFrame:
        """Bin other labelled vectors with the same thresholds, caching the blocks across models."""
        with self._lock:
            if vectors not in self._others:
                self._others[vectors] = _serialize_blocks(vectors, self.thresholds)
            return self._others[vectors]


def _serialize_blocks(
    vectors: DataFrame, thresholds: Sequence[Sequence[float]]
) -> DataFrame:
    """Bin and serialize records into one row of `deserialize_block` arguments per block.

    The `features` column may contain vectors or arrays.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        binned_batches = []
        for batch in batches:
            columns = [
                *batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
            ]
            columns[: len(thresholds)] = map(np.searchsorted, thresholds, columns)
            binned_batches.append(
                np.array([batch["label"].to_numpy(), *columns]).astype(np.uint8)
            )
        if not binned_batches:
            return
        binned_partition = np.concatenate(binned_batches, axis=1)
        for offset in range(0, binned_partition.shape[1], MAX_BLOCK_ROWS):
            cells = binned_partition[:, offset : offset + MAX_BLOCK_ROWS]
            row = {
                "first_row": [offset],
                "n_rows": [cells.shape[1]],
                "cells": [cells.tobytes()],
            }
            yield pa.record_batch({"partition": batch["partition"][:1], **row})

    if isinstance(vectors.schema["features"].dataType, VectorUDT):
        vectors = vectors.withColumn("features", vector_to_array("features"))
    df = vectors.select("label", "features", spark_partition_id().alias("partition"))
    schema = "partition int, first_row bigint, n_rows bigint, cells binary"
    return materialize(df.mapInArrow(serialize_partition, schema))


def _compute_bin_thresholds(sample: np.ndarray, max_bins: int) -> list[float]:
    """Return bin edges at the midpoints between adjacent distinct values.

    With more than `max_bins` distinct values, select midpoints for roughly equal-frequency bins.
    """
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(values) <= max_bins:
        return midpoints
    edges, cum_counts = [], counts.cumsum()
    for midpoint, count, next_count in zip(
        midpoints, cum_counts, cum_counts[1:], strict=False
    ):
        target_count = (len(edges) + 1) * len(sample) / max_bins
        if abs(count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return edges
