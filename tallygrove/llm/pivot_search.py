"""Find near-duplicate 64-bit fingerprints by Hamming distance, using pivot distance tables.

Each fingerprint's Hamming distances to a fixed set of reference fingerprints, the pivots, are its
coordinates. By the triangle inequality, two fingerprints within `radius` bits differ by at most
`radius` in every coordinate. Pairs that differ by more are pruned, and the rest are verified.

Searching a single table for the whole corpus would still take nearly quadratic time, because
distances to any pivot concentrate around 32. Fingerprints are therefore first bucketed into cells
of bounded size such that every near-duplicate pair shares a cell, and each cell is searched
separately.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    transform,
    xxhash64,
)

from tallygrove.llm.batches import find_run_starts
from tallygrove.operators.joins import join_lookup
from tallygrove.session import materialize

_FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class PivotIndex:
    """Pivot-based search within cells. Only `radius` affects the resulting connected components."""

    radius: int = 3
    n_pivots: int = 24
    seed: int = 42

    def coordinates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance table: one row per pivot, one column per fingerprint."""
        pivots = np.random.default_rng(self.seed).integers(
            2**_FINGERPRINT_BITS, size=self.n_pivots, dtype="u8"
        )
        return np.bitwise_count(pivots[:, None] ^ fingerprints.view("u8")).astype(
            np.int8
        )

    def link_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges `(a, b)` from `(cell, fingerprint)` rows, which must be sorted by cell."""
        cells = fingerprints = np.empty(0, np.int64)
        for batch in batches:
            cells = np.concatenate([cells, batch["cell"].to_numpy()])
            fingerprints = np.concatenate(
                [fingerprints, batch["fingerprint"].to_numpy()]
            )
            # Buffer the last cell, since it may continue in the next batch.
            if last_cell_start := find_run_starts(cells).max(initial=0):
                yield self._spanning_links(
                    cells[:last_cell_start], fingerprints[:last_cell_start]
                )
                cells = cells[last_cell_start:]
                fingerprints = fingerprints[last_cell_start:]
        yield self._spanning_links(cells, fingerprints)

    def _spanning_links(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        """Return a spanning forest of the near-duplicate graph, with at most one edge per row."""
        table = self.coordinates(fingerprints)
        order = np.lexsort((table[0], cells))
        cells = cells[order]
        fingerprints = fingerprints[order]
        table = table[:, order]
        roots = np.arange(len(cells))
        # Scan forward from each row until the cell ends or the first coordinate is out of range.
        rows, step = roots[:-1].copy(), 1
        while len(rows):
            next_rows = rows + step
            in_range = table[0, next_rows] - table[0, rows] <= self.radius
            rows = rows[in_range & (cells[rows] == cells[next_rows])]
            candidates = rows[roots[rows] != roots[rows + step]]
            for distances in table[1:]:
                difference = np.abs(
                    distances[candidates] - distances[candidates + step]
                )
                candidates = candidates[difference <= self.radius]
                if not len(candidates):
                    break
            differing_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + step]
            ).view("u8")
            matches = candidates[np.bitwise_count(differing_bits) <= self.radius]
            roots = _union_sets(roots, matches, matches + step)
            step += 1
            rows = rows[rows + step < len(cells)]
        has_parent = roots != np.arange(len(cells))
        return pa.record_batch(
            {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each row pair. `roots` is fully path-compressed on input and output."""
    while (is_disjoint := roots[left] != roots[right]).any():
        a = roots[left[is_disjoint]]
        b = roots[right[is_disjoint]]
        roots[np.maximum(a, b)] = np.minimum(a, b)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_near_duplicate_edges(
    fingerprints: DataFrame, index: PivotIndex = PivotIndex(), max_cell_size: int = 2048
) -> DataFrame:
    """Return edges `(a, b)` spanning each connected component of distinct, near-duplicate values.

    The bits that vary within a cell are split into `radius + 1` blocks. A near-duplicate pair
    matches on at least one whole block, so it shares one of the cells keyed by block value. Cells
    with more than `max_cell_size` rows, whether due to corpus size or a dense cluster of near
    duplicates, are split recursively. Each split fixes some bits, which guarantees termination,
    and no rows are dropped.
    """
    n_blocks = index.radius + 1
    if not 0 < n_blocks <= _FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {_FINGERPRINT_BITS - 1}")
    initial_masks = fingerprints.sparkSession.range(-1, 0).select(
        _build_block_masks(col("id"), n_blocks)
    )
    rows_to_split = fingerprints.select(
        lit(0).alias("cell"), "fingerprint", initial_masks.scalar().alias("masks")
    )
    leaf_dfs = []
    while True:
        block_hash = xxhash64(
            "cell", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        exploded = rows_to_split.select(
            "cell", "fingerprint", explode("masks").alias("mask")
        )
        members = exploded.select(block_hash.alias("cell"), "fingerprint")
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        cell_stats = members.groupBy("cell").agg(
            count("*").alias("n_rows"), varying_bits
        )
        masks = _build_block_masks(col("varying"), n_blocks).alias("masks")
        needs_split = (col("n_rows") > max_cell_size) & (
            bit_count("varying") >= n_blocks
        )
        oversized_cells = materialize(
            cell_stats.filter(needs_split).select("cell", masks)
        )
        if oversized_cells.isEmpty():
            leaf_dfs.append(members)
            break
        members = materialize(join_lookup(members, oversized_cells, "cell"))
        leaf_dfs.append(members.filter(isnull("masks")).drop("masks"))
        rows_to_split = members.filter(isnotnull("masks"))

    partitioned = reduce(DataFrame.union, leaf_dfs).repartition("cell")
    # The emitted edges depend on row order, so sort to keep task retries deterministic.
    ordered = partitioned.sortWithinPartitions("cell", "fingerprint")
    return ordered.mapInArrow(index.link_cells, "a bigint, b bigint")


def _build_block_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of `varying_bits` round-robin across `n_blocks` masks."""
    one = lit(1).cast("bigint")
    bits = array(*[shiftleft(one, position) for position in range(_FINGERPRINT_BITS)])
    set_bits = F.filter(bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)
    return transform(
        sequence(lit(0), lit(n_blocks - 1)),
        lambda block: aggregate(
            F.filter(set_bits, lambda _, i: i % n_blocks == block),
            one - 1,
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )
