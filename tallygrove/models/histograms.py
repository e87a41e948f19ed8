"""Executor-side tree training: aggregate blocks into histograms and find each node's best split.

A histogram has the axes (feature, statistic, bin). The statistics are the two class counts for a
forest, and the count, sum and sum of squares of the residuals for boosting.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, lru_cache, reduce
from math import exp, factorial, prod
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (feature, bins routed from node n to its left child 2n rather than 2n + 1, gain).
# A numeric feature's bins are a `range` starting at 0.
Split = tuple[int, Sequence[int], float]
# (model index within the training group, tree index within the model).
TreeKey = tuple[int, int]
# Per tree: the current splits and the candidate features for each open node.
Frontier = Mapping[TreeKey, tuple[Mapping[int, Split], Mapping[int, list[int]]]]
# Histograms keyed by tree and node.
Histograms = Iterator[tuple[tuple[TreeKey, int], np.ndarray]]
# A forest's subsampling rate and whether it samples with replacement.
SamplingConfig = tuple[float, bool]

# Residuals are quantized to multiples of this step so that double-precision sums are exact.
_RESIDUAL_STEP = 2.0**-20
# A block's count and sum of residuals (each at most 4 in magnitude) are packed into one int64.
MAX_BLOCK_ROWS = 2**18
_RECORD_COUNT_UNIT = 2**42
# A block's sample counts for several forests are also packed into one int64.
MAX_SAMPLING_CONFIGS = 3
_BITS_PER_SAMPLE_COUNT = 21
# Each record gets a random 32-bit value, whose low bits rarely affect its sample count.
_MINOR_HASH_BITS = 20
# Aggregate two features jointly if the row count exceeds their joint table's size by this much.
_MIN_SPARE_ROWS = 1_500


class Cohorts(NamedTuple):
    """Groups of records with the same label and leaf assignments, and therefore the same margin.

    `residuals` are the next tree's targets, in units of `_RESIDUAL_STEP`.
    """

    of_rows: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    residuals: np.ndarray


class Block(NamedTuple):
    """A batch of binned records. `place` is (partition, first row); `bins` has a row per feature.

    After the first boosting round, `cohorts` has an entry for each model still being trained.
    """

    place: tuple[int, int]
    labels: np.ndarray
    bins: np.ndarray
    cohorts: Mapping[int, Cohorts] | None = None


def deserialize_block(
    partition: int, first_row: int, n_rows: int, cells: bytes
) -> Block:
    """Deserialize a block from `cells`, which holds the labels followed by each feature's bins."""
    table = np.frombuffer(cells, np.uint8).reshape(-1, n_rows)
    return Block((partition, first_row), table[0], table[1:])


def class_histograms(
    draws: Sequence[SamplingConfig],
    seed: int,
    block: Block,
    frontier: Frontier,
    width: int,
) -> Histograms:
    """Yield the block's class count histogram for each open node.

    Sampling is seeded by tree index and block position, so samples do not need to be stored.
    Trees with the same index use the same random values in every forest, so a node's counts can be
    reused across forests after adjusting for the rows that differ.
    """
    build_masks = _make_node_mask_builder(block)
    get_sample_counts = _make_sample_counter(draws)
    n_rows = len(block.labels)
    sum_by_bin = _make_bin_counter(block.bins, width, block.labels)
    min_thresholds = sorted(
        (_compute_sampling_thresholds(*config)[0], i) for i, config in enumerate(draws)
    )
    for tree_idx in {tree_idx for _, tree_idx in frontier}:
        rng = np.random.PCG64([seed % 2**64, 1, tree_idx, *block.place])
        random_values = rng.random_raw(n_rows // 2 + 1).view(np.uint32)[:n_rows]
        count_node = _make_node_counter(sum_by_bin, get_sample_counts(random_values))
        for min_threshold, model_id in min_thresholds:
            splits, open_nodes = frontier.get((model_id, tree_idx), ({}, {}))
            masks = build_masks(splits)
            sample_mask = np.packbits(random_values >= min_threshold)
            for node, features in open_nodes.items():
                sums = count_node(node, features, masks[node], sample_mask)
                counts = (sums >> (model_id * _BITS_PER_SAMPLE_COUNT)) & (
                    2**_BITS_PER_SAMPLE_COUNT - 1
                )
                yield ((model_id, tree_idx), node), counts.astype(float)


def _make_node_counter(
    sum_by_bin: Callable[..., np.ndarray], sample_counts: np.ndarray
) -> Callable[..., np.ndarray]:
    """Return a function that sums a node's `sample_counts` by bin, incrementally when cheaper.

    It scans only the rows in `sample_mask`, which must be a subset of the previous call's.
    """
    node_cache = {}

    def count_node(
        node: int, features: list[int], mask: np.ndarray, sample_mask: np.ndarray
    ) -> np.ndarray:
        mask = mask & sample_mask
        prev_mask, sums = node_cache.get((node, *features), (0, 0))
        changed = (mask ^ prev_mask) & sample_mask
        n_changed = np.count_nonzero(changed)
        if 4 * n_changed >= 3 * np.count_nonzero(mask):
            rows = _rows(mask, len(sample_counts))
            sums = sum_by_bin(features, rows, sample_counts[rows])
        elif n_changed:
            rows = _rows(changed, len(sample_counts))
            deltas = sample_counts[rows]
            deltas = np.where(np.unpackbits(mask)[rows], deltas, -deltas)
            sums = sums + sum_by_bin(features, rows, deltas)
        node_cache[node, *features] = mask, sums
        return sums

    return count_node


def _make_bin_counter(
    bins: np.ndarray, width: int, labels: np.ndarray | None = None
) -> Callable[[list[int], np.ndarray | slice, np.ndarray], np.ndarray]:
    """Return a function that sums the given rows' terms by feature, label (if provided) and bin.

    Row scans dominate the cost, so large nodes pair a high- and a low-cardinality feature in one
    scan. This builds their joint histogram, whose marginals are the two per-feature histograms.
    """
    n_labels = 1 if labels is None else 2
    n_bins = [max_bin + 1 for max_bin in bins.max(axis=1).tolist()]

    @lru_cache(maxsize=128)
    def get_cell_indices(*features: int) -> tuple[np.ndarray, list[int]]:
        shape = [n_labels, *(n_bins[feature] for feature in features)]
        index_type = np.min_scalar_type(prod(shape)).type
        cells = labels
        for feature in features:
            bin_ids = bins[feature]
            cells = (
                bin_ids
                if cells is None
                else cells * index_type(n_bins[feature]) + bin_ids
            )
        return cells, shape

    def sum_by_bin(
        features: list[int], rows: np.ndarray | slice, terms: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros((len(features), n_labels, width), np.int64)
        pending = sorted(
            (n_bins[feature], feature, slot) for slot, feature in enumerate(features)
        )
        while pending:
            n_wide, wide_feature, slot = pending.pop()
            if (
                pending
                and len(terms) >= n_labels * n_wide * pending[0][0] + _MIN_SPARE_ROWS
            ):
                n_narrow, narrow_feature, narrow_slot = pending.pop(0)
                joint = _sums_by_cell(
                    *get_cell_indices(narrow_feature, wide_feature), rows, terms
                )
                sums[slot, :, :n_wide] = joint.sum(axis=1)
                sums[narrow_slot, :, :n_narrow] = joint.sum(axis=2)
            else:
                sums[slot, :, :n_wide] = _sums_by_cell(
                    *get_cell_indices(wide_feature), rows, terms
                )
        return sums

    return sum_by_bin


def _sums_by_cell(
    cells: np.ndarray, shape: list[int], rows: np.ndarray | slice, terms: np.ndarray
) -> np.ndarray:
    """Sum the terms of `rows` by flat cell index into an array of the given shape."""
    sums = np.zeros(prod(shape), np.int64)
    np.add.at(sums, cells[rows].astype(np.intp), terms)
    return sums.reshape(shape)


def _compute_sampling_thresholds(rate: float, bootstrap: bool) -> list[int]:
    """Return the minimum 32-bit random values for a record to be sampled once, twice and so on."""
    pmf = (
        [exp(-rate) * rate**k / factorial(k) for k in range(12)]
        if bootstrap
        else [1 - rate]
    )
    return [int(threshold) for threshold in np.cumsum(pmf) * 2**32]


def _make_sample_counter(
    draws: Sequence[SamplingConfig],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping each random value to bit-packed sample counts for all configs."""
    breakpoints = []
    for model_id, config in enumerate(draws):
        breakpoints += [
            (t, 1 << (model_id * _BITS_PER_SAMPLE_COUNT))
            for t in _compute_sampling_thresholds(*config)
        ]
    thresholds, increments = np.array(sorted(breakpoints)).T
    totals = np.append(0, increments.cumsum())

    def search_counts(random_values: np.ndarray) -> np.ndarray:
        return totals[np.searchsorted(thresholds, random_values, "right")]

    bucket_starts = np.arange(0, 2**32, 2**_MINOR_HASH_BITS)
    is_constant = search_counts(bucket_starts) == search_counts(
        bucket_starts + 2**_MINOR_HASH_BITS - 1
    )
    counts_by_prefix = np.where(is_constant, search_counts(bucket_starts), -1)

    def get_sample_counts(random_values: np.ndarray) -> np.ndarray:
        sample_counts = counts_by_prefix.take(random_values >> _MINOR_HASH_BITS)
        unresolved = np.flatnonzero(sample_counts < 0)
        sample_counts[unresolved] = search_counts(random_values[unresolved])
        return sample_counts

    return get_sample_counts


def residual_histograms(block: Block, frontier: Frontier, width: int) -> Histograms:
    """Yield the block's residual histogram for each open node.

    The first tree fits labels encoded as -1 and 1; later trees fit the negative gradient of the
    logistic loss. Splits do not depend on the sum of squares, so the first bin holds the total.
    """
    build_masks = _make_node_mask_builder(block)
    sum_by_bin = _make_bin_counter(block.bins, width)
    for (model_id, tree_idx), (splits, open_nodes) in frontier.items():
        cohorts = _get_cohorts(block, model_id)
        masks = build_masks(splits)
        for node, features in open_nodes.items():
            rows = _rows(masks[node], len(block.labels))
            residuals = cohorts.residuals.take(cohorts.of_rows[rows])
            squares = np.ceil(residuals.astype(float) ** 2 * _RESIDUAL_STEP)
            packed = sum_by_bin(
                features, rows, residuals.astype(np.int64) + _RECORD_COUNT_UNIT
            )[:, 0]
            counts = (packed + _RECORD_COUNT_UNIT // 2) // _RECORD_COUNT_UNIT
            histogram = np.zeros((len(features), 3, width))
            histogram[:, 0] = counts
            histogram[:, 1] = (packed - counts * _RECORD_COUNT_UNIT) * _RESIDUAL_STEP
            histogram[:, 2, 0] = squares.sum() * _RESIDUAL_STEP
            yield ((model_id, tree_idx), node), histogram


def _get_cohorts(block: Block, model_id: int) -> Cohorts:
    if block.cohorts is None:
        signs = np.array([-1.0, 1.0])
        return Cohorts(
            block.labels,
            np.arange(2, dtype=np.uint8),
            np.zeros(2),
            _quantize_residuals(signs),
        )
    return block.cohorts[model_id]


def _quantize_residuals(residuals: np.ndarray) -> np.ndarray:
    return np.rint(residuals / _RESIDUAL_STEP).astype(np.int32)


def with_round(
    trees: Mapping[int, tuple[Mapping[int, Split], Mapping[int, float]]], block: Block
) -> Block:
    """Return the block with each model's cohorts split by leaf and margins and residuals updated."""
    build_masks = _make_node_mask_builder(block)
    n_rows = len(block.labels)
    new_cohorts = {}
    for model_id, (splits, node_values) in trees.items():
        previous = _get_cohorts(block, model_id)
        masks = build_masks(splits)
        cohort_ids = np.empty(n_rows, np.uint32)
        id_map = np.empty(len(previous.labels), np.uint32)
        labels, margins, n_cohorts = [], [], 0
        for leaf in masks.keys() - splits.keys():
            rows = _rows(masks[leaf], n_rows)
            prev_ids = previous.of_rows[rows].astype(np.intp)
            in_leaf = np.zeros(len(id_map), bool)
            in_leaf[prev_ids] = True
            (leaf_cohorts,) = in_leaf.nonzero()
            id_map[leaf_cohorts] = np.arange(n_cohorts, n_cohorts + len(leaf_cohorts))
            cohort_ids[rows] = id_map[prev_ids]
            labels.append(previous.labels[leaf_cohorts])
            margins.append(previous.margins[leaf_cohorts] + node_values[leaf])
            n_cohorts += len(leaf_cohorts)
        cohort_ids = cohort_ids.astype(np.min_scalar_type(n_cohorts))
        labels = np.concatenate(labels)
        margins = np.concatenate(margins)
        signs = 2.0 * labels - 1
        residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
        new_cohorts[model_id] = Cohorts(
            cohort_ids, labels, margins, _quantize_residuals(residuals)
        )
    return Block(block.place, block.labels, block.bins, new_cohorts)


def iter_cumulative_margins(
    trees: Sequence[tuple[Mapping[int, Split], Mapping[int, float]]], block: Block
) -> Iterator[np.ndarray]:
    """Yield every record's cumulative sum of leaf values after each tree."""
    build_masks = _make_node_mask_builder(block)
    n_rows = len(block.labels)
    margins = np.zeros(n_rows)
    for splits, node_values in trees:
        masks = build_masks(splits)
        leaves = [node for node in masks if node not in splits]
        # Build each record's leaf index bit by bit, OR-ing the masks of leaves with that bit set.
        leaf_indices = np.zeros(n_rows, np.min_scalar_type(len(leaves)))
        for bit in range((len(leaves) - 1).bit_length()):
            leaf_masks = [
                masks[leaf] for leaf_idx, leaf in enumerate(leaves) if leaf_idx & 2**bit
            ]
            is_set = np.unpackbits(reduce(or_, leaf_masks), count=n_rows)
            leaf_indices += is_set * leaf_indices.dtype.type(2**bit)
        margins = margins + np.array([node_values[leaf] for leaf in leaves]).take(
            leaf_indices
        )
        yield margins


def _make_node_mask_builder(
    block: Block,
) -> Callable[[Mapping[int, Split]], dict[int, np.ndarray]]:
    """Return a function that maps a tree's splits to a row bitmask for each node."""
    root_mask = np.packbits(np.ones(len(block.labels), bool))

    @cache
    def get_bin_mask(feature: int, bin_id: int) -> np.ndarray:
        return np.packbits(block.bins[feature] == bin_id)

    @lru_cache(maxsize=512)
    def get_left_mask(feature: int, bins: range | frozenset[int]) -> np.ndarray:
        if isinstance(bins, range):
            return np.packbits(block.bins[feature] < len(bins))
        return reduce(or_, [get_bin_mask(feature, bin_id) for bin_id in bins])

    def build_masks(splits: Mapping[int, Split]) -> dict[int, np.ndarray]:
        masks = {1: root_mask}
        for node, (feature, bins, _) in sorted(splits.items()):
            is_left = get_left_mask(
                feature, bins if isinstance(bins, range) else frozenset(bins)
            )
            masks[2 * node] = masks[node] & is_left
            masks[2 * node + 1] = masks[node] ^ masks[2 * node]
        return masks

    return build_masks


def _rows(mask: np.ndarray, n_rows: int) -> np.ndarray | slice:
    """Convert a bitmask to row indices, or to a zero-copy slice if all rows are selected.

    Most deep nodes have few rows, so only the nonzero bytes of sparse masks are unpacked.
    """
    if 2 * np.count_nonzero(mask) < len(mask):
        (byte_indices,) = (mask != 0).nonzero()
        (bits,) = np.unpackbits(mask[byte_indices]).view(bool).nonzero()
        return bits + (8 * (byte_indices - np.arange(len(byte_indices))))[bits >> 3]
    is_selected = np.unpackbits(mask, count=n_rows).view(bool)
    return slice(None) if is_selected.all() else is_selected.nonzero()[0]


def compute_size_and_impurity(
    stats: np.ndarray, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the record count and impurity from the statistics along the first axis."""
    size = stats[0] if kind == "variance" else stats.sum(axis=0)
    means = stats / np.maximum(size, 1)
    if kind == "variance":
        return size, np.maximum(means[2] - means[1] ** 2, 0)
    if kind == "entropy":
        return size, (means * np.log2(1 / np.where(means > 0, means, 1))).sum(axis=0)
    return size, 2 * means[0] * means[1]


def best_split(
    histogram: np.ndarray,
    features: list[int],
    n_numeric: int,
    impurity: str,
    min_gain: float,
    min_child_records: int,
) -> tuple[Split | None, np.ndarray, np.ndarray]:
    """Return the best valid split (or None), the node's statistics and its left child's statistics.

    Categories are ordered by positive count for forests and by mean residual for boosting.
    """
    stats = histogram.transpose(1, 0, 2)
    sizes, _ = compute_size_and_impurity(stats, impurity)
    sort_keys = stats[1] / np.maximum(sizes, 1) if impurity == "variance" else stats[1]
    sort_keys = np.where(sizes > 0, sort_keys, np.inf)
    sort_keys[np.array(features) < n_numeric] = 0
    order = sort_keys.argsort(axis=1, kind="stable")
    left = np.take_along_axis(stats, order[None], axis=2).cumsum(axis=2)
    total = left[:, :1, -1:]
    (size, node_impurity), (n_left, left_impurity), (n_right, right_impurity) = (
        compute_size_and_impurity(part, impurity)
        for part in (total, left, total - left)
    )
    if impurity == "variance":
        mean_diff = left[1] / np.maximum(n_left, 1) - (total[1] - left[1]) / np.maximum(
            n_right, 1
        )
        gains = n_left * n_right * (mean_diff / size) ** 2
    else:
        gains = (
            n_left * (node_impurity - left_impurity)
            + n_right * (node_impurity - right_impurity)
        ) / np.maximum(size, 1)
    gains[np.minimum(n_left, n_right) < min_child_records] = 0
    slot, split_idx = map(int, np.unravel_index(gains.argmax(), gains.shape))
    feature = features[slot]
    gain = float(gains[slot, split_idx])
    bins = (
        range(split_idx + 1)
        if feature < n_numeric
        else order[slot, : split_idx + 1].tolist()
    )
    split = (feature, bins, gain) if gain > 0 and gain >= min_gain else None
    return split, total[:, 0, 0].copy(), left[:, slot, split_idx].copy()
