"""Train binary random forests and boosted trees on binned records, one Spark job per tree level.

Tasks aggregate their blocks into one histogram per open node. Histograms are then reduced by node
and splits are chosen on the executors, so no records are collected to the driver. Split criteria
match `pyspark.ml`, but random sampling differs. All sums are exact and therefore order-independent,
and models that share passes over the blocks get the same trees as if trained separately.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tallygrove.models.binning import BinnedRecords
from tallygrove.models.ensembles import (
    Boosting,
    Forest,
    Settings,
    get_feature_subset_size,
)
from tallygrove.models.histograms import (
    MAX_SAMPLING_CONFIGS,
    Block,
    Frontier,
    Histograms,
    Split,
    TreeKey,
    best_split,
    class_histograms,
    residual_histograms,
    iter_cumulative_margins,
    deserialize_block,
    with_round,
)

_ROUNDS_PER_CHECKPOINT = 25
# Limit the group size because each boosted model adds its cohorts to the cached blocks.
_MAX_BOOSTING_GROUP_SIZE = 6

Node = tuple[TreeKey, int]


@dataclass
class Tree:
    """Splits and statistics by node. The root is 1, and node n has children 2n and 2n + 1."""

    weight: float = 1.0
    splits: dict[int, Split] = field(default_factory=dict)
    stats: dict[int, np.ndarray] = field(default_factory=dict)

    def prediction(self, node: int) -> float:
        stats = self.stats[node]
        return float(stats.argmax() if len(stats) == 2 else stats[1] / stats[0])

    def steps(self) -> dict[int, float]:
        """Return each node's margin contribution: its positive rate or weighted mean residual."""
        return {
            node: self.weight
            * (stats[1] / max(stats.sum() if len(stats) == 2 else stats[0], 1))
            for node, stats in self.stats.items()
        }


def get_impurity_name(settings: Settings) -> str:
    """Return the Spark ML name of the impurity measure."""
    return "variance" if isinstance(settings, Boosting) else settings.impurity.lower()


def group_compatible_fits(candidates: Sequence[Settings]) -> list[tuple[Settings, ...]]:
    """Batch settings for joint training by model family, bins and seed, capping each group's size."""
    by_key: dict[tuple, list[Settings]] = {}
    for settings in candidates:
        by_key.setdefault(
            (type(settings), settings.max_bins, settings.seed), []
        ).append(settings)
    limits = {Forest: MAX_SAMPLING_CONFIGS, Boosting: _MAX_BOOSTING_GROUP_SIZE}
    return [
        group
        for (family, *_), members in by_key.items()
        for group in batched(members, limits[family])
    ]


def grow_trees(
    records: BinnedRecords, group: Sequence[Settings], leaf_impurities: bool
) -> list[list[Tree]]:
    """Train each model in `group` on all blocks and return its trees.

    For boosting, `leaf_impurities` costs an extra pass per round and does not affect scores.
    """
    is_boosted = isinstance(group[0], Boosting)
    blocks = records.blocks(light=is_boosted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if is_boosted:
            trees = _grow_boosted_trees(blocks, records, group, leaf_impurities)
        else:
            trees = {
                (model_id, n): Tree()
                for model_id, s in enumerate(group)
                for n in range(s.num_trees)
            }
            sampling_configs = [
                (settings.subsampling_rate, settings.bootstrap) for settings in group
            ]
            _grow_tree_batch(
                blocks,
                records,
                group,
                trees,
                partial(class_histograms, sampling_configs, group[0].seed),
            )
        return [
            [trees[model_id, n] for n in range(settings.size)]
            for model_id, settings in enumerate(group)
        ]
    finally:
        blocks.unpersist()


def score_blocks(
    trees: Sequence[Tree], settings: Settings, sizes: set[int], blocks_df: DataFrame
) -> DataFrame:
    """Score serialized blocks with the first `size` trees, returning `(label, size, score)` rows."""
    rounds = [(tree.splits, tree.steps()) for tree in trees[: max(sizes)]]
    is_boosted = isinstance(settings, Boosting)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            deserialize_block(**row) for batch in batches for row in batch.to_pylist()
        ):
            labels = block.labels.astype(float)
            for size, margins in enumerate(iter_cumulative_margins(rounds, block), 1):
                if size in sizes:
                    scores = (
                        1 / (1 + np.exp(-2 * margins)) if is_boosted else margins / size
                    )
                    columns = [labels, np.full(len(labels), size, np.int32), scores]
                    yield pa.record_batch(columns, ["label", "size", "score"])

    return blocks_df.mapInArrow(score_batches, "label double, size int, score double")


def _grow_boosted_trees(
    blocks: RDD[Block],
    records: BinnedRecords,
    group: Sequence[Boosting],
    leaf_impurities: bool,
) -> dict[TreeKey, Tree]:
    trees, prev_blocks = {}, blocks
    try:
        for round_idx in range(max(settings.num_rounds for settings in group)):
            active_ids = [
                i for i, settings in enumerate(group) if round_idx < settings.num_rounds
            ]
            if round_idx:
                prev_trees = {i: trees[i, round_idx - 1] for i in active_ids}
                updates = {
                    i: (tree.splits, tree.steps()) for i, tree in prev_trees.items()
                }
                prev_blocks, blocks = blocks, blocks.map(partial(with_round, updates))
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
                if round_idx % _ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            new_trees = {
                (i, round_idx): Tree(group[i].step_size if round_idx else 1.0)
                for i in active_ids
            }
            _grow_tree_batch(
                blocks, records, group, new_trees, residual_histograms, leaf_impurities
            )
            trees |= new_trees
            if round_idx:
                prev_blocks.unpersist()
        return trees
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()


def _grow_tree_batch(
    blocks: RDD[Block],
    records: BinnedRecords,
    group: Sequence[Settings],
    trees: Mapping[TreeKey, Tree],
    count: Callable[[Block, Frontier, int], Histograms],
    count_leaves: bool = False,
) -> None:
    """Grow `trees` together level by level, then prune sibling leaves with the same prediction.

    When boosting uses all features at every node, only the smaller sibling is aggregated.
    The other sibling's histogram is derived by subtracting it from the parent's.
    """
    n_features = len(records.n_bins)
    width = max(records.n_bins)
    split_finders = [
        partial(
            best_split,
            n_numeric=len(records.thresholds),
            impurity=get_impurity_name(settings),
            min_gain=settings.min_gain,
            min_child_records=settings.min_child_records,
        )
        for settings in group
    ]
    subset_sizes = [get_feature_subset_size(settings, n_features) for settings in group]
    max_bytes = min(settings.max_memory_mb for settings in group) * 2**20
    nodes_per_pass = max(1, max_bytes // (max(subset_sizes) * width * 3 * 8))
    subtraction_model_ids = {
        model_id
        for model_id, settings in enumerate(group)
        if isinstance(settings, Boosting) and subset_sizes[model_id] == n_features
    }

    def can_split(key: TreeKey, node: int) -> bool:
        return node.bit_length() <= group[key[0]].max_depth

    def sample_features(key: TreeKey, node: int) -> list[int]:
        model_id, tree_idx = key
        rng = np.random.default_rng([group[model_id].seed % 2**64, 0, tree_idx, node])
        return sorted(rng.permutation(n_features)[: subset_sizes[model_id]].tolist())

    # Map each open node to its parent's histogram if needed to derive the sibling's, else None.
    open_nodes: dict[Node, np.ndarray | None] = {(key, 1): None for key in trees}
    while open_nodes:
        passes = list(map(dict, batched(open_nodes.items(), nodes_per_pass)))
        open_nodes = {}
        retain_model_ids = subtraction_model_ids if len(passes) == 1 else set()
        for nodes in passes:
            frontier = {
                key: (dict(trees[key].splits), {}) for key in dict(nodes.keys())
            }
            for key, node in nodes:
                frontier[key][1][node] = sample_features(key, node)
            histograms = _sum_histograms(blocks, frontier, width, count)
            split_results = _choose_splits(
                histograms, frontier, nodes, split_finders, retain_model_ids
            )
            for key, node, split, node_stats, left_stats, histogram in split_results:
                tree = trees[key]
                tree.stats[node] = node_stats
                if not (split and can_split(key, node)):
                    continue
                children = {2 * node: left_stats, 2 * node + 1: node_stats - left_stats}
                tree.splits[node] = split
                tree.stats |= children
                if count_leaves or can_split(key, 2 * node):
                    smaller_child = 2 * node + int(2 * left_stats[0] > node_stats[0])
                    to_aggregate = children if histogram is None else [smaller_child]
                    open_nodes |= {(key, child): histogram for child in to_aggregate}
    for tree in trees.values():
        for node in sorted(tree.splits, reverse=True):
            children = {2 * node, 2 * node + 1}
            if (
                not children & tree.splits.keys()
                and len(set(map(tree.prediction, children))) == 1
            ):
                del tree.splits[node], tree.stats[2 * node], tree.stats[2 * node + 1]


def _sum_histograms(
    blocks: RDD[Block],
    frontier: Frontier,
    width: int,
    count: Callable[[Block, Frontier, int], Histograms],
) -> RDD[tuple[Node, np.ndarray]]:
    """Sum each open node's histograms across all blocks."""

    def aggregate_partition(partition: Iterable[Block]) -> Histograms:
        totals = {}
        for block in partition:
            for key, histogram in count(block, frontier, width):
                totals[key] = totals[key] + histogram if key in totals else histogram
        return iter(totals.items())

    n_nodes = sum(len(nodes) for _, nodes in frontier.values())
    n_tasks = min(
        n_nodes * blocks.getNumPartitions() // 1000 + 1, blocks.getNumPartitions()
    )
    return blocks.mapPartitions(aggregate_partition).reduceByKey(
        add, min(n_nodes, n_tasks)
    )


def _choose_splits(
    histograms: RDD[tuple[Node, np.ndarray]],
    frontier: Frontier,
    parents: Mapping[Node, np.ndarray | None],
    split_finders: Sequence[Callable[[np.ndarray, list[int]], tuple]],
    retain_model_ids: set[int],
) -> list[tuple]:
    """Collect `(tree key, node, split, node stats, left stats, histogram)` for each aggregated or
    derived node. The histogram is None unless the model is in `retain_model_ids`."""

    def find_splits(entry: tuple[Node, np.ndarray]) -> Iterator[tuple]:
        (key, node), histogram = entry
        (model_id, _), (_, features), parent = key, frontier[key], parents[key, node]
        sibling = {} if parent is None else {node ^ 1: parent - histogram}
        for node_id, hist in {node: histogram, **sibling}.items():
            yield key, node_id, *split_finders[model_id](hist, features[node]), (
                hist if model_id in retain_model_ids else None
            )

    return histograms.flatMap(find_splits).collect()
