"""Extract split rules and per-record feature contributions from a binary random forest."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    posexplode,
    transform,
    zip_with,
)

from tallygrove.models.classifier import Classifier, with_score
from tallygrove.session import new_scratch_path, create_small_dataframe

_NODE_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, left_values string, "
    "n_records bigint, n_pos bigint, impurity double, gain double"
)


@dataclass(frozen=True)
class Node:
    """A tree node, with counts of the records in its tree's training sample that reach it.

    Records go to the left child if `feature` is at most `threshold` or is in `left_values`,
    where None represents missing and unseen values. Leaves have no children or split fields.
    """

    n_records: int
    n_pos: int
    children: tuple["Node", ...] = ()
    feature: str | None = None
    threshold: float | None = None
    left_values: tuple[str | None, ...] | None = None

    @property
    def rate(self) -> float:
        return self.n_pos / self.n_records if self.n_records else 0.0

    def impurity(self, criterion: str) -> float:
        """Return the Gini impurity or the entropy in bits, depending on `criterion`."""
        class_probs = [prob for prob in (self.rate, 1 - self.rate) if prob]
        return sum(
            p * (1 - p if criterion == "gini" else log2(1 / p)) for p in class_probs
        )

    def gain(self, criterion: str) -> float | None:
        """Return the impurity minus the record-weighted mean child impurity, or None for a leaf."""
        if not self.children:
            return None
        weighted_sum = sum(
            child.n_records * child.impurity(criterion) for child in self.children
        )
        return self.impurity(criterion) - weighted_sum / self.n_records

    def numbered(self, node_no: int = 1) -> Iterator[tuple[int, "Node"]]:
        """Yield `(node_no, node)` in preorder; the children of node n are 2n and 2n + 1."""
        yield node_no, self
        for child_idx, child in enumerate(self.children):
            yield from child.numbered(2 * node_no + child_idx)

    def credits(self, contributions: dict[str, float]) -> Iterator[dict[str, float]]:
        """Yield per-feature contributions to the positive rate for each leaf, left to right."""
        if not self.children:
            yield contributions
        for child in self.children:
            contribution = contributions[self.feature] + child.rate - self.rate
            yield from child.credits(contributions | {self.feature: contribution})


def get_forest_roots(spark: SparkSession, forest: Classifier) -> list[Node]:
    """Return the root node of each tree.

    PySpark only exposes nodes in a saved model, so the model is saved and read back.
    """
    is_forest = isinstance(forest.trees, RandomForestClassificationModel)
    if not is_forest or len(forest.spec.classes) != 2:
        raise ValueError(
            "only the nodes of a binary random forest hold a positive rate"
        )
    path = new_scratch_path(spark, "forest-nodes")
    forest.trees.write().session(spark).save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    by_id = {(row.treeID, row.id): row for row in node_rows}

    def build_node(row: Row) -> Node:
        counts = round(sum(row.impurityStats)), round(row.impurityStats[1])
        if row.leftChild < 0:
            return Node(*counts)
        children = tuple(
            build_node(by_id[row.treeID, i]) for i in (row.leftChild, row.rightChild)
        )
        feature = forest.spec.features[row.split.featureIndex]
        split_values = row.split.leftCategoriesOrThreshold
        if feature in forest.spec.numeric:
            return Node(*counts, children, feature, threshold=split_values[0])
        categories = [*forest.featurizer.values[feature], None]
        left_values = tuple(categories[int(code)] for code in sorted(split_values))
        return Node(*counts, children, feature, left_values=left_values)

    return [
        build_node(by_id[tree_no, 0]) for tree_no in range(forest.trees.getNumTrees)
    ]


def get_tree_nodes(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Return one row per `(tree_no, node_no)` with the split rule, counts, impurity and gain.

    `left_values` is joined with the spec's delimiter, and the spec's first missing marker
    represents the missing/unseen category. Columns that do not apply to a node are null.
    """
    spec = forest.spec
    criterion = forest.trees.getImpurity()
    missing_marker = next(iter(spec.missing_markers), "?")

    def describe_node(node: Node) -> tuple:
        left = None
        if node.left_values is not None:
            left = spec.delimiter.join(
                missing_marker if v is None else v for v in node.left_values
            )
        metrics = node.impurity(criterion), node.gain(criterion)
        return node.feature, node.threshold, left, node.n_records, node.n_pos, *metrics

    rows = [
        (tree_no, node_no, *describe_node(node))
        for tree_no, root in enumerate(get_forest_roots(spark, forest))
        for node_no, node in root.numbered()
    ]
    return create_small_dataframe(spark, rows, _NODE_SCHEMA)


def compute_feature_contributions(
    forest: Classifier, records: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `(*keep_cols, feature, contribution, base, score)` for every record and feature.

    `base` is the mean positive rate of the roots, and a record's score equals `base` plus its
    contributions. Contributions are precomputed per leaf, so each record needs one lookup per
    tree and no shuffle.
    """
    roots = get_forest_roots(records.sparkSession, forest)
    features = forest.spec.features
    zeros = dict.fromkeys(features, 0.0)
    leaf_contributions = [
        [list(leaf.values()) for leaf in root.credits(zeros)] for root in roots
    ]
    lookup = from_json(
        lit(json.dumps(leaf_contributions)), "array<array<array<double>>>"
    )
    tree_contributions = transform(
        vector_to_array("leaves"),
        lambda leaf, tree_no: lookup[tree_no][leaf.cast("int")],
    )
    totals = aggregate(
        tree_contributions,
        lit(list(zeros.values())).cast("array<double>"),
        lambda acc, contributions: zip_with(acc, contributions, lambda a, b: a + b),
    )
    trees = forest.truncated(len(roots)).trees.setLeafCol("leaves")
    scored = with_score(forest.featurizer.transform(records, keep_cols), trees)
    return scored.select(
        *keep_cols, "score", posexplode(totals).alias("slot", "total")
    ).select(
        *keep_cols,
        lit(features)[col("slot")].alias("feature"),
        (col("total") / len(roots)).alias("contribution"),
        lit(sum(root.rate for root in roots) / len(roots)).alias("base"),
        "score",
    )
