"""Grown trees as a standard `pyspark.ml` model, by way of Spark's format for saved models."""

import json
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.wrapper import JavaEstimator

from tallygrove.models.binning import BinnedRecords
from tallygrove.models.ensembles import Boosting, Forest, Settings, Trees
from tallygrove.models.growth import Tree, get_impurity_name
from tallygrove.models.histograms import compute_size_and_impurity
from tallygrove.session import new_scratch_path, create_small_dataframe
from tallygrove.sources.storage import create_file

_MODEL_TYPES = {
    Forest: (
        RandomForestClassificationModel,
        "classification.DecisionTreeClassificationModel",
    ),
    Boosting: (GBTClassificationModel, "regression.DecisionTreeRegressionModel"),
}
_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def assemble(
    trees: Sequence[Tree],
    records: BinnedRecords,
    settings: Settings,
    estimator: JavaEstimator,
) -> Trees:
    """The model of `trees`, with the parameters of `estimator`."""
    spark = records.table.sparkSession
    model_type, tree_class = _MODEL_TYPES[type(settings)]

    def header(name: str, uid: str, **sizes: int) -> str:
        fields = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        params = {
            "paramMap": {"impurity": get_impurity_name(settings)},
            "defaultParamMap": {},
        }
        return json.dumps({**fields, "timestamp": 0, **params, **sizes})

    path = new_scratch_path(spark, "trees")
    sizes = {
        "numFeatures": len(records.n_bins),
        "numClasses": 2,
        "numTrees": len(trees),
    }
    model_header = header(
        f"classification.{model_type.__name__}", estimator.uid, **sizes
    )
    create_file(spark, f"{path}/metadata/part-00000", model_header)
    headers = [
        (n, header(tree_class, f"tree_{n}"), tree.weight)
        for n, tree in enumerate(trees)
    ]
    create_small_dataframe(spark, headers, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    nodes = [
        (n, row)
        for n, tree in enumerate(trees)
        for row in _iter_node_rows(tree, records, settings)
    ]
    create_small_dataframe(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    # The estimator wraps the model, since `load` would build a Python wrapper for every tree.
    loaded = model_type.read().session(spark)._jread.load(path)
    return estimator._copyValues(estimator._create_model(loaded))


def _iter_node_rows(
    tree: Tree, records: BinnedRecords, settings: Settings
) -> Iterator[tuple]:
    """Parents are numbered before their children."""
    ids = {node: place for place, node in enumerate(sorted(tree.stats))}
    for node, place in ids.items():
        size, impurity = compute_size_and_impurity(
            tree.stats[node], get_impurity_name(settings)
        )
        own = (
            place,
            tree.prediction(node),
            float(impurity),
            tree.stats[node].tolist(),
            int(size),
        )
        if node not in tree.splits:
            yield *own, -1.0, -1, -1, (-1, [], -1)
            continue
        feature, left, gain = tree.splits[node]
        if feature < len(records.thresholds):
            rule = feature, [records.thresholds[feature][left[-1]]], -1
        else:
            rule = feature, sorted(map(float, left)), records.n_bins[feature]
        yield *own, gain, ids[2 * node], ids[2 * node + 1], rule
