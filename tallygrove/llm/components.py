"""Connected components of an edge list, computed by iterative hooking and contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallygrove.operators.joins import join_lookup
from tallygrove.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node connected to another by the `(a, b)` edges.

    Each component is labeled with one of its nodes. In each iteration, every node takes the label
    with the lowest hash among itself and its neighbors, and self-loops are dropped. Hashes are
    salted per iteration, so even a long chain shrinks by a constant factor each time. Edges of a
    high-degree node are only combined in a partial aggregation and a join that splits hot keys.
    """
    label_maps = []
    edges = _normalize_edges(edges)
    for iteration in count():
        if edges.isEmpty():
            break
        priorities = [
            struct(xxhash64(c, lit(iteration)), col(c).alias("name")) for c in "ab"
        ]
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), least(*priorities).alias("lot")
        )
        label_map = materialize(
            candidates.groupBy("node").agg(F.min("lot")["name"].alias("component"))
        )
        label_maps.append(label_map)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
        )

    # Compose the mappings in reverse, so each join only covers the nodes left in that iteration.
    components = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for label_map in reversed(label_maps):
        components = _relabel_nodes(label_map, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = join_lookup(df, label_map.toDF(column, "new_name"), column)
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
