"""Keyword ranking by weighted PageRank on the graph of adjacent words.

Implements TextRank (Mihalcea and Tarau, 2004).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallygrove.operators.joins import join_lookup
from tallygrove.session import cached, materialize, store

# Scores take two numbers per word, so this caps the broadcast at tens of megabytes.
BROADCAST_LIMIT_WORDS = 1_000_000

_ITERATIONS_PER_CHECKPOINT = 2
# Small enough for a task to sort in memory.
_LINKS_PER_TASK = 2_000_000


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """Build symmetric `(word, neighbour, weight)` edges from pair counts, without self-loops."""
    both_directions = array(
        struct("word", col("next_word").alias("neighbour")),
        struct(col("next_word").alias("word"), col("word").alias("neighbour")),
    )
    return (
        pairs.filter(col("word") != col("next_word"))
        .select(inline(both_directions), "count")
        .groupBy("word", "neighbour")
        .agg(F.sum("count").alias("weight"))
    )


def rank_keywords(
    pairs: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_limit: int = BROADCAST_LIMIT_WORDS,
    shard_size: int = 10_000,
) -> DataFrame:
    """Return `(word, strength, score)` after exactly `iterations` PageRank iterations.

    Scores start at 1. Edges are partitioned once and never reshuffled. The scores of hubs (up to
    `broadcast_limit` highest-degree words) are broadcast. Hub edges, the majority in text, are
    partitioned by target and aggregated without a shuffle; no target has more of them than that
    limit. The remaining edges are partitioned by source, in shards of about `shard_size`, and
    each iteration shuffles their source scores and per-task partial sums.
    """
    edges = store(undirected_edges(pairs), "edges")
    vertices = store(
        edges.groupBy("word")
        .agg(F.sum("weight").alias("strength"), count("*").alias("degree"))
        .withColumn("source", monotonically_increasing_id()),
        "words",
    )
    # Safe to collect: a graph with n edges has fewer than sqrt(2n) distinct degrees.
    degree_histogram = dict(vertices.groupBy("degree").count().collect())
    degree_threshold = _find_degree_threshold(degree_histogram, broadcast_limit)
    is_hub = col("degree") > degree_threshold
    n_shards = ceil(col("degree") / shard_size)

    share = (col("weight") / col("strength")).alias("share")
    outgoing = join_lookup(edges, vertices, "word").select(
        "source", "degree", "neighbour", share
    )
    targets = vertices.select(
        col("word").alias("neighbour"), col("source").alias("target")
    )
    links = join_lookup(store(outgoing, "outgoing"), targets, "neighbour")
    links = store(links.drop("neighbour"), "links")
    n_links = sum(degree * n_words for degree, n_words in degree_histogram.items())
    n_tasks = max(links.rdd.getNumPartitions(), n_links // _LINKS_PER_TASK + 1)
    links = links.withColumn("shard", pmod(xxhash64("target"), n_shards))

    def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
        return df.drop("degree").repartition(n_tasks, *keys).sortWithinPartitions(*keys)

    hub_links = repartition_and_sort(links.filter(is_hub).drop("shard"), "target")
    non_hub_links = repartition_and_sort(links.filter(~is_hub), "source", "shard")

    shard_ids = explode(sequence(lit(0), n_shards - 1))
    contribution = col("score") * col("share")
    scores = vertices.select("source", "degree", lit(1.0).alias("score"))
    with cached(hub_links), cached(non_hub_links):
        for iteration in range(1, iterations + 1):
            # The graph is symmetric, so counting a word's incoming edges recovers its degree.
            inflows = (
                hub_links.join(broadcast(scores.filter(is_hub)), "source")
                .groupBy("target")
                .agg(count("*").alias("degree"), F.sum(contribution).alias("flow"))
            )
            if degree_threshold:
                non_hub_scores = scores.filter(~is_hub).withColumn("shard", shard_ids)
                scored_links = non_hub_links.join(
                    non_hub_scores.hint("merge"), ["source", "shard"]
                )
                inflows = (
                    inflows.union(scored_links.select("target", lit(1), contribution))
                    .groupBy("target")
                    .agg(F.sum("degree").alias("degree"), F.sum("flow").alias("flow"))
                )
            next_score = (1 - damping) + damping * col("flow")
            scores = inflows.select("target", "degree", next_score).toDF(
                *scores.columns
            )
            if degree_threshold:
                # Store the scores because the next iteration reads them twice.
                scores = store(scores, "scores")
            elif iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return vertices.join(scores.hint("merge"), "source").select(
        "word", "strength", "score"
    )


def _find_degree_threshold(degree_histogram: dict[int, int], limit: int) -> int:
    """Return the lowest degree that at most `limit` words exceed, or 0 if all words fit."""
    for degree in sorted(degree_histogram, reverse=True):
        limit -= degree_histogram[degree]
        if limit < 0:
            return degree
    return 0
