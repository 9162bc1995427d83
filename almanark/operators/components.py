"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from almanark.sources.scratch import materialize


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Edges are undirected (``node``, ``other``) pairs. Each iteration maps every node to the node with the
    minimum hash among itself and its neighbours. Rehashing each time shrinks any graph, including long chains,
    by a constant factor, so the iteration count is logarithmic and each iteration is cheaper than the last.
    """
    reversed_df = edges_df.select(
        col("other").alias("node"), col("node").alias("other")
    )
    edges_df = edges_df.select("node", "other").union(reversed_df)
    merges = []
    for iteration in count():
        edges_df = materialize(edges_df.filter(col("node") != col("other")).distinct())
        if edges_df.isEmpty():
            break
        min_priority = least(
            _random_priority(col("node"), iteration),
            _random_priority(col("other"), iteration),
        )
        merge = materialize(
            edges_df.groupBy("node").agg(F.min(min_priority)["id"].alias("component"))
        )
        merges.append(merge)
        edges_df = (
            edges_df.join(merge, "node")
            .select(col("other").alias("node"), col("component").alias("other"))
            .join(merge, "node")
            .select(col("component").alias("node"), "other")
        )

    # Compose the merges in reverse order to avoid skew from a whole component sharing one join key.
    initial_labels_df = nodes_df.select("node", col("node").alias("component"))
    return reduce(_compose_merges, reversed([initial_labels_df, *merges]))


def _compose_merges(later: DataFrame, merge: DataFrame) -> DataFrame:
    joined_df = merge.join(later.toDF("component", "into"), "component", "left")
    return joined_df.select("node", coalesce("into", "component").alias("component"))


def _random_priority(node: Column, iteration: int) -> Column:
    return struct(xxhash64(lit(iteration), node).alias("hash"), node.alias("id"))
