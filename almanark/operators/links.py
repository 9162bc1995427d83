"""Cycle-safe traversal, to any depth, of graphs with at most one outgoing edge per node.

Pointer jumping doubles the distance covered in each iteration, so the number of joins is logarithmic in the depth.
Edges are rows with non-null ``node`` and ``target`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, least, lit

from almanark.operators.joins import union_all
from almanark.sources.scratch import materialize


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with every other node reachable from it as ``target``, and the distance in ``hops``."""
    paths = materialize(
        edges.filter(col("node") != col("target")).withColumn("hops", lit(1))
    )
    frontier, max_hops = paths, 1
    while not frontier.isEmpty():
        next_paths = paths.select(
            col("node").alias("via"), "target", (col("hops") + max_hops).alias("hops")
        )
        extended = frontier.select("node", col("target").alias("via")).join(
            next_paths, "via"
        )
        unvisited = extended.filter(col("node") != col("target")).join(
            paths, ["node", "target"], "left_anti"
        )
        new_paths = materialize(unvisited.select("node", "target", "hops"))
        paths = union_all([paths, new_paths])
        max_hops = 2 * max_hops
        frontier = new_paths.filter(col("hops") == max_hops)
    return paths


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its terminal node as ``target``, and the distance in ``hops``.

    Nodes whose path enters a cycle have no terminal node and are omitted.
    """
    non_terminals = edges.select(col("node").alias("target"), lit(False).alias("ended"))
    first_hops = (
        edges.join(non_terminals, "target", "left")
        .fillna({"ended": True})
        .withColumn("hops", lit(1))
    )
    jumps = frontier = materialize(first_hops)
    resolved_dfs = [frontier.filter("ended")]
    # Distances to a terminal node are contiguous, so once an iteration resolves no path, the rest lead to cycles.
    while _is_partially_resolved(frontier):
        next_jumps = jumps.select(
            col("node").alias("via"), "target", col("hops").alias("more"), "ended"
        )
        unresolved = frontier.filter(~col("ended")).select(
            "node", col("target").alias("via"), "hops"
        )
        hops = (col("hops") + col("more")).alias("hops")
        frontier = materialize(
            unresolved.join(next_jumps, "via").select("node", "target", hops, "ended")
        )
        jumps = union_all([*resolved_dfs, frontier])
        resolved_dfs.append(frontier.filter("ended"))
    return union_all(resolved_dfs).select("node", "target", "hops")


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the smallest node of that cycle as ``loop``."""
    jumps = materialize(edges.withColumn("loop", col("target")))
    jump_length = 1
    n_active = jumps.count()
    n_previous = None
    # Terminating paths drop out. Once the count is stable and at most the jump length, every jump lands on a cycle.
    while n_active and (n_active != n_previous or jump_length < n_active):
        jumps = materialize(
            _double_jumps(jumps, least("loop", "onward_loop").alias("loop"))
        )
        jump_length, n_active, n_previous = 2 * jump_length, jumps.count(), n_active
    return jumps.join(
        jumps.select(col("target").alias("node")).distinct(), "node"
    ).select("node", "loop")


def sum_over_descendants(
    amounts: DataFrame, edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum every non-key column over each node and its descendants, grouped by ``node`` and the ``by`` columns.

    Each iteration propagates partial sums to the ancestor twice as far up as before, so no intermediate table is
    larger than the result. Nodes on a cycle are mutually reachable, so they are aggregated as a single node.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in amounts.columns if name not in ("node", *by)
    ]
    cycles = materialize(find_cycle_nodes(edges))

    def remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        joined = df.join(mapping.toDF(column, "new_name"), column, "left")
        return joined.withColumn(column, coalesce("new_name", column)).select(
            df.columns
        )

    jumps = materialize(
        remap_nodes(edges.join(cycles, "node", "left_anti"), "target", cycles)
    )
    sums = remap_nodes(amounts, "node", cycles).groupBy("node", *by).agg(*sum_exprs)
    while not jumps.isEmpty():
        sums = materialize(sums)
        propagated = (
            sums.join(jumps, "node").withColumn("node", col("target")).drop("target")
        )
        sums = sums.unionByName(propagated).groupBy("node", *by).agg(*sum_exprs)
        jumps = materialize(_double_jumps(jumps))
    return remap_nodes(sums, "node", cycles.select("loop", "node"))


def _double_jumps(jumps: DataFrame, *extra_cols: Column) -> DataFrame:
    next_jumps = jumps.toDF(*(f"onward_{name}" for name in jumps.columns))
    joined = jumps.join(next_jumps, col("target") == col("onward_node"))
    return joined.select("node", col("onward_target").alias("target"), *extra_cols)


def _is_partially_resolved(jumps: DataFrame) -> bool:
    return bool(jumps.agg(bool_or("ended") & ~bool_and("ended")).first()[0])
