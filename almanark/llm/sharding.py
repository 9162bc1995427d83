"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are initially assigned round-robin. Each sweep proposes moving them to the shard with most of
their neighbours. The highest-gain moves are accepted up to a quota: the number of moves in the opposite
direction plus the target's spare capacity. Unlinked documents then fill the remaining capacity, so shard row
counts differ by at most one.

Every row is assigned, regardless of its text. A link can't identify a row with a null or duplicate id, so such
rows are treated as unlinked. Links are deduplicated, and self-links and links to unknown ids are ignored. Ties
between shards are broken by the smallest neighbour id, and ties between candidates by a hash of their ids.
"""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from almanark.llm.documents import broadcast_if_small, doc_id
from almanark.llm.prefix_sums import bucket_index, with_rank
from almanark.operators.joins import join_salted
from almanark.sources.literals import create_literal_df
from almanark.sources.scratch import materialize

MAX_SWEEPS = 12

_ROUTE_COLUMNS = ["shard", "target"]


class _Layout(NamedTuple):
    """A shard assignment for the linked nodes.

    ``nodes`` is the materialized assignment, ``loads`` the node count per shard, ``cut`` the number of
    cross-shard edges, and ``turns`` the sweep phases that have pending moves.
    """

    nodes: DataFrame
    loads: list[int]
    cut: int
    turns: set[int | None]


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` in it, replacing any such existing columns.

    ``links`` holds undirected (``doc_id``, ``other_id``) pairs. The documents are materialized and shuffled
    with all their columns, so drop unneeded columns first.
    """
    docs = docs.drop("shard", "slot")
    content_hash = xxhash64(to_json(struct("*"))).alias("content")
    rows = materialize(
        docs.select(doc_id().alias("node"), content_hash, struct("*").alias("row"))
    )
    base_size, remainder = divmod(rows.count(), n_shards)
    capacities = [base_size + (shard < remainder) for shard in range(n_shards)]

    edges = materialize(_symmetric_edges(links))
    unique_nodes = rows.groupBy("node").count().filter("count = 1")
    linked_nodes = unique_nodes.join(edges.select("node").distinct(), "node").select(
        "node"
    )
    layout = _propagate_labels(linked_nodes, edges, capacities, max_sweeps)

    labels = layout.nodes.select("node", "shard")
    loads = layout.loads
    starts = [
        0,
        *accumulate(capacity - load for capacity, load in zip(capacities, loads)),
    ][:-1]
    # Unlinked rows are ranked together in the null-shard group, and each shard gets a range of those ranks.
    ranked = with_rank(
        rows.join(labels, "node", "left"), ["shard"], ["node", "content"], "rank"
    )
    offsets = [
        (shard, load - start) for shard, (load, start) in enumerate(zip(loads, starts))
    ]
    fill_shard = when(col("shard").isNull(), bucket_index(col("rank"), starts) - 1)
    slot = col("rank") + zeroifnull("shift")
    return (
        ranked.withColumn("filling", fill_shard)
        .join(
            broadcast(
                create_literal_df(
                    docs.sparkSession, offsets, "filling int, shift bigint"
                )
            ),
            "filling",
            "left",
        )
        .select(
            "row.*", coalesce("shard", "filling").alias("shard"), slot.alias("slot")
        )
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write sharded rows to a new path as Parquet, partitioned by shard and sorted by slot."""
    partitioned = materialize(sharded_docs).repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _symmetric_edges(links: DataFrame) -> DataFrame:
    edges = links.select(doc_id(), col("other_id").cast("bigint")).filter(
        "doc_id != other_id"
    )
    return (
        edges.union(edges.select("other_id", "doc_id"))
        .toDF("node", "neighbour")
        .distinct()
    )


def _propagate_labels(
    linked_nodes: DataFrame, edges: DataFrame, capacities: list[int], max_sweeps: int
) -> _Layout:
    """Run label propagation and return the final layout. A sweep is applied only if it reduces the edge cut."""
    n_shards = len(capacities)
    round_robin = with_rank(linked_nodes, [], ["node"], "rank").select(
        "node", (col("rank") % n_shards).cast("int")
    )
    layout = _evaluate_layout(round_robin.toDF("node", "shard"), edges, n_shards)
    stalled_sweeps = 0
    for sweep in range(max_sweeps):
        if (stalled_sweeps := stalled_sweeps + 1) > 2:
            break
        # Alternate moves towards smaller and larger neighbour ids, so an edge's endpoints don't just swap shards.
        if (phase := sweep % 2) not in layout.turns:
            continue
        candidates = layout.nodes.filter(col("turn") == phase)
        quotas = _compute_move_quotas(
            candidates,
            [capacity - load for capacity, load in zip(capacities, layout.loads)],
        )
        ranked = with_rank(
            candidates, _ROUTE_COLUMNS, ["node"], "place", priority=-col("gain")
        )
        accepted = ranked.join(
            broadcast_if_small(quotas, n_shards**2), _ROUTE_COLUMNS
        ).filter("place < quota")
        moves = materialize(accepted.select("node", "target"))
        if moves.isEmpty():
            continue
        moved = layout.nodes.select("node", "shard").join(moves, "node", "left")
        proposed = _evaluate_layout(
            moved.select("node", coalesce("target", "shard").alias("shard")),
            edges,
            n_shards,
        )
        if proposed.cut < layout.cut:
            layout, stalled_sweeps = proposed, 0
    return layout


def _evaluate_layout(labels: DataFrame, edges: DataFrame, n_shards: int) -> _Layout:
    phase = when(col("gain") > 0, (col("leader") > col("node")).cast("int"))
    nodes = materialize(_propose_moves(labels, edges).withColumn("turn", phase))
    stats = (
        nodes.groupBy("shard", "turn")
        .agg(count("*").alias("load"), F.sum("cut").alias("cut"))
        .collect()
    )
    loads = [0] * n_shards
    for row in stats:
        loads[row.shard] += row.load
    return _Layout(
        nodes, loads, sum(row.cut for row in stats), {row.turn for row in stats}
    )


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``cut`` edge count, best ``target`` shard, smallest neighbour there, and move ``gain``."""
    neighbours = join_salted(
        edges, labels.toDF("neighbour", "target"), ["neighbour"], ["node"]
    )
    votes = neighbours.groupBy("node", "target").agg(
        count("*").alias("votes"), F.min("neighbour").alias("leader")
    )
    local_votes = F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0))
    best_move = F.min(struct(-col("votes"), "leader", "target"))
    return (
        votes.join(labels, "node")
        .groupBy("node", "shard")
        .agg(
            (F.sum("votes") - local_votes).alias("cut"),
            best_move["target"].alias("target"),
            best_move["leader"].alias("leader"),
            (F.max("votes") - local_votes).alias("gain"),
        )
    )


def _compute_move_quotas(candidates: DataFrame, free_slots: list[int]) -> DataFrame:
    """Return the positive move quotas per (``shard``, ``target``) pair that keep every shard within capacity."""
    demand = candidates.groupBy(*_ROUTE_COLUMNS).agg(count("*").alias("demand"))
    pair_window = Window.partitionBy(least(*_ROUTE_COLUMNS), greatest(*_ROUTE_COLUMNS))
    n_swaps = when(
        count("*").over(pair_window) == 2, F.min("demand").over(pair_window)
    ).otherwise(0)
    unmet = col("demand") - col("traded")
    remaining_slots = col("room") - (
        F.sum(unmet).over(Window.partitionBy("target").orderBy("shard")) - unmet
    )
    return (
        demand.withColumn("traded", n_swaps)
        .join(
            create_literal_df(
                candidates.sparkSession,
                enumerate(free_slots),
                "target int, room bigint",
            ),
            "target",
        )
        .select(
            *_ROUTE_COLUMNS,
            (col("traded") + greatest(remaining_slots, lit(0))).alias("quota"),
        )
        .filter("quota > 0")
    )
